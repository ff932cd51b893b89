"""The delay regression against SQL statements and a direct NumPy computation."""

from __future__ import annotations

import numpy as np
import pytest

from tablestats.plans import model
from tests.conftest import assert_same_rows

CASES = [
    (model.design_matrix, model.DESIGN_MATRIX_SQL),
    (model.cross_products, model.CROSS_PRODUCTS_SQL),
    (model.gram_matrix, model.GRAM_MATRIX_SQL),
    (model.sum_squares, model.SUM_SQUARES_SQL),
    (model.partial_residual, model.PARTIAL_RESIDUAL_SQL),
    (model.ols_fit, model.OLS_FIT_SQL),
    (model.ols_fit_quality, model.OLS_FIT_QUALITY_SQL),
    (model.ols_fit_by_carrier, model.OLS_FIT_BY_CARRIER_SQL),
    (model.ols_fit_by_year, model.OLS_FIT_BY_YEAR_SQL),
    (model.delay_predictions, model.DELAY_PREDICTIONS_SQL),
    (model.delay_model_holdout, model.DELAY_MODEL_HOLDOUT_SQL),
    (model.ols_delay_fit, model.OLS_DELAY_FIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, duck, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql, digits=7)


def _gauss_seidel(duck, sql_source, tol, max_sweeps):
    rows = duck.execute(f"WITH z AS ({sql_source}) SELECT * FROM z").fetchnumpy()
    z = np.column_stack([rows[c].astype(float) for c in ["x0", "x1", "x2", "x3", "x4", "x5", "x6", "x7", "y"]])
    g = z.T @ z
    xtx, xty = g[:8, :8], g[:8, 8]
    beta = np.zeros(8)
    trace = []
    for sweep in range(1, max_sweeps + 1):
        old = beta.copy()
        for p in range(8):
            beta[p] = (xty[p] - xtx[p] @ beta + xtx[p, p] * beta[p]) / xtx[p, p]
        change = np.abs(beta - old).sum()
        trace.append((sweep, beta.copy(), change))
        if change <= tol:
            break
    return trace


def test_coordinate_descent_matches_direct_sweeps(spark, duck, sf_dir):
    trace = _gauss_seidel(duck, model.DESIGN_SQL, 1e-3, 11)
    got = {r["term"]: r for r in model.coordinate_descent_fit(spark, sf_dir).collect()}
    sweep, beta, change = trace[-1]
    assert len(got) == 8
    for k in range(8):
        r = got[f"x{k}"]
        assert r["sweeps"] == sweep
        assert r["converged"] == (change <= 1e-3)
        assert r["estimate"] == pytest.approx(beta[k], rel=1e-7, abs=1e-7)


def test_descent_until_converged_reaches_least_squares(spark, sf_dir):
    got = {r["term"]: r for r in model.descent_until_converged(spark, sf_dir).collect()}
    ols = {r["term"]: r["estimate"] for r in model.ols_fit(spark, sf_dir).collect()}
    assert all(r["converged"] for r in got.values())
    assert got["x0"]["sweeps"] > 11
    for t, est in ols.items():
        assert got[t]["estimate"] == pytest.approx(est, abs=0.05)


def test_descent_on_lines_and_trace_agree(spark, sf_dir):
    fit = {r["term"]: r for r in model.descent_delay_fit(spark, sf_dir).collect()}
    trace = model.descent_trace(spark, sf_dir).collect()
    last = max(r["sweep"] for r in trace)
    assert fit["x0"]["sweeps"] == last
    for r in trace:
        if r["sweep"] == last:
            assert r["estimate"] == pytest.approx(fit[r["term"]]["estimate"], rel=1e-12)
    per_sweep = {}
    for r in trace:
        per_sweep.setdefault(r["sweep"], set()).add(r["l1_change"])
    assert all(len(v) == 1 for v in per_sweep.values())
    assert sorted(per_sweep) == list(range(1, last + 1))


@pytest.mark.parametrize("block", [1, 3, 50])
def test_scanning_in_blocks_gives_the_same_iterates(spark, sf_dir, block):
    design = model.screened_design(model.ontime(spark, sf_dir))
    want = {r["term"]: r for r in model.regression.coordinate_descent(design, max_sweeps=4).collect()}
    got = model.regression.coordinate_descent(design, max_sweeps=4, mode="scan", block=block).collect()
    assert [r["term"] for r in got] == list(model.DESIGN_TERMS)
    for r in got:
        assert r["estimate"] == pytest.approx(want[r["term"]]["estimate"], rel=1e-7)
        assert (r["sweeps"], r["converged"]) == (4, False)


def test_wide_descent_equals_direct_sweeps(spark, duck, sf_dir):
    """Descent with a dummy per month and carrier, against sweeps over the whole matrix of products."""
    got = model.wide_descent_fit(spark, sf_dir, max_sweeps=3).collect()
    rows = duck.execute(model.DESIGN_SQL.replace("FROM ontime", ", Month, UniqueCarrier FROM ontime")).fetchnumpy()
    carriers = np.asarray(rows["UniqueCarrier"], str)
    columns = {t: np.asarray(rows[t], float) for t in model.DESIGN_TERMS}
    columns |= {f"month_{m}": (rows["Month"] == m).astype(float) for m in range(2, 13)}
    columns |= {f"carrier_{c}": (carriers == c).astype(float) for c in sorted(set(carriers))[1:]}
    assert [r["term"] for r in got] == list(columns)
    x, y = np.column_stack(list(columns.values())), np.asarray(rows["y"], float)
    g, b, beta = x.T @ x, x.T @ y, np.zeros(len(columns))
    for _ in range(3):
        for p in range(len(b)):
            beta[p] += (b[p] - g[p] @ beta) / g[p, p]
    assert [r["estimate"] for r in got] == pytest.approx(list(beta), rel=1e-7, abs=1e-7)


def test_equal_design_rows_are_combined(spark):
    """The descent keeps one row for equal predictors, however many flights have them."""
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (1.0, 2.0, 7.0), (1.0, 3.0, 1.0)], "a double, b double, y double")
    got = model.regression.combined(rows, ["a", "b"]).collect()
    assert sorted((r.a, r.b, r.y, r.rows_) for r in got) == [(1.0, 2.0, 12.0, 2), (1.0, 3.0, 1.0, 1)]
