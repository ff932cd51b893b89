"""Group intercepts, standard errors, odds and exact medians against direct computations.

All small tables of flights here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablestats.functions.design import DESIGN_TERMS
from tablestats.operators import inference, medians
from tablestats.operators.normal_equations import SingularDesign
from tablestats.operators.prepare import cached
from tablestats.plans import inference as plans
from tablestats.plans import model
from tests.conftest import assert_same_rows

COLUMNS = [*DESIGN_TERMS, "y"]


@pytest.fixture(scope="module")
def screened(duck):
    """The design of all screened flights as NumPy columns, with origin and date."""
    return duck.execute(model.DESIGN_SQL.replace("FROM ontime", ", Origin, Year * 10000 + Month * 100 + DayOfMonth AS day FROM ontime")).fetchnumpy()


def matrix(rows, columns):
    return np.column_stack([np.asarray(rows[c], float) for c in columns])


def test_airport_effects_equal_a_dense_fit(spark, sf_dir, screened):
    got = plans.airport_effects_fit(spark, sf_dir).collect()
    origins, place = np.unique(screened["Origin"].astype(str), return_inverse=True)
    x, y = matrix(screened, DESIGN_TERMS[1:]), np.asarray(screened["y"], float)
    dense = np.column_stack([x, np.eye(len(origins))[place]])
    want = np.linalg.lstsq(dense, y, rcond=None)[0]
    slopes = {r.term: r.estimate for r in got if r.Origin is None}
    intercepts = {r.Origin: r for r in got if r.Origin is not None}
    assert [slopes[t] for t in DESIGN_TERMS[1:]] == pytest.approx(list(want[:7]), rel=1e-7)
    assert [intercepts[o].estimate for o in origins] == pytest.approx(list(want[7:]), rel=1e-6, abs=1e-6)
    assert [intercepts[o].n for o in origins] == list(np.bincount(place))
    assert {r.n for r in got if r.Origin is None} == {len(y)}
    residuals = y - x @ np.array([slopes[t] for t in DESIGN_TERMS[1:]]) - np.array([intercepts[o].estimate for o in origins])[place]
    assert np.abs(np.bincount(place, residuals)).max() < 1e-4


def test_delay_drivers_equal_a_dense_penalised_fit(spark, sf_dir, duck):
    got = plans.delay_drivers_fit(spark, sf_dir).collect()
    rows = duck.execute(model.DESIGN_SQL.replace(
        "FROM ontime", ", UniqueCarrier AS carrier, Origin AS origin, Dest AS dest, concat_ws('-', Year, Month, DayOfMonth) AS date FROM ontime")).fetchnumpy()
    kinds = ("carrier", "origin", "dest", "date")
    x, y, names, rest = matrix(rows, DESIGN_TERMS), np.asarray(rows["y"], float), [], {}
    columns, counts = [], []
    for kind in kinds:
        levels, place = np.unique(rows[kind].astype(str), return_inverse=True)
        rest[kind] = (levels, place)
        names += [(kind, level) for level in levels]
        counts += list(np.bincount(place))
        columns.append(place + sum(len(rest[k][0]) for k in kinds[:len(columns)]))
    # Normal equations of all terms and levels at once.
    size = 8 + len(names)
    a, b = np.zeros((size, size)), np.zeros(size)
    a[:8, :8], b[:8] = x.T @ x, x.T @ y
    for c in columns:
        for i in range(8):
            np.add.at(a[i], 8 + c, x[:, i])
        np.add.at(b, 8 + c, y)
        for d in columns:
            np.add.at(a, (8 + c, 8 + d), 1)
    a[8:, :8] = a[:8, 8:].T
    a[np.arange(8, size), np.arange(8, size)] += 1
    want = np.linalg.solve(a, b)
    found = {(r.kind, r.level): r for r in got}
    assert len(found) == len(got) == size
    assert [found["term", t].estimate for t in DESIGN_TERMS] == pytest.approx(list(want[:8]), abs=1e-6)
    assert [found[k].estimate for k in names] == pytest.approx(list(want[8:]), abs=1e-6)
    assert [found[k].n for k in names] == counts
    assert {found["term", t].n for t in DESIGN_TERMS} == {len(y)}


def test_additive_effects_leave_out_missing_levels_and_refuse_dependent_terms(spark):
    flights = [(1.0, 2.0, 5.0, "a", "x"), (1.0, 3.0, 7.0, None, "x"), (1.0, 5.0, 1.0, "b", None), (1.0, 4.0, 2.0, "a", "y")]
    table = spark.createDataFrame(flights, "x0 double, x1 double, y double, f string, g string")
    found = {(r.kind, r.level): r.estimate for r in inference.additive_effects(table, ["f"], "g", ["x0", "x1"]).collect()}
    x = np.array([[1, 2, 1, 0, 1, 0], [1, 3, 0, 0, 1, 0], [1, 5, 0, 1, 0, 0], [1, 4, 1, 0, 0, 1]], float)
    want = np.linalg.solve(x.T @ x + np.diag([0, 0, 1, 1, 1, 1]), x.T @ np.array([5.0, 7.0, 1.0, 2.0]))
    keys = [("term", "x0"), ("term", "x1"), ("f", "a"), ("f", "b"), ("g", "x"), ("g", "y")]
    assert set(found) == set(keys)
    assert [found[k] for k in keys] == pytest.approx(list(want))
    for broken in (table.limit(0), table.withColumn("x1", F.lit(2.0))):
        with pytest.raises(SingularDesign):
            inference.additive_effects(broken, ["f"], "g", ["x0", "x1"])


def test_standard_errors_equal_a_direct_computation(spark, sf_dir, screened):
    got = {r.term: r for r in plans.ols_standard_errors(spark, sf_dir).collect()}
    x, y = matrix(screened, DESIGN_TERMS), np.asarray(screened["y"], float)
    a = np.linalg.inv(x.T @ x)
    beta = a @ x.T @ y
    e = y - x @ beta
    _, day = np.unique(screened["day"], return_inverse=True)
    u = np.column_stack([np.bincount(day, x[:, j] * e) for j in range(8)])
    assert [got[t].estimate for t in DESIGN_TERMS] == pytest.approx(list(beta), rel=1e-7)
    assert [got[t].se for t in DESIGN_TERMS] == pytest.approx(list(np.sqrt(np.diag(a) * (e @ e) / (len(y) - 8))), rel=1e-7)
    assert [got[t].se_by_day for t in DESIGN_TERMS] == pytest.approx(list(np.sqrt(np.diag(a @ u.T @ u @ a))), rel=1e-7)


def test_late_arrival_odds(spark, sf_dir, screened):
    got = {r.term: r for r in plans.late_arrival_odds(spark, sf_dir).collect()}
    x, late = matrix(screened, DESIGN_TERMS), np.asarray(screened["y"], float) >= 15
    beta = np.array([got[t].estimate for t in DESIGN_TERMS])
    p = 1 / (1 + np.exp(-x @ beta))
    # At the maximum the surplus of late flights is zero along every predictor.
    assert np.abs(x.T @ (late - p)).max() < 1e-5
    want = np.zeros(8)
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ want))
        want += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (late - p))
    assert beta == pytest.approx(want, rel=1e-6)
    assert [got[t].odds_ratio for t in DESIGN_TERMS] == pytest.approx(list(np.exp(beta)))


@pytest.mark.parametrize("query,sql", [(plans.unexplained_delay_by_origin, plans.UNEXPLAINED_DELAY_BY_ORIGIN_SQL),
                                       (plans.delay_model_report, plans.DELAY_MODEL_REPORT_SQL)], ids=["unexplained", "report"])
def test_matches_sql(spark, duck, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql, digits=6)


def design(spark, rows):
    return spark.createDataFrame(rows, "g string, x double, late int, y double")


def test_group_intercepts_need_variation_within_groups(spark):
    rows = [("a", 1.0, 0, 3.0), ("a", 1.0, 0, 5.0), ("b", 2.0, 0, 4.0), (None, 3.0, 0, 4.0)]
    with pytest.raises(SingularDesign, match="within every group"):
        inference.ols_with_group_intercepts(design(spark, rows), "g", ["x"])
    with pytest.raises(SingularDesign, match="no rows"):
        inference.ols_with_group_intercepts(design(spark, []), "g", ["x"])
    got = {(r.term, r.g): (r.n, r.estimate) for r in inference.ols_with_group_intercepts(design(spark, [*rows, ("b", 4.0, 0, 8.0)]), "g", ["x"]).collect()}
    assert got == {("x", None): (5, pytest.approx(2.0)), ("x0", "a"): (2, pytest.approx(2.0)), ("x0", "b"): (2, pytest.approx(0.0)), ("x0", None): (1, pytest.approx(-2.0))}


def test_standard_errors_need_more_rows_than_coefficients(spark):
    few = design(spark, [("a", 1.0, 0, 3.0), ("b", 2.0, 0, 5.0)]).withColumn("one", F.lit(1.0))
    with pytest.raises(SingularDesign, match="too few"):
        inference.ols_standard_errors(few, ["g"], ["one", "x"])


def test_odds_without_a_finite_maximum(spark):
    """Never late beyond a distance; never late in one group; no rows; a predictor twice."""
    one = F.lit(1.0).alias("one")
    apart = design(spark, [("a", float(i), int(i < 5), 0.0) for i in range(10)]).select("*", one)
    with pytest.raises(SingularDesign, match="finite maximum"):
        inference.logistic(apart, "late", ["one", "x"])
    never = design(spark, [("a", float(i % 2), int(i % 2 and i % 3 == 0), 0.0) for i in range(30)]).select("*", one)
    with pytest.raises(SingularDesign, match="finite maximum"):
        inference.logistic(never, "late", ["one", "x"])
    with pytest.raises(SingularDesign, match="no rows"):
        inference.logistic(apart.limit(0), "late", ["one", "x"])
    with pytest.raises(SingularDesign, match="dependent"):
        inference.logistic(apart.withColumn("same", F.col("x")), "late", ["one", "x", "same"])


def test_odds_of_rare_events(spark):
    rows = spark.range(200_000).select(F.lit(1.0).alias("one"), (F.col("id") % 2).cast("double").alias("x"), F.col("id").isin(0, 1, 3, 5).cast("int").alias("late"))
    got = {r.term: r.odds_ratio for r in inference.logistic(rows, "late", ["one", "x"]).collect()}
    assert got["one"] == pytest.approx(1 / 99_999, rel=1e-6)
    assert got["x"] == pytest.approx(3 / 99_997 * 99_999, rel=1e-6)


def test_medians_of_large_groups_equal_the_builtin(spark):
    """One hot group of distinct values, one with heavy ties, skewed values, an even count across a gap, nulls and NaN."""
    i = F.col("id")
    value = (F.when(i % 2 == 0, F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / 7.0).when(i % 8 == 1, F.least(i % 50, F.lit(20)).cast("double"))
             .when(i % 8 == 3, F.exp(F.pmod(F.hash("id"), F.lit(600)) / 1.0)).when(i % 8 == 5, F.when(i % 16 == 5, -1.5).otherwise(2.5)))
    key = F.when(i % 2 == 0, "hot").when(i % 8 == 7, "empty").when(i % 8 == 3, None).otherwise((i % 8).cast("string"))
    rows = spark.range(0, 48_000, numPartitions=5).select(key.alias("k"), value.alias("v"))
    extra = spark.createDataFrame([("small", 1.0), ("small", 4.0), ("hot", None), ("hot", float("nan"))], "k string, v double")
    rows = rows.union(extra)
    want = sorted(map(tuple, rows.where(~F.isnan("v")).groupBy("k").agg(F.count("v"), F.median("v")).collect()), key=str)
    want = [w for w in want if w[1]]
    for limit in (30, 1500, 100_000):
        got = sorted(map(tuple, medians.exact_median_by(rows, ["k"], "v", group_values=limit).collect()), key=str)
        assert got == want
    assert medians.exact_median_by(rows.limit(0), ["k"], "v").collect() == []


def test_prepared_rows_are_released(spark, sf_dir, monkeypatch):
    """After the report, and after an analysis that fails, nothing stays cached."""
    kept = []

    def watched(df):
        manager = cached(df)
        kept.append(df)
        return manager

    monkeypatch.setattr(plans, "cached", watched)
    plans.delay_model_report(spark, sf_dir)
    assert kept and not kept[0].is_cached and not kept[0].storageLevel.useMemory
    monkeypatch.setattr(plans, "fit_quality", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        plans.delay_model_report(spark, sf_dir)
    assert len(kept) == 2 and not kept[1].storageLevel.useMemory
