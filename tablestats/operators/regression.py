"""Linear regression from sufficient sums.

One aggregate over the design gives the (P + 1)(P + 2) / 2 sums of products of
Z = [X, y]; everything else (solve, sweeps, rank checks) works on those sums.
The aggregate is plain column arithmetic, so it stays in whole-stage code
generation and sends one row per task to the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tablestats.functions.design import DESIGN_TERMS, RESPONSE, design_columns, screen_condition
from tablestats.operators.normal_equations import (
    SingularDesign,
    coordinate_sweeps,
    solve_least_squares,
    unpack_gram,
)
from tablestats.operators.prepare import cached

Z_COLUMNS: tuple[str, ...] = DESIGN_TERMS + (RESPONSE,)
# Coordinates that one scan updates when a design is too wide for all its cross products.
BLOCK_TERMS = 16


def design_matrix(df: DataFrame, screened: bool = True, **encoding) -> DataFrame:
    """Design rows `x0..x7, y` of the (screened) flights; an unknown weekday fails the job."""
    base = df.where(screen_condition()) if screened else df
    return base.select(*design_columns(**encoding))


def _pairs(size: int):
    return [(i, j) for i in range(size) for j in range(i, size)]


def gram_sums(design: DataFrame, cols: Sequence[str] = Z_COLUMNS,
              keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """One row (per key) with `n` and every upper-triangle sum `s_i_j` of z_i * z_j.

    With `weight`, each row counts as so many equal ones.
    """
    times = F.lit(1) if weight is None else F.col(weight)
    aggs = [F.coalesce(F.sum(times), F.lit(0)).alias("n") if weight else F.count(times).alias("n")]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j]) * times if weight else F.col(cols[i]) * F.col(cols[j])).alias(f"s_{i}_{j}")
             for i, j in _pairs(len(cols))]
    return design.groupBy(*keys).agg(*aggs) if keys else design.agg(*aggs)


def _long_form(wide: DataFrame, rows: int, size: int) -> DataFrame:
    entries = [(i, j) for i in range(rows) for j in range(size)]
    body = ", ".join(f"{i}, {j}, coalesce(s_{min(i, j)}_{max(i, j)}, 0D)" for i, j in entries)
    return wide.selectExpr(f"stack({len(entries)}, {body}) AS (i, j, value)")


def _gram_batches(cols: Sequence[str]):
    size = len(cols)

    def per_batch(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows == 0:
                continue
            z = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float)
                                 for c in cols])
            prod = z.T @ z
            ii, jj = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ii.ravel(), pa.int32()), pa.array(jj.ravel(), pa.int32()),
                 pa.array(prod.ravel(), pa.float64())], names=["i", "j", "value"])

    return per_batch


def gram(design: DataFrame, rows: int | None = None, cols: Sequence[str] = Z_COLUMNS,
         method: str = "expr") -> DataFrame:
    """The matrix ZᵀZ in long form `i, j, value`, its first `rows` rows (all by default).

    `method="expr"` sums column products in one aggregate. `method="arrow"`
    multiplies each Arrow batch as a dense block (one matrix product per batch)
    and adds the per-batch matrices; it suits wide designs, whose expression
    count grows with the square of the width.
    """
    size = len(cols)
    rows = size if rows is None else rows
    if method == "expr":
        return _long_form(gram_sums(design, cols), rows, size)
    if method != "arrow":
        raise ValueError(f"unknown method {method!r}")
    schema = "i int, j int, value double"
    parts = design.select(*cols).mapInArrow(_gram_batches(cols), schema)
    full = parts.groupBy("i", "j").agg(F.sum("value").alias("value"))
    grid = design.sparkSession.range(size * size).select(
        (F.col("id") / size).cast("int").alias("i"), (F.col("id") % size).cast("int").alias("j"))
    out = grid.join(full, ["i", "j"], "left").select(
        "i", "j", F.coalesce("value", F.lit(0.0)).alias("value"))
    return out.where(F.col("i") < rows)


def sum_squares(design: DataFrame, cols: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """`term, value`: the sum of squares of each column, from one pass."""
    wide = design.agg(*[F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0)).alias(f"_q{k}")
                        for k, c in enumerate(cols)])
    body = ", ".join(f"'{c}', _q{k}" for k, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {body}) AS (term, value)")


def _fitted(beta: Sequence[float], terms: Sequence[str], skip: int | None = None) -> Column:
    acc = F.lit(0.0)
    for k, (t, b) in enumerate(zip(terms, beta)):
        if k != skip:
            acc = acc + F.col(t) * F.lit(float(b))
    return acc


def partial_residual(design: DataFrame, beta: Sequence[float],
                     terms: Sequence[str] = DESIGN_TERMS, response: str = RESPONSE) -> DataFrame:
    """`term, value`: for each p, Σ x_p (y − Σ_{j≠p} x_j β_j), all from one pass."""
    y = F.col(response)
    wide = design.agg(*[
        F.coalesce(F.sum(F.col(t) * (y - _fitted(beta, terms, skip=k))), F.lit(0.0)).alias(f"_r{k}")
        for k, t in enumerate(terms)])
    body = ", ".join(f"'{t}', _r{k}" for k, t in enumerate(terms))
    return wide.selectExpr(f"stack({len(terms)}, {body}) AS (term, value)")


def system_from_sums(row: dict, size: int):
    """XᵀX, Xᵀy and the row count from a row of `gram_sums` (response last)."""
    g = unpack_gram(row, size)
    return g[:-1, :-1], g[:-1, -1], int(row["n"] or 0)


def ols(design: DataFrame, terms: Sequence[str] = DESIGN_TERMS,
        response: str = RESPONSE) -> DataFrame:
    """`term, estimate` of the least-squares fit; no rows or a singular design fails the job.

    The solve runs in one task on the single row of sums, so the result stays lazy.
    """
    size = len(terms) + 1
    cols = tuple(terms) + (response,)

    def solve(frames):
        for pdf in frames:
            for row in pdf.to_dict("records"):
                xtx, xty, n = system_from_sums(row, size)
                beta = solve_least_squares(xtx, xty, n)
                yield pd.DataFrame({"term": list(terms), "estimate": beta})

    return gram_sums(design, cols).mapInPandas(solve, "term string, estimate double")


def ols_by(design: DataFrame, keys: Sequence[str], terms: Sequence[str] = DESIGN_TERMS,
           response: str = RESPONSE) -> DataFrame:
    """Per group: `term, n, estimate`; a singular group gets null estimates.

    The sums are grouped (and combined map-side); each group's solve then runs
    on its own row of sums, in parallel.
    """
    return ols_from_sums(gram_sums(design, tuple(terms) + (response,), keys), keys, terms)


def ols_from_sums(wide: DataFrame, keys: Sequence[str], terms: Sequence[str] = DESIGN_TERMS) -> DataFrame:
    """The fit of every row of sums, as `ols_by` returns it."""
    size = len(terms) + 1
    key_fields = [wide.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("term", T.StringType()),
                                        T.StructField("n", T.LongType()),
                                        T.StructField("estimate", T.DoubleType())])

    types = [to_arrow_type(f.dataType) for f in schema]

    def solve(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                xtx, xty, n = system_from_sums(row, size)
                try:
                    beta = list(solve_least_squares(xtx, xty, n))
                except SingularDesign:
                    beta = [None] * len(terms)
                out += [(*[row[k] for k in keys], t, n, b) for t, b in zip(terms, beta)]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=schema.names)

    return wide.mapInArrow(solve, schema)


def ols_coefficients(design: DataFrame, terms: Sequence[str] = DESIGN_TERMS,
                     response: str = RESPONSE) -> tuple[np.ndarray, dict]:
    """Fit on the Spark driver from one row of sums, for scans that need β as literals.

    Returns β and the row of sums (with `n`, and `s_0_{P}` = Σ y when x0 is the intercept).
    """
    size = len(terms) + 1
    row = gram_sums(design, tuple(terms) + (response,)).first().asDict()
    xtx, xty, n = system_from_sums(row, size)
    return solve_least_squares(xtx, xty, n), row


def predict(df: DataFrame, beta: Sequence[float], terms: Sequence[str] = DESIGN_TERMS) -> Column:
    """Σ x_j β_j as a column over design columns, β inlined as literals."""
    return _fitted(beta, terms)


def _descent(design: DataFrame, tol: float, max_sweeps: int, trace: bool,
             terms: Sequence[str], response: str) -> DataFrame:
    size = len(terms) + 1
    cols = tuple(terms) + (response,)
    if trace:
        schema = "sweep int, term string, estimate double, l1_change double"
    else:
        schema = "term string, estimate double, sweeps int, converged boolean"

    def run(frames):
        for pdf in frames:
            for row in pdf.to_dict("records"):
                xtx, xty, n = system_from_sums(row, size)
                out = []
                last = None
                for sweep, beta, change in coordinate_sweeps(xtx, xty, n, tol, max_sweeps):
                    last = (sweep, beta, change)
                    if trace:
                        out += [(sweep, t, float(b), change) for t, b in zip(terms, beta)]
                if trace:
                    yield pd.DataFrame(out, columns=["sweep", "term", "estimate", "l1_change"])
                else:
                    sweep, beta, change = last
                    yield pd.DataFrame({"term": list(terms), "estimate": beta,
                                        "sweeps": [sweep] * len(terms),
                                        "converged": [bool(change <= tol)] * len(terms)})

    return gram_sums(design, cols).mapInPandas(run, schema)


def coordinate_descent(design: DataFrame, tol: float = 1e-3, max_sweeps: int = 11,
                       mode: str = "gram", terms: Sequence[str] = DESIGN_TERMS,
                       response: str = RESPONSE, block: int = BLOCK_TERMS) -> DataFrame:
    """`term, estimate, sweeps, converged` of cyclic coordinate descent.

    `mode="gram"` (default) scans the data once for the cross products and runs
    the sweeps on them, which gives the same iterates as rescanning. `mode="scan"`
    rescans the cached design, with equal rows combined, in every sweep, once for each `block` of coordinates, and
    again gives the same iterates. It is for designs too wide for all their cross products:
    only those within a block are ever summed.
    """
    if mode == "gram":
        return _descent(design, tol, max_sweeps, False, terms, response)
    if mode != "scan":
        raise ValueError(f"unknown mode {mode!r}")
    return _descent_by_scans(design, tol, max_sweeps, terms, response, block)


def descent_trace(design: DataFrame, tol: float = 1e-3, max_sweeps: int = 11,
                  terms: Sequence[str] = DESIGN_TERMS, response: str = RESPONSE) -> DataFrame:
    """`sweep, term, estimate, l1_change` after every sweep of coordinate descent."""
    return _descent(design, tol, max_sweeps, True, terms, response)


def combined(design: DataFrame, terms: Sequence[str], response: str = RESPONSE) -> DataFrame:
    """One row for all rows with equal predictors: `terms`, the sum of `response`, and their number `rows_`.

    Least squares need no more, and flights on one route share most predictors.
    """
    return design.groupBy(*terms).agg(F.sum(response).alias(response), F.count(F.lit(1)).alias("rows_"))


def _scores(beta: dict[str, float], some: Sequence[str], response: str):
    """Sums of the predictors `some` times the residual at `beta`, of combined rows; one row each from every task.

    The coefficients travel with the function, so no scan needs code of its own.
    """
    terms, values = list(beta), np.array(list(beta.values()))
    wanted = [terms.index(t) for t in some]

    def per_task(batches):
        total = np.zeros(len(wanted))
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in terms]).astype(float)
            y, n = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in (response, "rows_"))
            residual = y - n * (x @ values)
            total += x[:, wanted].T @ residual
        yield pa.record_batch([pa.array(range(len(wanted)), pa.int32()), pa.array(total)], ["k", "value"])

    return per_task


def _descent_by_scans(design: DataFrame, tol: float, max_sweeps: int,
                      terms: Sequence[str], response: str, block: int) -> DataFrame:
    spark = design.sparkSession
    blocks = [list(terms[at: at + block]) for at in range(0, len(terms), block)]
    beta = {t: 0.0 for t in terms}
    sweep, change = 0, float("inf")
    with cached(combined(design, terms, response)) as rows:
        within = []
        for some in blocks:
            sums = gram_sums(rows, some, weight="rows_").first().asDict()
            within.append(unpack_gram(sums, len(some)))
            if not sums["n"]:
                raise SingularDesign("no rows to fit")
            if np.any(np.diag(within[-1]) == 0):
                raise SingularDesign("a design column is all zeros")
        while sweep < max_sweeps and change > tol:
            sweep, change = sweep + 1, 0.0
            for some, products in zip(blocks, within):
                sums = rows.mapInArrow(_scores(beta, some, response), "k int, value double").groupBy("k").agg(F.sum("value"))
                left = np.array([value for _, value in sorted(sums.collect())])
                for k, t in enumerate(some):
                    # What an update explains is taken from the coordinates after it, without another scan.
                    step = float(left[k] / products[k, k])
                    beta[t] += step
                    left -= products[:, k] * step
                    change += abs(step)
    out = [(t, b, sweep, bool(change <= tol)) for t, b in beta.items()]
    return spark.createDataFrame(out, "term string, estimate double, sweeps int, converged boolean")
