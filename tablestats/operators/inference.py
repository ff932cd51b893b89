"""Regressions beyond one least-squares solve: group intercepts, standard errors, chances.

Each of them reduces the rows to grouped sums in one scan. What follows works on the
written sums: one row per group, not per observation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.functions.design import DESIGN_TERMS, RESPONSE
from tablestats.operators.normal_equations import RANK_TOLERANCE, SingularDesign, solve_least_squares, unpack_gram
from tablestats.operators.regression import gram_sums
from tablestats.sources.parquet import written

#: Steps after which a logistic fit counts as having no finite maximum. Where there is one,
#: a step moves a chance towards it by a factor of e, so chances of 1e-17 are still found.
LOGISTIC_STEPS = 40
#: A step this small, relative to the coefficients, is the last: the next one would be its square.
LOGISTIC_TOLERANCE = 1e-7


def ols_with_group_intercepts(design: DataFrame, group: str, terms: Sequence[str] = DESIGN_TERMS[1:],
                              response: str = RESPONSE) -> DataFrame:
    """Least squares with shared slopes and one intercept per group: `term, <group>, n, estimate`.

    The intercepts never enter the equations: slopes follow from sums of products within the
    groups, and an intercept is what a group's means then leave over. So the
    number of groups costs one row of sums each, however many there are.

    Slopes have a null group and the count of all rows; intercepts have the term `x0`.
    No rows, or data that don't determine every coefficient, fail the job.
    """
    cols = ("_one", *terms, response)
    size = len(cols)
    sums = written(gram_sums(design.withColumn("_one", F.lit(1.0)), cols, [group]), "group-sums")

    def within(i: int, j: int) -> Column:
        return F.sum(F.col(f"s_{i}_{j}") - F.col(f"s_0_{i}") * F.col(f"s_0_{j}") / F.col("n"))

    pairs = [(i, j) for i in range(1, size) for j in range(i, size)]
    totals = sums.agg(F.sum("n").alias("n"), *[within(i, j).alias(f"s_{i - 1}_{j - 1}") for i, j in pairs],
                      *[F.sum(f"s_{i}_{i}").alias(f"all_{i - 1}") for i in range(1, size)]).first().asDict()
    gram = unpack_gram(totals, size - 1)
    for i, term in enumerate(terms):
        if totals["n"] and gram[i, i] <= RANK_TOLERANCE * (totals[f"all_{i}"] or 0.0):
            raise SingularDesign(f"{term} is constant within every group")
    slopes = solve_least_squares(gram[:-1, :-1], gram[:-1, -1], totals["n"])

    explained = sum((F.col(f"s_0_{i}") * F.lit(float(b)) for i, b in enumerate(slopes, 1)), F.lit(0.0))
    intercepts = sums.select(F.lit("x0").alias("term"), group, "n", ((F.col(f"s_0_{size - 1}") - explained) / F.col("n")).alias("estimate"))
    shared = design.sparkSession.createDataFrame(
        [(t, int(totals["n"]), float(b)) for t, b in zip(terms, slopes)], "term string, n long, estimate double")
    return shared.select("term", F.lit(None).cast(design.schema[group].dataType).alias(group), "n", "estimate").union(intercepts)


def _level_products(size: int):
    """Sums of products of a batch's sparse rows of `size` columns, as `i, j, value` with i <= j."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                columns, values = part.column("columns"), part.column("sums")
                rows = np.zeros((part.num_rows, size))
                owner = np.repeat(np.arange(part.num_rows), columns.value_lengths().to_numpy())
                rows[owner, columns.flatten().to_numpy()] = values.flatten().to_numpy()
                total += rows.T @ (rows / part.column("weight").to_numpy()[:, None])
        i, j = np.nonzero(np.triu(total))
        yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "value": total[i, j]})
    return run


def additive_effects(design: DataFrame, factors: Sequence[str], longest: str, terms: Sequence[str] = DESIGN_TERMS,
                     response: str = RESPONSE, penalty: float = 1.0) -> DataFrame:
    """Least squares on `terms` with an effect for every level of several factors: `kind, level, n, estimate`.

    What is minimised is the sum of squared residuals plus `penalty` times that of the effects, which
    settles how much of a delay belongs to which factor. The terms themselves are not penalised;
    `terms[0]` has to be the constant 1. Factors are text columns; a null level has no effect.

    The rows are reduced to sums per level and counts per pair of levels. The factor `longest` may have any
    number of levels: its effects are eliminated level by level inside tasks, which leaves equations for the
    terms and the levels of `factors` only. Those have to fit a square matrix on the Spark driver, so
    `factors` are for codes, some thousands at most. No rows or linearly dependent terms fail the job.
    """
    spark, columns = design.sparkSession, (*terms, response)
    totals = gram_sums(design, columns).first().asDict()
    gram = unpack_gram(totals, len(columns))
    solve_least_squares(gram[:-1, :-1], gram[:-1, -1], totals["n"])

    every = [*factors, longest]
    groups = [[f] for f in every] + [list(pair) for pair in combinations(every, 2)]
    sums = written(design.groupingSets([[F.col(c) for c in g] for g in groups], *map(F.col, every))
                   .agg(F.grouping_id().alias("set"), F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s_{i}") for i, c in enumerate(columns)]), "level-sums")

    def of(*group: str) -> DataFrame:
        """Sums of the levels, or pairs of levels, that exist."""
        left_out = sum(1 << at for at, f in enumerate(reversed(every)) if f not in group)
        return sums.where(F.col("set") == left_out).dropna(subset=list(group))

    place, levels = {}, []
    for factor in factors:
        for row in of(factor).orderBy(factor).collect():
            place[factor, row[factor]] = len(columns) + len(levels)
            levels.append((factor, row[factor], row.n, [row[f"s_{i}"] for i in range(len(columns))]))
    size = len(columns) + len(levels)
    full = np.zeros((size, size))
    full[:len(columns), :len(columns)] = gram
    for at, (_, _, n, products) in enumerate(levels, len(columns)):
        full[at, at] = n + penalty
        full[at, :len(columns)] = full[:len(columns), at] = products
    for a, b in combinations(factors, 2):
        for row in of(a, b).select(a, b, "n").toLocalIterator():
            i, j = place[a, row[a]], place[b, row[b]]
            full[i, j] = full[j, i] = row.n

    # Of each level of the longest factor: its sum in every other column of the equations.
    shared = of(longest).select(longest, F.posexplode(F.array(*[F.col(f"s_{i}") for i in range(len(columns))])).alias("column", "sum"))
    for factor in factors:
        numbers = spark.createDataFrame([(level, at) for (f, level), at in place.items() if f == factor], "level string, column int")
        shared = shared.union(of(factor, longest).join(F.broadcast(numbers), F.col(factor) == F.col("level"))
                              .select(longest, "column", F.col("n").cast("double")))
    # The constant's sum is the number of rows.
    weight = F.sum(F.when(F.col("column") == 0, F.col("sum"))) + F.lit(penalty)
    pairs = F.collect_list(F.struct("column", "sum"))
    by_level = written(shared.groupBy(longest).agg(weight.alias("weight"), pairs.alias("pairs"))
                       .select(longest, "weight", F.col("pairs.column").alias("columns"), F.col("pairs.sum").alias("sums")), "eliminated")
    products = (by_level.select("weight", "columns", "sums").mapInArrow(_level_products(size), "i int, j int, value double")
                .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow())
    i, j, value = (products.column(c).to_numpy() for c in ("i", "j", "value"))
    full[i, j] -= value
    full[j[i != j], i[i != j]] -= value[i != j]

    unknown = np.delete(np.arange(size), len(terms))
    lengths = np.sqrt(np.diag(full)[unknown])
    estimates = np.zeros(size)
    estimates[unknown] = np.linalg.solve(full[np.ix_(unknown, unknown)] / np.outer(lengths, lengths), full[unknown, len(terms)] / lengths) / lengths

    rows = [("term", t, int(totals["n"]), float(b)) for t, b in zip(terms, estimates)]
    rows += [(f, level, n, float(b)) for (f, level, n, _), b in zip(levels, estimates[len(columns):])]
    # A level's effect is what the other effects leave of its response, shrunk by the penalty.
    left = F.array(*[F.lit(float(b)) for b in [*-estimates[:len(terms)], 1.0, *-estimates[len(columns):]]])
    unexplained = F.aggregate(F.zip_with("columns", "sums", lambda c, s: F.element_at(left, c + 1) * s), F.lit(0.0), lambda a, b: a + b)
    rest = by_level.select(F.lit(longest).alias("kind"), F.col(longest).alias("level"), F.round(F.col("weight") - penalty).cast("long").alias("n"),
                           (unexplained / F.col("weight")).alias("estimate"))
    return spark.createDataFrame(rows, "kind string, level string, n long, estimate double").union(rest)


def ols_standard_errors(design: DataFrame, clusters: Sequence[str], terms: Sequence[str] = DESIGN_TERMS,
                        response: str = RESPONSE, name: str = "se_clustered") -> DataFrame:
    """Least-squares coefficients with two standard errors: `term, estimate, se, <name>`.

    `se` takes the rows' errors as independent. The clustered one only takes them as independent
    between clusters, the rows that agree in the columns `clusters`; it has no
    small-sample correction. A cluster's score, the sum of its predictors times residuals, follows
    from its sums of products, so the rows are read once. A singular design, or not more rows than
    coefficients, fails the job.
    """
    size = len(terms) + 1
    sums = written(gram_sums(design, (*terms, response), clusters), "cluster-sums")
    names = ["n"] + [f"s_{i}_{j}" for i in range(size) for j in range(i, size)]
    totals = sums.agg(*[F.sum(c).alias(c) for c in names]).first().asDict()
    gram, n = unpack_gram(totals, size), totals["n"] or 0
    xtx = gram[:-1, :-1]
    beta = solve_least_squares(xtx, gram[:-1, -1], n)
    if n < size:
        raise SingularDesign(f"{n} rows are too few for the errors of {len(terms)} coefficients")
    lengths = np.sqrt(np.diag(xtx))
    inverse = np.linalg.inv(xtx / np.outer(lengths, lengths)) / np.outer(lengths, lengths)
    errors = np.append(-beta, 1.0)
    rss = max(float(errors @ gram @ errors), 0.0)

    score = [sum((F.col(f"s_{min(i, j)}_{max(i, j)}") * F.lit(float(errors[j])) for j in range(size)), F.lit(0.0)).alias(f"u_{i}")
             for i in range(len(terms))]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    spread = sums.select(*score).agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f"u_{i}") * F.col(f"u_{j}")).alias(f"s_{i}_{j}") for i, j in pairs])
    clustered = inverse @ unpack_gram(spread.first().asDict(), len(terms)) @ inverse
    plain = np.sqrt(np.diag(inverse) * rss / (n - len(terms)))
    rows = [(t, *map(float, values)) for t, *values in zip(terms, beta, plain, np.sqrt(np.diag(clustered)))]
    return design.sparkSession.createDataFrame(rows, f"term string, estimate double, se double, {name} double")


def logistic(design: DataFrame, event: str, terms: Sequence[str] = DESIGN_TERMS) -> DataFrame:
    """Coefficients that make the observed `event` column (0 or 1) likeliest: `term, estimate, odds_ratio`.

    Rows with equal predictors are added up first. Every step of Newton's method is then one
    aggregate over what is left, with the coefficients as literals. No rows, a singular
    design, or data whose likelihood has no finite maximum raise `SingularDesign`.
    """
    cases = written(design.groupBy(*terms).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(event).cast("double")).alias("_events")), "cases")
    size = len(terms)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    beta, change, reached = np.zeros(size), np.zeros(size), -np.inf
    for step in range(LOGISTIC_STEPS):
        logit = sum((F.col(t) * F.lit(float(b)) for t, b in zip(terms, beta)), F.lit(0.0))
        weighed = cases.select(*terms, "_n", "_events", logit.alias("_z"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("_p"),
                               (F.lit(1.0) / (F.lit(1.0) + F.exp(logit))).alias("_q"))
        weight = F.col("_n") * F.col("_p") * F.col("_q")
        # Observed minus expected events, without the loss of digits of 1 - p for p near 1.
        surplus = F.col("_events") * F.col("_q") - (F.col("_n") - F.col("_events")) * F.col("_p")
        likelihood = F.sum(F.col("_events") * F.least("_z", F.lit(0.0)) - (F.col("_n") - F.col("_events")) * F.greatest("_z", F.lit(0.0))
                           - F.col("_n") * F.log1p(F.exp(-F.abs("_z"))))
        sums = weighed.agg(F.sum("_n").alias("n"), likelihood.alias("likelihood"),
                           *[F.sum(weight * F.col(terms[i]) * F.col(terms[j])).alias(f"s_{i}_{j}") for i, j in pairs],
                           *[F.sum(surplus * F.col(t)).alias(f"g_{i}") for i, t in enumerate(terms)]).first().asDict()
        if sums["n"] and sums["likelihood"] < reached - 1e-9 * abs(reached):
            # The step went too far: go back half of it.
            change = change / 2
            beta = beta - change
            continue
        try:
            change = solve_least_squares(unpack_gram(sums, size), np.array([sums[f"g_{i}"] or 0.0 for i in range(size)]), sums["n"])
        except SingularDesign as reason:
            raise reason if step == 0 else SingularDesign("the likelihood has no finite maximum") from reason
        beta, reached = beta + change, sums["likelihood"]
        if np.all(np.abs(change) <= LOGISTIC_TOLERANCE * np.abs(beta) + 1e-12):
            rows = [(t, float(b), float(np.exp(b))) for t, b in zip(terms, beta)]
            return design.sparkSession.createDataFrame(rows, "term string, estimate double, odds_ratio double")
    raise SingularDesign("the likelihood has no finite maximum")
