"""Exact medians of continuous values, for groups of any size.

Spark's own exact median keeps a counter for each distinct value of a group. That is right for
whole minutes, but for continuous values it is the whole group. Here the value in the middle of
a large group is closed in between approximate quantiles, whose exact ranks are then counted;
what lies outside is never looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.sources.parquet import written

#: Most values of one group that are held at once.
GROUP_VALUES = 100_000
#: Quantiles that cut a group into ranges, and their greatest error in rank.
CUTS = 200
ACCURACY = 10_000


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", n: str = "n",
                    group_values: int = GROUP_VALUES) -> DataFrame:
    """Per group: `<keys>, <n>, <out>`, the number of values and their exact median as a double.

    An even number gives the mean of the two middle values. Nulls and NaN are skipped, and
    groups without any value give no row. Groups of up to `group_values` values take one
    aggregate; each further pass leaves about a hundredth of a larger group.
    """
    x = F.col(value).cast("double")
    keys = list(keys)
    rows = df.where(x.isNotNull() & ~F.isnan(x)).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], x.alias("_x"))
    ids = [f"_k{i}" for i in range(len(keys))]
    named = [F.col(i).alias(k) for i, k in zip(ids, keys)]
    sizes = written(rows.groupBy(*ids).agg(F.count("*").alias("_n")), "group-sizes")
    large = sizes.where(F.col("_n") > group_values)

    few = _matching(rows, sizes.where(F.col("_n") <= group_values), ids).groupBy(*ids, "_n").agg(F.median("_x").alias("_median"))
    if large.head(1):
        few = few.unionByName(_closed_in(rows, large, ids, group_values))
    return few.select(*named, F.col("_n").alias(n), F.col("_median").alias(out))


def _matching(rows: DataFrame, groups: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Rows with their group's columns; null keys match."""
    others = groups.withColumnsRenamed({i: f"{i}_" for i in ids})
    same = F.lit(True)
    for i in ids:
        same &= F.col(i).eqNullSafe(F.col(f"{i}_"))
    return rows.join(others, same).drop(*[f"{i}_" for i in ids])


def _closed_in(rows: DataFrame, groups: DataFrame, ids: Sequence[str], group_values: int) -> DataFrame:
    """Medians of large groups. `_first` and `_second` are the ranks of the middle values among the rows left."""
    groups = groups.withColumns({"_first": F.floor((F.col("_n") - 1) / 2), "_second": F.floor(F.col("_n") / 2), "_left": F.col("_n")})
    shares = [i / CUTS for i in range(1, CUTS)]
    done = None
    while True:
        cuts = rows.groupBy(*ids).agg(F.concat(F.array(F.min("_x")), F.percentile_approx("_x", shares, ACCURACY), F.array(F.max("_x"))).alias("_cuts"))
        # The middle values lie between the cuts next to them, with one cut to spare for the error.
        cut = lambda rank, by: F.element_at("_cuts", F.least(F.greatest(F.floor(F.col(rank) / F.col("_left") * CUTS).cast("int") + 1 + by, F.lit(1)), F.lit(CUTS + 1)))
        bounds = written(_matching(groups, cuts, ids).withColumns({"_low": cut("_first", -1), "_high": cut("_second", 2)}).drop("_cuts"), "bounds")
        x, low, high = F.col("_x"), F.col("_low"), F.col("_high")
        placed = _matching(rows, bounds, ids)
        counts = placed.groupBy(*ids, "_n", "_first", "_second", "_low", "_high").agg(
            F.count_if(x < low).alias("_below"), F.count_if(x == low).alias("_at_low"), F.count_if((x > low) & (x < high)).alias("_inside"),
            F.count_if((x == high) & (high > low)).alias("_at_high"))
        outside = (F.col("_first") < F.col("_below")) | (F.col("_second") >= F.col("_below") + F.col("_at_low") + F.col("_inside") + F.col("_at_high"))
        counts = written(counts.withColumn("_first", F.when(outside, F.raise_error(F.lit("approximate quantiles are off by more than their error"))).otherwise(F.col("_first"))), "ranks")
        inner = written(placed.where((x > low) & (x < high)).select(*ids, "_x"), "middle-values")

        # A group is done where few values are left, or where both middle values lie on a bound.
        start = F.col("_below") + F.col("_at_low")
        on_bounds = lambda rank: (F.col(rank) < start) | (F.col(rank) >= start + F.col("_inside"))
        one_inside = ~on_bounds("_first") & ~on_bounds("_second")
        ready = (F.col("_inside") <= group_values) | ~one_inside
        ends = _picked(inner, counts.where(ready), ids, group_values)
        done = ends if done is None else done.unionByName(ends)
        groups = counts.where(~ready).select(*ids, "_n", (F.col("_first") - start).alias("_first"), (F.col("_second") - start).alias("_second"), F.col("_inside").alias("_left"))
        if not groups.head(1):
            return done
        rows = _matching(inner, groups.select(*ids), ids)


def _picked(inner: DataFrame, counts: DataFrame, ids: Sequence[str], group_values: int) -> DataFrame:
    """The middle values of groups of which few values are left, or of which one lies on a bound.

    If just one of two middle values lies on a bound, the other is the least or the
    greatest value inside.
    """
    few = F.col("_inside") <= group_values
    inside = _matching(inner, counts.select(*ids, "_inside"), ids).groupBy(*ids).agg(
        F.min("_x").alias("_least"), F.max("_x").alias("_most"), F.sort_array(F.collect_list(F.when(few, F.col("_x")))).alias("_values"))
    others = inside.withColumnsRenamed({i: f"{i}_" for i in ids})
    same = F.lit(True)
    for i in ids:
        same &= F.col(i).eqNullSafe(F.col(f"{i}_"))
    start = F.col("_below") + F.col("_at_low")

    def value(rank: str):
        at = F.col(rank) - start
        return (F.when(at < 0, F.col("_low")).when(at >= F.col("_inside"), F.col("_high")).when(at == 0, F.col("_least"))
                .when(at == F.col("_inside") - 1, F.col("_most")).otherwise(F.get("_values", at.cast("int"))))

    return counts.join(others, same, "left").select(*ids, "_n", ((value("_first") + value("_second")) / 2).alias("_median"))
