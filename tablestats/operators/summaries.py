"""Grouped summaries: counts, totals, exact and approximate quantiles, data-quality reports.

Every aggregate here is algebraic or holds at most one entry per distinct value,
so Spark combines it map-side before the shuffle: a hot key costs one partial
row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.functions.keys import row_fingerprint
from tablestats.sources.paths import scratch_path


def count_rows(df: DataFrame, name: str = "n_rows", **predicates: Column) -> DataFrame:
    """One row: the row count and, per named predicate, the rows where it holds."""
    return df.agg(F.count(F.lit(1)).alias(name),
                  *[F.count_if(p).alias(k) for k, p in predicates.items()])


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key, nulls forming their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_count_by(df: DataFrame, keys: Sequence[str], col: str, total: str = "total",
                 n: str = "n", mean: str = "mean", rows: str | None = None) -> DataFrame:
    """Per key: total and count of the non-null values and their mean (null when none).

    With `rows`, also the number of rows of the group, missing values included.
    """
    aggs = [] if rows is None else [F.count(F.lit(1)).alias(rows)]
    aggs += [F.sum(col).alias(total), F.count(col).alias(n)]
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn(mean, F.try_divide(F.col(total), F.col(n)).cast("double"))


def median_by(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str],
              extra: Sequence[Column] = ()) -> DataFrame:
    """Exact medians per key, each measure skipping only its own missing values.

    An even count gives the mean of the two middle values; a group with no value
    gives null. The buffer of a group is one counter per distinct value, merged
    map-side, so a hot group of whole-minute delays stays small.
    """
    return df.groupBy(*keys).agg(*extra, *[F.median(c).alias(out) for out, c in cols.items()])


def approx_median_by(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str],
                     accuracy: int = 1000) -> DataFrame:
    """Approximate medians per key with a rank error of at most 1 / accuracy."""
    return df.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(out)
          for out, c in cols.items()])


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float],
                        out: str = "value", q_col: str = "q", accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per key, one row per (key, q), from one sketch per group.

    All quantiles of a group come from the same sketch, so they never decrease as q grows.
    Groups with no value give no rows.
    """
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    vals = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(col).cast("double"), qarr, accuracy).alias("_v"))
    return (vals.where(F.col("_v").isNotNull())
            .select(*keys, F.posexplode("_v").alias("_i", out))
            .select(*keys, qarr[F.col("_i")].alias(q_col), out))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str,
                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per key (HyperLogLog++, relative std. error `rsd`)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(out))


def lookup(counts: DataFrame, **key) -> DataFrame:
    """Rows of a keyed result matching the key; an absent key gives no row.

    The filter is pushed below the aggregate, so only the key's rows are counted.
    """
    cond = None
    for k, v in key.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return counts.where(cond)


def _counts_with_total(df: DataFrame, keys: Sequence[str], n_col: str) -> DataFrame:
    """Rows per key and, from the same scan, in all; `_level` is 0 for the rows of single keys."""
    return df.rollup(*keys).agg(F.count(F.lit(1)).alias(n_col), F.grouping_id().alias("_level"))


def _totals(counts: DataFrame, n_col: str) -> DataFrame:
    per_key = F.col("_level") == 0
    return counts.agg(F.coalesce(F.sum(F.when(per_key, F.col(n_col))), F.lit(0)).cast("long").alias("group_total"),
                      F.coalesce(F.max(F.when(~per_key, F.col(n_col))), F.lit(0)).alias("n_rows"))


def reconcile_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the sum of the counts per key, the row count and whether they agree.

    Both come from one scan, each by an aggregate of its own.
    """
    return _totals(_counts_with_total(df, keys, "_n"), "_n").withColumn("ok", F.col("group_total") == F.col("n_rows"))


def checked_counts(df: DataFrame, keys: Sequence[str], n_col: str = "n") -> DataFrame:
    """Rows per key; an error when the counts do not add up to the row count.

    The counts are written to the session's shared folder first, so that checking
    and using them reads one row per key instead of the input again.
    """
    path = scratch_path(df.sparkSession, "counts")
    _counts_with_total(df, keys, n_col).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    totals = _totals(counts, n_col).first()
    if totals.group_total != totals.n_rows:
        raise ValueError(f"the counts add up to {totals.group_total}, but there are {totals.n_rows} rows")
    return counts.where("_level = 0").select(*keys, n_col)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first n rows; in the given order when one is given, else any n rows."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def top_with_ties(df: DataFrame, k: int, order: Column, rank_name: str = "rank") -> DataFrame:
    """Rows ranked at most k (rank = 1 + rows strictly ahead), keeping ties at the cut.

    Spark keeps only each task's top k (with ties) before the single ranking step.
    """
    w = Window.orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def heavy_hitters(df: DataFrame, key: str, share: float, out: str = "flights") -> DataFrame:
    """Keys holding at least `share` of all rows, with their counts.

    Counts are exact (combined map-side, one counter per key and task); the
    threshold comes from a scalar subquery over the row count.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= F.lit(share) * total)


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: its null count and the row count, from one pass."""
    cols = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, nulls)", "rows")


def case_counts(df: DataFrame, reason: Column, names: Sequence[str], name_col: str = "reason",
                out: str = "rows") -> DataFrame:
    """Rows per named case, every name present (0 when none), from one pass."""
    wide = df.agg(*[F.count_if(reason == F.lit(n)).alias(f"_c{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS ({name_col}, {out})")


def repeated_rows_by(df: DataFrame, key: str) -> DataFrame:
    """Per key value: rows, distinct rows (over all columns, nulls equal) and repeats.

    Copies are first collapsed by a distinct aggregate that combines map-side,
    so a row copied many times costs one partial row per task; the per-key step
    is algebraic too. Rows are told apart by fingerprints of 32 bytes, so tasks
    need no memory for whole rows.
    """
    rows = df.select(key, row_fingerprint(df.columns).alias("_fingerprint"))
    distinct = rows.groupBy(key, "_fingerprint").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(key).agg(F.sum("_copies").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def latest_versions(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Distinct rows whose version equals the latest version of their key.

    Each task first drops what is older than the latest version it has seen of a key, so that a key
    with very many versions costs little more than its latest rows. Equal rows share their
    key and so meet in the same task without another shuffle. Rows without a version are left out.
    """
    newest_first = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return (df.where(F.col(version).isNotNull()).withColumn("_rank", F.rank().over(newest_first))
            .where("_rank = 1").drop("_rank").dropDuplicates())


def unknown_codes(df: DataFrame, kinds: Mapping[str, str], known: DataFrame,
                  out: str = "flights") -> DataFrame:
    """Codes not in a lookup, per kind, with their row counts.

    `kinds` maps a kind name to the column holding its codes; `known` has
    `kind, code` pairs. Codes are counted first (one pass, map-side combined),
    so the anti join sees one row per distinct code. Null codes are unknown.
    """
    pairs = ", ".join(f"'{k}', `{c}`" for k, c in kinds.items())
    codes = df.selectExpr(f"stack({len(kinds)}, {pairs}) AS (kind, code)")
    counts = codes.groupBy("kind", "code").agg(F.count(F.lit(1)).alias(out))
    return counts.join(known, ["kind", "code"], "left_anti")
