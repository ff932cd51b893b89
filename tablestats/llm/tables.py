"""Intermediate tables on shared storage, and gapless numbering of distributed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestats.sources.paths import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the session's shared folder and go on from the files.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation of what came before.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def maybe_among(rows: DataFrame, column: str, wanted: DataFrame, key: str) -> DataFrame:
    """Leave out most rows whose `column` isn't among `wanted.key`, before they are moved.

    The wanted keys are marked in a bitmap of fixed size (8 MB), so some other rows
    may stay: a join has to follow.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 26)) + 1
    marks = (wanted.select(slot(key).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_marks")))
    at = F.bitmap_bit_position(slot(column))
    byte = F.conv(F.hex(F.substring(F.col("_marks"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot(column)) == F.col("_bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str,
             weight: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 in the given order, without gaps.

    With `weight`, the number is instead the sum of that column over the group's
    earlier rows. Rows are spread over tasks by ranges of (group, order), so a
    group may be larger than any task; only one total per group and range is
    combined. Rows that tie in the whole order are numbered in any order.
    """
    columns = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = {f"_order{i}": c for i, c in enumerate(columns)}
    ranged = stored(
        df.withColumns(keys).repartitionByRange(partitions(df), *group, *keys)
          .withColumn("_range", F.spark_partition_id()), "ranges")
    step = F.lit(1) if weight is None else F.col(weight)
    totals = ranged.groupBy(*group, "_range").agg(F.sum(step).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_range").orderBy(*keys)
    here = (F.row_number().over(inside) - 1 if weight is None else
            F.coalesce(F.sum(step).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    same = F.col("_range") == F.col("_r")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (ranged.withColumn("_here", here).join(offsets, same)
            .withColumn(name, (F.col("_here") + F.col("_before")).cast("long"))
            .select(*df.columns, name))
