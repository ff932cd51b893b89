"""A stored table of latest versions, brought up to date folder by folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.operators.prepare import rebalance
from tablestats.operators.summaries import latest_versions
from tablestats.sources.parquet import read_parquet, write_parquet, written


def store_latest(df: DataFrame, path: str, key: Sequence[str], version: str, folder: str) -> str:
    """Write the latest version of each key as Parquet, one folder per value of the key column `folder`."""
    return write_parquet(rebalance(latest_versions(df, key, version), None, folder), path, partition_by=[folder])


def merge_latest(spark: SparkSession, path: str, new: DataFrame, key: Sequence[str], version: str, folder: str) -> DataFrame:
    """Merge new rows into a table made by `store_latest`, and report on every folder.

    Afterwards the table holds the latest version of each key among its old and the new
    rows, equal rows once. Only folders that the new rows belong to are read, and only those whose rows
    change are replaced; the files of all others stay as they are. The merged rows are complete in
    the session's shared folder before the first old file goes, so after a failure
    the same merge can run again. Two merges must not run at once.

    Returns `<folder>, rows_before, rows_after, removed, added, rewritten`, also for new folders.
    `folder` must be one of the columns of `key` and never null.
    """
    if folder not in key:
        raise ValueError(f"{folder} must be part of the key, or versions of a row could lie in two folders")
    stored = read_parquet(spark, path, schema=new.schema).select(*new.columns)
    before = written(stored.groupBy(folder).agg(F.count("*").alias("rows_before")), "rows-before")

    # One value per folder, so the list is as short as the table's list of folders.
    touched = [r[0] for r in new.select(folder).distinct().collect()]
    if None in touched:
        raise ValueError(f"{folder} is null in some new rows")
    # A stored row and an equal new one count as the stored one.
    both = stored.where(F.col(folder).isin(touched)).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    latest = latest_versions(both, key, version).groupBy(*new.columns).agg(F.min("_new").alias("_new"))
    merged = written(latest, "merged")

    after = merged.groupBy(folder).agg(F.count("*").alias("_rows"), F.sum("_new").cast("long").alias("_added"))
    untouched = F.col("_rows").isNull()
    rows_before = F.coalesce("rows_before", F.lit(0)).cast("long")
    report = before.join(after, folder, "full").select(
        folder, rows_before.alias("rows_before"), F.when(untouched, rows_before).otherwise(F.col("_rows")).alias("rows_after"),
        F.when(untouched, 0).otherwise(rows_before - F.col("_rows") + F.col("_added")).cast("long").alias("removed"),
        F.coalesce("_added", F.lit(0)).cast("long").alias("added"))
    report = written(report.withColumn("rewritten", F.col("removed") + F.col("added") > 0), "merge-report")

    changed = [r[0] for r in report.where("rewritten").select(folder).collect()]
    if changed:
        (rebalance(merged.where(F.col(folder).isin(changed)).drop("_new"), None, folder)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder).parquet(path))
    return report
