"""Parquet: the columnar copy of the typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablestats.sources.paths import scratch_path


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compression: str = "snappy",
) -> str:
    """Write a table as Parquet; an existing path is an error unless mode says otherwise.

    `partition_by` writes one folder per value (for example per `Year`), so a
    later filter on that column reads only the matching folders.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, new_session: bool = False, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table with the schema stored in its files, or with the given one.

    With `new_session`, the read runs in a fresh session that shares only the
    cluster, as a later job would, with none of this session's views or settings.
    A table partitioned into folders that has no rows has no files either, so only
    a given schema can tell its columns.
    """
    session = spark.newSession() if new_session else spark
    reader = session.read if schema is None else session.read.schema(schema)
    return reader.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and go on from its files.

    Several steps can then use it while its input is read once, and a lost executor
    costs none of the work before it.
    """
    path = write_parquet(df, scratch_path(df.sparkSession, name))
    return read_parquet(df.sparkSession, path, schema=df.schema)
