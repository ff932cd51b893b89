"""Loading the flight tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as `<data_dir>/<name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, with the schema kept in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight records: the 29 fields, `source_file` and `loaded_at`."""
    return read_table(spark, data_dir, "ontime")


def ontime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text lines: `file_name, line_no, arrived_at, value`."""
    return read_table(spark, data_dir, "ontime_lines")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport lookup keyed by `iata`."""
    return read_table(spark, data_dir, "airports")


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier lookup keyed by `code`."""
    return read_table(spark, data_dir, "carriers")
