"""SQL over registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make a table visible to SQL under a name, replacing an older view of that name."""
    df.createOrReplaceTempView(name)
    return df


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a SQL statement, with named parameters (`:name`) bound from `args`."""
    return spark.sql(text, args=args) if args else spark.sql(text)
