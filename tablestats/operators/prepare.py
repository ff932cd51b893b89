"""Dataset preparation: rebalancing partitions and reusing a prepared input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def rebalance(df: DataFrame, n: int | None = None, *cols: str) -> DataFrame:
    """Spread rows evenly over n partitions (round robin, or by hash of `cols`).

    Without `n`, Spark chooses the number by the data's size and splits large partitions.
    """
    if n is None:
        return df.hint("rebalance", *cols)
    return df.repartition(n, *cols)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep a prepared input for several analyses, and release it afterwards.

    Cached blocks lost with an executor are rebuilt from the plan, so this is
    only a speed-up, never a source of truth.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
