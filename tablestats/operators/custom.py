"""Extension points for a caller's own Python logic, in four shapes.

The built-in operators use column expressions; these are for logic a caller
brings. All of them move data to Python in Arrow batches and keep the heavy
lifting partitioned: no function sees a whole table or an unbounded group.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_rows(df: DataFrame, fn: Callable, inputs: Sequence[str], name: str,
             return_type: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Apply a vectorised per-row function (pandas Series in, Series out) as a new column.

    A row whose inputs are all null gives null, whatever the function returns for it.
    """
    def call(*series: pd.Series) -> pd.Series:
        out = pd.Series(fn(*series))
        present = functools.reduce(lambda a, b: a | b, [s.notna() for s in series])
        return out.where(present, None)

    udf = F.pandas_udf(call, returnType=return_type)
    return df.select(*keep, udf(*[F.col(c) for c in inputs]).alias(name))


def filter_rows(df: DataFrame, predicate: Callable, inputs: Sequence[str]) -> DataFrame:
    """Keep the rows for which a vectorised predicate (pandas Series in, Boolean Series out) is true."""
    def call(*series: pd.Series) -> pd.Series:
        return pd.Series(predicate(*series)).astype("boolean").fillna(False).astype(bool)

    return df.where(F.pandas_udf(call, returnType="boolean")(*[F.col(c) for c in inputs]))


#: Keys a task folds in memory before it passes on what it has.
KEYS_AT_ONCE = 100_000


def fold_rows(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], start: Callable, fn: Callable,
              out: Sequence[T.StructField]) -> DataFrame:
    """Fold rows per key, or the whole table without keys, with a caller's function.

    `start(*values)` makes a tuple of one row's inputs, or None to skip the row;
    `fn(a, b)` combines two tuples and must be associative and commutative. `out`
    names the parts. Values arrive as Python objects, so integers stay exact. Each
    task folds its own rows first, so a hot key brings a few tuples per task to its
    final fold. A key without any tuple, or an empty table without keys, gets nulls.
    """
    keys = list(keys)
    schema = T.StructType([df.schema[k] for k in keys] + list(out))
    types = [to_arrow_type(f.dataType) for f in schema]

    def merged(a, b):
        return b if a is None else a if b is None else fn(a, b)

    def batch(folded: dict) -> pa.RecordBatch:
        rows = [(*key, *(value if value is not None else [None] * len(out))) for key, value in folded.items()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded: dict = {}
        for rows in batches:
            for row in zip(*(c.to_pylist() for c in rows.columns)):
                key = row[: len(keys)]
                folded[key] = merged(folded.get(key), start(*row[len(keys):]))
            if len(folded) > KEYS_AT_ONCE:
                yield batch(folded)
                folded = {}
        if folded:
            yield batch(folded)

    def final(table: pa.Table) -> pa.Table:
        folded: dict = {}
        for row in zip(*(c.to_pylist() for c in table.columns)):
            value = row[len(keys):]
            folded[row[: len(keys)]] = merged(folded.get(row[: len(keys)]), None if all(v is None for v in value) else value)
        return pa.Table.from_batches([batch(folded)])

    parts = df.select(*keys, *inputs).mapInArrow(partial, schema)
    if not keys:
        parts = parts.union(df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in out]))
    return parts.groupBy(*keys).applyInArrow(final, schema)


def reduce_rows(df: DataFrame, keys: Sequence[str], col: str, fn: Callable, out: str,
                out_type: T.DataType = T.LongType()) -> DataFrame:
    """Fold one column per key with an associative, commutative two-argument function.

    Null and NaN values are skipped; a key with none gets null.
    """
    return fold_rows(df, keys, [col], lambda v: None if v is None or v != v else (v,),
                     lambda a, b: (fn(a[0], b[0]),), [T.StructField(out, out_type, True)])


def weighted_median(values: np.ndarray, weights: np.ndarray):
    """Exact median of values with repeat counts: the middle value, or the mean of the two."""
    if len(values) == 0:
        return None
    order = np.argsort(values, kind="stable")
    v = np.asarray(values, dtype=float)[order]
    cum = np.cumsum(np.asarray(weights, dtype=np.int64)[order])
    n = int(cum[-1])
    lo = v[np.searchsorted(cum, (n + 1) // 2)]
    hi = v[np.searchsorted(cum, n // 2 + 1)]
    return float((lo + hi) / 2.0)


def apply_groups(df: DataFrame, keys: Sequence[str], col: str, fn: Callable, out: str,
                 out_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Apply a function that needs all of a group's values at once.

    The values reach the function as distinct values with their repeat counts,
    `fn(values, counts)`: the counting is an ordinary aggregate, combined
    map-side, so a hot group costs one row per distinct value rather than one
    per row. A group's distinct values have to fit in one task, so this suits whole
    minutes or codes, not continuous measures. A group with no non-null value gets
    `fn` of empty arrays.
    """
    keys = list(keys)
    hist = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_count"))
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(out, out_type, True)])

    value_type = to_arrow_type(out_type)

    def per_group(table: pa.Table) -> pa.Table:
        present = table.filter(pc.invert(pc.is_null(table.column(col), nan_is_null=True)))
        value = fn(present.column(col).to_numpy(), present.column("_count").to_numpy())
        return table.select(keys).slice(0, 1).append_column(out, pa.array([value], value_type))

    return hist.groupBy(*keys).applyInArrow(per_group, schema)


def map_batches(df: DataFrame, fn: Callable, schema: str | T.StructType) -> DataFrame:
    """Apply a function to each Arrow batch of rows; it returns a batch of any length."""
    def run(batches):
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
