"""Exact search for the vectors with the largest inner products, tile by tile.

Queries are cut into blocks and candidates into shards. Every pair of a block and
a shard is one tile: a matrix product of bounded size, from which only each query's
best candidates go on. The short lists of a query are then merged in a tree, so no
task sees more than a few dozen of them however many shards there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a block or a shard, on average.
TILE_ROWS = 16_384
#: Scores that a task holds at once.
SCORES = 1 << 22
#: Below every possible score.
LEFT_OUT = np.iinfo(np.int64).min
#: Short lists of a query that are merged in one step.
FAN_IN = 32


def whole_numbers(vectors: DataFrame, column: str, scale: int = 1024) -> DataFrame:
    """`vec_id, vector`: every component times `scale`, rounded down.

    Rows are left out where the id or the vector is null, or where a component is
    null, infinite or not a number.
    """
    x = F.col(column)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & sound)
            .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows without rounding, in the fastest type that holds them.

    By the Cauchy-Schwarz inequality no partial sum exceeds the product of the
    longest rows. Values that don't fit into 64 bits are an error.
    """
    longest = math.prod(float(np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0))) for m in (queries, candidates))
    if longest >= 2 ** 62:
        raise ValueError("vectors are too long for scores of 64 bits")
    kind = np.float32 if longest < 2 ** 23 else np.float64 if longest < 2 ** 52 else np.int64
    return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)


def _best_of_tile(k: int):
    def pick(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            ids, vectors = candidates.column("vec_id").to_numpy(), _matrix(candidates, "vector")
            query_ids, wanted = queries.column("query_id").to_numpy(), _matrix(queries, "wanted")
            step = max(1, SCORES // len(ids))
            for at in range(0, len(query_ids), step):
                some = query_ids[at: at + step]
                scores = products(wanted[at: at + step], vectors)
                scores[some[:, None] == ids] = LEFT_OUT
                keep = min(k, len(ids))
                floor = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
                above = scores > floor[:, None]
                tied = scores == floor[:, None]
                # Of the lowest score take the smallest ids, which come first.
                room = keep - above.sum(1)
                row, col = np.nonzero(above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= room[:, None]))
                best = scores[row, col]
                real = best > LEFT_OUT
                found.append((row[real] + at, ids[col[real]], best[real]))
        row, ids, scores = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        shard = candidates.column("shard")[0].as_py() if candidates.num_rows else 0
        return pa.table({"query_id": pa.array(queries.column("query_id").to_numpy()[row], pa.int64()),
                         "query": pa.array(queries.column("query").to_numpy()[row], pa.int64()),
                         "lists": pa.array(np.full(len(row), shard), pa.int64()),
                         "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})
    return pick


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Each query's `k` best vectors by inner product: `query_id, rank, vec_id, score`.

    Both tables have `vec_id` and `vector`, an array of whole numbers. Ranks begin
    at 1; of equal scores the smaller `vec_id` comes first. Vectors with the query's
    own id are left out, and only vectors of equal length are compared. A query that
    is given twice is answered once; two different ones that share an id are both answered.
    """
    queries = (queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("vector").alias("wanted"), F.xxhash64("vec_id", "vector").alias("query"))
               .dropDuplicates(["query_id", "query"]).withColumn("size", F.size("wanted")))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("size"))
    blocks, shards = (max(1, math.ceil(table.count() / tile_rows)) for table in (queries, vectors))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod("query", F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    offered = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    tile = ["size", "block", "shard"]
    lists = asked.groupBy(*tile).cogroup(offered.groupBy(*tile)).applyInArrow(
        _best_of_tile(k), "query_id long, query long, lists long, vec_id long, score long")

    order = [F.col("score").desc(), F.col("vec_id")]
    while True:
        shards = math.ceil(shards / FAN_IN)
        of_query = Window.partitionBy("query_id", "query", *(["lists"] if shards > 1 else [])).orderBy(*order)
        lists = (lists.withColumn("lists", F.floor(F.col("lists") / FAN_IN))
                 .withColumn("rank", F.row_number().over(of_query)).where(F.col("rank") <= k))
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
