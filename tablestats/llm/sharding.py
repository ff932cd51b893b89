"""Shards of near equal size that keep similar documents together: a k-d tree over metadata.

The points of the tree are distinct texts, weighted with the bytes of all their
copies, so copies stay in one shard. Only a text whose copies outweigh a shard is dealt over
several. Each level of the tree splits every node at the weighted median of the
metadata column in which the node is widest. Heavy points come before all others in that
order: the median then lies among light ones, and both halves weigh nearly the same.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.tables import numbered, stored

#: Weight from which a point is heavy, as a part of a shard.
HEAVY_SHARE = 1 / 32


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def kd_shards(documents: DataFrame, metadata: Mapping[str, Column], target_bytes: int | None = None,
              shards: int | None = None) -> DataFrame:
    """Number the shards from 0 and return `doc_id, size, text_crc32, shard`, one row for each row given.

    Nodes are split until they hold at most `target_bytes`, or into `shards` leaves
    (a power of two). `metadata` names numeric columns; a missing value counts as 0.
    A document's size is its UTF-8 bytes plus one; a null text is taken as empty.
    """
    dims = {f"dim{i}": F.coalesce(c.cast("double"), F.lit(0.0)) for i, c in enumerate(metadata.values())}
    rows = stored(documents.select(
        F.col("doc_id"), text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("content"), *[c.alias(n) for n, c in dims.items()]), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    levels = int(math.log2(shards)) if shards else max(0, math.ceil(math.log2(max(total, 1) / target_bytes)))
    shard = total / 2 ** levels
    heavy_from = max(1, int(shard * HEAVY_SHARE))

    # At most as many texts as there are shards outweigh one, whatever the size of the corpus.
    heavy = (rows.groupBy("content").agg(F.sum("size").alias("all"), F.count("*").alias("copies"))
             .where((F.col("all") > shard) & (F.col("copies") > 1))
             .select("content", F.ceil(F.col("all") / heavy_from).alias("pieces")))
    rows = (rows.join(F.broadcast(heavy), "content", "left")
            .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0))).drop("pieces"))
    points = rows.groupBy("content", "piece").agg(F.sum("size").alias("weight"), *[F.min(d).alias(d) for d in dims]).withColumn("node", F.lit(0))

    spans = points.agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims]).first()
    for _ in range(levels):
        widths = F.array(*[((F.max(d) - F.min(d)) / F.lit(float(spans[d] or 1))).alias(d) for d in dims])
        nodes = (points.groupBy("node").agg(widths.alias("widths"), F.sum("weight").alias("all"))
                 .select(F.col("node").alias("of"), "all", F.array_position("widths", F.array_max("widths")).cast("int").alias("widest")))
        split = (points.join(F.broadcast(nodes), F.col("node") == F.col("of"))
                 .withColumn("along", F.element_at(F.array(*dims), F.col("widest"))))
        heaviest_first = F.when(F.col("weight") > heavy_from, -F.col("weight")).otherwise(F.lit(0))
        ordered = numbered(split, ["node"], [heaviest_first, "along", "content", "piece"], "before", weight="weight")
        points = (ordered.withColumn("node", F.col("node") * 2 + (F.col("before") * 2 + F.col("weight") > F.col("all")).cast("int"))
                  .drop("before", "of", "all", "widest", "along"))
    leaves = points.select("content", "piece", F.col("node").alias("shard"))
    return rows.join(leaves, ["content", "piece"]).select("doc_id", "size", "text_crc32", "shard")


def placed(sharded: DataFrame) -> DataFrame:
    """Number the documents of each shard from 0 in order of `doc_id`.

    `law` names what the shards keep equal; `grown_shard` is null, as a tree built
    for more shards would move documents between old ones.
    """
    return numbered(sharded, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
