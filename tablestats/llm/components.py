"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.tables import stored


def _stars(pairs: DataFrame) -> DataFrame:
    """Hang every node's neighbours, and the node, on the smallest of them."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("k"), F.least("a", "low").alias("low"))
    return pairs.join(low, F.col("a") == F.col("k"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges(a, b)` with its component's smallest node: `node, component`.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. Edges never grow
    in number, a node with very many neighbours is combined before the shuffle,
    and the number of passes grows with the logarithm of a component's width.
    Edges with a missing end, and edges from a node to itself, are ignored.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.isnull("a").alias("x"), F.isnull("b").alias("y"))
             .where("not x and not y and a != b").select("a", "b").distinct())
    edges = stored(edges, "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = stored(_stars(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                       .where("a != b").distinct(), "edges")
        now = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges = small
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
