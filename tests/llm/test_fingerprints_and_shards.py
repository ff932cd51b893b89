"""Fingerprints against a plain Python SimHash, and shards with groups of copies. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import struct
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from tablestats.llm import fingerprints, sharding
from tests.conftest import spark

__all__ = ["spark"]


def simhash(text: str | None) -> str:
    """128 bits, each set if words with more than half of all votes have it in their hash."""
    votes, total = [0] * 128, 0
    for word in re.findall(r"[^\x20\x09-\x0D]+", text or ""):
        weight = max(min(len(word), 16) - 1, 1)
        low = xxhash.xxh64_intdigest(word.encode(), seed=42)
        high = xxhash.xxh64_intdigest(struct.pack("<i", 1), seed=low)
        total += weight
        for bit in range(128):
            votes[bit] += weight * ((high << 64 | low) >> bit & 1)
    return f"{sum(1 << bit for bit, n in enumerate(votes) if 2 * n > total):032x}"


def test_fingerprints_equal_plain_python(spark):
    texts = [None, "", " \t\n", "cat", " cat ", "the dog", "a", "the  quick\nbrown fox", "Ünïcödé 漢字 words", "internationalisation of everything",
             " ".join(str(i * i) for i in range(500))]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    rows = fingerprints.fingerprints(frame, ["id"]).select("id", fingerprints.written(F.col("low"), F.col("high")).alias("print")).collect()
    assert {r.id: r.print for r in rows} == {i: simhash(t) for i, t in enumerate(texts)}
    assert simhash("cat") != simhash("the dog") and simhash(None) == "0" * 32


def shards_of(spark, texts, shards):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.kd_shards(frame, {"size": sharding.text_bytes(), "id": F.col("doc_id")}, shards=shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, places = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        places[texts[r.doc_id]].add(r.shard)
    mean = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(n - mean) < 0.1 * mean for n in sizes.values())
    return places


def test_copies_share_a_shard(spark):
    """Groups of 2 to 40 copies, and one that weighs nine tenths of a shard."""
    rng = random.Random(4)
    texts = [f"{i} " + "x" * rng.randint(0, 200) for i in range(1500)]
    texts += [f"copy {i} " + "y" * 60 for i in range(30) for _ in range(2 + i % 39)]
    shard = sum(len(t) + 1 for t in texts) / 7
    texts += ["large group " + "z" * 88] * int(shard * 0.9 / 101)
    rng.shuffle(texts)
    assert all(len(places) == 1 for places in shards_of(spark, texts, 8).values())


def test_only_a_group_heavier_than_a_shard_is_dealt_out(spark):
    """Two thirds of all bytes are one text."""
    texts = [f"{i} " + "x" * 90 for i in range(600)] + ["one text " * 10] * 1300
    places = shards_of(spark, texts, 8)
    assert len(places.pop("one text " * 10)) in (5, 6, 7)
    assert all(len(shards) == 1 for shards in places.values())
