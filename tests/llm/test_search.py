"""Exact vector search against a sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest

from tablestats.llm import search
from tests.conftest import spark

__all__ = ["spark"]
SCHEMA = "vec_id long, vector array<long>, score string"


def expected(vectors, queries, k):
    out = []
    for query_id, wanted in {(i, tuple(v)) for i, v in queries}:
        scores = sorted((-sum(a * b for a, b in zip(wanted, v)), i) for i, v in vectors if i != query_id and len(v) == len(wanted))
        out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,tile_rows", [(3, 10_000), (300, 7), (1_000_000, 40)])
def test_matches_equal_a_full_sort(spark, size, tile_rows, monkeypatch):
    """Small components give many ties, large ones scores beyond the range of floating-point numbers."""
    rng = np.random.default_rng(size)
    vectors = [(i, rng.integers(-size, size, 5).tolist()) for i in range(200)]
    vectors += [(200 + i, vectors[0][1]) for i in range(30)] + [(240, [1, 2]), (241, [3, 4]), (7, vectors[7][1])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA).repartition(3)
    queries = [(i, v) for i, v in vectors if i % 10 == 0]
    got = search.top_matches(frame, frame.where("vec_id % 10 = 0"), k=4, tile_rows=tile_rows)
    assert sorted(map(tuple, got.select("query_id", "rank", "vec_id", "score").collect())) == expected(vectors, queries, 4)


def test_short_lists_merge_in_several_steps(spark, monkeypatch):
    monkeypatch.setattr(search, "FAN_IN", 2)
    vectors = [(i, [i * 37 % 101, i % 7]) for i in range(90)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA)
    got = search.top_matches(frame, frame.where("vec_id < 5"), k=3, tile_rows=9)
    assert sorted(map(tuple, got.collect())) == expected(vectors, vectors[:5], 3)


def test_few_or_no_candidates(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1, 2], "x")], SCHEMA)
    assert search.top_matches(none, none).collect() == []
    assert search.top_matches(one, one).collect() == []
    assert search.top_matches(none, one).collect() == []


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, search.whole_numbers(frame, "embedding").collect())) == [(1, [512, -1]), (6, [])]


def test_scores_beyond_64_bits_are_an_error():
    with pytest.raises(ValueError, match="64 bits"):
        search.products(np.array([[2 ** 40]]), np.array([[2 ** 40]]))
