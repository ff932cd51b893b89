"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablestats.llm import spelling
from tests.conftest import spark

__all__ = ["spark"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted(((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()), key=str)


@pytest.mark.parametrize("block_words", [5, 4096])
def test_groups_equal_all_pairs(spark, block_words):
    """Made-up words over few letters, so that many are one edit apart, with chains of ever more frequent forms."""
    rng = random.Random(3)
    counts = {"".join(rng.choice("aenéh") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 4, 9, 20, 50]) for _ in range(500)}
    counts |= {"spelling": 100, "speling": 40, "spelinng": 15, "spelinnng": 3}
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    got = sorted(map(tuple, spelling.variant_groups(frame, block_words=block_words).collect()), key=str)
    assert got == expected(counts)
    assert ("spelinnng", "spelinng", "spelling", 3, 1, 15) in got


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    texts = ["Étude ÉTUDE étude-étude", "Window window WINDOW's x9window", None, "", "short one" * 3, "漢字 window", "rare words"] + ["common " * 700] * 5
    counts = Counter(w for t in texts for w in spelling.letter_runs(t))
    assert counts["Étude"] == 2 and counts["étude"] == 2 and counts["window"] == 5
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {r.word: r.n for r in spelling.word_counts(frame).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.variant_groups(spelling.word_counts(none)).collect() == []
