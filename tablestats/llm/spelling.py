"""Groups the spelling variants of words: each word points to a far more frequent one that is one edit away.

Words are vectors of letter counts. One inserted or deleted letter changes the squared
distance of two such vectors by one, one replaced letter by two, so pairs further apart
can't be variants. Matrix products give the distances of whole blocks of words at once,
and only the pairs that pass are compared letter by letter.

A block holds the words with equal numbers of letters in each of five classes. An edit
changes one or two of these numbers by one, so only neighbouring blocks meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.hashing import slices
from tablestats.llm.tables import partitions, stored

LETTERS = re.compile("[A-Za-z\u00C0-\u00FF]+")
_SMALL = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Letters that each make up about a fifth of European text; all others are the fifth class.
CLASSES = ("ehm", "atc", "nipg", "srl")
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Most words of a block; larger ones are cut into several.
BLOCK_WORDS = 4096
#: Pairs of blocks that a task compares, on average.
PAIRS_PER_TASK = 1024
#: Rows of a result that a task hands on at once.
FOUND_ROWS = 20_000
#: Distances that a task holds at once.
DISTANCES = 1 << 22


def letter_runs(text: str | None) -> list[str]:
    """All longest runs of Latin letters in order, with A-Z as a-z; none for null."""
    return LETTERS.findall((text or "").encode("utf-8", "replace").translate(_SMALL).decode())


def word_counts(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """`word, n`: runs of Latin letters with A-Z as a-z, and how often they occur in all texts.

    Shorter and rarer words are left out. A null text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(w, n) for w, n in seen.items() if len(w) >= least_length]
            seen.clear()
            return pa.record_batch([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                seen.update(letter_runs(text.as_py()))
            if len(seen) > COUNTED_WORDS:
                yield counted()
        yield counted()

    return (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _codes(words: list[str]) -> np.ndarray:
    """One row of code points for each word; all words have the same length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the same row of `a` and `b` differ by exactly one edit; `b`'s are as long or longer by one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same = np.cumprod(a == b[:, :-1], axis=1).sum(1)
    shifted = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same + shifted >= a.shape[1]


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words of `left` and `right` that are one edit apart; `right`'s are as long or longer by one."""
    a, b = _codes(left), _codes(right)
    letters, column = np.unique(np.concatenate([a.ravel(), b.ravel()]), return_inverse=True)

    def counts(codes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        at = np.repeat(np.arange(len(codes)), codes.shape[1]) * len(letters) + columns
        return np.bincount(at, minlength=len(codes) * len(letters)).reshape(len(codes), -1).astype(np.float32)

    x, y = counts(a, column[:a.size]), counts(b, column[a.size:])
    y_squares = (y * y).sum(1)
    step = max(1, DISTANCES // len(b))
    found = []
    for at in range(0, len(a), step):
        some = x[at: at + step]
        row, col = np.nonzero((some * some).sum(1)[:, None] + y_squares - 2 * (some @ y.T) <= 2)
        for part in range(0, len(row), DISTANCES // 16):
            i, j = row[part: part + DISTANCES // 16] + at, col[part: part + DISTANCES // 16]
            near = _one_edit(a[i], b[j])
            found.append((i[near], j[near]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def _best_neighbours(words: list[str], near: np.ndarray, other: np.ndarray, others: list[str], n: np.ndarray) -> Iterator[tuple]:
    """For each word with neighbours: their number, and the most frequent one (the smallest of equals)."""
    if not len(near):
        return
    rank = np.empty(len(others), np.int64)
    rank[sorted(range(len(others)), key=others.__getitem__)] = np.arange(len(others))
    order = np.lexsort((rank[other], -n[other], near))
    near, other = near[order], other[order]
    first = np.flatnonzero(np.diff(near, prepend=-1))
    for i, j, size in zip(near[first], other[first], np.diff([*first, len(near)])):
        yield words[i], int(size), others[j], int(n[j])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("word", "n_near", "near", "near_n")
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    pack = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    found = []
    for batch in batches:
        for left, n, right, m, same in zip(*(batch.column(c).to_pylist() for c in ("words", "counts", "other_words", "other_counts", "same"))):
            i, j = near_pairs(left, right)
            found += _best_neighbours(left, i, j, right, np.array(m))
            if not same:
                found += _best_neighbours(right, j, i, left, np.array(n))
            if len(found) >= FOUND_ROWS:
                yield pack(found)
                found = []
    if found:
        yield pack(found)


def _steps(classes: int) -> list[tuple[int, ...]]:
    """Changes that an edit makes to the class counts; of two opposite ones only the first."""
    unit = np.eye(classes, dtype=int)
    swaps = [unit[a] - unit[b] for a in range(classes) for b in range(a + 1, classes)]
    return [tuple(map(int, s)) for s in (unit[0] * 0, *unit, *swaps)]


def neighbours(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For words with others one edit away: `word, n_near, near, near_n`, their number and the most frequent.

    `words` has distinct `word` with their `n`. Of equally frequent neighbours the
    first in code-point order counts.
    """
    cell = [f"c{i}" for i in range(len(CLASSES) + 1)]
    counted = [F.regexp_count("word", F.lit(f"[{letters}]")) for letters in CLASSES]
    others = F.length("word") - sum(counted[1:], counted[0])
    placed = words.select("word", "n", *[c.alias(name) for c, name in zip([*counted, others], cell)])
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / block_words).alias("parts"))
    blocks = stored(placed.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
                    .groupBy(*cell, "part").agg(F.collect_list(F.struct("word", "n")).alias("w"))
                    .select(*cell, "part", F.col("w.word").alias("words"), F.col("w.n").alias("counts")), "blocks")

    steps = F.explode(F.array(*[F.struct(*[F.lit(x).alias(c) for x, c in zip(s, cell)]) for s in _steps(len(cell))]))
    here = F.forall(F.array(*[F.col(f"step.{c}") for c in cell]), lambda x: x == 0)
    met = (blocks.select("*", steps.alias("step")).select("part", "words", "counts", here.alias("here"), *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in cell])
           .join(blocks.select(*cell, F.col("part").alias("other_part"), F.col("words").alias("other_words"), F.col("counts").alias("other_counts")), cell)
           .where(~F.col("here") | (F.col("part") <= F.col("other_part")))
           .withColumn("same", F.col("here") & (F.col("part") == F.col("other_part"))))
    tasks = max(partitions(words), met.count() // PAIRS_PER_TASK)
    found = (met.select("words", "counts", "other_words", "other_counts", "same").repartition(tasks, F.xxhash64("words", "other_words"))
             .mapInArrow(_compare, "word string, n_near long, near string, near_n long"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")))


def variant_groups(words: DataFrame, ratio: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each word's usual spelling: `word, form, root, n, n_near, form_n`.

    `form` is the most frequent word one edit away (of equals the first in code-point
    order) if it occurs at least `ratio` times as often, else null. `root` is where following forms
    from word to word ends. `n_near` counts the words one edit away. `words` has distinct
    `word` and their `n`.
    """
    words = stored(words.select("word", "n"), "words")
    near = neighbours(words, block_words)
    known = F.col("near_n") >= F.col("n") * ratio
    formed = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("near_n")).alias("form_n")), "forms")
    # Words only point to more frequent ones, so paths have an end; every pass doubles what is followed.
    ends = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not ends.where("moved").head(1):
            break
        ends = ends.drop("moved")
    return formed.join(ends.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
