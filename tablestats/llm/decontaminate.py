"""Find benchmark items inside documents by the shingles that both have.

A passage as similar as asked shares three quarters of an item's shingles by
weight. So it holds at least one of any selection of them that weighs more than
the last quarter, and only such a selection is looked up in the documents: for
each item the shingles that the fewest other items have. Where one is found, all
passages around it are compared with the item, so none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.hashing import Words, slices, windows, words

SIMILARITY = 0.75
SHINGLE_WORDS = 5
#: Items held in memory at once; a larger benchmark takes more passes over the documents.
ITEMS_AT_ONCE = 20_000
#: Leading bits of a shingle's hash that tell most other shingles from those looked up.
MARK_BITS = 22


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words, and the bytes of its words as weight; runs may cross texts."""
    total = np.concatenate([[0], np.cumsum(w.ends - w.starts)])
    return windows(w.hashes, size), total[size:] - total[:-size]


def similarities(found: np.ndarray, weights: np.ndarray, item: np.ndarray, item_weight: int, length: int) -> np.ndarray:
    """Weighted similarity of an item with every run of `length` shingles among those found.

    The first run holds only the first shingle found, the last one only the last.
    A shingle that repeats within a run counts once.
    """
    n = len(found)
    order = np.argsort(found, kind="stable")
    again = np.flatnonzero(found[order[1:]] == found[order[:-1]])
    before = np.full(n, -length)
    before[order[again + 1]] = order[again]
    at = np.arange(n)
    first, after = np.maximum(before + length, at), at + length

    def held(weight: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(first, weight, n + length) - np.bincount(after, weight, n + length))[:-1]

    both = held(np.where(np.isin(found, item), weights, 0))
    return both / (item_weight + held(weights) - both)


class Benchmark:
    """Items prepared for the search in documents."""

    def __init__(self, ids: list, texts: list[str | None]):
        w = words(pa.array(texts, pa.string()), fold_case=True)
        self.ids, self.lengths = ids, w.counts()
        self.sets: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(ids)
        self.weights = np.zeros(len(ids), np.int64)
        self.lookup = {}
        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        for size in sorted({*sizes.tolist()} - {0}):
            grams, weights = shingles(w, size)
            members, own = np.flatnonzero(sizes == size), []
            for i in members:
                a, b = w.first[i], w.first[i + 1] - size + 1
                self.sets[i], at = np.unique(grams[a:b], return_index=True)
                own.append(weights[a:b][at])
                self.weights[i] = own[-1].sum()
            every, holders = np.unique(np.concatenate([self.sets[i] for i in members]), return_counts=True)
            keys, items = [], []
            for i, weight in zip(members, own):
                rare = np.argsort(holders[np.searchsorted(every, self.sets[i])], kind="stable")
                enough = np.searchsorted(np.cumsum(weight[rare]), (1 - SIMILARITY) * self.weights[i], side="right") + 1
                keys.append(self.sets[i][rare[:enough]])
                items.append(np.full(len(keys[-1]), i))
            keys, items = np.concatenate(keys), np.concatenate(items)
            order = np.argsort(keys, kind="stable")
            marks = np.zeros(1 << MARK_BITS, bool)
            marks[keys >> np.uint64(64 - MARK_BITS)] = True
            self.lookup[size] = marks, keys[order], items[order]

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, float]]:
        """Items in texts: number of the text, number of the item, first word, similarity."""
        w = words(texts, fold_case=True)
        out = []
        for size, (marks, keys, items) in self.lookup.items():
            if len(w.hashes) < size:
                continue
            grams, weights = shingles(w, size)
            at = np.flatnonzero(marks[grams >> np.uint64(64 - MARK_BITS)])
            row = np.searchsorted(w.first, at, side="right") - 1
            inside = at + size <= w.first[row + 1]
            at, row = at[inside], row[inside]
            begin = np.searchsorted(keys, grams[at])
            count = np.searchsorted(keys, grams[at], side="right") - begin
            entry = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            at, row, item = np.repeat(at, count), np.repeat(row, count), items[entry]
            order = np.lexsort((at, item, row))
            at, row, item = at[order], row[order], item[order]
            # Places of one item in one text that are too far apart for a common passage are looked at separately.
            reach = self.lengths[item] - size + 1
            new = (np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(at, prepend=0) >= 2 * reach)
            cuts = np.flatnonzero(new)
            best: dict[tuple[int, int], tuple[int, float]] = {}
            for a, b in zip(cuts, [*cuts[1:], len(at)]):
                text, i, length = int(row[a]), int(item[a]), int(reach[a])
                low = max(at[a] - length + 1, w.first[text])
                high = min(at[b - 1] + length, w.first[text + 1] - size + 1)
                likeness = similarities(grams[low:high], weights[low:high], self.sets[i], self.weights[i], length)
                # Runs that begin before `low` or end after `high` are whole passages only at the text's ends.
                skip = 0 if low == w.first[text] else length - 1
                likeness = likeness[skip: at[b - 1] - low + length]
                top = int(likeness.argmax())
                if likeness[top] >= SIMILARITY and likeness[top] > best.get((text, i), (0, 0.0))[1]:
                    best[text, i] = max(0, int(low - w.first[text]) + skip + top - length + 1), float(likeness[top])
            out += [(text, i, first, likeness) for (text, i), (first, likeness) in best.items()]
        return sorted(out)


def _passes(benchmark: DataFrame) -> Iterator[Benchmark]:
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield Benchmark(rows.column("item_id").to_pylist(), rows.column("text").to_pylist())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: `doc_id, item_id, first_word, similarity`.

    An item is contained where a passage of its length shares at least three
    quarters of the weight of all shingles of both; the best place is returned.
    Letter case of A-Z makes no difference. Null, empty and blank items and texts
    match nothing. Documents without a match have no row.
    """
    found = None
    for items in _passes(benchmark):
        held = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                rows = held.value.search(batch.column("text"))
                if rows:
                    row, item, at, likeness = zip(*rows)
                    yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(row)), "item_id": pa.array([held.value.ids[i] for i in item], pa.int64()),
                                           "first_word": pa.array(at, pa.int64()), "similarity": pa.array(likeness, pa.float64())})

        part = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .mapInArrow(run, "doc_id long, item_id long, first_word long, similarity double"))
        found = part if found is None else found.union(part)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for items in _passes(benchmark):
        held = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in held.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
