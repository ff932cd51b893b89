"""Remove passages that repeat earlier text, found by seeds that are extended to whole matches.

Seeds are runs of eight words, thinned out by winnowing: of all seeds in a window
of twenty words the one with the smallest hash stays, so equal windows keep equal
seeds. Bringing equal seeds together shows where text may repeat. A seed is extended
both ways as far as a window with it can reach. Where the whole surroundings equal
earlier ones, all of it repeats. Only the other occurrences, those at the edges of
a match, are extended window by window. Nothing is compared pair by pair.

Seeds and windows are moved once. What a few megabytes of text show by themselves is
settled before that, so a passage that very many documents share doesn't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablestats.llm.hashing import Words, mix, powers, slices, windows, words
from tablestats.llm.tables import stored

WINDOW_WORDS = 20
SEED_WORDS = 8
#: Different surroundings of one seed that a slice of text sends on; the others count as edges of a match.
SENT_KINDS = 8
SPOTS = "key long, around long, doc long, content int, at int, whole boolean"
_STEP = np.uint64(0xA24BAED4963EE407)
_BACK = np.uint64(pow(0xA24BAED4963EE407, -1, 2 ** 64))


def _sliding(values: np.ndarray, size: int, low: bool) -> np.ndarray:
    """Smallest or largest of every `size` neighbouring values."""
    best, have = (np.minimum if low else np.maximum), 1
    while have < size:
        step = min(have, size - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def seeds(w: Words, window: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text with a full window: its number, and its seeds' places, hashes and surroundings."""
    grams, width = windows(w.hashes, seed), window - seed + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(w.hashes * powers(_STEP, len(w.hashes)), dtype=np.uint64)])
    back = powers(_BACK, len(w.hashes) + 1)
    for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
        if b - a < window:
            continue
        own = grams[a: b - seed + 1]
        lowest = _sliding(own, width, low=True)
        edge = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, low=False) == own)
        start, end = np.maximum(chosen - width + 1, 0), np.minimum(chosen + window, b - a)
        around = (sums[a + end] - sums[a + start]) * back[a + start]
        around = mix(around + ((chosen - start) * 64 + end - chosen).astype(np.uint64))
        yield i, chosen, own[chosen], around


def spots(key: np.ndarray, around: np.ndarray, doc: np.ndarray, content: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Occurrences of hashes in one slice of text, as rows of `SPOTS`.

    `whole` is true where the slice has the same hash in the same surroundings
    earlier, and false where it has the hash in many other surroundings. It is null
    where other slices have to be asked. Only those rows keep their hash as `key`;
    the settled ones get keys of their own, which spreads them over all tasks.
    """
    order = np.lexsort((at, content, doc, around, key))
    key, around, doc, content, at = (x[order] for x in (key, around, doc, content, at))

    def new(*columns: np.ndarray) -> np.ndarray:
        changed = np.ones(len(key), bool)
        changed[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
        return changed

    new_kind = new(key, around)
    kinds = np.cumsum(new_kind)
    ask = new_kind & (kinds - np.maximum.accumulate(np.where(new(key), kinds, 0)) < SENT_KINDS)
    own = mix(mix(mix(doc.astype(np.uint64)) + content.astype(np.uint64)) + at.astype(np.uint64))
    kept = new(key, around, doc, content, at)
    columns = [np.where(ask, key, own).view(np.int64), around.view(np.int64), doc, content, at]
    return pa.RecordBatch.from_arrays([*(pa.array(x[kept]) for x in columns), pa.array(~new_kind[kept], mask=ask[kept])],
                                      ["key", "around", "doc", "content", "at", "whole"])


def repeated(found: DataFrame) -> DataFrame:
    """Of all `SPOTS`, those whose hash occurs elsewhere: `whole` if earlier in the same surroundings."""
    place, same_key = F.struct("doc", "content", "at"), Window.partitionBy("key")
    return (found.repartition("key")
            .withColumn("first", F.min(place).over(Window.partitionBy("key", "around")))
            .withColumn("varies", F.min("around").over(same_key) != F.max("around").over(same_key))
            .where(F.col("whole").isNotNull() | (place != F.col("first")) | F.col("varies"))
            .select("doc", "content", "at", F.coalesce("whole", place != F.col("first")).alias("whole")))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Drop every word that lies in a run of `window` words which occurs earlier.

    Earlier means in a document with smaller `doc_id`, or further up in the same
    one; both are judged on the text as given. Returns `doc_id, n_words, n_removed,
    kept` for each row given; `kept` joins the remaining words with single spaces.
    A null or empty text has no words. Rows that repeat both `doc_id` and `text`
    are the same document and don't repeat one another; rows without `doc_id` come last.
    """
    last = F.lit(2 ** 63 - 1)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"),
                             F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.hash("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = list(seeds(words(batch.column("text")), window, seed))
            if rows:
                owner = np.repeat([r[0] for r in rows], [len(r[1]) for r in rows])
                at, key, around = (np.concatenate([r[i] for r in rows]) for i in (1, 2, 3))
                yield spots(key, around, batch.column("doc").to_numpy()[owner], batch.column("content").to_numpy()[owner], at.astype(np.int32))

    matches = stored(repeated(texts.select("doc", "content", "text").mapInArrow(find, SPOTS))
                     .groupBy(F.col("doc").alias("d"), F.col("content").alias("c"))
                     .agg(F.collect_set(F.when(F.col("whole"), F.col("at"))).alias("whole"),
                          F.collect_set(F.when(~F.col("whole"), F.col("at"))).alias("edges")), "matches")
    matched = texts.join(matches, (F.col("doc") == F.col("d")) & (F.col("content") == F.col("c")), "left")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            grams, owner, places = windows(w.hashes, window), [], []
            for i, edges in enumerate(batch.column("edges")):
                starts = np.unique(edges.values.to_numpy()[:, None] - np.arange(window - seed + 1)[None, :])
                places.append(starts[(starts >= 0) & (starts <= w.first[i + 1] - w.first[i] - window)])
                owner.append(np.full(len(places[-1]), i))
            at, owner = np.concatenate(places), np.concatenate(owner)
            key = grams[w.first[owner] + at]
            yield spots(key, np.zeros_like(key), batch.column("doc").to_numpy()[owner], batch.column("content").to_numpy()[owner], at.astype(np.int32))

    # With the same columns as below, the texts are moved once for both.
    edges = matched.where(F.size("edges") > 0).select(*texts.columns, "edges")
    later = (repeated(edges.mapInArrow(extend, SPOTS)).where("whole").groupBy(F.col("doc").alias("ld"), F.col("content").alias("lc"))
             .agg(F.collect_set("at").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total, removed, kept = [], [], []
            for text, whole, starts in zip(batch.column("text"), batch.column("whole"), batch.column("starts")):
                parts = text.as_py().encode().split()
                gone = np.zeros(len(parts) + 1, np.int64)
                for spots, before, after in ((whole, window - seed, window), (starts, 0, window)):
                    if spots.is_valid and len(spots):
                        at = spots.values.to_numpy()
                        np.add.at(gone, np.maximum(at - before, 0), 1)
                        np.add.at(gone, np.minimum(at + after, len(parts)), -1)
                stays = np.cumsum(gone)[:-1] == 0
                total.append(len(parts))
                removed.append(len(parts) - int(stays.sum()))
                kept.append(b" ".join(parts if not removed[-1] else [parts[i] for i in np.flatnonzero(stays)]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(total, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return (matched.join(later, (F.col("doc") == F.col("ld")) & (F.col("content") == F.col("lc")), "left")
            .select("doc_id", "text", "whole", "starts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
