"""Toxic text by compression distance: which dictionary shortens a text more?

One Zstandard dictionary is trained on ordinary text, a second one on the
passages that set toxic documents apart: runs of bytes that many toxic documents
share and ordinary ones lack. Each window of a text is compressed twice, with the
ordinary dictionary alone and with both. Ordinary windows come out equally long;
windows with toxic passages get shorter. A logistic curve, fitted on labelled
documents that the dictionaries have not seen, turns these gains into a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.hashing import slices
from tablestats.llm.tables import stored

WINDOW = 256
ORDINARY_BYTES, TOXIC_BYTES = 96 << 10, 4 << 10
RUN = 5
#: Labelled documents to learn from, of either kind, and the longest one taken, in characters.
SAMPLE_TOXIC, SAMPLE_ORDINARY, SAMPLE_LENGTH = 1600, 4000, 20_000
#: Windows of ordinary texts that their dictionary is trained on at most, drawn by a hash from all of them.
ORDINARY_WINDOWS = 20_000
_SETTINGS = dict(min_match=4, hash_log=17, chain_log=17, window_log=18, write_content_size=0, write_checksum=0, write_dict_id=0)


def windows(text: bytes) -> list[bytes]:
    return [text[i: i + WINDOW] for i in range(0, len(text), WINDOW)]


def _runs(text: bytes) -> np.ndarray:
    """Every run of RUN bytes as a number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    out = np.zeros(max(0, len(data) - RUN + 1), np.uint64)
    for j in range(RUN):
        out = (out << np.uint64(8)) | data[j: j + len(out)]
    return out


def toxic_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Passages made of runs at least ten times as common in toxic documents, and found in 3% of them."""
    count = lambda texts: np.unique(np.concatenate([np.unique(_runs(t)) for t in texts] or [np.zeros(0, np.uint64)]), return_counts=True)
    runs, n = count(toxic)
    often = n >= max(2, 0.03 * len(toxic))
    runs, n = runs[often], n[often]
    usual, m = count(ordinary)
    if len(usual):
        at = np.minimum(np.searchsorted(usual, runs), len(usual) - 1)
        runs = runs[np.where(usual[at] == runs, m[at], 0) / len(ordinary) <= 0.1 * n / len(toxic)]
    found = []
    for text in toxic:
        hits = np.flatnonzero(np.isin(_runs(text), runs))
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2) + 1) if len(hits) else []:
            found.append(text[part[0]: part[-1] + RUN])
    return found


def _dictionary(size: int, texts: list[bytes], **settings: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, texts, **settings).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: their own bytes serve as dictionary
        return b"".join(texts)[-size:]


class CompressionClassifier:
    """Two dictionaries, and a logistic curve over what the toxic one gains.

    The ordinary dictionary learns from at most `ordinary_windows` windows.
    """

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], ordinary_windows: int = ORDINARY_WINDOWS):
        half = lambda texts: (texts[::2], texts[1::2])
        (seen_toxic, new_toxic), (seen_ordinary, new_ordinary) = half(toxic), half(ordinary)
        passages = toxic_passages(seen_toxic, seen_ordinary)
        drawn = sorted((w for t in seen_ordinary for w in windows(t)), key=zlib.crc32)[:ordinary_windows]
        self.ordinary = _dictionary(ORDINARY_BYTES, drawn, k=64, d=8)
        self.toxic = _dictionary(TOXIC_BYTES, [b"".join(passages[i: i + 8]) for i in range(0, len(passages), 8)], k=16, d=6)
        self.weights = np.zeros(4)
        self.weights[-1] = -20.0
        if new_toxic and new_ordinary:
            self._calibrate(self.features(new_toxic + new_ordinary), np.arange(len(new_toxic) + len(new_ordinary)) < len(new_toxic))

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(6, **_SETTINGS)
        out = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            if len(content) < 8:
                out.append(zstandard.ZstdCompressor(compression_params=settings))
                continue
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            out.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
        return out

    def features(self, texts: list[bytes], compressors: list | None = None) -> np.ndarray:
        """Of each text: mean gain of a window, share of windows with a gain, the two largest gains."""
        plain, both = (c.compress for c in compressors or self._compressors())
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            if text:
                gain = np.array([len(plain(w)) - len(both(w)) for w in windows(text)])
                out[i] = np.maximum(gain, -1).mean(), (gain >= 2).mean(), np.minimum(np.sort(gain)[-2:], 12).sum() / 4
        return out

    def _calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        x, w = np.column_stack([features, np.ones(len(features))]), np.zeros(4)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - toxic) + 0.01 * w
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(4), slope)
        self.weights = w

    def scores(self, texts: list[bytes], compressors: list | None = None) -> np.ndarray:
        z = np.column_stack([self.features(texts, compressors), np.ones(len(texts))]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, ordinary: int = SAMPLE_ORDINARY,
        longest: int = SAMPLE_LENGTH) -> CompressionClassifier:
    """Learn from `documents` (`doc_id, text`) and their `labels` (`doc_id, toxic`, which is 1 or 0).

    Takes about as many different texts of either kind as asked, drawn from all that have at most
    `longest` characters. Rows without text or label are left out. Without toxic rows every text
    scores near 0. Texts are drawn by their hashes, so only the drawn ones are moved.
    """
    hashed = (documents.where(F.col("text") != "").where(F.length("text") <= longest)
              .select("doc_id", F.xxhash64("text").alias("hash"), "text"))
    known = stored(hashed.select("doc_id", "hash").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
                   .groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id")), "labelled")
    wanted = {1: toxic, 0: ordinary}
    chosen = F.lit(False)
    for row in known.groupBy("toxic").count().collect():
        share = min(1_000_000 * wanted[row.toxic] // row["count"] + 1, 1_000_000)
        chosen |= (F.col("toxic") == row.toxic) & (F.pmod("hash", F.lit(1_000_000)) < share)
    texts = {0: set(), 1: set()}
    drawn = hashed.join(F.broadcast(known.where(chosen)), ["doc_id", "hash"]).dropDuplicates(["toxic", "hash"])
    for row in drawn.select("toxic", "text").toLocalIterator():
        texts[row.toxic].add(row.text.encode())
    return CompressionClassifier(sorted(texts[1]), sorted(texts[0]))


def score(documents: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """All rows with `doc_id` and `toxicity`, from 0 to 1; a null text counts as empty."""
    held = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = held.value._compressors()
        for batch in slices(batches, "text"):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxicity": held.value.scores(texts, compressors)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, toxicity double")
