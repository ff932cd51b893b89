"""Language of texts by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; the
strongest answer of each filter in a window feeds a softmax over the languages.
A text is cut into windows from beginning to end, and its language is the one with
the highest mean probability. The network is trained in numpy on a bounded sample
of labelled texts, and applied to batches of windows inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.hashing import slices, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts per language to learn from, and windows from each.
SAMPLE_TEXTS = 1500
SAMPLE_WINDOWS = 2
UNKNOWN = "und"


class ByteNetwork:
    """Byte filters of several widths, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest answer in every window, and where it is."""
        best, places = [], []
        for table in self.filters:
            length = windows.shape[1] - len(table) + 1
            answer = table[0][windows[:, :length]]
            for j in range(1, len(table)):
                answer += table[j][windows[:, j: j + length]]
            at = answer.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(answer, at[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1), places

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = np.tanh(features) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, passes: int = 6, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the cross-entropy; only the bytes under each filter's best place learn."""
        rng = np.random.default_rng(seed)
        values = [*self.filters, self.weights, self.bias]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = order[start: start + batch]
                x = windows[rows]
                features, places = self.pooled(x)
                hidden = np.tanh(features)
                error = self.probabilities(features)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (1 - hidden ** 2)
                slopes = []
                for i, (table, at) in enumerate(zip(self.filters, places)):
                    slope, part = np.zeros_like(table), back[:, i * FILTERS: (i + 1) * FILTERS]
                    for j in range(len(table)):
                        np.add.at(slope[j], (np.take_along_axis(x, at + j, axis=1), np.arange(FILTERS)[None, :]), part)
                    slopes.append(slope)
                step += 1
                for v, m, s, g in zip(values, means, squares, [*slopes, hidden.T @ error, error.sum(axis=0)]):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most probable language of whole texts and its mean probability; -1 for texts without bytes."""
        data, offsets = utf8(texts)
        sizes = np.diff(offsets)
        count = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        # The last window of a text reaches back, so that it is full too where the text is long enough.
        start = np.minimum(offsets[owner] + inside * WINDOW, np.maximum(offsets[owner + 1] - WINDOW, offsets[owner]))
        padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        total = np.zeros((len(sizes), len(self.languages)))
        for at in range(0, len(owner), 1024):
            own, first = owner[at: at + 1024], start[at: at + 1024]
            place = first[:, None] + np.arange(WINDOW)[None, :]
            windows = np.where(place < offsets[own + 1][:, None], padded[place], 0)
            np.add.at(total, own, self.probabilities(self.pooled(windows)[0]))
        mean = total / np.maximum(count, 1)[:, None]
        return np.where(count > 0, mean.argmax(axis=1), -1), mean.max(axis=1)


def fit(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> ByteNetwork:
    """Train on `text, lang`, with about `texts` different texts of each language, or all if there are fewer.

    Rows without a text or language are left out. Without any usable row the
    network knows no language and calls every text unknown.
    """
    rows = labelled.where("lang is not null and text is not null and text != ''").select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = {r.lang: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    network = ByteNetwork(languages or [UNKNOWN])
    if not languages:
        return network
    draw = F.pmod("hash", F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1_000_000, 1_000_000 * texts // n + 1))])
    size = F.octet_length("text")
    room = F.greatest(size - WINDOW, F.lit(0)) + 1
    parts = F.array(*[F.substring(F.encode("text", "UTF-8"), (F.pmod(F.xxhash64("text", F.lit(i)), room) + 1).cast("int"), F.lit(WINDOW)) for i in range(SAMPLE_WINDOWS)])
    drawn = rows.where(draw < share[F.col("lang")]).select("lang", "hash", parts.alias("parts")).dropDuplicates(["lang", "hash"])
    sample = drawn.select("lang", F.explode("parts").alias("part")).toPandas().sort_values(["lang", "part"])
    windows = np.stack([np.frombuffer(bytes(p).ljust(WINDOW, b"\0"), np.uint8) for p in sample["part"]])
    network.train(windows, np.searchsorted(languages, sample["lang"].to_numpy(str)))
    return network


def has_letter() -> Column:
    return F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))


def identify(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """All rows and columns, with `lang_pred` and `lang_score` (0 to 1) added.

    A null text, or one without any letter, is `und` with score 0.
    """
    held = documents.sparkSession.sparkContext.broadcast(network)
    ready = documents.select(*[documents[c] for c in documents.columns if c not in ("lang_pred", "lang_score")], has_letter().alias("_letter"))
    schema = ready.drop("_letter").withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*held.value.languages, UNKNOWN], object)
        for batch in slices(batches, "text"):
            best, score = held.value.classify(batch.column("text"))
            known = batch.column("_letter").to_numpy(zero_copy_only=False).astype(bool) & (best >= 0)
            columns = {n: batch.column(n) for n in batch.schema.names if n != "_letter"}
            yield pa.record_batch(columns | {"lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()), "lang_score": np.where(known, np.minimum(score, 1), 0.0)})

    return ready.mapInArrow(run, schema)
