"""Word and shingle hashes of many texts at once, by array arithmetic on their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on 64-bit integers)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about two megabytes of text, or one longer text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts: hash and byte span of each, and every text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split and hash texts; `fold_case` takes A-Z as a-z."""
    data, offsets = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, first)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff([*starts, len(data)]))
    step = powers(_ODD, int(place.max()) + 1)
    value = (_BYTE_FOLDED if fold_case else _BYTE)[data[starts[0]:]] * step[place]
    value[~inside[starts[0]:]] = 0
    sums = np.add.reduceat(value, starts - starts[0])
    return Words(data, mix(sums + (ends - starts).astype(np.uint64)), starts, ends, first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; runs may cross texts, callers mask those."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for j, p in enumerate(powers(_WORD_STEP, size)):
        out += hashes[j: j + len(out)] * p
    return mix(out + np.uint64(size))


def shingle_sets(w: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text with fewer than `size` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    grams = windows(w.hashes, size)
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= size:
            yield np.unique(grams[a: b - size + 1])
        else:
            yield windows(w.hashes[a:b], b - a) if b > a else grams[:0]
