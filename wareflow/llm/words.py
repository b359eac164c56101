"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Natural text repeats its words, so the
operators compute per-word results once per distinct word of a slice and
spread them with the ``inverse`` index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 5 << 20
LONG_WORD = 4096

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A"):ord("Z") + 1] += 32
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2 ** 64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """``row`` is the text's position in the slice; offsets are into ``data``."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.start[i] + self.length[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins (and the last ends).
    A null text has no bytes."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each slice holds about ``size`` bytes
    of text, or one longer text."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def padded(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position on, zero behind the end."""
    room = np.zeros(len(data) + 8, dtype=np.uint8)
    room[:len(data)] = data
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=room, strides=(1,))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes have equal hashes everywhere."""
    eight = padded(data)
    out = mix(length.astype(np.uint64) + np.uint64(1))
    live = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    at, left = start[live], length[live]
    while len(live):
        out[live] = mix(out[live] ^ (eight[at] & LOW_BYTES[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > LONG_WORD):
        span = data[start[i]:start[i] + length[i]]
        out[i] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
    return out


def split_words(column: pa.Array, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """All words of all texts, in order; ``lower`` maps A-Z to a-z first, and
    ``breaks`` marks the bytes that end a word."""
    data, offsets = utf8(column)
    data = TO_LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = np.unique(offsets)  # a word ends where its text does
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) - start
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, start, length, row, hash_spans(data, start, length))


def distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of one occurrence of each distinct word, and for every word the
    number of its distinct word."""
    order = np.argsort(words.hash)
    ranked = words.hash[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    inverse = np.empty(len(order), dtype=np.int64)
    inverse[order] = np.cumsum(new) - 1
    return order[new], inverse


def per_text(values: np.ndarray, words: Words, texts: int) -> np.ndarray:
    """Sum of a per-word value over each text."""
    return np.bincount(words.row, weights=values, minlength=texts)[:texts]


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = utf8(column)
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = inside[firsts]
    return np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])


class WordCache:
    """Results of a pure per-word function, kept by one Python process.

    ``compute`` maps a list of words to an array with one row for each.  At
    most ``limit`` words are kept; beyond that the cache starts anew, which
    costs time and changes no result.
    """

    def __init__(self, compute, limit: int = 3 << 19):
        self.compute, self.limit = compute, limit
        self.hash, self.value = np.zeros(0, dtype=np.uint64), None

    def __call__(self, words: Words) -> np.ndarray:
        """The value of every word, in order."""
        first, inverse = distinct(words)
        hashes = words.hash[first]
        missing = ~np.isin(hashes, self.hash, assume_unique=True)
        if self.value is None or len(self.hash) + missing.sum() > self.limit:
            self.hash, self.value, missing[:] = np.zeros(0, dtype=np.uint64), None, True
        if missing.any():
            new = self.compute([words.text(i) for i in first[missing]])
            at = np.searchsorted(self.hash, hashes[missing])
            self.hash = np.insert(self.hash, at, hashes[missing])
            self.value = new if self.value is None else np.insert(self.value, at, new, axis=0)
        elif self.value is None:
            self.value = self.compute([])
        return self.value[np.searchsorted(self.hash, hashes)][inverse]
