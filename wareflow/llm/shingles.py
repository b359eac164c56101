"""Sets of word n-grams of whole texts, in one global order."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.words import mix, slices, split_words

BINS = 1 << 20
PART = 1 << 12


class Sets(NamedTuple):
    """N-gram sets end to end: set i is ``grams[bounds[i]:bounds[i + 1]]``.
    ``key`` identifies a set by its content."""

    grams: np.ndarray
    bounds: np.ndarray
    key: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingle_sets(column: pa.Array, length: int) -> Sets:
    """Distinct runs of ``length`` lower-case words of each text, as hashes.
    A text with fewer words has them all as its one run."""
    words, texts = split_words(column, lower=True), len(column)
    count = np.bincount(words.row, minlength=texts)
    first = np.concatenate([[0], np.cumsum(count)])
    runs = np.maximum(count - length + 1, (count > 0).astype(np.int64))
    row = np.repeat(np.arange(texts), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[row]
    grams = np.zeros(len(row), dtype=np.uint64)
    for k in range(length):
        inside = at + k < first[row + 1]
        word = words.hash[np.minimum(at + k, max(len(words.hash) - 1, 0))]
        grams = np.where(inside, mix(grams ^ word) + np.uint64(k), grams)
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[new], row[new]
    bounds = np.searchsorted(row, np.arange(texts + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return Sets(grams, bounds, mix(total[bounds[1:]] - total[bounds[:-1]]))


def bin_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)
