"""Packs tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.tables import running_total, stored
from wareflow.llm.words import WordCache, slices, split_words

SEQUENCE_TOKENS = 4096
END_ID = 1
BUCKETS = 1024


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordCache:
    """Token ids of words as little-endian 32-bit bytes.

    The tokenizer must treat words alone as it treats them in a text, as those
    do that split at white space and drop it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(words: list[bytes]) -> np.ndarray:
        out = np.empty(len(words), dtype=object)
        found = tokenizer.encode_batch_fast([w.decode() for w in words],
                                            add_special_tokens=False)
        for i, encoding in enumerate(found):
            out[i] = np.array(encoding.ids, dtype="<u4").tobytes()
        return out

    return WordCache(encode)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenizes whole texts and cuts those longer than ``capacity``.

    Every document gets ``END_ID`` at its end, so an empty or null text has one
    token.  Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of, end = word_tokens(tokenizer), np.array([END_ID], dtype="<u4").tobytes()
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            tokens = tokens_of(words).tolist()
            bounds = np.searchsorted(words.row, np.arange(part.num_rows + 1)).tolist()
            rows = []
            for doc, low, high in zip(part.column("doc_id").to_pylist(), bounds, bounds[1:],
                                      strict=False):
                ids = b"".join(tokens[low:high]) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, SCHEMA.types, strict=True)],
                schema=SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Bins for ``counts[n]`` items of each length n: (lengths in a bin, bins).

    First the reduction of Martello and Toth: an item and its partner are fixed
    in bins of their own where that set dominates every other set holding the
    item.  It does so if the partner fills the bin exactly, or if it is the
    largest that fits and no two items fit together.  The remaining items are
    packed from the longest on, each bin taking the best-fitting item until
    none fits.  Equal bins are made at once, so the work depends on the number
    of different lengths and not on the number of items.
    """
    left, bins = counts.astype(np.int64).copy(), []

    def fix(lengths: list[int]) -> None:
        kinds, uses = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // uses).min())
        if times:
            left[kinds] -= uses * times
            bins.append((lengths, times))

    def largest(room: int) -> int:
        """Longest length that is left and fits, or 0."""
        fits = np.flatnonzero(left[1:room + 1])
        return int(fits[-1]) + 1 if len(fits) else 0

    reduced = True
    while reduced and left.any():
        reduced = False
        for length in np.flatnonzero(left)[::-1].tolist():
            if not left[length]:
                continue
            room = capacity - length
            left[length] -= 1
            small = np.flatnonzero(left)[:2].tolist()
            partner = largest(room)
            two = small[0] * 2 if small and left[small[0]] > 1 else sum(small)
            left[length] += 1
            alone, pair = not partner, partner == room or len(small) < 2 or two > room
            if alone or pair:
                before = len(bins)
                fix([length] if alone else [length, partner])
                reduced |= len(bins) > before
    while left.any():
        lengths, room = [], capacity
        while item := largest(room):
            lengths.append(item)
            room -= item
            left[item] -= 1
        left[:] += np.bincount(lengths, minlength=len(left))
        fix(lengths)
    return bins


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Only the number of pieces of each length, at most ``capacity`` figures,
    reaches Spark's driver.  It decides which bins to make; every piece then
    finds its place from its rank among the pieces of its length.  Needs
    ``doc_id`` and ``text``; other columns are ignored, repeated rows are
    packed one by one, and an empty table gives an empty result.  Returns the
    columns of ``document_pieces`` with ``sequence_id`` and ``offset``.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity), "pack-pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    runs, used, first_bin = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for lengths, times in pack_lengths(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, int(used[length]), first_bin, offset))
            used[length] += times
            offset += length
        first_bin += times
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank,
                                 "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in SCHEMA.names),
                 pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])],
                [*SCHEMA.names, "sequence_id", "offset"])

    ranked = running_total(pieces, ["length"], ["doc_id", "piece"],
                           F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)), F.lit(1), "rank", "all")
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")
