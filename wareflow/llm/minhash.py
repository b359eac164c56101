"""Near-duplicate documents by b-bit minwise hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.components import connected_components, label_documents
from wareflow.llm.linking import linked_in_groups
from wareflow.llm.shingles import Sets, shingle_sets
from wareflow.llm.tables import stored
from wareflow.llm.words import mix, slices

BANDS = 25
ROWS = 5  # minima in a band
BITS = 2  # kept of each minimum
LANES = 64 // BITS
WORDS = -(-BANDS * ROWS // LANES)
DEVIATIONS = 5  # that an estimate may lie below the similarity wanted

FACTORS = np.random.default_rng(17).integers(0, 2 ** 31, BANDS * ROWS, dtype=np.uint32) * 2 + 1
LOWEST_BITS = np.uint64(sum(1 << BITS * i for i in range(LANES)))


def minima(sets: Sets) -> np.ndarray:
    """The smallest value of each hash function over each set that is not empty."""
    grams, starts = (sets.grams >> np.uint64(32)).astype(np.uint32), sets.bounds[:-1]
    starts = starts[sets.sizes() > 0]
    out = np.empty((len(starts), len(FACTORS)), dtype=np.uint32)
    for i, factor in enumerate(FACTORS):
        if len(starts):
            out[:, i] = np.minimum.reduceat(grams * factor, starts)
    return out


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One hash for each band of minima; equal bands have equal hashes."""
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lowest), 1))
    for row in range(ROWS):
        out = mix(out ^ mix(lowest[:, row::ROWS].astype(np.uint64) + np.uint64(row + 1)))
    return out


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima, ``LANES`` in one integer.  The product's low
    bits depend only on the n-gram's, so bits of the scrambled minimum are kept."""
    bits = mix(lowest.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    out = np.zeros((len(lowest), WORDS), dtype=np.uint64)
    for i in range(bits.shape[1]):
        out[:, i // LANES] |= bits[:, i] << np.uint64(BITS * (i % LANES))
    return out


def unequal(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many minima the kept bits differ."""
    differ = one ^ others
    for shift in range(1, BITS):
        differ = differ | (one ^ others) >> np.uint64(shift)
    return np.bitwise_count(differ & LOWEST_BITS).sum(1)


def most_unequal(percent: int) -> int:
    """How many kept minima may differ between sets that are ``percent`` similar.

    Minima of different n-grams agree in their low bits by chance, one time in
    ``2 ** BITS``, which makes sets look more similar than they are.
    """
    chance = (1 - percent / 100) * (1 - 2.0 ** -BITS)
    count = BANDS * ROWS
    return math.ceil(count * chance + DEVIATIONS * math.sqrt(count * chance * (1 - chance)))


def by_signature(percent: int):
    """Compares rows by the bits they keep."""
    most = most_unequal(percent)

    def compare(table: pa.Table):
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, WORDS)
        size = table["size"].to_numpy()

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own, sizes = size[i], size[others]
            fits = 100 * np.minimum(own, sizes) >= percent * np.maximum(own, sizes)
            return fits & (unequal(bits[i], bits[others]) <= most)
        return similar
    return compare


def by_members(percent: int):
    """Compares whole sets, those first estimated to be similar."""
    estimate = by_signature(percent)

    def compare(table: pa.Table):
        grams = table["grams"].combine_chunks()
        bounds, size = grams.offsets.to_numpy() - grams.offsets[0].as_py(), table["size"].to_numpy()
        _, number = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        present, likely = np.zeros(number.max(initial=0) + 1, dtype=bool), estimate(table)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            out = likely(i, others)
            chosen = others[out]
            if len(chosen):
                own = number[bounds[i]:bounds[i + 1]]
                present[own] = True
                starts = np.concatenate([[0], np.cumsum(size[chosen])])
                at = np.arange(starts[-1]) + np.repeat(bounds[chosen] - starts[:-1], size[chosen])
                common = np.add.reduceat(present[number[at]], starts[:-1], dtype=np.int64)
                present[own] = False
                out[out] = 100 * common >= percent * (size[i] + size[chosen] - common)
            return out
        return similar
    return compare


def minhash_duplicates(docs: DataFrame, length: int = 5, percent: int = 85) -> DataFrame:
    """Groups near copies: documents connected by a chain of similar ones.

    Two documents are linked when their sets of ``length``-word runs, lower
    case, have a Jaccard similarity of at least ``percent`` / 100.  Sets that
    agree in all minima of a band meet; the bits kept of their minima estimate
    the similarity, corrected for bits that agree by chance, and whole sets
    decide.  At 85% two sets miss each other in all bands once in two million
    cases, and an estimate rejects a link about as rarely.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A text with
    fewer words than ``length`` is one run; a null text or one without words
    has size 0 and is linked with nothing.  Equal sets are compared once, so
    repeated rows cost little; rows that share an id but not the text are
    separate documents of that id.  An empty table gives an empty result.
    Returns ``doc_id``, ``size`` of its set and ``component_id``, the smallest
    id connected with it.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), length)
            size, lowest = sets.sizes(), minima(sets)
            live = np.concatenate([[0], np.cumsum(size > 0)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(live * x.shape[1]), pa.array(x.ravel().view(np.int64)))
                     for x in (packed_bits(lowest), band_keys(lowest))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets.key.view(np.int64)), pa.array(size), *lists],
                ["doc_id", "key", "size", "bits", "bands"])

    signed = stored(docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, key long, size long, bits array<long>, bands array<long>"), "signatures")
    sets = signed.where("size > 0").dropDuplicates(["key"])
    meeting = sets.select("key", "size", "bits", F.explode("bands").alias("group"))
    likely = connected_components(linked_in_groups(meeting, F.lit(1 << 9), by_signature(percent)))
    clusters = stored(likely.select("node", F.col("component").alias("group")).union(
        likely.select("component", "component").distinct()).withColumnRenamed("node", "key"),
        "likely-copies")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), length)
            grams = pa.ListArray.from_arrays(pa.array(sets.bounds.astype(np.int32)),
                                             pa.array(sets.grams.view(np.int64)))
            # An id that repeats may have brought another row's text.
            own = sets.key.view(np.int64) == part.column("key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in ("group", "key", "size", "bits")), grams],
                ["group", "key", "size", "bits", "grams"]).filter(pa.array(own))

    chosen = sets.select("doc_id", "key", "size", "bits").join(clusters, "key")
    members = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(
        read_sets, "group long, key long, size long, bits array<long>, grams array<long>")
    links = linked_in_groups(members.dropDuplicates(["key"]), F.col("size") + 64, by_members(percent))
    return label_documents(signed.select("doc_id", "key", "size"), connected_components(links))
