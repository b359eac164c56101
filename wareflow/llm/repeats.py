"""Removes passages that already occur earlier in the corpus, byte by byte.

Every string of ``MATCH`` bytes has a sampled position chosen by its content:
the smallest hash among the ``GRAM``-byte strings inside it.  Equal strings
thus have their sample at the same distance, the property that a difference
cover gives suffix sorting, at far fewer positions.  Suffixes are compared one
bucket at a time, a bucket being those with the same string at their sample;
what follows the sample is sorted once, and its rank settles the comparison of
all suffixes that reach it.  Where very many suffixes share their sample, more
of the bytes around it tell them apart first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.tables import stored
from wareflow.llm.words import hash_spans, mix, padded, slices, utf8

MATCH = 100
GRAM = 32
SPAN = MATCH - GRAM + 1  # places of a gram in a match
SLICE = 3 << 20
STRETCH = 2 << 20
BUCKET_ROWS = 20_000
CROWD = 50_000  # most runs with the same sample that are compared at once
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0x27D4EB2F165667C5], dtype=np.uint64)


def sampled_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of matches with the same sample: first and last match, sample, and
    the hash of the gram there.  Matches are named by where they start."""
    out = [], [], [], []
    for at in range(0, len(data) - MATCH + 1, STRETCH):
        part = data[at:at + STRETCH + MATCH - 1]
        eight, count = padded(part), len(part) - GRAM + 1
        grams = eight[:count] * FACTORS[0]
        for k in range(1, GRAM // 8):
            grams += eight[8 * k:8 * k + count] * FACTORS[k]
        grams = mix(grams)
        # The position in the low half makes the leftmost of equal grams win.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
        width = 1
        while 2 * width <= SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (SPAN - width)], least[SPAN - width:])
        sample = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(sample, prepend=-1))
        last = np.append(first[1:], len(sample)) - 1
        for column, values in zip(out, (first + at, last + at, sample[first] + at,
                                        grams[sample[first]]), strict=True):
            column.append(values)
    return tuple(np.concatenate(column) if column else np.zeros(0, dtype=np.int64)
                 for column in out)


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of all documents: ``gram``, ``whole`` (hash of all bytes that
    the run's matches cover), ``doc_id``, ``version``, ``first``, ``last``,
    ``sample`` and ``again`` for runs that an earlier document of the same
    slice holds too."""
    names = ["gram", "whole", "doc_id", "version", "first", "last", "sample", "again"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            data, offsets = utf8(part.column("text"))
            first, last, sample, gram = sampled_runs(data)
            # Matches do not cross documents: cut runs where those end.
            row = np.searchsorted(offsets, first, "right") - 1
            cut = last >= offsets[row + 1]
            while cut.any():
                edge = offsets[row[cut] + 1]
                first, last = np.append(first, edge), np.append(last, last[cut])
                last[:len(cut)][cut] = edge - 1
                sample, gram = np.append(sample, sample[cut]), np.append(gram, gram[cut])
                row = np.searchsorted(offsets, first, "right") - 1
                cut = last >= offsets[row + 1]
            last = np.minimum(last, offsets[row + 1] - MATCH)
            good = last >= first
            first, last, sample, gram, row = (x[good] for x in (first, last, sample, gram, row))
            whole = hash_spans(data, first, last - first + MATCH) ^ mix(
                (sample - first).astype(np.uint64))
            ids, version = (part.column(n).to_numpy()[row] for n in ("doc_id", "version"))
            first, last, sample = (x - offsets[row] for x in (first, last, sample))
            order = np.lexsort((first, version, ids, whole))
            again = np.zeros(len(order), dtype=bool)
            again[order[1:]] = whole[order[1:]] == whole[order[:-1]]
            # Those need no comparison; any bucket will do.
            gram = np.where(again, mix(gram ^ ids.astype(np.uint64)), gram)
            # A repeated row is no earlier document: its runs count once.
            once = np.ones(len(order), dtype=bool)
            once[order[1:]] = np.any([x[order[1:]] != x[order[:-1]]
                                      for x in (whole, ids, version, first)], axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[once]) for x in (
                    gram.view(np.int64), whole.view(np.int64), ids, version,
                    *(x.astype(np.int32) for x in (first, last, sample)), again)], names)

    return docs.mapInArrow(scan, "gram long, whole long, doc_id long, version long, first int, "
                                 "last int, sample int, again boolean")


def classes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts rows of bytes: each row's rank, and for each rank how many bytes
    its row has in common with the one before."""
    order = np.lexsort(strings.view(">u8").T[::-1]) if len(strings) else np.zeros(0, np.int64)
    ranked = strings[order]
    differ = np.ones((len(order), strings.shape[1] + 1), dtype=bool)
    differ[1:, :-1] = ranked[1:] != ranked[:-1]
    common = differ.argmax(1)
    common[:1] = 0
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank, common


def compare_bucket(table: pa.Table) -> pa.Table:
    """Matches in a bucket's runs that start earlier too, as ranges of bytes."""
    # A run from a divided crowd may be here for several of its buckets.
    keys = [table[n].to_numpy() for n in ("first", "version", "doc_id")]
    order = np.lexsort(keys)
    once = np.ones(len(order), dtype=bool)
    once[order[1:]] = np.any([x[order[1:]] != x[order[:-1]] for x in keys], axis=0)
    table = table if once.all() else table.filter(pa.array(once))
    ids, version, first, last, sample = (table[n].to_numpy().astype(np.int64) for n in (
        "doc_id", "version", "first", "last", "sample"))
    text = table["bytes"].combine_chunks()
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset:][:len(ids) + 1]
    data = np.frombuffer(text.buffers()[2], dtype=np.uint8)
    middle, back, ahead = offsets[:-1] + (sample - first), sample - first, last + MATCH - sample
    after = np.arange(104)
    right = np.where(after < ahead[:, None], data[np.minimum(
        middle[:, None] + after, len(data) - 1)], 0).astype(np.uint8)
    before = np.arange(72)
    left = np.where(before < back[:, None], data[np.maximum(
        middle[:, None] - 1 - before, 0)], 0).astype(np.uint8)
    (right_rank, right_common), (left_rank, left_common) = classes(right), classes(left)
    found = []
    for distance in range(SPAN):
        live = np.flatnonzero((distance <= back) & (distance >= sample - last))
        if len(live) < 2:
            continue
        # Same bytes before the sample and after it: the same match.
        one = np.cumsum(left_common < distance)[left_rank[live]]
        two = np.cumsum(right_common < MATCH - distance)[right_rank[live]]
        order = np.lexsort((sample[live], version[live], ids[live], two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        again = live[order[1:][same]]
        found.append((ids[again], version[again], sample[again] - distance))
    ids, version, begin = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.zeros((3, 0), np.int64))
    # Neighbouring matches make one range.
    order = np.lexsort((begin, version, ids))
    ids, version, begin = ids[order], version[order], begin[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = ((ids[1:] != ids[:-1]) | (version[1:] != version[:-1])
               | (begin[1:] > begin[:-1] + 1))
    ends = np.append(np.flatnonzero(new)[1:], len(ids)) - 1 if len(ids) else ids
    return pa.table({"doc_id": pa.array(ids[new]), "version": pa.array(version[new]),
                     "begin": pa.array(begin[new].astype(np.int32)),
                     "end": pa.array((begin[ends] + MATCH).astype(np.int32))})


def divide_crowds(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs with new ``gram`` values that at most ``CROWD`` share, and the
    repeated ranges among those that cannot be told apart.

    A match has its sample ``low`` to ``high`` bytes after its start.  Halving
    that range makes the bytes that all its matches cover longer, so each run
    goes to one bucket for each half, keyed by these bytes.  Equal matches
    always meet; runs that are alone in a bucket need no comparison.
    """
    into, half = F.col("sample") - F.col("first"), F.shiftright(F.col("low") + F.col("high"), 1)
    shared = F.substring("bytes", into - F.col("low") + 1, F.col("low") - F.col("high") + MATCH)
    names, small = runs.columns, []
    runs = runs.withColumns({"low": F.lit(0), "high": F.lit(SPAN - 1)})
    for _ in range((SPAN - 1).bit_length()):
        halves = F.array(F.struct("low", half.alias("high")),
                         F.struct((half + 1).alias("low"), "high"))
        runs = runs.withColumn("half", F.explode(halves)).withColumns(
            {"low": F.col("half.low"), "high": F.col("half.high")}).where(
            (F.col("low") <= F.col("high")) & (F.col("low") <= into)
            & (F.col("high") >= F.col("sample") - F.col("last")))
        runs = runs.withColumn("gram", F.xxhash64("low", "high", shared))
        runs = stored(runs.select(*names, "low", "high", F.count("*").over(
            Window.partitionBy("gram")).alias("size")).where("size > 1"), "crowded-runs")
        small.append(runs.where(F.col("size") <= CROWD).select(*names))
        runs = runs.where(F.col("size") > CROWD).drop("size")
        if runs.isEmpty():
            break
    # What is left after all halvings shares a whole match.
    begin = F.col("sample") - F.col("low")
    place = F.row_number().over(Window.partitionBy("gram").orderBy("doc_id", "version", "begin"))
    same = runs.select("gram", "doc_id", "version", begin.alias("begin")).withColumn(
        "place", place).where("place > 1")
    return reduce(DataFrame.unionByName, small), same.select(
        "doc_id", "version", "begin", (F.col("begin") + MATCH).alias("end"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``begin`` and ``end`` of bytes covered by a
    match that starts earlier too; ranges may overlap."""
    by_gram = Window.partitionBy("gram")
    by_whole = Window.partitionBy("gram", "whole").orderBy("doc_id", "version", "first")
    # Runs of repeated rows tie; the first of them stands for all.
    runs = find_runs(docs).repartition("gram").withColumns({
        "rank": F.rank().over(by_whole), "place": F.row_number().over(by_whole)}).where(
        "place = rank").withColumn("again", F.col("again") | (F.col("rank") > 1)).drop(
        "rank", "place")
    runs = runs.withColumn("different", F.count_if(~F.col("again")).over(by_gram))
    runs = runs.where("again or different > 1").withColumn(
        "crowded", ~F.col("again") & (F.col("different") > CROWD))
    runs = stored(runs.drop("whole", "different"), "match-runs")
    known = runs.where("again").select("doc_id", "version", F.col("first").alias("begin"),
                                       (F.col("last") + MATCH).alias("end"))
    open_runs, crowded = runs.where("not again and not crowded"), runs.where("crowded")

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            data, offsets = utf8(part.column("text"))
            lists = part.column("runs")
            row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            gram, first, last, sample = lists.flatten().flatten()
            begin = offsets[row] + first.to_numpy()
            size = last.to_numpy() - first.to_numpy() + MATCH
            ends = np.cumsum(size)
            spots = np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            quotes = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(
                np.append(0, ends).astype(np.int32).tobytes()), pa.py_buffer(data[spots])])
            yield pa.RecordBatch.from_arrays(
                [gram, *(pa.array(part.column(n).to_numpy()[row]) for n in ("doc_id", "version")),
                 first, last, sample, quotes],
                ["gram", "doc_id", "version", "first", "last", "sample", "bytes"])

    def quoted(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("doc_id", "version").agg(F.collect_list(
            F.struct("gram", "first", "last", "sample")).alias("runs"))
        return docs.join(wanted, ["doc_id", "version"]).dropDuplicates(
            ["doc_id", "version"]).mapInArrow(quote, "gram long, doc_id long, version long, "
                                                     "first int, last int, sample int, bytes binary")

    quotes, size = quoted(open_runs), open_runs.count()
    if not crowded.isEmpty():
        divided, same = divide_crowds(quoted(crowded))
        quotes, size = quotes.unionByName(divided), size + divided.count()
        known = known.unionByName(same)
    buckets = -(-size // BUCKET_ROWS) or 1
    found = quotes.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket")).applyInArrow(
        compare_bucket, "doc_id long, version long, begin int, end int")
    return known.unionByName(stored(found, "match-ranges"))


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Removed bytes without those of characters that lose only a part."""
    if not len(data):
        return gone
    begins = (data & 0xC0) != 0x80
    begins[0] = True
    stays = np.add.reduceat(~gone, np.flatnonzero(begins), dtype=np.int64) > 0
    return ~stays[np.cumsum(begins) - 1]


def remove_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """Removes every byte that a ``MATCH``-byte string covers which also starts
    earlier: in a document with a smaller id, or earlier in the same one.

    Texts are taken as UTF-8 bytes and matches never cross documents.  Strings
    are judged on the input, so overlapping matches all count.  ``characters``
    spares characters of which a match covers only some bytes.  Needs
    ``doc_id`` and ``text``; other columns are ignored.  Rows that repeat both
    are one document: they are no repeats of each other, and each gets what the
    document would get alone.  Rows that share only the id are documents of
    their own, in the order of ``version``.  A null text is empty, texts
    shorter than ``MATCH`` stay whole, and an empty table gives an empty
    result.  Returns ``doc_id``, ``version`` (the text's ``xxhash64``),
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``,
    the number of removed stretches.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    ranges = repeated_ranges(docs).groupBy("doc_id", "version").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            data, offsets = utf8(part.column("text"))
            rows = np.arange(part.num_rows)
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            for name, step in (("begins", 1), ("ends", -1)):
                lists = part.column(name)
                row = np.repeat(rows, lists.value_lengths().fill_null(0).to_numpy())
                np.add.at(edges, offsets[row] + lists.flatten().to_numpy(), step)
            gone = np.cumsum(edges)[:-1] > 0
            gone = whole_characters(data, gone) if characters else gone
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            begins[starts] = gone[starts]
            removed, spans = (np.diff(np.append(0, np.cumsum(marks))[offsets])
                              for marks in (gone, begins))
            size = np.diff(offsets)
            kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(
                np.append(0, np.cumsum(size - removed)).astype(np.int32).tobytes()),
                pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), kept,
                 *map(pa.array, (size, removed, spans))],
                ["doc_id", "version", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(ranges, ["doc_id", "version"], "left").mapInArrow(
        cut, "doc_id long, version long, kept binary, n_bytes long, n_removed long, n_spans long")
