"""Ranked lexical search that reads only as much of the term lists as it must."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.shingles import BINS, bin_of
from wareflow.llm.tables import stored
from wareflow.llm.words import slices, split_words

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
STEP = 4  # how far impacts fall from one round of reading to the next
SHARD_ENTRIES = 1 << 21
TEAM_ITEMS = 1 << 10


def term_counts(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text its number of terms, its distinct terms as hashes, and how
    often each occurs; ``wanted`` marks the bins of the terms to keep."""
    words = split_words(column, lower=True, breaks=IS_BREAK)
    total = np.bincount(words.row, minlength=len(column))[:len(column)]
    term, row = words.hash, words.row
    if wanted is not None:
        kept = wanted[bin_of(term)]
        term, row = term[kept], row[kept]
    order = np.lexsort((term, row))
    term, row = term[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(row)))
    bounds = pa.array(np.searchsorted(row[new], np.arange(len(column) + 1)).astype(np.int32))
    return (total, pa.ListArray.from_arrays(bounds, pa.array(term[new].view(np.int64))),
            pa.ListArray.from_arrays(bounds, pa.array(times)))


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` of every distinct term of each item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), term_counts(part.column("text"))[1]], ["item_id", "terms"])

    texts = queries.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    kind = texts.schema["item_id"].dataType.simpleString()
    return stored(texts.mapInArrow(split, f"item_id {kind}, terms array<long>").select(
        "item_id", F.explode("terms").alias("term")), "query-terms")


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (unique), ``n`` and the occurrences of query terms."""
    # One mark for each of a fixed number of bins tells which terms may be asked for.
    marks = np.zeros(BINS, dtype=bool)
    bins = terms.select(F.shiftrightunsigned("term", 44).cast("int").alias("bin")).distinct()
    marks[bins.toArrow()["bin"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            total, held, times = term_counts(part.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total), held, times],
                                             ["doc_id", "n", "terms", "times"])

    counted = docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n long, terms array<long>, times array<long>")
    return stored(counted.withColumn("row", F.monotonically_increasing_id()), "term-counts")


def search_lists(lists: pa.Table, items: pa.Table, wanted: int) -> pa.Table:
    """The best documents of one shard for each item of one team."""
    term, impact = lists["term"].to_numpy(), lists["impact"].to_numpy()
    order = np.lexsort((-impact, term))
    term, impact = term[order], impact[order]
    rows, first, place = np.unique(lists["row"].to_numpy()[order], return_index=True, return_inverse=True)
    doc_ids, out = lists["doc_id"].to_numpy()[order][first], []
    asked, items = items["term"].to_numpy(), items["item_id"].combine_chunks().dictionary_encode()
    owner = items.indices.to_numpy()
    begin, end = np.searchsorted(term, asked), np.searchsorted(term, asked, "right")
    for item in range(len(items.dictionary)):
        own = np.flatnonzero((owner == item) & (end > begin))
        if len(own):
            docs, scores = read_by_impact(place, impact, begin[own], end[own], len(rows), wanted)
            best = np.lexsort((rows[docs], doc_ids[docs], -scores))[:wanted]
            out.append((np.full(len(best), item), rows[docs[best]], doc_ids[docs[best]], scores[best]))
    item, row, doc_id, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (
        [np.zeros(0, dtype=np.int64)] * 4)
    return pa.table({"item_id": items.dictionary.take(pa.array(item)), "row": row, "doc_id": doc_id,
                     "score": score})


def read_by_impact(place: np.ndarray, impact: np.ndarray, begin: np.ndarray, end: np.ndarray,
                   count: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``wanted`` best, ties included, and their
    scores.  List i holds entries ``begin[i]`` to ``end[i]``, highest impact first.

    What was read gives each document's lowest possible score; each list not read
    to its end can still add its next impact, which gives the highest.
    """
    lowest, at, falling = np.zeros(count, dtype=np.int64), begin.copy(), -impact
    while True:
        ahead = np.where(at < end, impact[np.minimum(at, end - 1)], 0)
        floor = ahead.max() // STEP
        to = np.array([a + np.searchsorted(falling[a:b], -floor, "right")
                       for a, b in zip(at, end, strict=True)])
        read = np.concatenate([np.arange(a, b) for a, b in zip(at, to, strict=True)])
        np.add.at(lowest, place[read], impact[read])
        at = to
        left = np.where(at < end, impact[np.minimum(at, end - 1)], 0)
        seen = np.flatnonzero(lowest)
        bar = np.partition(lowest[seen], -wanted)[-wanted] if len(seen) >= wanted else 0
        if left.any() and left.sum() >= bar:
            continue  # a document not met so far may still get in
        highest = lowest + left.sum()
        for a, b, more in zip(begin, at, left, strict=True):
            if more:
                highest[place[a:b]] -= more
        live = seen[highest[seen] >= bar]
        if (highest[live] == lowest[live]).all():
            return live, lowest[live]


def ranked_search(docs: DataFrame, queries: DataFrame, wanted: int = 50) -> DataFrame:
    """The ``wanted`` documents with the highest score for each query item.

    A document's score adds up, over the item's distinct terms, a weight that
    falls with the number of documents holding the term, times a share that
    rises with its occurrences and falls with the document's length.

    Documents are dealt into shards, each with a list of documents for every
    term, sorted by what the term adds to their scores.  An item's lists are read
    from the top, side by side, until members, order and scores of the shard's
    best are certain; the best of all shards are the result, which is exact.

    Needs ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the queries; other columns are ignored.  Only A-Z are lower-cased.  Null
    texts and texts without terms match nothing; documents that repeat an id are
    ranked on their own; of items that repeat an id the smallest text stands.
    Ties go to the smaller ``doc_id``.  Empty tables give an empty result.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    """
    terms = query_terms(queries)
    counted = count_terms(docs, terms)
    size = F.size("terms").cast("long")
    documents, length, entries = counted.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(size)).first()
    shards = 1 + (entries or 0) // SHARD_ENTRIES
    teams = 1 + terms.select("item_id").distinct().count() // TEAM_ITEMS
    terms = terms.withColumn("team", F.pmod(F.xxhash64("item_id"), F.lit(teams)).cast("int"))

    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    weights = stored(terms.select("team", "term").distinct().join(held, "term").select(
        "team", "term", weight.alias("weight")), "term-weights")
    middle = f"(50 + (50L * n * {documents}L) div {length or 1}L)"
    impact = F.expr(f"weight * ((1000000000L * times) div (1000L * times + 20L * {middle}))")
    lists = counted.select("row", "doc_id", "n", F.explode(F.arrays_zip("terms", "times")).alias("e"))
    lists = lists.select("row", "doc_id", "n", F.col("e.terms").alias("term"), "e.times").join(
        weights, "term").select("team", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"),
                                "term", "row", "doc_id", impact.alias("impact")).where("impact > 0")
    asking = terms.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    kind = terms.schema["item_id"].dataType.simpleString()
    found = lists.groupBy("shard", "team").cogroup(asking.groupBy("shard", "team")).applyInArrow(
        lambda left, right: search_lists(left, right, wanted),
        f"item_id {kind}, row long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted).select(
        "item_id", "rank", "doc_id", "score")
