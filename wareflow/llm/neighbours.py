"""Nearest neighbours by counting collisions in sorted projections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
THRESHOLD = 0.8  # share of projections in which a vector must fall near the query
START = 1.0  # half width of the first windows, in lengths of the longest vector
WIDEN = 1.1  # growth of the windows from one round to the next
VERIFIED = 0.22  # share of a block's vectors after which the windows stop growing
LEAST = 16  # but at least so many vectors for each neighbour wanted
BLOCK = 16_384
QUERY_BLOCK = 4096


class CollisionIndex:
    """Vectors sorted along random directions.

    Inner products turn into distances by one more component that gives all
    vectors the length of the longest.  A query's windows, one around its
    projection in each sorted array, grow together; this re-hashes all vectors
    into wider buckets without a new table.  Vectors that fall into enough
    windows are compared exactly.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        lengths = (vectors ** 2).sum(1)
        self.vectors = vectors
        self.directions = rng.normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        fill = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        places = np.concatenate([vectors, fill[:, None]], 1) @ self.directions
        order = places.argsort(0)
        self.places = np.take_along_axis(places, order, 0).T.copy()
        self.ranks = np.empty(self.places.shape, dtype=np.uint16)
        np.put_along_axis(self.ranks, order.T, np.arange(len(vectors), dtype=np.uint16)[None], 1)
        self.length = float(np.sqrt(lengths.max()))

    def search(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query the indexes of the vectors to compare it with: at
        least ``wanted`` of them, or all."""
        count = len(self.vectors)
        enough = min(count, max(LEAST * wanted, int(VERIFIED * count)))
        scale = self.length / np.maximum(np.sqrt((queries ** 2).sum(1)), 1e-300)
        centres = (queries * scale[:, None]) @ self.directions[:-1]
        active, half = np.arange(len(queries)), START * self.length
        out = [None] * len(queries)
        while len(active):
            ends = [np.searchsorted(p, [c - half, c + half])
                    for p, c in zip(self.places, centres[active].T, strict=True)]
            low, high = np.stack(ends, 1).astype(np.uint16)
            for i, first, width in zip(active, low.T, (high - low).T, strict=True):
                # A rank is in the window if its distance from the window's
                # first rank, taken without sign, is less than the width.
                inside = self.ranks - first[:, None] < width[:, None]
                hits = np.add.reduce(inside.view(np.uint8), 0, dtype=np.uint8)
                found = np.flatnonzero(hits >= THRESHOLD * PROJECTIONS)
                if len(found) >= enough:
                    out[i] = found
            active = np.array([i for i in active if out[i] is None], dtype=int)
            half *= WIDEN
        return out


def nearest_in_block(block: pa.Table, wanted: int) -> pa.Table:
    """Neighbours of a block's queries among its other rows, best first."""
    ids = block["vec_id"].to_numpy()
    vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    asks = block["is_query"].to_numpy(zero_copy_only=False)
    queries, query_ids, vectors, ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
    columns = [[], [], []]
    if len(ids) and len(query_ids):
        found = CollisionIndex(vectors).search(queries, wanted + 1)
        for query, query_id, near in zip(queries, query_ids, found, strict=True):
            near = near[ids[near] != query_id]
            score = vectors[near] @ query
            if len(near) > wanted:
                worst = np.partition(score, -wanted)[-wanted]
                near = near[score >= worst - 1e-9 * (1 + abs(worst))]
            # Row by row, so that equal vectors get equal scores.
            score = (vectors[near] * query).sum(1)
            best = np.lexsort((ids[near], -score))[:wanted]
            for column, values in zip(columns, (np.full(len(best), query_id), ids[near[best]],
                                                score[best]), strict=True):
                column.append(values)
    query_id, vec_id, score = (np.concatenate(c) if c else np.zeros(0) for c in columns)
    return pa.table({"query_id": pa.array(query_id.astype(np.int64)),
                     "vec_id": pa.array(vec_id.astype(np.int64)), "score": pa.array(score)})


def nearest_vectors(embeddings: DataFrame, every: int = 20, wanted: int = 20) -> DataFrame:
    """The rows with the largest inner product for each row whose id is
    divisible by ``every``, a row itself left out.

    Rows are dealt into blocks of about ``BLOCK`` vectors, each with an index
    of its own, and every block answers all queries, ``QUERY_BLOCK`` at a time.
    Ties go to the smaller id.  Needs ``vec_id`` and ``embedding``; other
    columns are ignored.  Vectors that are null, empty or all zero, or hold a
    null or a value that is not finite, take no part; vectors of different
    length are not compared, and rows with an id that repeats a query's are not
    its neighbours.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; an empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn(
        "length", F.size("vector"))
    asked = F.col("vec_id") % every == 0
    count, queries = rows.agg(F.count("*"), F.count_if(asked)).first()
    blocks, query_blocks = -(-count // BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1

    def deal(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every_one(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored_rows = rows.withColumns({"is_query": F.lit(False), "block": deal(blocks),
                                    "query_block": every_one(query_blocks)})
    asking = rows.where(asked).dropDuplicates(["vec_id"]).withColumns({
        "is_query": F.lit(True), "query_block": deal(query_blocks), "block": every_one(blocks)})
    found = stored_rows.unionByName(asking).groupBy("length", "block", "query_block").applyInArrow(
        lambda table: nearest_in_block(table, wanted), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
