"""Near-duplicate documents: a Jaccard join of word n-grams on prefix trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.components import connected_components, label_documents
from wareflow.llm.linking import linked_in_groups
from wareflow.llm.shingles import BINS, PART, Sets, bin_of, shingle_sets
from wareflow.llm.tables import stored
from wareflow.llm.words import slices

WORDS = 16  # 64-bit words of a set's parities
SHARE = 20  # linked sets share one in so many of their n-grams early in the order


class PrefixTree:
    """Sets in one global order; sets that begin alike share their path."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.edge, self.children, self.ends = [sets[0][:0]], [[]], [[]]
        path, last = [(0, 0)], sets[0][:0]
        for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()):
            own, short = sets[i], min(len(sets[i]), len(last))
            differ = np.flatnonzero(own[:short] != last[:short])
            common = int(differ[0]) if len(differ) else short
            while path[-1][1] > common:
                low, _ = path.pop()
                above, depth = path[-1]
                if depth < common:  # the path forks inside this edge
                    fork = self._add(self.edge[low][:common - depth])
                    self.edge[low] = self.edge[low][common - depth:]
                    self.children[above][-1], self.children[fork] = fork, [low]
                    path.append((fork, common))
            if common < len(own):
                new = self._add(own[common:])
                self.children[path[-1][0]].append(new)
                path.append((new, len(own)))
            self.ends[path[-1][0]].append(i)
            last = own
        # Fewest n-grams of a set below each node, and most that still follow.
        self.smallest, self.rest = [2 ** 31] * len(self.edge), [0] * len(self.edge)
        order, depth = [0], {0: 0}
        for node in order:
            for child in self.children[node]:
                depth[child] = depth[node] + len(self.edge[child])
                order.append(child)
        for node in reversed(order):
            if self.ends[node]:
                self.smallest[node] = depth[node]
            for child in self.children[node]:
                self.smallest[node] = min(self.smallest[node], self.smallest[child])
                self.rest[node] = max(self.rest[node], self.rest[child] + len(self.edge[child]))

    def _add(self, edge: np.ndarray) -> int:
        self.edge.append(edge)
        self.children.append([])
        self.ends.append([])
        return len(self.edge) - 1

    def similar(self, own: np.ndarray, present: np.ndarray, percent: int) -> list[int]:
        """Sets with a Jaccard similarity of ``percent`` or more to ``own``,
        whose members ``present`` marks.  A path's overlap is counted once for
        all sets below it; a subtree is left when even its longest rest can't
        reach the overlap that its smallest set needs."""
        size, found, stack = len(own), [], [(0, 0)]
        while stack:
            node, overlap = stack.pop()
            edge = self.edge[node]
            if len(edge):
                overlap += int(np.count_nonzero(present[edge]))
                left = size - int(np.searchsorted(own, edge[-1], "right"))
            else:
                left = size
            most = overlap + min(self.rest[node], left)
            if most * (100 + percent) < percent * (size + self.smallest[node]):
                continue
            for i in self.ends[node]:
                if 100 * overlap >= percent * (size + len(self.sets[i]) - overlap):
                    found.append(i)
            stack.extend((child, overlap) for child in self.children[node])
        return found


def ordered(sets: Sets, common: np.ndarray) -> np.ndarray:
    """Indexes of all n-grams, set by set, those in rare bins first."""
    row = np.repeat(np.arange(len(sets.key)), sets.sizes())
    return np.lexsort((sets.grams, common[bin_of(sets.grams)], row))


def describe_sets(docs: DataFrame, length: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, the ``key`` and ``size`` of its set; and how many sets have
    an n-gram in each of ``BINS`` bins, which gives the global order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, common, nothing = ["doc_id", "key", "size", "part", "bins"], \
            np.zeros(BINS, dtype=np.uint32), pa.nulls
        for part in slices(batches, "text"):
            sets, n = shingle_sets(part.column("text"), length), part.num_rows
            common += np.bincount(bin_of(sets.grams), minlength=BINS).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets.key.view(np.int64)), pa.array(sets.sizes()),
                 nothing(n, pa.int32()), nothing(n, pa.binary())], names)
        counts = common.reshape(-1, PART)
        used = np.flatnonzero(counts.any(1))
        yield pa.RecordBatch.from_arrays(
            [*(nothing(len(used), pa.int64()) for _ in range(3)), pa.array(used, pa.int32()),
             pa.array([counts[i].tobytes() for i in used], pa.binary())], names)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_py(), dtype=np.uint32).astype(np.uint64)
                    for row in table["bins"])
        total = np.minimum(total, 2 ** 32 - 1).astype(np.uint32)
        return pa.table({"part": table["part"][:1], "bins": pa.array([total.tobytes()])})

    both = stored(docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, key long, size long, part int, bins binary"), "set-keys")
    counts = both.where("part is not null").select("part", "bins", (F.rand(1) * 64).cast(
        "int").alias("group"))
    for keys in (["part", "group"], ["part"]):  # no task adds up more than a few arrays
        counts = counts.groupBy(*keys).applyInArrow(add, "part int, bins binary").withColumn(
            "group", F.lit(0))
    common = np.zeros((BINS // PART, PART), dtype=np.uint32)
    for row in counts.select("part", "bins").collect():
        common[row.part] = np.frombuffer(row.bins, dtype=np.uint32)
    return both.where("part is null").select("doc_id", "key", "size"), common.ravel()


def candidate_clusters(docs: DataFrame, shared, length: int, percent: int) -> DataFrame:
    """``key`` and ``cluster`` of sets that may be linked; links never cross
    clusters.

    Each set offers the first n-grams in the global order: as many as leave too
    few for a link behind them, and some more.  Two linked sets then share at
    least one in ``SHARE`` of their n-grams among those offered.  Sets that
    share too few with sets of similar size drop out, and the others cluster
    along them.
    """
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), length)
            size = sets.sizes()
            _, first = np.unique(sets.key, return_index=True)
            chosen = np.zeros(len(size), dtype=bool)
            chosen[first] = True
            largest = -(-size * 100 // percent)
            offered = size - -(-size * percent // 100) + np.maximum(1, -(-largest // SHARE))
            row = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(row)) - sets.bounds[row]
            keep = (place < offered[row]) & chosen[row]
            grams, row = sets.grams[ordered(sets, shared.value)][keep], row[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(sets.key.view(np.int64)[row]),
                 pa.array(size[row].astype(np.int32))], ["gram", "key", "size"])

    offers = docs.select("text").mapInArrow(offer, "gram long, key long, size int")
    sharing = F.count("*").over(Window.partitionBy("gram"))
    offers = stored(offers.repartition("gram").dropDuplicates(["gram", "key"]).withColumn(
        "sets", sharing).where("sets > 1").drop("sets"), "shared-ngrams")
    # Linked sets are in the same size class or in neighbouring ones, so each
    # set meets others under its own class and the next.
    level = F.floor(F.log("size") / math.log(100 / percent) + 1e-9).cast("int")
    offers = offers.withColumn("level", F.explode(F.array(level, level + 1)))
    offers = offers.withColumn("sets", F.count("*").over(
        Window.partitionBy("gram", "level"))).where("sets > 1").drop("sets")
    needed = F.greatest(F.lit(1), F.floor(F.floor(F.first("size") * percent / 100) / SHARE))
    for _ in range(2):  # sets that drop out leave others with too few as well
        offers = stored(offers, "shared-ngrams")
        enough = offers.groupBy("key").agg(F.count_distinct("gram").alias("shared"),
                                           needed.alias("needed")).where("shared >= needed")
        offers = offers.join(enough.select("key"), "key").withColumn("sets", F.count("*").over(
            Window.partitionBy("gram", "level"))).where("sets > 1").drop("sets")
    offers = stored(offers.select("gram", "level", "key"), "shared-ngrams")
    lowest = offers.groupBy("gram", "level").agg(F.min("key").alias("a"))
    clusters = connected_components(
        offers.join(lowest, ["gram", "level"]).select("a", F.col("key").alias("b")))
    return clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster")).union(
        clusters.select("component", "component").distinct())


def parities(sets: Sets) -> np.ndarray:
    """For each set and each of 64 * ``WORDS`` bits, whether an odd number of
    n-grams falls on the bit.  Sets differ in at least as many n-grams as bits."""
    bits = np.zeros(len(sets.key) * WORDS, dtype=np.uint64)
    row = np.repeat(np.arange(len(sets.key)), sets.sizes())
    word = row * WORDS + ((sets.grams >> np.uint64(6)) % np.uint64(WORDS)).astype(np.int64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (sets.grams & np.uint64(63)))
    return bits.reshape(-1, WORDS)


def by_parities(percent: int):
    """Finds rows that may be similar; none that is similar is missed."""
    def compare(table: pa.Table):
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, WORDS)
        size = table["size"].to_numpy()

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own, sizes = size[i], size[others]
            out = 100 * np.minimum(own, sizes) >= percent * np.maximum(own, sizes)
            near = others[out]
            differ = np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64)
            out[out] = differ * (100 + percent) <= (100 - percent) * (own + size[near])
            return out
        return similar
    return compare


def on_trees(percent: int):
    """Compares whole sets on a prefix tree of those that may be similar."""
    likely = by_parities(percent)

    def compare(table: pa.Table):
        grams = table["grams"].combine_chunks()
        bounds = grams.offsets.to_numpy()
        _, dense = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        # N-grams get numbers by how many of these sets hold them, the most common
        # first, so that similar sets share long paths.
        rank = np.empty(dense.max(initial=-1) + 1, dtype=np.int64)
        rank[np.argsort(-np.bincount(dense), kind="stable")] = np.arange(len(rank))
        bounds, numbers = bounds - bounds[0], rank[dense]
        sets = [np.sort(numbers[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        may_be, present = likely(table), np.zeros(len(rank), dtype=bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            out = may_be(i, others)
            chosen = np.flatnonzero(out)
            if len(chosen):
                present[sets[i]] = True
                found = PrefixTree([sets[j] for j in others[chosen]]).similar(sets[i], present, percent)
                present[sets[i]] = out[chosen] = False
                out[chosen[found]] = True
            return out
        return similar
    return compare


def similar_documents(docs: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """Groups documents that a chain of similar ones connects.

    Two documents are linked when their sets of ``length``-word runs, lower
    case, have a Jaccard similarity of at least ``percent`` / 100.  Equal sets
    are compared once.  Sets that share rare n-grams form clusters, which the
    parities of their n-grams divide into likely copies; these are joined on
    prefix trees.  Sets already connected are not compared again, so the work
    grows with a group of near copies and not with its square.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A text with
    fewer words than ``length`` is one run; a null text or one without words
    has size 0 and is linked with nothing.  Repeated rows are equal documents,
    and an empty table gives an empty result.  Returns ``doc_id``, ``size`` of
    its set and ``component_id``, the smallest id connected with it.
    """
    spark = docs.sparkSession
    described, common = describe_sets(docs, length)
    shared = spark.sparkContext.broadcast(common)
    clusters = stored(candidate_clusters(docs, shared, length, percent), "set-clusters")
    keys = described.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    chosen = clusters.withColumnRenamed("cluster", "group").join(keys, "key")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), length)
            grams = pa.ListArray.from_arrays(pa.array(sets.bounds.astype(np.int32)),
                                             pa.array(sets.grams.view(np.int64)))
            bits = pa.ListArray.from_arrays(
                pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * WORDS),
                pa.array(parities(sets).ravel().view(np.int64)))
            # An id that repeats may have brought another row's text.
            own = sets.key.view(np.int64) == part.column("key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [part.column("group"), part.column("key"), pa.array(sets.sizes()), bits, grams],
                ["group", "key", "size", "bits", "grams"]).filter(pa.array(own))

    sets = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "key", "group").mapInArrow(
        sets_of, "group long, key long, size long, bits array<long>, grams array<long>")
    sets = stored(sets.dropDuplicates(["key"]), "candidate-sets")
    likely = connected_components(linked_in_groups(
        sets.drop("grams"), F.lit(1 << 9), by_parities(percent)))
    likely = likely.select(F.col("node").alias("key"), F.col("component").alias("group")).union(
        likely.select("component", "component").distinct())
    links = linked_in_groups(sets.drop("group").join(likely, "key"), F.col("size") + 64, on_trees(percent))
    return label_documents(described, connected_components(links))
