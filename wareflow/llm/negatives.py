"""Hard negatives for contrastive training, found through zone maps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.tables import stored

BLOCK = 8192
ANCHOR_BLOCKS = 32  # consecutive blocks whose anchors are searched for together
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
ZONES = 1024  # zone maps looked through in one task
EXACT = 2.0 ** 53  # doubles hold all smaller integers
LOWEST, HIGHEST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row's grid cell on the Hilbert curve.

    From the largest bit down, a set bit mirrors the first axis within the
    cell and a clear one swaps it with the bit's axis; this turns every
    sub-cube so that the curve enters it where it left the last one.
    """
    x = cells.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for axis in range(len(x)):
            high = (x[axis] >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(high, np.uint64(0), (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, 0, -1):
        high = (x[-1] >> np.uint64(bit)) & np.uint64(1) == 1
        turn ^= np.where(high, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | (axis >> np.uint64(bit)) & np.uint64(1)
    return key.view(np.int64)


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(rows, -1) if rows else np.zeros((0, 0), np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    largest = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each vector with any vector whose
    components lie between ``low`` and ``high``."""
    ends = np.stack([vectors * low, vectors * high])
    return ends.min(0).sum(1), ends.max(0).sum(1)


def on_curve(rows: DataFrame) -> DataFrame:
    """Adds ``curve``: the place on a Hilbert curve through the components that
    vary most, each cut into cells of equal width around its mean."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch["length"].to_numpy()):
                part = batch.filter(pa.array(batch["length"].to_numpy() == size))
                v = matrix(part["vector"], part.num_rows).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, x)) for x in (size, part.num_rows)]
                    + [pa.array(np.arange(size)), pa.array(v.sum(0)), pa.array((v ** 2).sum(0))],
                    ["length", "rows", "axis", "total", "squares"])

    mean = F.sum("total") / F.sum("rows")
    spread = F.sqrt(F.greatest(F.sum("squares") / F.sum("rows") - mean * mean, F.lit(0.0)))
    axes = rows.select("length", "vector").mapInArrow(
        add_up, "length long, rows long, axis long, total double, squares double")
    axes = axes.groupBy("length", "axis").agg(mean.alias("mean"), spread.alias("spread"))
    widest = Window.partitionBy("length").orderBy(F.desc("spread"), "axis")
    grids = {}
    for r in axes.withColumn("n", F.row_number().over(widest)).where(
            F.col("n") <= CURVE_DIMENSIONS).orderBy("length", "n").toLocalIterator():
        grids.setdefault(r.length, []).append((r.axis, r["mean"], r.spread or 1.0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, curve = batch["length"].to_numpy(), np.zeros(batch.num_rows, dtype=np.int64)
            for size in np.unique(length[length > 0]):
                chosen = length == size
                vectors = matrix(batch.filter(pa.array(chosen))["vector"], int(chosen.sum()))
                axis, centre, width = (np.array(x) for x in zip(*grids[size], strict=True))
                cells = (vectors[:, axis.astype(int)] - centre) / width * 4 + (1 << CURVE_BITS - 1)
                curve[chosen] = hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield batch.append_column("curve", pa.array(curve))

    return rows.mapInArrow(place, "vec_id long, label long, length long, vector array<long>, curve long")


def summarize(table: pa.Table, every: int, wanted: int) -> pa.Table:
    """A block's zone map, and its anchors with the score of their last positive
    so far, counting this block's rows only."""
    ids, v = table["vec_id"].to_numpy(), matrix(table["vector"], table.num_rows)
    asking = np.flatnonzero(ids % every == 0)
    least = np.full(len(asking), LOWEST)
    if len(ids) > wanted:
        for rows in np.array_split(np.arange(len(asking)), 1 + len(asking) // 512):
            score = products(v[asking[rows]], v)
            score[np.arange(len(rows)), asking[rows]] = LOWEST
            least[rows] = np.partition(score, -wanted, axis=1)[:, -wanted]
    none = [None] * len(asking)
    vectors = pa.list_(pa.int64())
    return pa.table({
        **{n: pa.repeat(table[n][0], 1 + len(asking)) for n in ("length", "label", "block", "team")},
        "vec_id": pa.array([None, *ids[asking]], pa.int64()),
        "least": pa.array([None, *least], pa.int64()),
        "vector": pa.array([None, *v[asking]], vectors),
        "low": pa.array([v.min(0), *none], vectors), "high": pa.array([v.max(0), *none], vectors)})


def choose_blocks(table: pa.Table) -> pa.Table:
    """The blocks whose zone maps let some anchor find a row in its windows."""
    anchors, zones = (table.filter(pa.array(x)) for x in _sides(table))
    needed = np.zeros(zones.num_rows, dtype=bool)
    if anchors.num_rows and zones.num_rows:
        v, least, most = _asked(anchors)
        low, high = (matrix(zones[n], zones.num_rows) for n in ("low", "high"))
        for i in range(zones.num_rows):
            fewest, largest = bounds(v, low[i], high[i])
            needed[i] = ((largest >= least) & (fewest <= most)).any()
    return zones.select(["team", "block"]).filter(pa.array(needed))


def search_block(table: pa.Table, wanted: int) -> pa.Table:
    """A block's best rows in each window of the anchors that may find one there."""
    anchors, rows = (table.filter(pa.array(x)) for x in _sides(table))
    out = []
    if anchors.num_rows and rows.num_rows:
        v, least, most = _asked(anchors)
        stock, ids = matrix(rows["vector"], rows.num_rows), rows["vec_id"].to_numpy()
        anchor_ids, windows = anchors["vec_id"].to_numpy(), anchors["windows"]
        fewest, largest = bounds(v, stock.min(0), stock.max(0))
        chosen = np.flatnonzero((largest >= least) & (fewest <= most))
        for part in np.array_split(chosen, 1 + len(chosen) // 512):
            for i, score in zip(part, products(v[part], stock), strict=True):
                for window in windows[i].as_py():
                    fits = (score >= window["low"]) & (score <= window["high"])
                    near = np.flatnonzero(fits & (ids != anchor_ids[i]))
                    if len(near) > wanted:
                        near = near[score[near] >= np.partition(score[near], -wanted)[-wanted]]
                    near = near[np.lexsort((ids[near], -score[near]))][:wanted]
                    out += [(anchor_ids[i], window["id"], window["high"], ids[k], score[k]) for k in near]
    columns = list(zip(*out, strict=True)) or [[]] * 5
    return pa.table(dict(zip(("anchor_id", "window_id", "high", "vec_id", "score"),
                             (pa.array(c, pa.int64()) for c in columns), strict=True)))


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    asks = table["asks"].to_numpy(zero_copy_only=False)
    return asks, ~asks


def _asked(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' vectors and the ends of all their windows together."""
    windows = [w.as_py() for w in anchors["windows"]]
    return (matrix(anchors["vector"], anchors.num_rows),
            np.array([min(x["low"] for x in w) for w in windows]),
            np.array([max(x["high"] for x in w) for w in windows]))


def search(anchors: DataFrame, zones: DataFrame, blocks: DataFrame, labels: Column,
           wanted: int) -> DataFrame:
    """The first ``wanted`` rows in each of the anchors' windows, among the blocks
    whose label stands to the anchor's (``own``) as ``labels`` says."""
    parts = 1 + zones.count() // ZONES
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    teams = anchors.select("length", F.col("label").alias("own"), "team").distinct()
    met = zones.drop("team").withColumn("part", F.pmod("block", F.lit(parts)).cast("int")).join(
        teams.withColumn("part", every), ["length", "part"]).where(labels)
    both = met.select("team", "part", "block", "low", "high", F.lit(False).alias("asks")).unionByName(
        anchors.select("team", every.alias("part"), "vector", "windows", F.lit(True).alias("asks")),
        allowMissingColumns=True)
    needed = stored(both.groupBy("team", "part").applyInArrow(
        choose_blocks, "team long, block long"), "blocks-to-read").where("block >= 0")
    read = blocks.select("block", "vec_id", "vector", F.lit(False).alias("asks")).join(needed, "block")
    asking = anchors.select("team", "vec_id", "vector", "windows", F.lit(True).alias("asks"))
    both = read.unionByName(asking.join(needed, "team"), allowMissingColumns=True)
    found = both.groupBy("team", "block").applyInArrow(
        lambda table: search_block(table, wanted),
        "anchor_id long, window_id long, high long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's positives.

    Anchors are the rows whose id is divisible by ``every``; a row's score is
    its inner product with the anchor.  The anchor's positives are its first
    rows of the same label, and a positive's negatives the first rows of other
    labels that score at least ``percent`` / 100 of the positive and no more
    than it.  Higher scores come first, ties by smaller id.  The result is exact.

    Rows of one label lie along a Hilbert curve, cut into blocks of ``BLOCK``
    rows with the least and largest value of each component.  From these follow
    the inner products that a block can hold, so anchors read only blocks in
    which they may find something; ``ANCHOR_BLOCKS`` blocks' anchors read together.

    Needs ``vec_id``, ``label`` and ``vector``, an array of integers whose inner
    products fit into 64 bits; other columns are ignored.  Rows with a null in
    any of them or inside the vector take no part, vectors of different length
    never meet, and of rows that repeat an id the one with the smallest label
    and vector stands.  An anchor without positives, and a positive without
    negatives, has no row; an empty table gives an empty result.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"),
                       F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null "
                      "and forall(vector, x -> x is not null)")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", F.size("row.vector").cast("long").alias("length"), "row.vector")
    order = ["length", "label", "curve", "vec_id"]
    line = stored(on_curve(stored(rows, "integer-vectors")).repartitionByRange(*order)
                  .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
                  "along-curve")
    # Ids rise along the curve but leave gaps between tasks; counts close them.
    task = F.shiftright("at", 33).alias("task")
    tasks = line.groupBy("length", "label", task).agg(
        F.min("at").alias("start"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("length", "label").orderBy("task")) - F.col("rows")
    tasks = tasks.select("length", "label", "task", (F.col("start") - earlier).alias("shift"))
    place = F.col("at") - F.col("shift")

    def numbered(size: int) -> Column:  # not negative, as partition pruning asks
        return F.shiftrightunsigned(F.xxhash64("length", "label", F.floor(place / size)), 1)

    blocks = line.withColumn("task", task).join(tasks, ["length", "label", "task"]).select(
        "vec_id", "label", "length", "vector", numbered(BLOCK * ANCHOR_BLOCKS).alias("team"),
        numbered(BLOCK).alias("block"))
    blocks = stored(blocks.repartition("block"), "vector-blocks", by=["block"])
    both = stored(blocks.groupBy("block").applyInArrow(
        lambda table: summarize(table, every, positives),
        "length long, label long, block long, team long, vec_id long, least long, "
        "vector array<long>, low array<long>, high array<long>"), "zone-maps")
    zones = both.where("vec_id is null").select("length", "label", "block", "team", "low", "high")
    anchors = both.where("vec_id is not null").select("length", "label", "team", "vec_id", "vector", "least")
    window = "array(named_struct('id', {}, 'low', {}, 'high', {}))"
    first = anchors.withColumn("windows", F.expr(window.format("vec_id", "least", f"{HIGHEST}L")))
    found = stored(search(first, zones, blocks, F.col("label") == F.col("own"), positives), "positives")
    low = F.ceil(F.col("score") * percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = found.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct(F.col("vec_id").alias("id"), low.alias("low"), F.col("score").alias("high"))).alias("windows"))
    found = search(anchors.join(windows, "vec_id"), zones, blocks, F.col("label") != F.col("own"), negatives)
    return found.select("anchor_id", F.col("window_id").alias("positive_id"), "rank",
                        F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"),
                        F.col("score").alias("negative_score"))
