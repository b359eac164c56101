"""Mixes sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.tables import running_total, stored, unit_hash
from wareflow.llm.words import count_words, slices

BLOCK_WORDS = 64
MOST_PASSES = 3
BUCKETS = 1024
CELLS = 1 << 14
GOLDEN = 0.6180339887498949


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` key and number of words of each document.  The
    key is "=" and the source's name; "~" stands for no source and sorts last."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"),
                 pa.array(count_words(part.column("text")))], ["doc_id", "source", "size"])

    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("source")
    return docs.select("doc_id", source, "text").mapInArrow(
        sizes, "doc_id long, source string, size long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source, one row per ``source``.

    Sources take ``weights`` in turn, by code point and with no source last.
    They share the words of all documents by weight; none takes more than
    ``MOST_PASSES`` times its own words, and what it leaves goes to the rest.
    """
    order = Window.orderBy("source")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = sources.withColumn("weight", F.array(*map(F.lit, weights))[turn])
    # Sources fill up in the order of room per weight.  ``level`` is what one
    # unit of weight gets if exactly the earlier ones are full; it rises until
    # that holds and falls afterwards.
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source")
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), \
        by_room.rowsBetween(0, Window.unboundedFollowing)
    levels = sources.withColumn("room", F.col("source_size") * MOST_PASSES).withColumn(
        "level", (F.sum("source_size").over(Window.partitionBy())
                  - F.coalesce(F.sum("room").over(earlier), F.lit(0)))
        / F.sum("weight").over(later))
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size",
                         F.least(F.col("room"), level * F.col("weight")).alias("target"))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The mix as a sequence of equal blocks: ``slot`` (from 0), ``source``,
    ``block`` of that source and ``pass`` over it.

    Slot k gets the point k * golden ratio modulo 1; the source whose share of
    the unit interval holds the point gives the block.  These points spread so
    evenly that every stretch of the schedule has nearly the target mixture.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    shares = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn(
        "slots", F.col("target") * F.col("blocks") / F.col("source_size"))
    ordered = Window.orderBy("source")
    every = F.sum("slots").over(Window.partitionBy())
    shares = shares.withColumn("high", F.sum("slots").over(ordered) / every).withColumn(
        "low", F.lag("high", 1, 0.0).over(ordered))
    last = F.row_number().over(Window.orderBy(F.desc("source"))) == 1
    shares = stored(shares.withColumn("high", F.when(last, 1.0).otherwise(F.col("high"))),
                    "mix-shares")
    count = round(shares.agg(F.sum("slots")).first()[0] or 0)
    # Two parts keep the fraction exact to many digits for any number of slots.
    point = (F.col("slot") % (1 << 20)) * GOLDEN + \
        F.floor(F.col("slot") / (1 << 20)) * ((GOLDEN * (1 << 20)) % 1)
    points = spark.range(count).withColumnRenamed("id", "slot").withColumn(
        "at", point - F.floor(point)).withColumn("cell", F.floor(F.col("at") * CELLS))
    cells = shares.select("source", "blocks", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    slots = points.join(cells, "cell").where("at >= low and at < high").select(
        "slot", "source", "blocks")
    ranked = running_total(slots, ["source"], ["slot"], F.floor(F.col("slot") / (1 << 15)),
                           F.lit(1), "rank", "slots")
    return ranked.where(F.col("rank") < F.col("blocks") * MOST_PASSES).select(
        "slot", "source", (F.col("rank") % F.col("blocks")).alias("block"),
        F.expr("rank div blocks").alias("pass"))


def mix_sources(docs: DataFrame, seed: int = 23) -> DataFrame:
    """How many words the mix takes from each document.

    Documents of a source are shuffled by a seeded hash and laid end to end;
    every ``BLOCK_WORDS`` words are a block, and the schedule's slots take the
    source's blocks in order, starting over when it runs out.  A document's
    ``taken`` words are those of its blocks, repeats counted, and never exceed
    ``MOST_PASSES`` times its size.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  A
    text without words, or null, has size 0 and nothing taken.  Repeated rows
    count as documents of their own where they differ in place, and an empty
    table gives an empty result.  Returns ``doc_id``, ``source`` (the key of
    ``sized``), ``size``, ``source_size``, ``target`` and ``taken``.
    """
    docs = stored(sized(docs).withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = stored(source_targets(docs), "mix-targets")
    uses = slot_schedule(targets).groupBy("source", "block").agg(F.count("*").alias("uses"))
    placed = running_total(docs.withColumn("at", unit_hash("doc_id", seed=seed)), ["source"],
                           ["at", "doc_id", "row"], F.floor(F.col("at") * BUCKETS),
                           F.col("size"), "begin", "words")
    placed = placed.withColumn("end", F.col("begin") + F.col("size"))
    first, final = F.expr(f"begin div {BLOCK_WORDS}"), F.expr(f"(end - 1) div {BLOCK_WORDS}")
    pieces = placed.where("size > 0").select(
        "row", "source", "begin", "end",
        F.explode(F.sequence(first, final)).alias("block"))
    inside = F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.greatest(
        "begin", F.col("block") * BLOCK_WORDS)
    taken = pieces.withColumn("inside", inside).join(uses, ["source", "block"]).groupBy(
        "row").agg(F.sum(F.col("inside") * F.col("uses")).alias("taken"))
    return docs.join(taken, "row", "left").join(targets, "source").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"))
