"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.tables import running_total, unit_hash

BUCKETS = 1024


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Deals documents into ``shards`` shards by proportional interleaving.

    Rows are shuffled by a seeded hash within their source.  The row of rank
    r among n gets the fraction (r + 0.5) / n; sorting all rows by it spreads
    every source evenly, and the sorted order is cut into equal parts.  Row
    counts differ by one at most, and so do those of each source between
    shards, up to one more row at either cut.

    ``docs`` needs ``doc_id`` and ``source``; other columns are kept.  Null is
    a source like any other, equal rows are dealt one by one, and an empty
    table gives an empty result.  Adds ``shard`` and ``slot``, the gapless
    position in the shard, in place of columns so named.
    """
    extra = [c for c in docs.columns if c not in ("doc_id", "source", "shard", "slot")]
    rows = docs.select(
        F.struct("doc_id", "source", *extra).alias("_row"), "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        unit_hash("doc_id", seed=seed).alias("_at"))
    rows = running_total(rows, ["_source"], ["_at", "doc_id"], F.floor(F.col("_at") * BUCKETS),
                         F.lit(1), "_rank", "_rows")
    rows = rows.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_rows")).drop("_rows")
    rows = running_total(rows, [], ["_fraction", "_source", "_rank"],
                         F.floor(F.col("_fraction") * BUCKETS), F.lit(1), "_place", "_rows")
    shard = F.expr(f"(_place * {shards}) div _rows")
    begin = F.expr(f"(_shard * _rows + {shards - 1}) div {shards}")
    return rows.withColumn("_shard", shard).select(
        "_row.*", F.col("_shard").cast("int").alias("shard"),
        (F.col("_place") - begin).alias("slot"))
