"""Position and successor of each row within an ordered group, skew-safe.

A plain ``row_number`` / ``lead`` window puts each group in one task, so a
group holding a large share of the rows becomes one long task.  Here the
ordering window runs per (group, bucket), where buckets split the ordering
key (for example time) into ranges.  A small per-bucket table supplies each
bucket's starting offset within its group and the first row of the next
non-empty bucket, so positions and successors are exactly those of the
group-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                       carry: Sequence[str], firsts: Sequence[str] = ()) -> DataFrame:
    """Adds ``pos`` (1-based position in its group), ``group_rows`` (rows in
    the group), ``next_<c>`` for each column ``c`` of ``carry`` (the value
    on the next row of the group, NULL on the last row) and ``first_<c>``
    for each column of ``firsts`` (the value on the group's first row).

    ``bucket`` must be non-decreasing along ``order`` within a group; rows that
    ``order`` leaves tied are sorted by their other columns.  Rows without a
    key or bucket value are left out.

    The rows are shuffled once, by group and bucket, and read from there twice:
    for the per-bucket table and for the positions.  Spark shares a shuffle
    only between equal reads, so both sort by the same columns, and the join's
    filter on missing keys is applied before they part.
    """
    keys, carry, firsts = list(keys), list(carry), list(firsts)
    order = list(dict.fromkeys([*order, *carry, *firsts, *(c for c in df.columns if c not in keys)]))
    part = keys + ["_b"]
    rows = df.withColumn("_b", bucket)
    for key in part:
        rows = rows.where(F.col(key).isNotNull())
    rows = rows.repartition(*part)
    w = Window.partitionBy(*part).orderBy(*order)
    stats = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_cnt"),
                                    F.min(F.struct(*order)).alias("_first"))
    over = Window.partitionBy(*keys).orderBy("_b")
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *part, "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("group_rows"),
        *[F.lead(F.col(f"_first.{c}")).over(over).alias(f"_nb_{c}") for c in carry],
        *[F.first(F.col(f"_first.{c}")).over(over).alias(f"first_{c}") for c in firsts])
    local = rows.select("*", F.row_number().over(w).alias("_rn"),
                        *[F.lead(c).over(w).alias(f"_nl_{c}") for c in carry])
    # Both sides grow with the rows, so neither is copied to every executor.
    joined = local.join(stats.hint("merge"), part)
    last = F.col("_rn") == F.col("_cnt")
    nexts = [F.when(last, F.col(f"_nb_{c}")).otherwise(F.col(f"_nl_{c}")).alias(f"next_{c}")
             for c in carry]
    return joined.select(*df.columns, (F.col("_rn") + F.col("_offset")).alias("pos"),
                         "group_rows", *nexts, *[f"first_{c}" for c in firsts])
