"""Intermediate tables and running totals that hold at any size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_dropped(spark: SparkSession):
    """Lets Spark delete a query's shuffle files as soon as it has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back, in one
    folder for each value of the columns ``by`` if any are given.

    Cuts the lineage: a lost executor costs its running tasks only, and what
    is read several times is computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    with _shuffle_files_dropped(spark):
        df.write.option("compression", "zstd").parquet(
            path, partitionBy=list(by) or None)
    return spark.read.schema(df.schema).parquet(path)


def unit_hash(*cols: str, seed: int = 0) -> Column:
    """A number from 0 up to 1 that depends on the columns and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  value: Column, before: str, total: str) -> DataFrame:
    """Adds the sum of ``value`` over the group's earlier rows (``before``)
    and over the whole group (``total``).

    One group may hold most rows, so the ordering window runs per (group,
    bucket) and a small table adds what earlier buckets hold.  ``bucket``
    must not fall along ``order``, and the keys must not be null.
    """
    keys = list(keys)
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    sums = rows.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
    whole = Window.partitionBy(*keys)
    sums = sums.select(
        *keys, "_bucket",
        (F.sum("_sum").over(whole.orderBy("_bucket")) - F.col("_sum")).alias("_offset"),
        F.sum("_sum").over(whole).alias(total))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_local", F.sum("_value").over(
        inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_value"))
    return rows.join(sums, [*keys, "_bucket"]).select(
        *df.columns, (F.col("_local") + F.col("_offset")).alias(before), total)
