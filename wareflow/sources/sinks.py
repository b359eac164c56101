"""Writers: event-date partitions, snapshot days, report history, CSV.

All writers are path based.  Partition replacement uses Spark's dynamic
partition overwrite, set on the writer so that other partitions of the same
dataset are never touched.  New files are written aside and take the old ones'
place only when all are complete, so a write that stops leaves the old rows.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.session import scratch_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, so that
    it is computed once and no longer depends on what it was read from."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str | list[str] = "dt",
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present.

    Rows are clustered by the partition columns first (a rebalance, which
    adaptive execution splits when one date is much larger than the rest)
    so that each task writes few files per partition.  Rerunning a load
    with the same rows leaves the dataset unchanged.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .format(fmt)
       .save(path))


def within(parts: Sequence[tuple], by: Sequence[str]) -> Column:
    """Whether a row is in one of the partitions ``parts``, given by their values of
    the columns ``by``.  Null is a value too."""
    *lead, last = by
    groups, found = defaultdict(list), F.lit(False)
    for *head, value in parts:
        groups[tuple(head)].append(value)
    for head, values in groups.items():
        inside = F.col(last).isin([v for v in values if v is not None])
        inside = inside | F.col(last).isNull() if None in values else inside
        for name, value in zip(lead, head, strict=True):
            inside = inside & F.col(name).eqNullSafe(F.lit(value))
        found = found | inside
    return found


def replace_partitions(df: DataFrame, path: str, parts: Sequence[tuple], by: Sequence[str]) -> None:
    """Replace the partitions ``parts`` by the rows of ``df``, which may have been
    read from ``path`` itself.  A partition without rows ends up empty."""
    write_partitioned(df, path, list(by))
    filled = {tuple(r) for r in df.select(*by).distinct().collect()} if len(parts) > 1 else (
        set(parts) if df.head(1) else set())
    for part in set(parts) - filled:
        folders = [f"{name}={NULL_PARTITION if value is None else value}"
                   for name, value in zip(by, part, strict=True)]
        df.limit(0).drop(*by).write.mode("overwrite").parquet(os.path.join(path, *folders))


def of_keys(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``keys`` (or not, by ``left_anti``).  Null is a key too."""
    keys = keys.select(F.col(key).alias("_wanted"))
    return rows.join(keys, F.col(key).eqNullSafe(F.col("_wanted")), how)


def write_snapshot(df: DataFrame, path: str, day: _dt.date, by: str = "dt") -> None:
    """Replace the snapshot partition of ``day`` (even when ``df`` is empty)."""
    replace_partitions(df.where(F.col(by) == F.lit(day)), path, [(day,)], [by])


def replace_keys(fresh: DataFrame, keys: DataFrame, path: str, key: str, day: _dt.date,
                 by: Sequence[str] = ("dt",)) -> None:
    """Replace the stored rows of ``keys`` by ``fresh``, all rows they have now.

    Only the partitions in which some row differs are written again.  The
    differing rows, old and new, are first added to ``<path>_changes`` under
    ``run_dt``, the day of the load; tables built from this one follow them.
    """
    stored = read_history(fresh.sparkSession, path)
    if stored is None:
        write_partitioned(fresh, path, list(by))
        return
    fresh = staged(fresh.select(*stored.columns), "fresh-rows")
    old = of_keys(stored, keys, key)
    changes = staged(old.exceptAll(fresh).unionByName(fresh.exceptAll(old)), "changed-rows")
    parts = [tuple(r) for r in changes.select(*by).distinct().collect()]
    if parts:
        changes.withColumn("run_dt", F.lit(day)).write.mode("append").partitionBy("run_dt").parquet(
            path + "_changes")
        inside = within(parts, by)
        kept = of_keys(stored.where(inside), keys, key, "left_anti")
        rows = staged(kept.unionByName(fresh.where(inside)), "dates-to-replace")
        replace_partitions(rows, path, parts, by)


def read_history(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a stored dataset, or ``None`` when nothing is stored yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_report(history: DataFrame | None, fresh: DataFrame, day: _dt.date,
                 date_col: str = "dt") -> DataFrame:
    """Report history with day ``day`` replaced by ``fresh``.

    Every other day's rows are kept as stored; earlier rows for ``day`` are
    dropped, so a corrected rerun leaves exactly one version.
    """
    fresh_day = fresh.where(F.col(date_col) == F.lit(day))
    if history is None:
        return fresh_day
    kept = history.where(F.col(date_col) != F.lit(day))
    return kept.unionByName(fresh_day.select(*history.columns))


def write_report(fresh: DataFrame, path: str, day: _dt.date, date_col: str = "dt") -> None:
    """Store day ``day`` of a report partitioned by ``date_col``.

    Only the ``day`` partition is rewritten, which is the on-disk form of
    :func:`merge_report`: the history of other days stays as it is and the
    dataset is never read and overwritten in the same job.
    """
    write_snapshot(fresh.where(F.col(date_col) == F.lit(day)), path, day, by=date_col)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV; nested columns (arrays, structs, maps) become JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet sink keeping nested types; optional partition columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def append_new_keys(batch: DataFrame, path: str, key: str, date_col: str) -> int:
    """Append the rows of ``batch`` whose ``key`` is not stored yet under their date.

    The stored dataset is partitioned by ``date_col``; only the partitions of
    the dates in ``batch`` are read for the anti-join.  Appending the same
    batch again adds nothing, so a replay after a failure is harmless.
    Returns the number of dates touched.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates([key, date_col])
    dates = [r[0] for r in batch.select(date_col).distinct().collect()]
    if not dates:
        return 0
    stored = read_history(spark, path)
    if stored is not None:
        known = stored.where(F.col(date_col).isin(dates)).select(key, date_col)
        batch = batch.join(known, [key, date_col], "left_anti")
    batch.write.mode("append").partitionBy(date_col).parquet(path)
    return len(dates)
