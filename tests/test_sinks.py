"""Writers: partition replacement, report history and CSV with nested columns."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wareflow.sources import sinks

D1, D2 = dt.date(2025, 6, 30), dt.date(2025, 7, 1)


def test_write_partitioned_replaces_only_dates_present(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wareflow-test-"), "fact")
    sinks.write_partitioned(spark.createDataFrame([(1, D1), (2, D2)], "id int, dt date"), path)
    sinks.write_partitioned(spark.createDataFrame([(3, D2)], "id int, dt date"), path)
    sinks.write_partitioned(spark.createDataFrame([(3, D2)], "id int, dt date"), path)
    got = sorted((r.id, r.dt) for r in spark.read.parquet(path).collect())
    assert got == [(1, D1), (3, D2)]


def test_a_write_that_stops_leaves_the_old_day(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wareflow-test-"), "report")
    day = spark.createDataFrame([(1, D1), (2, D1)], "id int, dt date")
    sinks.write_snapshot(day, path, D1)
    broken = day.withColumn("id", F.when(F.col("id") == 1, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_snapshot(broken, path, D1)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]
    sinks.write_snapshot(day.limit(0), path, D1)
    assert spark.read.parquet(path).count() == 0


def test_report_history_replaces_day_and_keeps_others(spark):
    history = spark.createDataFrame([(D1, "a", 1), (D2, "a", 1)], "dt date, k string, v int")
    fresh = spark.createDataFrame([(D2, "a", 2), (D2, "b", 5)], "dt date, k string, v int")
    merged = sinks.merge_report(history, fresh, D2)
    again = sinks.merge_report(merged, fresh, D2)
    assert sorted(map(tuple, again.collect())) == [(D1, "a", 1), (D2, "a", 2), (D2, "b", 5)]


def test_csv_sink_writes_nested_lists_as_json(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wareflow-test-"), "csv")
    df = spark.createDataFrame([(1, [(7, 3)])], "rank int, related array<struct<id:int,n:int>>")
    sinks.write_csv(df, path)
    back = spark.read.option("header", True).csv(path).collect()[0]
    assert json.loads(back.related) == [{"id": 7, "n": 3}]


def test_delimited_text_lands_as_a_replaceable_day(spark):
    from wareflow.sources import files

    work = tempfile.mkdtemp(prefix="wareflow-test-")
    src = os.path.join(work, "feed.tsv")
    # Made-up feed rows; the second has a quoted separator inside a field.
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("id\tname\tprice\n1\tplain\t9.50\n2\t\"tab\there\"\t10\n")
    schema = "id bigint, name string, price decimal(16,2)"
    target = os.path.join(work, "ods_feed")
    assert files.land_delimited(spark, src, schema, target, D2).count() == 2
    again = files.land_delimited(spark, src, schema, target, D2)
    rows = sorted((r.id, r.name) for r in again.collect())
    assert rows == [(1, "plain"), (2, "tab\there")]


def test_catalog_table_and_partitioned_parquet(spark):
    from wareflow.sources import files

    work = tempfile.mkdtemp(prefix="wareflow-test-")
    df = spark.createDataFrame([(1, D1, [1, 2]), (2, D2, [3])], "id int, dt date, xs array<int>")
    files.create_table(df, "wareflow_test_table", path=os.path.join(work, "t"), partition_by=["dt"])
    assert spark.table("wareflow_test_table").count() == 2
    sinks.write_parquet(df, os.path.join(work, "p"), ["dt"])
    back = spark.read.parquet(os.path.join(work, "p"))
    assert sorted(r.xs for r in back.collect()) == [[1, 2], [3]]
