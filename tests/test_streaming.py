"""Streaming page views: same rows as the batch job, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import data_root, spark_rows
from wareflow.sources import applog
from wareflow.streaming import log_stream


def test_stream_after_restart_equals_batch(spark):
    log = spark.read.parquet(os.path.join(data_root("sf0.001"), "app_log.parquet"))
    work = tempfile.mkdtemp(prefix="wareflow-stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    cut = dt.date(2025, 6, 1)
    # Two drops of files: loads before the cut, then the rest (repeated lines
    # appear in both drops).
    log.where(F.col("dt") < cut).repartition(3).write.parquet(os.path.join(landing, "a"))
    first = log_stream.run_to_end(spark, os.path.join(landing, "*"), out, max_files_per_trigger=1)
    first_rows = first.count()
    log.where(F.col("dt") >= cut).repartition(3).write.parquet(os.path.join(landing, "b"))
    final = log_stream.run_to_end(spark, os.path.join(landing, "*"), out, max_files_per_trigger=1)
    again = log_stream.run_to_end(spark, os.path.join(landing, "*"), out)
    batch = applog.page_views(log)
    cols = batch.columns
    assert 0 < first_rows < final.count()
    assert spark_rows(final.select(*cols)) == spark_rows(batch)
    assert spark_rows(again.select(*cols)) == spark_rows(batch)
