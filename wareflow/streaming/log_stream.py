"""Page views built continuously from the client log read as a stream.

The landing folder receives one or more files per load; each file is read
once with an explicit schema (no inference on the stream).  Valid page-view
lines go to a Parquet sink partitioned by event date; invalid lines go to a
quarantine sink partitioned by load date.  The file source records in the
checkpoint which files each batch read, so a restart resumes at the first
file not yet committed and a stop at any point loses nothing.

Identical line texts are kept once even when they arrive in different
batches.  The sink itself is the de-duplication state: each micro-batch
keeps the lines whose hash is not yet stored under the event dates it
touches (an anti-join that reads only those date partitions) and appends
them.  A batch replayed after a failure therefore adds nothing twice, and no
streaming state grows with the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wareflow.sources import applog, sinks

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("dt", T.DateType()),
])


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (or glob) of raw log files as a stream."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _page_view_batch(raw: DataFrame) -> DataFrame:
    parsed = applog.parse_lines(raw.select("line"))
    views = parsed.where(F.col("is_valid") & F.col("j.page.page_id").isNotNull())
    return applog.page_view_columns(views)


def _quarantine_batch(raw: DataFrame) -> DataFrame:
    parsed = applog.parse_lines(raw.select("line", "dt"))
    return parsed.where(~F.col("is_valid")).select(
        "line", F.col("dt").alias("load_dt"), F.sha2(F.col("line"), 256).alias("line_key"))


def start(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job writing ``page_views/`` (by ``dt``) and ``quarantine/``
    (by ``load_dt``) under ``out_dir``; its checkpoint lives there too, so a
    restart with the same ``out_dir`` resumes where the last run stopped."""
    views_path = os.path.join(out_dir, "page_views")
    bad_path = os.path.join(out_dir, "quarantine")

    def load(raw: DataFrame, batch_id: int) -> None:
        sinks.append_new_keys(_page_view_batch(raw), views_path, "line_key", "dt")
        sinks.append_new_keys(_quarantine_batch(raw), bad_path, "line_key", "load_dt")

    writer = (read_log_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(load)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_page_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """The page views written so far (without the de-duplication key)."""
    cols = [f.name for f in applog.PAGE_VIEW_SCHEMA.fields]
    return spark.read.parquet(os.path.join(out_dir, "page_views")).select(*cols)


def run_to_end(spark: SparkSession, source: str, out_dir: str, **kwargs) -> DataFrame:
    """Process every file available now, then return the stored page views."""
    start(spark, source, out_dir, available_now=True, **kwargs).awaitTermination()
    return read_page_views(spark, out_dir)
