"""Exact visitor counts from daily bitmaps.

Devices are numbered once, and each day keeps one bit for every device seen in
a channel.  A count over 7 or 30 days then merges the bits of these days and
reads no page views.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import ratio, round_half_up
from wareflow.operators import align_metrics, explode_windows
from wareflow.sources.sinks import staged

SUMS = ("duration_ms", "timed_count", "page_count", "session_count", "bounce_count")


def number_devices(page_views: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``device_id`` and ``number`` of the devices that ``known`` doesn't hold.

    Numbers go on from the largest known one without gaps, so that few bitmaps
    cover them.  Each task numbers its own devices; task counts give the offsets.
    """
    devices = page_views.select("device_id").where(F.col("device_id").isNotNull()).distinct()
    first = 0
    if known is not None:
        devices = devices.join(known, "device_id", "left_anti")
        first = (known.agg(F.max("number")).first()[0] or 0) + 1
    devices = staged(devices.withColumn("at", F.monotonically_increasing_id()), "new-devices")
    devices = devices.withColumn("task", F.shiftright("at", 33))
    tasks = devices.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start"))
    offset = F.sum("n").over(Window.orderBy("task")) - F.col("n") - F.col("start") + first
    return devices.join(tasks.select("task", offset.alias("offset")), "task").select(
        "device_id", (F.col("at") + F.col("offset")).alias("number"))


def channel_traffic_days(sessions: DataFrame) -> DataFrame:
    """Per date and channel: sums over its sessions, from which means follow."""
    return sessions.groupBy("dt", "channel").agg(
        F.sum("during_time_1d").alias("duration_ms"), F.count("during_time_1d").alias("timed_count"),
        F.sum("page_count_1d").alias("page_count"), F.count(F.lit(1)).alias("session_count"),
        F.count_if(F.col("page_count_1d") == 1).alias("bounce_count"))


def channel_visitor_days(sessions: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per date, channel and range of device numbers: a bitmap of the devices seen."""
    seen = sessions.select("dt", "channel", "device_id").distinct().join(numbers, "device_id")
    return seen.groupBy("dt", "channel", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"))


def merged_channel_traffic(days: DataFrame, visitors: DataFrame, d: _dt.date,
                           windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """The channel traffic report from its daily sums and bitmaps."""
    keys = ["recent_days", "channel"]
    sums = explode_windows(days, d, windows).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])
    merged = explode_windows(visitors, d, windows).groupBy(*keys, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("visitors")).alias("devices"))
    devices = merged.groupBy(*keys).agg(F.sum("devices").alias("uv_count"))
    return align_metrics([sums, devices], keys).select(
        F.lit(d).alias("dt"), "recent_days", "channel",
        F.coalesce("uv_count", F.lit(0).cast("bigint")).alias("uv_count"),
        F.expr("duration_ms div (timed_count * 1000)").alias("avg_duration_sec"),
        F.expr("page_count div session_count").alias("avg_page_count"),
        F.col("session_count").alias("sv_count"),
        round_half_up(ratio("bounce_count", "session_count"), 2, 16).alias("bounce_rate"))
