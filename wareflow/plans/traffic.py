"""In-store traffic: store visits, entry pages, page ranking and page flow.

A store visit is one session on one event date.  Its views are ordered by
view time, then page id; the first view is the entry page.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.functions import ratio, round_half_up
from wareflow.operators import in_window, top_k
from wareflow.operators.sequence import sequence_in_groups

VISIT_KEYS = ["session_id", "dt"]


# Ordering inside a visit runs per (visit, 10-minute bucket); see
# wareflow.operators.sequence.
BUCKET_MS = 600_000


def _sequenced(views: DataFrame, keys: list[str], firsts=()) -> DataFrame:
    bucket = F.floor(F.unix_millis("view_time") / BUCKET_MS)
    return sequence_in_groups(views, keys, ["view_time", "page_id"], bucket, ["page_id"], firsts)


def store_visit_detail(page_views: DataFrame) -> DataFrame:
    """One row per visit and destination page with its position.

    Visits with a single view give one row with no destination, position 0.
    """
    views = page_views.select("session_id", "dt", "device_id", "page_id", "last_page_id",
                              "view_time")
    rows = _sequenced(views, VISIT_KEYS, ["page_id", "device_id", "last_page_id"])
    single = F.col("group_rows") == 1
    return rows.where((F.col("pos") > 1) | single).select(
        "dt", "session_id", F.col("first_device_id").alias("device_id"),
        F.col("first_page_id").alias("entry_page"),
        F.when(single, F.lit(None).cast("string")).otherwise(F.col("page_id")).alias("destination_page"),
        F.when(single, F.lit(0)).otherwise(F.col("pos") - 1).cast("int").alias("position"),
        F.col("first_last_page_id").isNull().alias("is_direct"))


def store_visits(page_views: DataFrame) -> DataFrame:
    """One row per visit: entry page and device, stay, whether it reached payment."""
    first = F.min(F.struct("view_time", "page_id", "device_id"))
    return page_views.groupBy(*VISIT_KEYS).agg(
        first.alias("e"), F.sum("during_time").alias("stay_ms"),
        F.max(F.col("page_id") == "payment").alias("paid"),
    ).select("session_id", "dt", F.col("e.page_id").alias("entry_page"),
             F.col("e.device_id").alias("device_id"), "stay_ms", "paid")


def entry_page_summary(visits: DataFrame, d: _dt.date, extra_keys: list[str] | None = None) -> DataFrame:
    """Per period ('day' = d, '7day' = W(7)) and entry page: visitors,
    paying visitors, mean stay and conversion."""
    keys = ["period", *(extra_keys or []), "entry_page"]
    periods = F.explode(F.array(
        F.when(F.col("dt") == F.lit(d), F.lit("day")),
        F.when(in_window("dt", d, 7), F.lit("7day"))))
    rows = visits.where(in_window("dt", d, 7)).withColumn("period", periods).where(
        F.col("period").isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("device_id").alias("visitor_count"),
        F.count_distinct(F.when(F.col("paid"), F.col("device_id"))).alias("order_visitor_count"),
        F.sum("stay_ms").alias("stay_ms"), F.count("stay_ms").alias("stay_n"))
    return agg.select(
        F.lit(d).alias("dt"), *keys, "visitor_count", "order_visitor_count",
        F.expr("stay_ms div (stay_n * 1000)").alias("avg_stay_seconds"),
        round_half_up(ratio("order_visitor_count", "visitor_count"), 4, 10).alias("conversion_rate"))


def mobile_entry_board(visits_with_device: DataFrame, d: _dt.date) -> DataFrame:
    """Entry-page summary rows of mobile devices, per operating system.

    ``visits_with_device`` carries ``os``; a device is mobile when its
    operating system is Android or iOS.
    """
    os_family = (F.when(F.lower("os").contains("android"), F.lit("android"))
                  .when(F.lower("os").contains("ios"), F.lit("ios")))
    mobile = visits_with_device.withColumn("os_family", os_family).where(
        F.col("os_family").isNotNull())
    return entry_page_summary(mobile, d, ["os_family"])


def page_visit_ranking(summary: DataFrame, d: _dt.date, k: int = 20) -> DataFrame:
    """The k entry pages with most visitors on d."""
    day = summary.where(F.col("period") == "day")
    top = top_k(day, [F.col("visitor_count").desc(), F.col("entry_page")], k)
    return top.select(F.lit(d).alias("dt"), F.col("rank").cast("int").alias("rank"), "entry_page",
                      "visitor_count", "conversion_rate")


def store_flow_paths(page_views: DataFrame, d: _dt.date) -> DataFrame:
    """Page-to-page moves of d: visitors per move and share of all flow.

    The grand total is a scalar subquery evaluated by Spark, not a join.
    """
    day = page_views.where(F.col("dt") == F.lit(d)).select(
        "session_id", "dt", "device_id", "page_id", "view_time")
    moves = _sequenced(day, VISIT_KEYS).select(
        "device_id", F.col("page_id").alias("source_page"),
        F.col("next_page_id").alias("destination_page")).where(
        F.col("destination_page").isNotNull())
    per = moves.groupBy("source_page", "destination_page").agg(
        F.count_distinct("device_id").alias("visitor_count"))
    total = per.select(F.sum("visitor_count")).scalar()
    return per.select(F.lit(d).alias("dt"), "source_page", "destination_page", "visitor_count",
                      round_half_up(ratio(F.col("visitor_count"), total), 4, 10).alias("share"))
