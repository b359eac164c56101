"""Carrier daily summaries, trailing summaries and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.functions import parse_utc_text, ratio, round_half_up, trunc_long, utc_date
from wareflow.functions.codes import decode
from wareflow.operators import align_metrics, earliest_per_key, explode_windows, in_window
from wareflow.plans.logistics_base import SIGNED

WINDOWS = (1, 7, 30)
LONG_WINDOWS = (7, 30)


def _sum18(c) -> F.Column:
    return F.sum(c).cast("decimal(18,2)")


def _zero(c, t: str = "bigint") -> F.Column:
    return F.coalesce(c, F.lit(0).cast(t))


def _per_window_rows(one_row: DataFrame, measures: dict[str, str], d: _dt.date,
                     days=WINDOWS) -> DataFrame:
    """Unpivot ``<m>_<n>`` columns of a one-row aggregate to one row per n,
    with 0 in place of NULL (so every window gives a row)."""
    parts = [f"{int(n)}, " + ", ".join(f"`{m}_{n}`" for m in measures) for n in days]
    expr = f"stack({len(days)}, {', '.join(parts)}) as (recent_days, {', '.join(measures)})"
    rows = one_row.selectExpr(expr)
    return rows.select(F.lit(d).alias("dt"), F.col("recent_days").cast("int").alias("recent_days"),
                       *[_zero(F.col(m), t).cast(t).alias(m) for m, t in measures.items()])


def once_per_waybill(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per waybill and grouping key, so its amount is added once."""
    return rows.select(*keys, "waybill_id", "amount").dropDuplicates(keys + ["waybill_id"])


# --------------------------------------------------------------------------
# Daily summaries
# --------------------------------------------------------------------------

def org_cargo_orders_daily(cargo_fact: DataFrame, district_geo: DataFrame,
                           areas: DataFrame) -> DataFrame:
    """Per date, sender district (its station) and cargo type: waybills, amount."""
    keys = ["dt", "sender_district_id", "cargo_type"]
    rows = cargo_fact.select(*keys, "waybill_id", "amount", "sender_city_id").dropDuplicates(
        keys + ["waybill_id"])
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count"),
                                  _sum18("amount").alias("order_amount"),
                                  F.max("sender_city_id").alias("city_id"))
    station = district_geo.select(F.col("district_id").alias("sender_district_id"),
                                  "org_id", "org_name")
    city = areas.select(F.col("area_id").alias("city_id"), F.col("area_name").alias("city_name"))
    return (agg.join(station, "sender_district_id", "left").join(city, "city_id", "left")
               .select("dt", "sender_district_id", "org_id", "org_name", "city_id", "city_name",
                       "cargo_type", "order_count", "order_amount"))


def _milestone(milestones: DataFrame, name: str) -> DataFrame:
    return milestones.where(F.col("milestone") == name)


def org_pickups_daily(milestones: DataFrame, district_geo: DataFrame) -> DataFrame:
    """Per pickup date and sender district: waybills picked up and amount."""
    rows = once_per_waybill(_milestone(milestones, "picked_up"), ["dt", "sender_district_id"])
    agg = rows.groupBy("dt", "sender_district_id").agg(
        F.count(F.lit(1)).alias("order_count"), _sum18("amount").alias("order_amount"))
    geo = district_geo.withColumnRenamed("district_id", "sender_district_id")
    return agg.join(geo, "sender_district_id", "left").select(
        "dt", "sender_district_id", "org_id", "org_name", "city_id", "city_name", "province_id",
        "province_name", "order_count", "order_amount")


def org_deliveries_daily(milestones: DataFrame, district_geo: DataFrame) -> DataFrame:
    """Per delivery date and receiver district: distinct waybills delivered."""
    rows = (_milestone(milestones, "delivered").select("dt", "receiver_district_id", "waybill_id")
            .dropDuplicates())
    agg = rows.groupBy("dt", "receiver_district_id").agg(F.count(F.lit(1)).alias("order_count"))
    geo = district_geo.withColumnRenamed("district_id", "receiver_district_id")
    return agg.join(geo, "receiver_district_id", "left").select(
        "dt", "receiver_district_id", "org_id", "org_name", "city_id", "city_name", "province_id",
        "province_name", "order_count")


def org_sorts_daily(events: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Per date and organisation: sort events, with city and province."""
    agg = (events.where(F.col("event") == "sort")
                 .groupBy("dt", "org_id").agg(F.count(F.lit(1)).alias("sort_count")))
    names = org_dim.select("org_id", "org_name", "city_id", "city_name", "province_id",
                           "province_name")
    return agg.join(names, "org_id", "left").select(
        "dt", "org_id", "org_name", "city_id", "city_name", "province_id", "province_name",
        "sort_count")


def org_truck_trips_daily(trips: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Per trip end date, origin organisation and truck type: trip totals."""
    agg = trips.groupBy("dt", "start_org_id", "truck_type").agg(
        F.count(F.lit(1)).alias("trans_finish_count"),
        _sum18("actual_distance").alias("trans_finish_distance"),
        F.sum("trans_time_sec").alias("trans_finish_dur_sec"))
    names = org_dim.select(F.col("org_id").alias("start_org_id"), "org_name")
    return agg.join(names, "start_org_id", "left").select(
        "dt", "start_org_id", "org_name", "truck_type", "trans_finish_count",
        "trans_finish_distance", "trans_finish_dur_sec")


def milestone_days(milestones: DataFrame) -> DataFrame:
    """Per milestone and date: waybills that reached it and their amount (once each).

    A waybill reaches a milestone on one date, so sums over dates count it once."""
    rows = once_per_waybill(milestones, ["milestone", "dt"])
    return rows.groupBy("milestone", "dt").agg(F.count(F.lit(1)).alias("order_count"),
                                               _sum18("amount").alias("order_amount"))


def dispatches_daily(days: DataFrame) -> DataFrame:
    """Per dispatch date: waybills dispatched and their amount (once each)."""
    return _milestone(days, "dispatched").select("dt", "order_count", "order_amount")


# --------------------------------------------------------------------------
# Trailing summaries
# --------------------------------------------------------------------------

def org_cargo_orders_trailing(daily: DataFrame, d: _dt.date) -> DataFrame:
    rows = explode_windows(daily, d, LONG_WINDOWS)
    return rows.groupBy("recent_days", "sender_district_id", "cargo_type").agg(
        F.max("org_id").alias("org_id"), F.max("org_name").alias("org_name"),
        F.max("city_id").alias("city_id"), F.max("city_name").alias("city_name"),
        F.sum("order_count").alias("order_count"), _sum18("order_amount").alias("order_amount"),
    ).select(F.lit(d).alias("dt"), "recent_days", "sender_district_id", "org_id", "org_name",
             "city_id", "city_name", "cargo_type", "order_count", "order_amount")


def org_pickups_trailing(daily: DataFrame, d: _dt.date) -> DataFrame:
    rows = explode_windows(daily, d, LONG_WINDOWS)
    return rows.groupBy("recent_days", "sender_district_id").agg(
        F.max("org_id").alias("org_id"), F.max("org_name").alias("org_name"),
        F.max("city_id").alias("city_id"), F.max("province_id").alias("province_id"),
        F.sum("order_count").alias("order_count"), _sum18("order_amount").alias("order_amount"),
    ).select(F.lit(d).alias("dt"), "recent_days", "sender_district_id", "org_id", "org_name",
             "city_id", "province_id", "order_count", "order_amount")


def org_deliveries_trailing(daily: DataFrame, d: _dt.date) -> DataFrame:
    rows = explode_windows(daily, d, LONG_WINDOWS)
    return rows.groupBy("recent_days", "receiver_district_id").agg(
        F.max("org_id").alias("org_id"), F.max("city_id").alias("city_id"),
        F.max("province_id").alias("province_id"), F.sum("order_count").alias("order_count"),
    ).select(F.lit(d).alias("dt"), "recent_days", "receiver_district_id", "org_id", "city_id",
             "province_id", "order_count")


def org_sorts_trailing(daily: DataFrame, d: _dt.date) -> DataFrame:
    rows = explode_windows(daily, d, LONG_WINDOWS)
    return rows.groupBy("recent_days", "org_id").agg(
        F.max("org_name").alias("org_name"), F.max("city_id").alias("city_id"),
        F.max("province_id").alias("province_id"), F.sum("sort_count").alias("sort_count"),
    ).select(F.lit(d).alias("dt"), "recent_days", "org_id", "org_name", "city_id",
             "province_id", "sort_count")


def _trip_totals() -> list[F.Column]:
    return [F.count(F.lit(1)).alias("trans_finish_count"),
            _sum18("actual_distance").alias("trans_finish_distance"),
            F.sum("trans_time_sec").alias("trans_finish_dur_sec")]


def _trip_means(count="trans_finish_count", dist="trans_finish_distance",
                secs="trans_finish_dur_sec") -> list[F.Column]:
    return [round_half_up(ratio(dist, count), 2, 16).alias("avg_trans_finish_distance"),
            trunc_long(ratio(secs, count)).alias("avg_trans_finish_dur_sec")]


def shift_trips_trailing(trips: DataFrame, org_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Per 7/30 days and shift, line, origin, driver pair and truck: totals."""
    keys = ["shift_id", "line_id", "start_org_id", "driver1_emp_id", "driver2_emp_id", "truck_id"]
    rows = explode_windows(trips, d, LONG_WINDOWS)
    agg = rows.groupBy("recent_days", *keys).agg(
        *_trip_totals(), F.sum("order_num").alias("trans_finish_order_count"),
        F.count_if(F.col("is_late")).alias("trans_finish_delay_count"),
        F.min("truck_type").alias("truck_type"))
    city = org_dim.select(F.col("org_id").alias("start_org_id"), "city_id")
    return agg.join(city, "start_org_id", "left").select(
        F.lit(d).alias("dt"), "recent_days", "shift_id", "line_id", "start_org_id", "city_id",
        "driver1_emp_id", "driver2_emp_id", "truck_id", "truck_type", "trans_finish_count",
        "trans_finish_distance", "trans_finish_dur_sec", "trans_finish_order_count",
        "trans_finish_delay_count")


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def waybill_stats(cargo_daily: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days: waybills placed and amount (a waybill counts once per type)."""
    rows = cargo_daily.where(in_window("dt", d, max(WINDOWS)))
    aggs = []
    for n in WINDOWS:
        inside = in_window("dt", d, n)
        aggs += [F.sum(F.when(inside, F.col("order_count"))).alias(f"order_count_{n}"),
                 _sum18(F.when(inside, F.col("order_amount"))).alias(f"order_amount_{n}")]
    return _per_window_rows(rows.agg(*aggs), {"order_count": "bigint",
                                              "order_amount": "decimal(18,2)"}, d)


def cargo_type_stats(cargo_daily: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and cargo type: waybills placed and amount."""
    rows = explode_windows(cargo_daily, d, WINDOWS)
    return rows.groupBy("recent_days", "cargo_type").agg(
        F.sum("order_count").alias("order_count"), _sum18("order_amount").alias("order_amount"),
    ).select(F.lit(d).alias("dt"), "recent_days", "cargo_type", "order_count", "order_amount")


def pickup_dispatch_stats(days: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days: waybills picked up and dispatched, with amounts."""
    rows = days.where(F.col("milestone").isin("picked_up", "dispatched") & in_window("dt", d, max(WINDOWS)))
    aggs = []
    for n in WINDOWS:
        inside = in_window("dt", d, n)
        for m, prefix in (("picked_up", "receive"), ("dispatched", "dispatch")):
            hit = inside & (F.col("milestone") == m)
            aggs += [F.coalesce(F.sum(F.when(hit, F.col("order_count"))), F.lit(0)).alias(
                         f"{prefix}_order_count_{n}"),
                     _sum18(F.when(hit, F.col("order_amount"))).alias(f"{prefix}_order_amount_{n}")]
    return _per_window_rows(rows.agg(*aggs), {
        "receive_order_count": "bigint", "receive_order_amount": "decimal(18,2)",
        "dispatch_order_count": "bigint", "dispatch_order_amount": "decimal(18,2)"}, d)


def dispatches_to_date(dispatch_daily: DataFrame, d: _dt.date) -> DataFrame:
    """Waybills dispatched up to d and their amount."""
    one = dispatch_daily.where(F.col("dt") <= F.lit(d)).agg(
        F.sum("order_count").alias("order_count"), _sum18("order_amount").alias("order_amount"))
    return one.select(F.lit(d).alias("dt"), _zero(F.col("order_count")).alias("order_count"),
                      _zero(F.col("order_amount"), "decimal(18,2)").alias("order_amount"))


def transfers_to_date(days: DataFrame, d: _dt.date) -> DataFrame:
    """Waybills whose line-haul transfer completed up to d, and their amount."""
    return dispatches_to_date(_milestone(days, "transferred"), d)


def in_transit_to_date(days: DataFrame, d: _dt.date) -> DataFrame:
    """Waybills dispatched but not yet transferred as of d, with amount."""
    rows = days.where(F.col("milestone").isin("dispatched", "transferred") & (F.col("dt") <= F.lit(d)))
    sign = F.when(F.col("milestone") == "dispatched", 1).otherwise(-1)
    one = rows.agg(F.sum(F.col("order_count") * sign).alias("c"), _sum18(F.col("order_amount") * sign).alias("a"))
    return one.select(F.lit(d).alias("dt"), _zero(F.col("c")).alias("bounding_order_count"),
                      _zero(F.col("a"), "decimal(18,2)").alias("bounding_order_amount"))


def transport_stats(trips: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days: completed trips, distance and driving time."""
    rows = trips.where(in_window("dt", d, max(WINDOWS)))
    aggs = []
    for n in WINDOWS:
        inside = in_window("dt", d, n)
        aggs += [F.count_if(inside).alias(f"trans_finish_count_{n}"),
                 _sum18(F.when(inside, F.col("actual_distance"))).alias(f"trans_finish_distance_{n}"),
                 F.sum(F.when(inside, F.col("trans_time_sec"))).alias(f"trans_finish_dur_sec_{n}")]
    return _per_window_rows(rows.agg(*aggs), {
        "trans_finish_count": "bigint", "trans_finish_distance": "decimal(18,2)",
        "trans_finish_dur_sec": "bigint"}, d)


def _trip_side(trips: DataFrame, d: _dt.date, key: str, key_col: F.Column) -> DataFrame:
    rows = explode_windows(trips.withColumn(key, key_col), d, WINDOWS)
    return rows.groupBy("recent_days", key).agg(*_trip_totals())


def city_logistics_stats(cargo_daily: DataFrame, trips: DataFrame, org_dim: DataFrame,
                         areas: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and city: waybills and amount beside trip totals and means."""
    orders = explode_windows(cargo_daily, d, WINDOWS).groupBy("recent_days", "city_id").agg(
        F.sum("order_count").alias("order_count"), _sum18("order_amount").alias("order_amount"))
    start_city = org_dim.select(F.col("org_id").alias("start_org_id"), "city_id")
    trip_rows = trips.join(start_city, "start_org_id", "left")
    trip_side = explode_windows(trip_rows, d, WINDOWS).groupBy("recent_days", "city_id").agg(
        *_trip_totals())
    both = align_metrics([orders, trip_side], ["recent_days", "city_id"])
    names = areas.select(F.col("area_id").alias("city_id"), F.col("area_name").alias("city_name"))
    return both.join(names, "city_id", "left").select(
        F.lit(d).alias("dt"), "recent_days", "city_id", "city_name", "order_count",
        "order_amount", "trans_finish_count", "trans_finish_distance", "trans_finish_dur_sec",
        *_trip_means())


def org_logistics_stats(cargo_daily: DataFrame, trips: DataFrame, org_dim: DataFrame,
                        d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and organisation: waybills, amount, trip totals and means."""
    orders = explode_windows(cargo_daily, d, WINDOWS).groupBy("recent_days", "org_id").agg(
        F.sum("order_count").alias("order_count"), _sum18("order_amount").alias("order_amount"))
    trip_side = _trip_side(trips, d, "org_id", F.col("start_org_id"))
    both = align_metrics([orders, trip_side], ["recent_days", "org_id"])
    names = org_dim.select("org_id", "org_name")
    return both.join(names, "org_id", "left").select(
        F.lit(d).alias("dt"), "recent_days", "org_id", "org_name", "order_count",
        "order_amount", "trans_finish_count", "trans_finish_distance", "trans_finish_dur_sec",
        *_trip_means())


def shift_stats(trips: DataFrame, d: _dt.date) -> DataFrame:
    """Per 7/30 days and shift: trips, distance, time and waybills carried."""
    rows = explode_windows(trips, d, LONG_WINDOWS)
    return rows.groupBy("recent_days", "shift_id").agg(
        *_trip_totals(), F.sum("order_num").alias("trans_finish_order_count"),
    ).select(F.lit(d).alias("dt"), "recent_days", "shift_id", "trans_finish_count",
             "trans_finish_distance", "trans_finish_dur_sec", "trans_finish_order_count")


def line_stats(trips: DataFrame, tasks: DataFrame, d: _dt.date) -> DataFrame:
    """Per 7/30 days and line: trips, distance, time and waybills carried."""
    rows = explode_windows(trips, d, LONG_WINDOWS)
    agg = rows.groupBy("recent_days", "line_id").agg(
        *_trip_totals(), F.sum("order_num").alias("trans_finish_order_count"))
    names = (tasks.where(F.col("is_deleted") == "0").groupBy("line_id")
                  .agg(F.min("line_name").alias("line_name")))
    return agg.join(names, "line_id", "left").select(
        F.lit(d).alias("dt"), "recent_days", "line_id", "line_name", "trans_finish_count",
        "trans_finish_distance", "trans_finish_dur_sec", "trans_finish_order_count")


def driver_stats(trips: DataFrame, d: _dt.date) -> DataFrame:
    """Per 7/30 days and driver; a two-driver trip gives each driver half the
    distance and time but a full trip (and a full late trip).  Means are
    taken from the exact sums of halves, rounded once."""
    two = F.col("driver2_emp_id").isNotNull()
    share = F.when(two, F.lit(0.5)).otherwise(F.lit(1.0)).cast("decimal(2,1)")
    slots = F.explode(F.filter(F.array(F.col("driver1_emp_id"), F.col("driver2_emp_id")),
                               lambda x: x.isNotNull()))
    rows = explode_windows(trips, d, LONG_WINDOWS).select(
        "recent_days", slots.alias("driver_emp_id"), "is_late",
        (F.col("actual_distance") * share).alias("dist"),
        (F.col("trans_time_sec").cast("decimal(20,0)") * share).alias("secs"))
    agg = rows.groupBy("recent_days", "driver_emp_id").agg(
        F.count(F.lit(1)).alias("trans_finish_count"), F.sum("dist").alias("dist"),
        F.sum("secs").alias("secs"), F.count_if(F.col("is_late")).alias("trans_finish_late_count"))
    return agg.select(
        F.lit(d).alias("dt"), "recent_days", "driver_emp_id", "trans_finish_count",
        F.col("dist").cast("decimal(18,2)").alias("trans_finish_distance"),
        F.col("secs").cast("decimal(18,1)").alias("trans_finish_dur_sec"),
        *_trip_means(dist="dist", secs="secs"), "trans_finish_late_count")


def truck_type_stats(trips: DataFrame, d: _dt.date) -> DataFrame:
    """Per 7/30 days and truck type: trip totals and means."""
    rows = explode_windows(trips, d, LONG_WINDOWS)
    agg = rows.groupBy("recent_days", "truck_type").agg(*_trip_totals())
    return agg.select(F.lit(d).alias("dt"), "recent_days", "truck_type", "trans_finish_count",
                      "trans_finish_distance", "trans_finish_dur_sec", *_trip_means())


def express_stats(milestones: DataFrame, events: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days: distinct waybills delivered and sort events."""
    lo = F.lit(d - _dt.timedelta(days=max(WINDOWS) - 1))
    delivered = (_milestone(milestones, "delivered").where(F.col("dt").between(lo, F.lit(d)))
                 .select(F.lit("deliver").alias("kind"), "dt", "waybill_id").dropDuplicates())
    sorts = (events.where((F.col("event") == "sort") & F.col("dt").between(lo, F.lit(d)))
                   .select(F.lit("sort").alias("kind"), "dt", F.lit(None).cast("bigint").alias("waybill_id")))
    rows = delivered.unionByName(sorts)
    aggs = []
    for n in WINDOWS:
        inside = in_window("dt", d, n)
        aggs += [F.count_distinct(F.when(inside & (F.col("kind") == "deliver"),
                                         F.col("waybill_id"))).alias(f"deliver_suc_count_{n}"),
                 F.count_if(inside & (F.col("kind") == "sort")).alias(f"sort_count_{n}")]
    return _per_window_rows(rows.agg(*aggs), {"deliver_suc_count": "bigint",
                                              "sort_count": "bigint"}, d)


def express_by_area(pickups_daily: DataFrame, deliveries_daily: DataFrame,
                    sorts_daily: DataFrame, geo_area: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days, for each province, city and organisation: pickups,
    pickup amount, deliveries and sorts; a missing source gives NULL."""

    def by_level(df: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
        levels = F.explode(F.array(
            F.struct(F.lit("province").alias("level"), F.col("province_id").alias("area_id")),
            F.struct(F.lit("city").alias("level"), F.col("city_id").alias("area_id")),
            F.struct(F.lit("org").alias("level"), F.col("org_id").alias("area_id"))))
        rows = explode_windows(df, d, WINDOWS).withColumn("l", levels)
        return rows.groupBy("recent_days", F.col("l.level").alias("level"),
                            F.col("l.area_id").alias("area_id")).agg(
            *[agg.alias(name) for name, agg in measures.items()])

    pick = by_level(pickups_daily, {"receive_order_count": F.sum("order_count"),
                                    "receive_order_amount": _sum18("order_amount")})
    deliver = by_level(deliveries_daily, {"deliver_suc_count": F.sum("order_count")})
    sort = by_level(sorts_daily, {"sort_count": F.sum("sort_count")})
    both = align_metrics([pick, deliver, sort], ["recent_days", "level", "area_id"])
    area = geo_area.select(F.lit("area").alias("kind"), F.col("area_id").alias("area_id"),
                           F.col("area_name").alias("name"))
    orgs = (geo_area.where(F.col("org_id").isNotNull())
                    .groupBy(F.col("org_id").alias("area_id")).agg(F.min("org_name").alias("name"))
                    .select(F.lit("org").alias("kind"), "area_id", "name"))
    names = area.unionByName(orgs)
    kind = F.when(F.col("level") == "org", F.lit("org")).otherwise(F.lit("area"))
    out = both.withColumn("kind", kind).join(names, ["kind", "area_id"], "left")
    return out.select(F.lit(d).alias("dt"), "recent_days", "level", "area_id",
                      F.col("name").alias("area_name"), "receive_order_count",
                      "receive_order_amount", "deliver_suc_count", "sort_count")


def lane_transit_times(live_rows: DataFrame, provinces: DataFrame, d: _dt.date) -> DataFrame:
    """Per sending and receiving province: waybills signed in the 30 days up to
    d, with the mean and 90th-percentile hours from order to signature.

    A waybill is signed by its earliest row with that status; its provinces
    and order time are those of that row.  Waybills without cargo don't count.
    """
    lane = ["sender_province_id", "receiver_province_id"]
    rows = live_rows.where(F.col("status") == SIGNED).withColumn("lines", F.size("cargo"))
    signed = earliest_per_key(rows, ["waybill_id"], [F.col("update_ts")],
                              cols=["update_ts", "create_time", "lines", *lane])
    signed = signed.where(in_window(utc_date("update_ts"), d, 30) & (F.col("lines") > 0))
    seconds = F.unix_seconds("update_ts") - F.unix_seconds(parse_utc_text("create_time"))
    lanes = signed.withColumn("seconds", seconds).groupBy(*lane).agg(
        F.count("*").alias("signed_count"), F.sum("seconds").alias("total"),
        (F.count("seconds") * 3600).alias("whole"),
        F.expr("percentile_disc(0.9) within group (order by seconds)").alias("p90"))
    for side in ("sender", "receiver"):
        lanes = lanes.join(provinces.select(
            F.col("province_id").alias(f"{side}_province_id"),
            F.col("province_name").alias(f"{side}_province_name")), f"{side}_province_id", "left")
    return lanes.select(
        F.lit(d).alias("dt"), "sender_province_id", "sender_province_name",
        "receiver_province_id", "receiver_province_name", "signed_count",
        round_half_up(ratio("total", "whole"), 2, 16).alias("avg_hours"),
        round_half_up(ratio("p90", F.lit(3600)), 2, 16).alias("p90_hours"))


def waybill_status_report(latest: DataFrame, d: _dt.date) -> DataFrame:
    """Waybills and amount per status reached by now, with its label, and payment type."""
    agg = latest.groupBy("status", "payment_type").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(18,2)").alias("order_amount"))
    return decode(agg, {"status_name": ("status", "waybill_status")}).select(
        F.lit(d).alias("dt"), "status", "status_name", "payment_type", "order_count", "order_amount")
