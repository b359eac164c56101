"""Carrier warehouse: organisation geography, dimensions and facts.

Waybills arrive as a change feed (one row per status reached).  Facts are
built from the live rows (``is_deleted = '0'``) loaded up to the business
date; every text time is read as UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import (
    END_OF_TIME,
    epoch_ms_to_ts,
    first_char_mask,
    md5_if_match,
    parse_utc_text,
    utc_date,
    utc_midnight,
)
from wareflow.functions.codes import decode
from wareflow.operators import earliest_per_key, latest_per_key
from wareflow.plans.retail_base import EMAIL_PATTERN, PHONE_PATTERN

# Waybill status codes: placed, paid, picked up (two codes), dispatched,
# transferred, delivered, signed, cancelled.
PLACED, PAID, PICKED_A, PICKED_B = "60010", "60020", "60030", "60040"
DISPATCHED, TRANSFERRED, DELIVERED, SIGNED = "60050", "60060", "60070", "60080"
CANCELLED = "60999"

# Milestone -> (statuses that reach it, or statuses that do not when negated).
MILESTONES = {
    "paid": ("not_in", (PLACED, CANCELLED)),
    "picked_up": ("not_in", (PLACED, PAID, CANCELLED)),
    "dispatched": ("not_in", (PLACED, PAID, PICKED_A, PICKED_B, CANCELLED)),
    "transferred": ("in", (TRANSFERRED, DELIVERED, SIGNED)),
    "delivered": ("in", (DELIVERED, SIGNED)),
    "signed": ("in", (SIGNED,)),
    "cancelled": ("in", (CANCELLED,)),
}

# Organisation levels in the area table: 1 = hub serving a city,
# 2 = station serving a district.
HUB_LEVEL, STATION_LEVEL = 1, 2


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("is_deleted") == "0")


# --------------------------------------------------------------------------
# Geography
# --------------------------------------------------------------------------

def logistics_org_dimension(geo_area: DataFrame) -> DataFrame:
    """Live organisations with region, city and province resolved.

    Level 1 (hub): the region is the city.  Otherwise the region's parent is
    the city.  The province is the city's parent.
    """
    areas = geo_area.select("area_id", "parent_id", "area_name")
    orgs = live(geo_area).where(F.col("org_id").isNotNull()).select(
        "org_id", "org_name", F.col("org_level").cast("int").alias("org_level"),
        F.col("area_id").alias("region_id"), F.col("area_name").alias("region_name"),
        F.col("parent_id").alias("region_parent"), F.col("org_parent_id").alias("parent_org_id"))
    with_city = orgs.withColumn(
        "city_id", F.when(F.col("org_level") == HUB_LEVEL, F.col("region_id"))
                    .otherwise(F.col("region_parent")))
    city = areas.select(F.col("area_id").alias("city_id"), F.col("area_name").alias("city_name"),
                        F.col("parent_id").alias("province_id"))
    province = areas.select(F.col("area_id").alias("province_id"),
                            F.col("area_name").alias("province_name"))
    parent_names = geo_area.where(F.col("org_id").isNotNull()).groupBy(
        F.col("org_id").alias("parent_org_id")).agg(F.min("org_name").alias("parent_org_name"))
    return (with_city.join(city, "city_id", "left")
                     .join(province, "province_id", "left")
                     .join(parent_names, "parent_org_id", "left")
                     .select("org_id", "org_name", "org_level", "region_id", "region_name",
                             "city_id", "city_name", "province_id", "province_name",
                             "parent_org_id", "parent_org_name"))


def region_dimension(geo_area: DataFrame) -> DataFrame:
    """Live areas: id, parent, level, name, code and short name."""
    return live(geo_area).select(F.col("area_id").alias("region_id"), "parent_id",
                                 F.col("area_level").cast("int").alias("region_level"),
                                 F.col("area_name").alias("region_name"),
                                 F.col("dict_code").alias("region_code"), "short_name")


def district_geography(geo_area: DataFrame, org_dim: DataFrame) -> DataFrame:
    """district_id -> its live station, city and province (names included)."""
    areas = geo_area.select("area_id", "parent_id", "area_name")
    stations = (org_dim.where(F.col("org_level") == STATION_LEVEL)
                       .groupBy(F.col("region_id").alias("district_id"))
                       .agg(F.min(F.struct("org_id", "org_name")).alias("s"))
                       .select("district_id", "s.org_id", "s.org_name"))
    districts = areas.select(F.col("area_id").alias("district_id"), F.col("parent_id").alias("city_id"))
    city = areas.select(F.col("area_id").alias("city_id"), F.col("area_name").alias("city_name"),
                        F.col("parent_id").alias("province_id"))
    province = areas.select(F.col("area_id").alias("province_id"),
                            F.col("area_name").alias("province_name"))
    geo = (districts.join(city, "city_id", "left").join(province, "province_id", "left")
                    .join(stations, "district_id", "left"))
    return geo.select("district_id", "org_id", "org_name", "city_id", "city_name",
                                  "province_id", "province_name")


def area_names(geo_area: DataFrame) -> DataFrame:
    """area_id -> area_name (every area, deleted ones included)."""
    return geo_area.select("area_id", "area_name")


# --------------------------------------------------------------------------
# Waybill facts
# --------------------------------------------------------------------------

_WAYBILL_COLS = ("order_no", "status", "collect_type", "user_id", "sender_complex_id",
                 "sender_province_id", "sender_city_id", "sender_district_id", "sender_name",
                 "receiver_complex_id", "receiver_province_id", "receiver_city_id",
                 "receiver_district_id", "receiver_name", "payment_type", "cargo_num", "amount",
                 "distance", "create_time", "cargo", "update_ts")


def live_waybill_rows(waybill: DataFrame, d: _dt.date) -> DataFrame:
    """Live waybill rows whose status time is known and not after ``d``."""
    ts = parse_utc_text("update_time")
    return (live(waybill).withColumn("update_ts", ts)
                         .where(F.col("update_ts").isNotNull()
                                & (F.col("update_ts") < utc_midnight(d + _dt.timedelta(days=1)))))


def latest_waybills(live_rows: DataFrame) -> DataFrame:
    """Each waybill's latest live row (latest status time, then status)."""
    return latest_per_key(live_rows, ["waybill_id"], [F.col("update_ts"), F.col("status")],
                          cols=list(_WAYBILL_COLS))


def _cargo_lines(df: DataFrame) -> DataFrame:
    return df.withColumn("c", F.explode("cargo"))


CARGO_FACT_COLUMNS = ("cargo_id", "waybill_id", "order_no", "cargo_type", "volume_length",
                      "volume_width", "volume_height", "weight", "status", "collect_type",
                      "sender_province_id", "sender_city_id", "sender_district_id",
                      "receiver_province_id", "receiver_city_id", "receiver_district_id",
                      "sender_name_masked", "receiver_name_masked", "amount", "distance",
                      "order_time", "dt")


def waybill_cargo_fact(latest: DataFrame) -> DataFrame:
    """One row per cargo line of each waybill's latest row, dated by cargo creation."""
    order_time = parse_utc_text("c.create_time")
    return _cargo_lines(latest).select(
        F.col("c.cargo_id").alias("cargo_id"), "waybill_id", "order_no",
        F.col("c.cargo_type").alias("cargo_type"),
        F.col("c.volume_length").alias("volume_length"),
        F.col("c.volume_width").alias("volume_width"),
        F.col("c.volume_height").alias("volume_height"),
        F.col("c.weight").alias("weight"),
        "status", "collect_type", "sender_province_id", "sender_city_id", "sender_district_id",
        "receiver_province_id", "receiver_city_id", "receiver_district_id",
        first_char_mask("sender_name").alias("sender_name_masked"),
        first_char_mask("receiver_name").alias("receiver_name_masked"),
        "amount", "distance", order_time.alias("order_time"), utc_date(order_time).alias("dt"))


def _milestone_array() -> F.Column:
    status = F.col("status")
    names = []
    for name, (mode, codes) in MILESTONES.items():
        hit = status.isin(*codes)
        cond = hit if mode == "in" else ~hit
        names.append(F.when(cond, F.lit(name)))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


MILESTONE_COLUMNS = ("milestone", "cargo_id", "waybill_id", "cargo_type", "status",
                     "payment_type", "sender_district_id", "receiver_district_id", "amount",
                     "milestone_time", "dt")


def waybill_milestones(live_rows: DataFrame) -> DataFrame:
    """Cargo lines per milestone, dated by the earliest live row reaching it.

    Each live row is tagged with the milestones its status implies; one
    aggregation then keeps, per (milestone, waybill), the earliest row.
    """
    tagged = live_rows.withColumn("milestone", F.explode(_milestone_array()))
    first = earliest_per_key(tagged, ["milestone", "waybill_id"],
                             [F.col("update_ts"), F.col("status")],
                             cols=["update_ts", "status", "payment_type", "sender_district_id",
                                   "receiver_district_id", "amount", "cargo"])
    return _cargo_lines(first).select(
        "milestone", F.col("c.cargo_id").alias("cargo_id"), "waybill_id",
        F.col("c.cargo_type").alias("cargo_type"), "status", "payment_type",
        "sender_district_id", "receiver_district_id", "amount",
        F.col("update_ts").alias("milestone_time"), utc_date("update_ts").alias("dt"))


def waybill_lifecycle(latest: DataFrame) -> DataFrame:
    """Per cargo line: valid from order date to signing / cancellation, else open."""
    done = F.col("status").isin(SIGNED, CANCELLED)
    return _cargo_lines(latest).select(
        F.col("c.cargo_id").alias("cargo_id"), "waybill_id",
        F.col("c.cargo_type").alias("cargo_type"), "status", "amount",
        utc_date(parse_utc_text("create_time")).alias("start_date"),
        F.when(done, utc_date("update_ts")).otherwise(F.lit(END_OF_TIME)).alias("end_date"))


# --------------------------------------------------------------------------
# Trips and hub events
# --------------------------------------------------------------------------

TRIP_COLUMNS = ("task_id", "shift_id", "line_id", "start_org_id", "end_org_id", "driver1_emp_id",
                "driver1_name_masked", "driver2_emp_id", "driver2_name_masked", "truck_id",
                "truck_no_md5", "truck_type", "order_num", "actual_distance", "trans_time_sec",
                "start_time", "end_time", "estimated_end_time", "is_late", "dt")


def epoch_ms_bounds(col: str, window: tuple[_dt.date, _dt.date]) -> F.Column:
    """Epoch-ms values on a UTC date in [lo, hi], as a range on the raw
    column (so it reaches the scan)."""
    lo, hi = window
    start = (lo - _dt.date(1970, 1, 1)).days * 86_400_000
    end = (hi + _dt.timedelta(days=1) - _dt.date(1970, 1, 1)).days * 86_400_000
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def end_time_bounds(window: tuple[_dt.date, _dt.date]) -> F.Column:
    """Tasks ending on a UTC date in [lo, hi]."""
    return epoch_ms_bounds("actual_end_time", window)


def hub_rows_in(window: tuple[_dt.date, _dt.date]) -> F.Column:
    """Hub rows with any of their three event times on a date in [lo, hi]."""
    return (epoch_ms_bounds("inbound_time", window) | epoch_ms_bounds("sort_time", window)
            | epoch_ms_bounds("outbound_time", window))


def trip_fact(transport_task: DataFrame) -> DataFrame:
    """Completed live trips with duration, estimated end and masked names."""
    done = live(transport_task).where(F.col("actual_end_time").isNotNull())
    start = epoch_ms_to_ts("actual_start_time")
    end = epoch_ms_to_ts("actual_end_time")
    est = F.timestamp_millis(F.col("actual_start_time")
                             + F.col("estimated_minutes").cast("bigint") * 60_000)
    return done.select(
        "task_id", "shift_id", "line_id", "start_org_id", "end_org_id", "driver1_emp_id",
        first_char_mask("driver1_name").alias("driver1_name_masked"), "driver2_emp_id",
        first_char_mask("driver2_name").alias("driver2_name_masked"), "truck_id",
        F.md5("truck_no").alias("truck_no_md5"), "truck_type", "order_num", "actual_distance",
        F.expr("(actual_end_time - actual_start_time) div 1000").alias("trans_time_sec"),
        start.alias("start_time"), end.alias("end_time"), est.alias("estimated_end_time"),
        (end > est).alias("is_late"), utc_date(end).alias("dt"))


HUB_EVENT_COLUMNS = ("bound_id", "event", "waybill_id", "org_id", "emp_id", "event_time", "dt")


def hub_events(hub_bound: DataFrame) -> DataFrame:
    """Inbound, sort and outbound events; identical source rows count once."""
    rows = hub_bound.dropDuplicates()
    events = F.explode(F.array(
        F.struct(F.lit("inbound").alias("event"), F.col("inbound_time").alias("ms"),
                 F.col("inbound_emp_id").alias("emp_id")),
        F.struct(F.lit("sort").alias("event"), F.col("sort_time").alias("ms"),
                 F.col("sorter_emp_id").alias("emp_id")),
        F.struct(F.lit("outbound").alias("event"), F.col("outbound_time").alias("ms"),
                 F.col("outbound_emp_id").alias("emp_id"))))
    flat = rows.select("bound_id", F.col("order_id").alias("waybill_id"), "org_id",
                       events.alias("e")).where(F.col("e.ms").isNotNull())
    t = epoch_ms_to_ts("e.ms")
    return flat.select("bound_id", F.col("e.event").alias("event"), "waybill_id", "org_id",
                       F.col("e.emp_id").alias("emp_id"), t.alias("event_time"),
                       utc_date(t).alias("dt"))


# --------------------------------------------------------------------------
# Dimensions seen through trips, hub events and waybills
# --------------------------------------------------------------------------

def _last_task(tasks: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return latest_per_key(live(tasks), [key], [F.col("actual_start_time"), F.col("task_id")],
                          cols=cols)


def shift_dimension(transport_task: DataFrame) -> DataFrame:
    """Shifts as last seen in a live trip (latest start, then largest task)."""
    cols = ["line_id", "line_name", "start_org_id", "start_org_name", "end_org_id",
            "end_org_name", "estimated_minutes", "driver1_emp_id", "driver2_emp_id", "truck_id"]
    return _last_task(transport_task, "shift_id", cols).select("shift_id", *cols)


def truck_dimension(transport_task: DataFrame) -> DataFrame:
    """Trucks with type and hashed / masked plate, as last seen in a trip."""
    last = _last_task(transport_task, "truck_id", ["truck_type", "truck_no"])
    return last.select("truck_id", "truck_type", F.md5("truck_no").alias("truck_no_md5"),
                       F.concat(F.substring("truck_no", 1, 1), F.lit("*")).alias("truck_no_masked"))


def driver_slots(tasks: DataFrame) -> DataFrame:
    """One row per (task, driver slot) naming a driver."""
    slots = F.explode(F.array(
        F.struct(F.col("driver1_emp_id").alias("emp_id"), F.col("driver1_name").alias("name"),
                 F.lit(1).alias("slot")),
        F.struct(F.col("driver2_emp_id").alias("emp_id"), F.col("driver2_name").alias("name"),
                 F.lit(2).alias("slot"))))
    return (tasks.select("task_id", "actual_start_time", slots.alias("s"))
                 .where(F.col("s.emp_id").isNotNull())
                 .select("task_id", "actual_start_time", F.col("s.emp_id").alias("driver_emp_id"),
                         F.col("s.name").alias("name"), F.col("s.slot").alias("slot")))


def driver_dimension(transport_task: DataFrame) -> DataFrame:
    """Drivers with masked names from their latest trip, and trip counts."""
    slots = driver_slots(live(transport_task))
    agg = slots.groupBy("driver_emp_id").agg(
        F.max(F.struct(F.col("actual_start_time"), F.col("task_id"), -F.col("slot"),
                       F.col("name"))).alias("last"),
        F.count(F.lit(1)).alias("trip_count"))
    return agg.select("driver_emp_id", first_char_mask("last.name").alias("name_masked"),
                      "trip_count")


def courier_dimension(couriers: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Couriers that still work, with organisation, type label and hashed phone.

    A withdrawn or unknown type has no label, and an unknown organisation no
    name.  Phones that are not mobile numbers are NULL.
    """
    names = org_dim.select("org_id", "org_name", "org_level")
    named = decode(live(couriers), {"courier_type_name": ("express_type", "courier_type")})
    return named.join(names, "org_id", "left").select(
        "courier_id", "emp_id", "org_id", "org_name", "org_level",
        F.col("express_type").alias("courier_type"), "courier_type_name",
        md5_if_match("working_phone", PHONE_PATTERN).alias("phone_md5"))


def complex_dimension(latest: DataFrame, couriers: DataFrame, district_geo: DataFrame) -> DataFrame:
    """Residential complexes seen on waybills, with city and province names,
    the stations serving their districts and the couriers of those stations."""
    ends = F.explode(F.array(
        F.struct(F.col("sender_complex_id").alias("complex_id"),
                 F.col("sender_district_id").alias("district_id")),
        F.struct(F.col("receiver_complex_id").alias("complex_id"),
                 F.col("receiver_district_id").alias("district_id"))))
    seen = latest.select(ends.alias("e")).select("e.complex_id", "e.district_id").where(
        F.col("complex_id").isNotNull())
    per = seen.groupBy("complex_id").agg(
        F.min("district_id").alias("district_id"),
        F.collect_set("district_id").alias("districts"))
    geo = district_geo.select("district_id", "city_id", "city_name", "province_id",
                              "province_name")
    stations = district_geo.select(F.col("district_id").alias("sd"), F.col("org_id"))
    served = per.select("complex_id", F.explode("districts").alias("sd")).join(
        stations.where(F.col("org_id").isNotNull()), "sd")
    staff = live(couriers).groupBy("org_id").agg(F.collect_set("courier_id").alias("staff"))
    served = served.join(staff, "org_id", "left").groupBy("complex_id").agg(
        F.sort_array(F.collect_set("org_id")).alias("station_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("staff")))).alias("courier_ids"))
    none = F.array().cast("array<bigint>")
    return (per.join(geo, "district_id", "left").join(served, "complex_id", "left")
               .select("complex_id", "district_id", "city_id", "city_name", "province_id",
                       "province_name", F.coalesce("station_ids", none).alias("station_ids"),
                       F.coalesce("courier_ids", none).alias("courier_ids")))


def version_ranges(feed: DataFrame, key: str, changed: Column, d: _dt.date) -> DataFrame:
    """Validity ranges from a change feed as loaded up to ``d``.

    ``changed`` is a row's UTC time.  Per key and date the latest live row
    counts (ties: the larger values in column order); it is valid until the day
    before the next one, and the last stays open.
    """
    rows = live(feed.where(F.col("dt") <= F.lit(d))).withColumn("version_time", changed)
    rows = rows.withColumn("start_date", utc_date("version_time"))
    last = latest_per_key(rows, [key, "start_date"],
                          [F.col("version_time"), *[F.col(c) for c in feed.columns if c != key]])
    following = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    return last.withColumn("end_date", F.coalesce(
        F.date_sub(following, 1), F.lit(END_OF_TIME))).withColumn(
        "is_current", F.col("end_date") == F.lit(END_OF_TIME))


def shipper_dimension(shippers: DataFrame, d: _dt.date) -> DataFrame:
    """Validity ranges of carrier customers, personal data hashed.

    Phones and e-mails are hashed only when they are well-formed.
    """
    changed = epoch_ms_to_ts(F.coalesce("update_time", "create_time"))
    return version_ranges(shippers, "user_id", changed, d).select(
        "user_id", "login_name", "nick_name", F.md5("passwd").alias("passwd_md5"),
        F.md5("real_name").alias("real_name_md5"),
        md5_if_match("phone_num", PHONE_PATTERN).alias("phone_md5"),
        md5_if_match("email", EMAIL_PATTERN).alias("email_md5"), "user_level",
        F.date_add(F.lit(_dt.date(1970, 1, 1)), F.col("birthday")).alias("birthday"), "gender",
        "start_date", "end_date", "is_current")


def shipper_address_dimension(addresses: DataFrame, d: _dt.date) -> DataFrame:
    """Validity ranges of carrier customers' addresses; well-formed phones are
    hashed and others NULL."""
    changed = parse_utc_text(F.coalesce("update_time", "create_time"))
    return version_ranges(addresses, "address_id", changed, d).select(
        "address_id", "user_id", md5_if_match("phone", PHONE_PATTERN).alias("phone_md5"),
        "province_id", "city_id", "district_id", "complex_id", "address",
        F.col("is_default").cast("int").alias("is_default"), "start_date", "end_date", "is_current")
