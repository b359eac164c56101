"""Retail dimensions and transaction facts.

Facts are dated by their event (``dt`` = UTC date of the event time), not by
the day the row was loaded, so a late row lands in the day it happened.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import (
    END_OF_TIME,
    first_char_mask,
    md5_if_match,
    shift_zone,
    strip_ws,
    utc_date,
    utc_midnight,
)
from wareflow.operators import earliest_per_key, latest_per_key

# Order statuses and payment status codes of the shop feed.
ORDER_RECEIVED = "1004"
PAYMENT_SUCCEEDED = "1602"

# Validation patterns for personal data before hashing (full match).
PHONE_PATTERN = r"^1[3-9][0-9]{9}$"
EMAIL_PATTERN = r"^[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+$"


def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(16,2)")


def _money(c) -> F.Column:
    return F.coalesce(c, zero_money()).cast("decimal(16,2)")


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

SKU_DIM_COLUMNS = ("sku_id", "sku_name", "price", "weight", "is_sale", "spu_id", "spu_name",
                   "category3_id", "category3_name", "category2_id", "category2_name",
                   "category1_id", "category1_name", "tm_id", "tm_name", "attrs",
                   "sale_attrs", "create_time")


def sku_dimension(sku_info: DataFrame) -> DataFrame:
    """One row per SKU with product, brand, category path and attributes.

    Names are stripped of surrounding white space; attribute lists are
    never NULL.
    """
    attrs_t = "array<struct<attr_name:string,value_name:string>>"
    sale_t = "array<struct<sale_attr_name:string,sale_attr_value_name:string>>"
    return sku_info.select(
        "sku_id",
        strip_ws("sku_name").alias("sku_name"),
        "price", "weight",
        (F.col("is_sale") == "1").alias("is_sale"),
        "spu_id", "spu_name",
        "category3_id", "category3_name", "category2_id", "category2_name",
        "category1_id", "category1_name", "tm_id",
        strip_ws("tm_name").alias("tm_name"),
        F.coalesce(F.col("attrs"), F.array().cast(attrs_t)).alias("attrs"),
        F.coalesce(F.col("sale_attrs"), F.array().cast(sale_t)).alias("sale_attrs"),
        "create_time",
    )


def brand_names(sku_dim: DataFrame) -> DataFrame:
    """tm_id -> tm_name, the smallest trimmed name when a brand has several."""
    return (sku_dim.where(F.col("tm_id").isNotNull())
                   .groupBy("tm_id").agg(F.min("tm_name").alias("tm_name")))


def province_dimension(geo_area: DataFrame) -> DataFrame:
    """Provinces (area level 1) with area code, ISO code and sales region."""
    return geo_area.where(F.col("area_level") == 1).select(
        F.col("area_id").alias("province_id"),
        F.col("area_name").alias("province_name"),
        "area_code", "iso_code", "region_name")


def calendar_dimension(order_info: DataFrame) -> DataFrame:
    """Every day of each calendar year that has an order.

    ISO week and weekday (Monday = 1); with no holiday list, workdays are
    Monday to Friday.
    """
    years = (order_info.where(F.col("create_time").isNotNull())
                       .select(F.year(utc_date("create_time")).alias("y"))
                       .distinct())
    days = years.select(F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)),
                                             F.make_date("y", F.lit(12), F.lit(31)))).alias("date_id"))
    week_day = F.weekday("date_id") + 1
    return days.select(
        "date_id",
        F.weekofyear("date_id").cast("int").alias("week_id"),
        week_day.cast("int").alias("week_day"),
        F.dayofmonth("date_id").cast("int").alias("day"),
        F.month("date_id").cast("int").alias("month"),
        F.quarter("date_id").cast("int").alias("quarter"),
        F.year("date_id").cast("int").alias("year"),
        (week_day <= 5).alias("is_workday"),
        F.lit(None).cast("string").alias("holiday_name"),
    )


_USER_COLS = ("login_name", "name", "phone_num", "email", "user_level", "birthday",
              "gender", "create_time", "operate_time")


def latest_users(user_info: DataFrame, d: _dt.date) -> DataFrame:
    """Each user's latest version loaded by ``d``.

    Latest by coalesce(operate_time, create_time); ties go to the larger
    user_level, then the larger e-mail.
    """
    rows = user_info.where(F.col("dt") <= F.lit(d))
    t = F.coalesce("operate_time", "create_time")
    return latest_per_key(rows, ["user_id"],
                          [t, F.col("user_level"), F.col("email")], cols=list(_USER_COLS))


def user_dimension_first_load(user_info: DataFrame, d: _dt.date) -> DataFrame:
    """First load of the user validity-range table: latest state, valid from d."""
    return latest_users(user_info, d).select(
        "user_id", "login_name", "name", "phone_num", "email", "user_level", "birthday",
        "gender", "create_time", "operate_time",
        F.lit(d).alias("start_date"), F.lit(END_OF_TIME).alias("end_date"))


def user_versions(user_info: DataFrame, d: _dt.date) -> DataFrame:
    """Surviving user versions: the latest one per user and start date."""
    rows = user_info.where(F.col("dt") <= F.lit(d))
    t = F.coalesce("operate_time", "create_time")
    rows = rows.withColumn("version_time", t).withColumn("start_date", utc_date(t))
    cols = [c for c in _USER_COLS if c != "operate_time"] + ["version_time"]
    return latest_per_key(rows, ["user_id", "start_date"],
                          [F.col("version_time"), F.col("user_level"), F.col("email")], cols=cols)


def close_ranges(versions: DataFrame) -> DataFrame:
    """End each version the day before the user's next one; the last stays open."""
    w = Window.partitionBy("user_id").orderBy("start_date")
    nxt = F.lead("start_date").over(w)
    end = F.coalesce(F.date_sub(nxt, 1), F.lit(END_OF_TIME))
    return (versions.withColumn("end_date", end)
                    .withColumn("is_current", F.col("end_date") == F.lit(END_OF_TIME)))


USER_ZIP_COLUMNS = ("user_id", "login_name", "name", "phone_num", "email", "user_level",
                    "birthday", "gender", "create_time", "start_date", "end_date", "is_current")


def user_history_zip(user_info: DataFrame, d: _dt.date) -> DataFrame:
    """Validity-range user dimension: one row per surviving version."""
    return close_ranges(user_versions(user_info, d)).select(*USER_ZIP_COLUMNS)


def merge_user_history(stored: DataFrame, user_info: DataFrame, d: _dt.date) -> DataFrame:
    """Merge the versions loaded on ``d`` into a stored range table.

    ``stored`` carries ``version_time`` besides the public columns.  Only
    users with rows loaded on ``d`` are rebuilt (their stored versions plus
    the new ones); every other user's rows pass through untouched.  A rerun
    of the same day yields the same table.
    """
    day = user_info.where(F.col("dt") == F.lit(d))
    t = F.coalesce("operate_time", "create_time")
    fresh = (day.withColumn("version_time", t).withColumn("start_date", utc_date(t))
                .select("user_id", "start_date", *[c for c in _USER_COLS if c != "operate_time"],
                        "version_time"))
    touched = fresh.select("user_id").distinct()
    untouched = stored.join(touched, "user_id", "left_anti")
    old = stored.join(touched, "user_id", "left_semi").select(*fresh.columns)
    cols = [c for c in fresh.columns if c not in ("user_id", "start_date")]
    merged = latest_per_key(old.unionByName(fresh), ["user_id", "start_date"],
                            [F.col("version_time"), F.col("user_level"), F.col("email")], cols=cols)
    rebuilt = close_ranges(merged).select(*stored.columns)
    return untouched.unionByName(rebuilt)


def user_masked_export(user_info: DataFrame, d: _dt.date) -> DataFrame:
    """Latest user state with name masked and phone / e-mail hashed."""
    return latest_users(user_info, d).select(
        "user_id",
        first_char_mask("name").alias("name_masked"),
        md5_if_match("phone_num", PHONE_PATTERN).alias("phone_md5"),
        md5_if_match("email", EMAIL_PATTERN).alias("email_md5"),
        "user_level", "gender")


# --------------------------------------------------------------------------
# Order state and transaction facts
# --------------------------------------------------------------------------

ORDER_STATE_COLUMNS = ("order_id", "user_id", "province_id", "order_status", "total_amount",
                       "activity_reduce_amount", "coupon_reduce_amount",
                       "original_total_amount", "create_time", "operate_time")


def order_state(order_info: DataFrame, d: _dt.date | None = None) -> DataFrame:
    """Current state of each order from the change feed (rows loaded by d).

    The latest version by operate_time wins (NULL counts as earliest), then
    the larger status.  NULL discounts become 0.00.  Repeated rows and
    re-applied days give the same result.
    """
    rows = order_info if d is None else order_info.where(F.col("dt") <= F.lit(d))
    cols = [c for c in ORDER_STATE_COLUMNS if c != "order_id"]
    latest = latest_per_key(rows, ["order_id"],
                            [F.col("operate_time").isNotNull(), F.col("operate_time"),
                             F.col("order_status")], cols=cols)
    return latest.select(
        "order_id", "user_id", "province_id", "order_status", "total_amount",
        _money(F.col("activity_reduce_amount")).alias("activity_reduce_amount"),
        _money(F.col("coupon_reduce_amount")).alias("coupon_reduce_amount"),
        "original_total_amount", "create_time", "operate_time")


def upsert_order_state(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of order changes to a current-state table by order_id."""
    cols = list(ORDER_STATE_COLUMNS)
    return order_state(current.select(*cols).unionByName(changes.select(*cols)))


def order_headers(order_info: DataFrame) -> DataFrame:
    """order_id -> user_id, province_id of the order's latest version.

    Only the ordering columns and the two looked-up columns travel through
    the shuffle; the tie rule is that of :func:`order_state`, whose first
    tie-breakers are these same two columns.
    """
    return latest_per_key(order_info, ["order_id"],
                          [F.col("operate_time").isNotNull(), F.col("operate_time"),
                           F.col("order_status")], cols=["user_id", "province_id"])


ORDER_LINE_COLUMNS = ("detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num",
                      "order_price", "split_original_amount", "split_activity_amount",
                      "split_coupon_amount", "split_total_amount", "activity_id",
                      "activity_rule_id", "coupon_id", "create_time", "dt")


def event_bounds(ts_col: str, window: tuple[_dt.date, _dt.date]) -> F.Column:
    """Rows whose event time falls on a UTC date in [lo, hi].

    Written on the raw timestamp column, so the bounds reach the Parquet
    scan and skip row groups by their min / max statistics.
    """
    lo, hi = window
    return ((F.col(ts_col) >= utc_midnight(lo))
            & (F.col(ts_col) < utc_midnight(hi + _dt.timedelta(days=1))))


def order_line_fact(order_detail: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines with user and province, dated by the line's create time."""
    lines = order_detail.dropDuplicates(["detail_id"])
    return lines.join(headers, "order_id", "left").select(
        "detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num", "order_price",
        (F.col("sku_num") * F.col("order_price")).cast("decimal(18,2)").alias("split_original_amount"),
        _money(F.col("split_activity_amount")).alias("split_activity_amount"),
        _money(F.col("split_coupon_amount")).alias("split_coupon_amount"),
        "split_total_amount", "activity_id", "activity_rule_id", "coupon_id", "create_time",
        utc_date("create_time").alias("dt"))


def successful_payments(payment_info: DataFrame) -> DataFrame:
    """Each paid order's payment: the earliest successful callback."""
    ok = payment_info.where((F.col("payment_status") == PAYMENT_SUCCEEDED)
                            & F.col("callback_time").isNotNull())
    return earliest_per_key(ok, ["order_id"], [F.col("callback_time"), F.col("payment_id")],
                            cols=["payment_type", "callback_time"])


def payments_around(payment_info: DataFrame, window: tuple[_dt.date, _dt.date]) -> DataFrame:
    """All successful payments of the orders with one in the window, so that
    an order's first payment can be told from a repeated one."""
    paid = payment_info.where(F.col("payment_status") == PAYMENT_SUCCEEDED)
    inside = paid.where(event_bounds("callback_time", window)).select("order_id").distinct()
    return paid.join(inside, "order_id", "left_semi")


def paid_line_fact(order_detail: DataFrame, headers: DataFrame, payment_info: DataFrame) -> DataFrame:
    """Lines of successfully paid orders, dated by the payment callback."""
    lines = order_detail.dropDuplicates(["detail_id"])
    pays = successful_payments(payment_info)
    act = _money(F.col("split_activity_amount"))
    cpn = _money(F.col("split_coupon_amount"))
    return (lines.join(pays, "order_id", "inner")
                 .join(headers, "order_id", "left")
                 .select("detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num",
                         "payment_type", "callback_time",
                         (F.col("split_total_amount") + act + cpn).cast("decimal(18,2)")
                         .alias("split_original_amount"),
                         act.alias("split_activity_amount"),
                         cpn.alias("split_coupon_amount"),
                         F.col("split_total_amount").alias("split_payment_amount"),
                         utc_date("callback_time").alias("dt")))


def cart_add_fact(cart_info: DataFrame) -> DataFrame:
    """Cart additions dated by the time of adding, ordered or not."""
    return cart_info.select("cart_id", "user_id", "sku_id", "sku_num",
                            F.col("create_time").alias("add_time"),
                            utc_date("create_time").alias("dt"))


def favorite_fact(favor_info: DataFrame) -> DataFrame:
    """Favourites that are not cancelled, dated by when they were added."""
    return (favor_info.where(F.col("is_cancel") == "0")
                      .dropDuplicates(["fav_id"])
                      .select("fav_id", "user_id", "sku_id",
                              F.col("create_time").alias("add_time"),
                              utc_date("create_time").alias("dt")))


def open_cart_snapshot(cart_info: DataFrame, d: _dt.date) -> DataFrame:
    """Carts created by the end of ``d`` and not ordered by then."""
    end = utc_midnight(d + _dt.timedelta(days=1))
    open_ = (F.col("is_ordered") == "0") | (F.col("operate_time") >= end)
    return (cart_info.where((F.col("create_time") < end) & open_)
                     .select("cart_id", "user_id", "sku_id", "sku_name", "sku_num",
                             F.lit(d).alias("dt")))


def order_flow_accumulating(order_info: DataFrame, payment_info: DataFrame, d: _dt.date) -> DataFrame:
    """One row per order with its order, payment and receipt milestones."""
    state = order_state(order_info, d)
    pays = (payment_info.where((F.col("dt") <= F.lit(d))
                               & (F.col("payment_status") == PAYMENT_SUCCEEDED)
                               & F.col("callback_time").isNotNull())
                        .groupBy("order_id").agg(F.min("callback_time").alias("payment_time")))
    received = (order_info.where((F.col("dt") <= F.lit(d))
                                 & (F.col("order_status") == ORDER_RECEIVED))
                          .groupBy("order_id").agg(F.min("operate_time").alias("finish_time")))
    paid_amount = F.when(F.col("payment_time").isNotNull(), F.col("total_amount")) \
                   .otherwise(zero_money())
    return (state.join(pays, "order_id", "left").join(received, "order_id", "left")
                 .select("order_id", "user_id", "province_id",
                         F.col("create_time").alias("order_time"), "payment_time", "finish_time",
                         "original_total_amount", "activity_reduce_amount",
                         "coupon_reduce_amount", "total_amount",
                         paid_amount.cast("decimal(16,2)").alias("payment_amount"),
                         F.lit(d).alias("dt")))


# --------------------------------------------------------------------------
# Log-derived facts
# --------------------------------------------------------------------------

def registration_fact(user_info: DataFrame, page_views: DataFrame) -> DataFrame:
    """Registrations with channel, province and device of the first logged view."""
    reg = user_info.groupBy("user_id").agg(F.min("create_time").alias("register_time"))
    first = earliest_per_key(page_views.where(F.col("user_id").isNotNull()), ["user_id"],
                             [F.col("view_time"), F.col("session_id"), F.col("page_id")],
                             cols=["channel", "province_id", "device_id", "app_version"])
    return reg.join(first, "user_id", "left").select(
        "user_id", "register_time", "channel", "province_id", "device_id", "app_version",
        utc_date("register_time").alias("dt"))


def login_fact(page_views: DataFrame, zone: str = "+08:00") -> DataFrame:
    """One login per session: its earliest page view carrying a user id.

    ``login_time`` is the local wall-clock time in ``zone``; ``dt`` its date.
    """
    first = earliest_per_key(page_views.where(F.col("user_id").isNotNull()), ["session_id"],
                             [F.col("view_time"), F.col("page_id")],
                             cols=["user_id", "device_id", "channel", "province_id",
                                   "app_version", "view_time"])
    login_time = shift_zone(F.col("view_time"), zone)
    return first.select("session_id", "user_id", "device_id", "channel", "province_id",
                        "app_version", login_time.alias("login_time"),
                        utc_date(login_time).alias("dt"))
