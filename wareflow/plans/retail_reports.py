"""Retail daily summaries, trailing summaries and day-D reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import ratio, round_half_up, utc_date
from wareflow.operators import explode_windows, in_window, top_k_per_group
from wareflow.operators.sequence import sequence_in_groups
from wareflow.plans.retail_base import brand_names

WINDOWS = (1, 7, 30)


def _d18(c) -> F.Column:
    return F.sum(c).cast("decimal(18,2)")


def _zero_if_null(c, t: str) -> F.Column:
    return F.coalesce(c, F.lit(0).cast(t))


# --------------------------------------------------------------------------
# Daily summaries (one row per event date and grain)
# --------------------------------------------------------------------------

def _four_amounts(suffix: str) -> list[F.Column]:
    return [_d18("split_original_amount").alias(f"order_original_amount_{suffix}"),
            _d18("split_activity_amount").alias(f"activity_reduce_amount_{suffix}"),
            _d18("split_coupon_amount").alias(f"coupon_reduce_amount_{suffix}"),
            _d18("split_total_amount").alias(f"order_total_amount_{suffix}")]


def user_sku_orders_daily(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per date, user and SKU: lines, quantity, four amounts; SKU attributes.

    Lines are aggregated before the SKU attributes are joined, so the join
    sees one row per group rather than one per line.
    """
    agg = order_lines.groupBy("dt", "user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *_four_amounts("1d"))
    attrs = sku_dim.select("sku_id", "sku_name", "category1_id", "category2_id",
                           "category3_id", "tm_id", "tm_name")
    return agg.join(attrs, "sku_id", "left").select(
        "dt", "user_id", "sku_id", "sku_name", "category1_id", "category2_id", "category3_id",
        "tm_id", "tm_name", "order_count_1d", "order_num_1d", "order_original_amount_1d",
        "activity_reduce_amount_1d", "coupon_reduce_amount_1d", "order_total_amount_1d")


def user_orders_daily(order_lines: DataFrame) -> DataFrame:
    """Per date and user: distinct orders, quantity and four amounts."""
    return order_lines.groupBy("dt", "user_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *_four_amounts("1d"))


def user_cart_adds_daily(cart_adds: DataFrame) -> DataFrame:
    """Per date and user: cart additions and quantity added."""
    return cart_adds.groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("cart_add_count_1d"),
        F.sum("sku_num").alias("cart_add_num_1d"))


def user_payments_daily(paid_lines: DataFrame) -> DataFrame:
    """Per payment date and user: distinct paid orders, quantity, amount."""
    return paid_lines.groupBy("dt", "user_id").agg(
        F.count_distinct("order_id").alias("payment_count_1d"),
        F.sum("sku_num").alias("payment_num_1d"),
        _d18("split_payment_amount").alias("payment_amount_1d"))


def province_orders_daily(order_lines: DataFrame, province_dim: DataFrame) -> DataFrame:
    """Per date and province: distinct orders, four amounts, province codes."""
    agg = order_lines.groupBy("dt", "province_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"), *_four_amounts("1d"))
    names = province_dim.select("province_id", "province_name", "area_code", "iso_code")
    return agg.join(names, "province_id", "left").select(
        "dt", "province_id", "province_name", "area_code", "iso_code", "order_count_1d",
        "order_original_amount_1d", "activity_reduce_amount_1d", "coupon_reduce_amount_1d",
        "order_total_amount_1d")


def coupon_uses(order_lines: DataFrame) -> DataFrame:
    """Stand-in coupon uses: each distinct (order, coupon) of the order lines."""
    return (order_lines.where(F.col("coupon_id").isNotNull())
                       .select("order_id", "coupon_id", "dt", "user_id").distinct())


def user_coupon_uses_daily(order_lines: DataFrame) -> DataFrame:
    """Per date, user and coupon: number of coupon uses."""
    return coupon_uses(order_lines).groupBy("dt", "user_id", "coupon_id").agg(
        F.count(F.lit(1)).alias("used_count_1d"))


def sku_favorites_daily(favorites: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per date and SKU: favourites added, with category and brand."""
    agg = favorites.groupBy("dt", "sku_id").agg(F.count(F.lit(1)).alias("favor_add_count_1d"))
    attrs = sku_dim.select("sku_id", "sku_name", "category1_id", "category1_name",
                           "category2_id", "category2_name", "category3_id", "category3_name",
                           "tm_id", "tm_name")
    return agg.join(attrs, "sku_id", "left").select(
        "dt", "sku_id", "sku_name", "category1_id", "category1_name", "category2_id",
        "category2_name", "category3_id", "category3_name", "tm_id", "tm_name",
        "favor_add_count_1d")


def session_summary_daily(page_views: DataFrame) -> DataFrame:
    """Per date and session: total stay (ms) and page count."""
    return page_views.groupBy("dt", "session_id", "device_id", "app_version", "channel").agg(
        F.sum("during_time").alias("during_time_1d"),
        F.count(F.lit(1)).alias("page_count_1d"))


def visitor_page_daily(page_views: DataFrame) -> DataFrame:
    """Per date, device and page: total stay (ms) and views."""
    return page_views.groupBy("dt", "device_id", "page_id").agg(
        F.sum("during_time").alias("during_time_1d"),
        F.count(F.lit(1)).alias("view_count_1d"))


# --------------------------------------------------------------------------
# Trailing and to-date summaries
# --------------------------------------------------------------------------

_SIX = ("order_count", "order_num", "order_original_amount", "activity_reduce_amount",
        "coupon_reduce_amount", "order_total_amount")


def user_sku_orders_trailing(usod: DataFrame, d: _dt.date) -> DataFrame:
    """Per user and SKU: six measures over W(7) and W(30)."""
    rows = usod.where(in_window("dt", d, 30))
    aggs = []
    for n in (7, 30):
        inside = in_window("dt", d, n)
        for m in _SIX:
            t = "bigint" if m in ("order_count", "order_num") else "decimal(18,2)"
            aggs.append(_zero_if_null(F.sum(F.when(inside, F.col(f"{m}_1d"))).cast(t), t)
                        .alias(f"{m}_{n}d"))
    return rows.groupBy("user_id", "sku_id").agg(
        F.max("tm_id").alias("tm_id"), F.max("category3_id").alias("category3_id"), *aggs
    ).select(F.lit(d).alias("dt"), "user_id", "sku_id", "tm_id", "category3_id",
             *[f"{m}_{n}d" for n in (7, 30) for m in _SIX])


def province_orders_trailing(pod: DataFrame, province_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Per province: five order measures over W(7) and W(30)."""
    five = ("order_count", "order_original_amount", "activity_reduce_amount",
            "coupon_reduce_amount", "order_total_amount")
    rows = pod.where(in_window("dt", d, 30))
    aggs = []
    for n in (7, 30):
        inside = in_window("dt", d, n)
        for m in five:
            t = "bigint" if m == "order_count" else "decimal(18,2)"
            aggs.append(_zero_if_null(F.sum(F.when(inside, F.col(f"{m}_1d"))).cast(t), t)
                        .alias(f"{m}_{n}d"))
    agg = rows.groupBy("province_id").agg(*aggs)
    names = province_dim.select("province_id", "province_name")
    return agg.join(names, "province_id", "left").select(
        F.lit(d).alias("dt"), "province_id", "province_name",
        *[f"{m}_{n}d" for n in (7, 30) for m in five])


def user_orders_to_date(order_lines: DataFrame, d: _dt.date) -> DataFrame:
    """Per user: first and last order date and lifetime totals up to d."""
    rows = order_lines.where((F.col("dt") <= F.lit(d)) & F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.min("dt").alias("order_date_first"), F.max("dt").alias("order_date_last"),
        F.count_distinct("order_id").alias("order_count_td"),
        F.sum("sku_num").alias("order_num_td"),
        _d18("split_original_amount").alias("original_amount_td"),
        _d18("split_activity_amount").alias("activity_reduce_amount_td"),
        _d18("split_coupon_amount").alias("coupon_reduce_amount_td"),
        _d18("split_total_amount").alias("total_amount_td"),
    ).select(F.lit(d).alias("dt"), "user_id", "order_date_first", "order_date_last",
             "order_count_td", "order_num_td", "original_amount_td",
             "activity_reduce_amount_td", "coupon_reduce_amount_td", "total_amount_td")


def user_logins_to_date(registrations: DataFrame, logins: DataFrame, d: _dt.date) -> DataFrame:
    """Per registered user: first login (= registration), last login, count."""
    users = registrations.where(F.col("dt") <= F.lit(d)).select(
        "user_id", F.col("dt").alias("login_date_first"))
    seen = (logins.where(F.col("dt") <= F.lit(d))
                  .groupBy("user_id").agg(F.max("dt").alias("last_dt"),
                                          F.count(F.lit(1)).alias("n")))
    return users.join(seen, "user_id", "left").select(
        F.lit(d).alias("dt"), "user_id", "login_date_first",
        F.greatest("login_date_first", "last_dt").alias("login_date_last"),
        F.coalesce("n", F.lit(1).cast("bigint")).alias("login_count_td"))


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def _rows_per_window(one_row: DataFrame, measures: list[str], days=WINDOWS) -> DataFrame:
    """Unpivot ``<measure>_<n>`` columns of a one-row frame to a row per n."""
    parts = []
    for n in days:
        parts.append(f"{int(n)}, " + ", ".join(f"`{m}_{n}`" for m in measures))
    expr = f"stack({len(days)}, {', '.join(parts)}) as (recent_days, {', '.join(measures)})"
    return one_row.selectExpr(expr).withColumn("recent_days", F.col("recent_days").cast("int"))


def channel_traffic_report(sessions: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and channel: visitors, session means, bounce rate."""
    rows = explode_windows(sessions, d, WINDOWS)
    agg = rows.groupBy("recent_days", "channel").agg(
        F.count_distinct("device_id").alias("uv_count"),
        F.sum("during_time_1d").alias("dur"),
        F.count("during_time_1d").alias("dur_n"),
        F.sum("page_count_1d").alias("pages"),
        F.count(F.lit(1)).alias("sv_count"),
        F.count_if(F.col("page_count_1d") == 1).alias("bounces"))
    return agg.select(
        F.lit(d).alias("dt"), "recent_days", "channel", "uv_count",
        F.expr("dur div (dur_n * 1000)").alias("avg_duration_sec"),
        F.expr("pages div sv_count").alias("avg_page_count"),
        "sv_count",
        round_half_up(ratio("bounces", "sv_count"), 2, 16).alias("bounce_rate"))


def channel_visitors_approx(page_views: DataFrame, d: _dt.date, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per channel over 1/7/30 days (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so memory does not grow
    with the number of devices.
    """
    rows = explode_windows(page_views.select("dt", "channel", "device_id"), d, WINDOWS)
    return rows.groupBy("recent_days", "channel").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("uv_estimate")
    ).select(F.lit(d).alias("dt"), "recent_days", "channel", "uv_estimate")


def page_path_report(page_views: DataFrame, d: _dt.date) -> DataFrame:
    """Counts of step-numbered page-to-page moves within the sessions of d.

    Steps are numbered per session in 10-minute buckets with carried
    offsets, so one very long session does not become one long task.
    """
    day = page_views.where(F.col("dt") == F.lit(d)).select("session_id", "view_time", "page_id")
    bucket = F.floor(F.unix_millis("view_time") / 600_000)
    steps = sequence_in_groups(day, ["session_id"], ["view_time", "page_id"], bucket, ["page_id"]) \
        .withColumnRenamed("pos", "n").withColumnRenamed("next_page_id", "next_page")
    source = F.concat(F.lit("step-"), F.col("n").cast("string"), F.lit(":"), F.col("page_id"))
    target = F.when(F.col("next_page").isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("step-"), (F.col("n") + 1).cast("string"), F.lit(":"), F.col("next_page")))
    return (steps.select(source.alias("source"), target.alias("target"))
                 .groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count"))
                 .select(F.lit(d).alias("dt"), "source", "target", "path_count"))


def churn_and_return_report(logins_td_d: DataFrame, logins_td_prev: DataFrame, d: _dt.date) -> DataFrame:
    """Users last seen exactly 7 days ago; users back after 8+ idle days."""
    today = logins_td_d.select("user_id", F.col("login_date_last").alias("last_d"))
    prev = logins_td_prev.select("user_id", F.col("login_date_last").alias("last_prev"))
    back_cond = ((F.col("last_d") == F.lit(d))
                 & (F.col("last_prev") <= F.lit(d - _dt.timedelta(days=8))))
    joined = today.join(prev, "user_id", "left")
    return joined.agg(
        F.count_if(F.col("last_d") == F.lit(d - _dt.timedelta(days=7))).alias("user_churn_count"),
        F.count_if(F.coalesce(back_cond, F.lit(False))).alias("user_back_count"),
    ).select(F.lit(d).alias("dt"), "user_churn_count", "user_back_count")


RETENTION_SQL = """
SELECT :d AS dt,
       login_date_first AS create_date,
       CAST(datediff(:d, login_date_first) AS INT) AS retention_day,
       count_if(login_date_last = :d) AS retention_count,
       count(*) AS new_user_count,
       CAST(round(CAST(count_if(login_date_last = :d) * 100 AS DECIMAL(20,4))
                  / CAST(count(*) AS DECIMAL(20,4)), 2) AS DECIMAL(16,2)) AS retention_rate
FROM {logins}
WHERE login_date_first BETWEEN date_sub(:d, 7) AND date_sub(:d, 1)
GROUP BY login_date_first
"""


def retention_report(logins_td: DataFrame, d: _dt.date) -> DataFrame:
    """Registration cohorts of D-7..D-1: size, users active on D, rate x 100.

    Written as Spark SQL with the business date bound as a named parameter
    and the input passed as a DataFrame, so no session-wide view is needed.
    """
    return logins_td.sparkSession.sql(RETENTION_SQL, args={"d": d}, logins=logins_td)


def new_and_active_users(logins_td: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days: users first seen and users active in the window."""
    aggs = []
    for n in WINDOWS:
        aggs.append(F.count_if(in_window("login_date_first", d, n)).alias(f"new_user_count_{n}"))
        aggs.append(F.count_if(in_window("login_date_last", d, n)).alias(f"active_user_count_{n}"))
    one = logins_td.agg(*aggs)
    return _rows_per_window(one, ["new_user_count", "active_user_count"]).select(
        F.lit(d).alias("dt"), "recent_days", "new_user_count", "active_user_count")


def conversion_funnel(page_views: DataFrame, cart_adds: DataFrame, order_lines: DataFrame,
                      paid_lines: DataFrame, d: _dt.date) -> DataFrame:
    """Day-d funnel: devices on home and detail pages; carting, ordering, paying users.

    The five steps are stacked as (step, id) rows, made distinct with one
    shuffle, and counted in one aggregation: no join between the steps.
    """
    day = F.col("dt") == F.lit(d)
    views = page_views.where(day & F.col("page_id").isin("home", "good_detail"))
    steps = (views.select(F.col("page_id").alias("step"), F.col("device_id").alias("id"))
             .unionByName(cart_adds.where(day).select(F.lit("cart").alias("step"),
                                                      F.col("user_id").cast("string").alias("id")))
             .unionByName(order_lines.where(day & F.col("user_id").isNotNull())
                          .select(F.lit("order").alias("step"), F.col("user_id").cast("string").alias("id")))
             .unionByName(paid_lines.where(day).select(F.lit("payment").alias("step"),
                                                       F.col("user_id").cast("string").alias("id"))))
    distinct = steps.where(F.col("id").isNotNull()).distinct()
    return distinct.agg(*[F.count_if(F.col("step") == s).alias(f"{s}_count")
                          for s in ("home", "good_detail", "cart", "order", "payment")]
                        ).select(F.lit(d).alias("dt"), "home_count", "good_detail_count",
                                 "cart_count", "order_count", "payment_count")


def new_buyer_report(orders_td: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days: users whose first ever order falls in the window."""
    one = orders_td.agg(*[F.count_if(in_window("order_date_first", d, n))
                          .alias(f"new_order_user_count_{n}") for n in WINDOWS])
    return _rows_per_window(one, ["new_order_user_count"]).select(
        F.lit(d).alias("dt"), "recent_days", "new_order_user_count")


def streak_buyers(order_lines: DataFrame, d: _dt.date, run: int = 3, days: int = 7) -> DataFrame:
    """Users who ordered on ``run`` consecutive days within the last ``days``.

    Each user has at most ``days`` distinct order dates in the window, so the
    per-user window is bounded whatever the user's order volume.
    """
    dates = (order_lines.where(F.col("user_id").isNotNull() & in_window("dt", d, days))
                        .select("user_id", "dt").distinct())
    w = Window.partitionBy("user_id").orderBy("dt")
    ahead = F.lead("dt", run - 1).over(w)
    streaks = dates.withColumn("ahead", ahead).where(
        F.datediff(F.col("ahead"), F.col("dt")) == run - 1)
    return streaks.agg(F.count_distinct("user_id").alias("order_continuously_user_count")).select(
        F.lit(d).alias("dt"), F.lit(days).alias("recent_days"), "order_continuously_user_count")


def brand_repeat_rate(usot: DataFrame, sku_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Per brand over W(30): buyers with 2+ order lines / buyers with 1+."""
    per_user = (usot.where(F.col("user_id").isNotNull())
                    .groupBy("tm_id", "user_id").agg(F.sum("order_count_30d").alias("n")))
    agg = per_user.groupBy("tm_id").agg(
        F.count_if(F.col("n") >= 1).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeaters")).where(F.col("buyers") > 0)
    return agg.join(brand_names(sku_dim), "tm_id", "left").select(
        F.lit(d).alias("dt"), F.lit(30).alias("recent_days"), "tm_id", "tm_name",
        round_half_up(ratio("repeaters", "buyers"), 2, 16).alias("order_repeat_rate"))


def brand_order_report(usod: DataFrame, sku_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and brand: order lines and distinct buyers."""
    rows = explode_windows(usod.select("dt", "tm_id", "user_id", "order_count_1d"), d, WINDOWS)
    agg = rows.groupBy("recent_days", "tm_id").agg(
        F.sum("order_count_1d").alias("order_count"),
        F.count_distinct("user_id").alias("order_user_count"))
    return agg.join(brand_names(sku_dim), "tm_id", "left").select(
        F.lit(d).alias("dt"), "recent_days", "tm_id", "tm_name", "order_count", "order_user_count")


def _level_names(sku_dim: DataFrame, level: int) -> DataFrame:
    key, name = f"category{level}_id", f"category{level}_name"
    return sku_dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))


def category_order_report(usod: DataFrame, sku_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and three-level category path: lines and buyers."""
    keys = ["category1_id", "category2_id", "category3_id"]
    rows = explode_windows(usod.select("dt", *keys, "user_id", "order_count_1d"), d, WINDOWS)
    agg = rows.groupBy("recent_days", *keys).agg(
        F.sum("order_count_1d").alias("order_count"),
        F.count_distinct("user_id").alias("order_user_count"))
    for level in (1, 2, 3):
        agg = agg.join(_level_names(sku_dim, level), f"category{level}_id", "left")
    return agg.select(F.lit(d).alias("dt"), "recent_days", "category1_id", "category1_name",
                      "category2_id", "category2_name", "category3_id", "category3_name",
                      "order_count", "order_user_count")


def top_carted_skus(open_carts: DataFrame, sku_dim: DataFrame, d: _dt.date, k: int = 3) -> DataFrame:
    """Top-k SKUs by open-cart quantity within each category path, ties kept."""
    per_sku = open_carts.groupBy("sku_id").agg(F.sum("sku_num").alias("cart_num"))
    attrs = sku_dim.select("sku_id", "sku_name", "category1_id", "category1_name",
                           "category2_id", "category2_name", "category3_id", "category3_name")
    joined = per_sku.join(attrs, "sku_id", "inner")
    ranked = top_k_per_group(joined, ["category1_id", "category2_id", "category3_id"],
                             [F.col("cart_num").desc()], k, rank_col="rk", keep_ties=True)
    return ranked.select(F.lit(d).alias("dt"), "category1_id", "category1_name", "category2_id",
                         "category2_name", "category3_id", "category3_name", "sku_id",
                         "sku_name", "cart_num", F.col("rk").cast("int").alias("rk"))


def top_favorited_skus(sku_fav_daily: DataFrame, d: _dt.date, k: int = 3) -> DataFrame:
    """Top-k SKUs by favourites added on d within each brand, ties kept."""
    day = sku_fav_daily.where((F.col("dt") == F.lit(d)) & F.col("tm_id").isNotNull())
    ranked = top_k_per_group(day, ["tm_id"], [F.col("favor_add_count_1d").desc()], k,
                             rank_col="rk", keep_ties=True)
    return ranked.select(F.lit(d).alias("dt"), "tm_id", "tm_name", "sku_id", "sku_name",
                         F.col("favor_add_count_1d").alias("sku_favor_count"),
                         F.col("rk").cast("int").alias("rk"))


def order_to_pay_seconds(order_flow: DataFrame, d: _dt.date) -> DataFrame:
    """Mean seconds from order to payment for orders paid on d (truncated)."""
    paid = order_flow.where(F.col("payment_time").isNotNull()
                            & (utc_date("payment_time") == F.lit(d)))
    diff = F.unix_micros("payment_time") - F.unix_micros("order_time")
    one = paid.agg(F.sum(diff).alias("s"), F.count(F.lit(1)).alias("n"))
    return one.select(F.lit(d).alias("dt"),
                      F.expr("case when n > 0 then s div (n * 1000000) end")
                      .alias("order_to_pay_interval_avg"))


def province_order_report(pod: DataFrame, province_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Per 1/7/30 days and province: orders and final amount with map codes."""
    rows = explode_windows(pod.select("dt", "province_id", "order_count_1d",
                                      "order_total_amount_1d"), d, WINDOWS)
    agg = rows.groupBy("recent_days", "province_id").agg(
        F.sum("order_count_1d").alias("order_count"),
        _d18("order_total_amount_1d").alias("order_total_amount"))
    names = province_dim.select("province_id", "province_name", "area_code", "iso_code")
    return agg.join(names, "province_id", "left").select(
        F.lit(d).alias("dt"), "recent_days", "province_id", "province_name", "area_code",
        "iso_code", "order_count", "order_total_amount")


def coupon_usage_report(order_lines: DataFrame, d: _dt.date) -> DataFrame:
    """Per coupon used on d: uses and distinct users."""
    uses = coupon_uses(order_lines).where(F.col("dt") == F.lit(d))
    return uses.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("used_count"),
        F.count_distinct("user_id").alias("used_user_count"),
    ).select(F.lit(d).alias("dt"), "coupon_id", "used_count", "used_user_count")

