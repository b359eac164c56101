"""Product monitoring: item and shop daily boards, bands and efficiency.

A visit is a product-detail page view (``good_detail`` with an integer SKU
item); a bounce is a visit whose session has a single page view that day.
The shop of an item is its brand (``tm_id``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.functions import band, digits_to_long, ratio, round_half_up, trunc_long
from wareflow.operators import align_metrics, in_window

# Upper-inclusive band edges of the item board (price, units, amount).
PRICE_EDGES, PRICE_LABELS = (50, 100, 200), ("0-50", "50-100", "100-200", "200+")
UNIT_EDGES, UNIT_LABELS = (50, 100, 150), ("0-50", "50-100", "100-150", "150+")
AMOUNT_EDGES, AMOUNT_LABELS = (1000, 5000, 10000), ("0-1000", "1000-5000", "5000-10000", "10000+")
# Upper-inclusive paid-amount bands of the product zones.
ZONE_EDGES, ZONE_LABELS = (100, 500, 1000), ("0-100", "100-500", "500-1000", "1000+")


def sku_visits(page_views: DataFrame) -> DataFrame:
    """Product-detail visits with the SKU id and a bounce flag."""
    sku = digits_to_long("item")
    visits = page_views.where((F.col("page_id") == "good_detail")
                              & (F.col("item_type") == "sku_id") & sku.isNotNull())
    session_views = page_views.groupBy("session_id", "dt").agg(F.count(F.lit(1)).alias("views"))
    return (visits.withColumn("sku_id", sku)
                  .join(session_views, ["session_id", "dt"], "left")
                  .withColumn("is_bounce", F.col("views") == 1)
                  .select("dt", "sku_id", "device_id", "user_id", "session_id", "during_time",
                          "is_bounce", "channel"))


def _rate(num, den, scale: int = 4, precision: int = 10) -> F.Column:
    return round_half_up(ratio(num, den), scale, precision)


def item_day_sums(visits: DataFrame, favorites: DataFrame, cart_adds: DataFrame,
                  paid_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per day and visited SKU: traffic, favourites, carts and payments, as sums."""
    v = visits.groupBy("dt", "sku_id").agg(
        F.count_distinct("device_id").alias("uv"), F.count(F.lit(1)).alias("pv"),
        F.sum("during_time").alias("stay_ms"), F.count_if("is_bounce").alias("bounces"))
    fav = favorites.groupBy("dt", "sku_id").agg(F.count(F.lit(1)).alias("fav_count"))
    cart = cart_adds.groupBy("dt", "sku_id").agg(F.sum("sku_num").alias("cart_num"))
    first_paid = paid_lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("dt").alias("first_dt"))
    pay = (paid_lines.join(first_paid, "user_id", "left")
                     .groupBy("dt", "sku_id").agg(
                         F.sum("sku_num").alias("pay_num"),
                         F.sum("split_payment_amount").cast("decimal(18,2)").alias("pay_amount"),
                         F.count_distinct("user_id").alias("buyer_count"),
                         F.count_distinct(F.when(F.col("first_dt") == F.col("dt"),
                                                 F.col("user_id"))).alias("new_buyer_count")))
    rows = (v.join(fav, ["dt", "sku_id"], "left").join(cart, ["dt", "sku_id"], "left")
             .join(pay, ["dt", "sku_id"], "left")
             .join(sku_dim.select("sku_id", F.col("tm_id").alias("shop_id")), "sku_id", "left"))
    z = F.lit(0).cast("bigint")
    return rows.select(
        "dt", "sku_id", "shop_id", "uv", "pv", "stay_ms", "bounces",
        F.coalesce("fav_count", z).alias("fav_count"), F.coalesce("cart_num", z).alias("cart_num"),
        F.coalesce("pay_num", z).alias("pay_num"),
        F.coalesce("pay_amount", F.lit(0).cast("decimal(18,2)")).alias("pay_amount"),
        F.coalesce("buyer_count", z).alias("buyer_count"),
        F.coalesce("new_buyer_count", z).alias("new_buyer_count"))


def item_daily_monitor(sums: DataFrame) -> DataFrame:
    """Per day and visited SKU: traffic, favourites, carts, payments and rates."""
    return sums.select(
        "dt", "sku_id", "shop_id", "uv", "pv", trunc_long(ratio("stay_ms", F.lit(1000))).alias("stay_seconds"),
        _rate("bounces", "pv").alias("bounce_rate"), "fav_count", "cart_num", "pay_num", "pay_amount",
        "buyer_count", "new_buyer_count", _rate("fav_count", "uv").alias("fav_rate"), _rate("cart_num", "uv").alias("cart_rate"),
        _rate("buyer_count", "uv").alias("buyer_rate"),
        round_half_up(ratio("pay_amount", "pay_num"), 2).alias("unit_price"))


def shop_daily_monitor(items: DataFrame) -> DataFrame:
    """Per day and shop: summed item visitors, amount, units and buyers."""
    agg = items.where(F.col("shop_id").isNotNull()).groupBy("dt", "shop_id").agg(
        F.sum("uv").alias("uv"), F.sum("pay_amount").cast("decimal(18,2)").alias("pay_amount"),
        F.sum("pay_num").alias("pay_num"), F.sum("buyer_count").alias("buyer_count"),
        F.sum("new_buyer_count").alias("new_buyer_count"))
    return agg.select("*", round_half_up(ratio("pay_amount", "uv"), 2, 16).alias("amount_per_uv"),
                      _rate("buyer_count", "uv").alias("buyer_rate"))


def item_band_board(sums: DataFrame, sku_dim: DataFrame, d: _dt.date, days: int = 30) -> DataFrame:
    """Per shop, category path and price / units / amount band over W(days).

    Each SKU's daily rows are summed over the window, banded, and the bands
    aggregated: items, visitors, views, units, amount, pay rate, amount per
    visitor, unit price and visitor-weighted bounce, favourite, cart rates.
    """
    per_item = sums.where(in_window("dt", d, days)).groupBy("sku_id", "shop_id").agg(
        F.sum("uv").alias("uv"), F.sum("pv").alias("pv"), F.sum("pay_num").alias("units"),
        F.sum("pay_amount").alias("amount"), F.sum("buyer_count").alias("buyers"),
        F.sum(ratio("bounces", "pv") * F.col("uv")).alias("w_bounce"),
        F.sum("fav_count").alias("favs"), F.sum("cart_num").alias("carts"))
    attrs = sku_dim.select("sku_id", "price", "category1_id", "category2_id", "category3_id")
    rows = per_item.join(attrs, "sku_id", "left").select(
        "*", band("price", PRICE_EDGES, PRICE_LABELS).alias("price_band"),
        band("units", UNIT_EDGES, UNIT_LABELS).alias("unit_band"),
        band("amount", AMOUNT_EDGES, AMOUNT_LABELS).alias("amount_band"))
    keys = ["shop_id", "category1_id", "category2_id", "category3_id", "price_band", "unit_band",
            "amount_band"]
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("uv").alias("uv"), F.sum("pv").alias("pv"),
        F.sum("units").alias("units"), F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.sum("buyers").alias("buyers"), F.sum("w_bounce").alias("w_bounce"),
        F.sum("favs").alias("favs"), F.sum("carts").alias("carts"))
    return agg.select(
        F.lit(d).alias("dt"), *keys, "item_count", "uv", "pv", "units", "amount",
        _rate("buyers", "uv").alias("pay_rate"),
        round_half_up(ratio("amount", "uv"), 2).alias("amount_per_uv"),
        round_half_up(ratio("amount", "units"), 2).alias("unit_price"),
        _rate("w_bounce", "uv").alias("bounce_rate"), _rate("favs", "uv").alias("fav_rate"),
        _rate("carts", "uv").alias("cart_rate"))


def product_efficiency(visits: DataFrame, favorites: DataFrame, cart_adds: DataFrame,
                       order_lines: DataFrame, paid_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per day, SKU and leaf category: traffic, engagement, conversion and money.

    Each activity is aggregated on its own per (dt, sku_id) and the results
    are aligned in one aggregation; rates are over visitors.
    """
    keys = ["dt", "sku_id"]
    v = visits.groupBy(*keys).agg(
        F.count_distinct("device_id").alias("uv"),
        F.count_if(F.col("during_time") > 0).alias("pv"),
        F.sum("during_time").alias("stay_ms"),
        F.count_if("is_bounce").alias("bounces"))
    fav = favorites.groupBy(*keys).agg(F.count_distinct("user_id").alias("fav_users"))
    cart = cart_adds.groupBy(*keys).agg(F.count_distinct("user_id").alias("cart_users"),
                                        F.sum("sku_num").alias("cart_units"))
    order = order_lines.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("order_users"), F.sum("sku_num").alias("order_units"),
        F.sum("split_total_amount").cast("decimal(18,2)").alias("order_amount"))
    first_paid = paid_lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("dt").alias("first_dt"))
    returning = F.col("first_dt") < F.col("dt")
    pay = paid_lines.join(first_paid, "user_id", "left").groupBy(*keys).agg(
        F.count_distinct("user_id").alias("pay_users"), F.sum("sku_num").alias("pay_units"),
        F.sum("split_payment_amount").cast("decimal(18,2)").alias("pay_amount"),
        F.sum(F.when(returning, F.col("split_payment_amount"))).cast("decimal(18,2)")
         .alias("returning_amount"),
        F.count_distinct(F.when(~returning, F.col("user_id"))).alias("new_buyers"),
        F.count_distinct(F.when(returning, F.col("user_id"))).alias("returning_buyers"))
    rows = align_metrics([v, fav, cart, order, pay], keys)
    leaf = sku_dim.select("sku_id", "category3_id")
    rows = rows.join(leaf, "sku_id", "left")
    z = F.lit(0).cast("bigint")
    c = {name: F.coalesce(F.col(name), z) for name in (
        "uv", "pv", "bounces", "fav_users", "cart_users", "cart_units", "order_users",
        "order_units", "pay_users", "pay_units", "new_buyers", "returning_buyers")}
    money = {name: F.coalesce(F.col(name), F.lit(0).cast("decimal(18,2)")) for name in (
        "order_amount", "pay_amount", "returning_amount")}
    return rows.select(
        "dt", "sku_id", "category3_id", c["uv"].alias("uv"), c["pv"].alias("pv"),
        trunc_long(ratio("stay_ms", F.col("uv") * 1000)).alias("stay_per_uv_sec"),
        _rate(c["bounces"], "uv").alias("bounce_rate"),
        c["fav_users"].alias("fav_users"), _rate(c["fav_users"], "uv").alias("fav_rate"),
        c["cart_users"].alias("cart_users"), _rate(c["cart_users"], "uv").alias("cart_rate"),
        c["order_users"].alias("order_users"), _rate(c["order_users"], "uv").alias("order_rate"),
        c["pay_users"].alias("pay_users"), _rate(c["pay_users"], "uv").alias("pay_rate"),
        c["cart_units"].alias("cart_units"), c["order_units"].alias("order_units"),
        c["pay_units"].alias("pay_units"), money["order_amount"].alias("order_amount"),
        money["pay_amount"].alias("pay_amount"), money["returning_amount"].alias("returning_amount"),
        c["new_buyers"].alias("new_buyers"), c["returning_buyers"].alias("returning_buyers"),
        (c["uv"] > 0).alias("is_visited"), (c["pay_units"] > 0).alias("is_sold"),
        round_half_up(ratio(money["pay_amount"], c["pay_users"]), 2).alias("amount_per_buyer"),
        round_half_up(ratio(money["pay_amount"], c["uv"]), 2).alias("amount_per_uv"))


def product_zones(paid_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per day, paid-amount band and leaf category: SKUs, amount, units."""
    per_sku = paid_lines.groupBy("dt", "sku_id").agg(
        F.sum("split_payment_amount").alias("pay_amount"), F.sum("sku_num").alias("pay_num"))
    rows = (per_sku.join(sku_dim.select("sku_id", "category3_id"), "sku_id", "left")
                   .withColumn("band", band("pay_amount", ZONE_EDGES, ZONE_LABELS)))
    agg = rows.groupBy("dt", "band", "category3_id").agg(
        F.count_distinct("sku_id").alias("sku_count"),
        F.sum("pay_amount").cast("decimal(18,2)").alias("pay_amount"),
        F.sum("pay_num").alias("pay_num"))
    return agg.select("*", round_half_up(ratio("pay_amount", "pay_num"), 2).alias("amount_per_unit"))
