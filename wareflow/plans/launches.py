"""New-product tracking: launch totals, lists, monitor, heat map and ranks.

A product is a catalogue SKU; its listing date is the UTC date of its
creation time and its units and amount are the sums over its paid order
lines up to the business date.  "Recent" means listed 0 to 30 days before
the business date (future listings are excluded).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import band, ratio, round_half_up, strip_ws, utc_date
from wareflow.operators import top_k_per_group

RECENT_DAYS = 30
# Upper-inclusive price bands of the launch price histogram.
PRICE_EDGES = (1000, 3000, 5000, 10000)
PRICE_LABELS = ("0-1000", "1000-3000", "3000-5000", "5000-10000", "10000+")


def launched_products(sku_info: DataFrame, paid_lines: DataFrame, d: _dt.date) -> DataFrame:
    """One row per SKU with listing date, age and paid units / amount up to d."""
    sales = (paid_lines.where(F.col("dt") <= F.lit(d))
                       .groupBy("sku_id").agg(F.sum("sku_num").alias("units"),
                                              F.sum("split_payment_amount").alias("amount")))
    listing = utc_date("create_time")
    products = sku_info.select(
        "sku_id", strip_ws("sku_name").alias("title"), "tag", "certified_new", "category1_id",
        "price", listing.alias("listing_date"),
        F.datediff(F.lit(d), listing).cast("int").alias("age"))
    return products.join(sales, "sku_id", "left").select(
        "sku_id", "title", "tag", "certified_new", "category1_id", "price", "listing_date", "age",
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))


def recent(products: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    return products.where(F.col("age").between(0, days))


def certified(products: DataFrame, d: _dt.date) -> DataFrame:
    return products.where((F.col("certified_new") == 1) & (F.col("listing_date") <= F.lit(d)))


def recent_launch_totals(products: DataFrame, d: _dt.date) -> DataFrame:
    one = recent(products).agg(F.count(F.lit(1)).alias("product_count"),
                               F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    return one.select(F.lit(d).alias("dt"), "product_count",
                      F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
                      F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))


def recent_by_tag(products: DataFrame, d: _dt.date) -> DataFrame:
    return recent(products).groupBy("tag").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    ).select(F.lit(d).alias("dt"), "tag", "product_count", "amount")


def monthly_launches(products: DataFrame, d: _dt.date) -> DataFrame:
    listed = products.where(F.col("listing_date") <= F.lit(d))
    return listed.groupBy(F.month("listing_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))


def launch_list(products: DataFrame, tag: str | None = None) -> DataFrame:
    """Recent products (newest first for display), optionally of one tag."""
    rows = recent(products)
    if tag is not None:
        rows = rows.where(F.col("tag") == F.lit(tag))
    return rows.select("sku_id", "title", "tag", "listing_date", "age", "price", "units",
                       "amount").orderBy(F.col("listing_date").desc(), "sku_id")


def launch_monitor(products: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """Certified products listed in [lo, hi]: counts, units, amounts, mean price."""
    rows = products.where((F.col("certified_new") == 1)
                          & F.col("listing_date").between(F.lit(lo), F.lit(hi)))
    one = rows.agg(F.count(F.lit(1)).alias("product_count"), F.sum("units").alias("units"),
                   F.sum("amount").alias("amount"), F.avg("price").alias("avg_price"),
                   F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount"),
                   F.count_if(F.col("units") > 0).alias("sold_count"))
    return one.select(
        F.lit(lo).alias("period_start"), F.lit(hi).alias("period_end"), "product_count",
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        round_half_up("avg_price", 2, 16).alias("avg_price"),
        F.col("max_amount").cast("decimal(18,2)").alias("max_amount"),
        F.col("min_amount").cast("decimal(18,2)").alias("min_amount"), "sold_count")


def launch_heatmap(products: DataFrame, year: int, d: _dt.date) -> DataFrame:
    """Certified products' amount for every day of ``year`` on two level scales.

    The year has at most 366 rows, so the yearly maximum is taken with a
    window over that small calendar frame.
    """
    spark = products.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("date_id"))
    per_day = (products.where(F.col("certified_new") == 1)
                       .where(F.year("listing_date") == year)
                       .groupBy(F.col("listing_date").alias("date_id"))
                       .agg(F.sum("amount").alias("amount")))
    series = days.join(per_day, "date_id", "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)"))
    m = F.max("amount").over(Window.partitionBy())
    r = ratio(F.col("amount"), m)
    level_floor = F.when((F.col("amount") == 0) | (m == 0), F.lit(0)).otherwise(
        F.floor(ratio(F.col("amount") * 5, m)) + 1)
    level_fifths = (F.when((m == 0) | (F.col("amount") == 0), 1)
                     .when(r <= 0.2, 1).when(r <= 0.4, 2).when(r <= 0.6, 3)
                     .when(r <= 0.8, 4).otherwise(5))
    return series.select(
        "date_id", F.date_format("date_id", "EEEE").alias("weekday_name"),
        F.dayofweek("date_id").cast("int").alias("weekday_num"), "amount",
        level_floor.cast("int").alias("level_floor"), level_fifths.cast("int").alias("level_fifths"))


def tag_category_stats(products: DataFrame, d: _dt.date) -> DataFrame:
    agg = certified(products, d).groupBy("tag", "category1_id").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("units").alias("units"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))
    return agg.withColumn("avg_amount", round_half_up(ratio("amount", "product_count"), 2))


def top_by_tag(products: DataFrame, d: _dt.date, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(certified(products, d), ["tag"],
                             [F.col("amount").desc(), F.col("sku_id")], k)
    return ranked.select("tag", F.col("rank").cast("int").alias("rank"), "sku_id", "title", "amount")


def recent_top_by_tag(products: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(recent(products), ["tag"], [F.col("amount").desc(), F.col("sku_id")], k)
    return ranked.select("tag", F.col("rank").cast("int").alias("rank"), "sku_id", "amount")


def price_histogram(products: DataFrame, d: _dt.date) -> DataFrame:
    rows = certified(products, d).withColumn("band", band("price", PRICE_EDGES, PRICE_LABELS))
    return rows.groupBy("tag", "band").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))
