"""Product ranking: daily sales ranking, traffic sources, top SKUs, summaries.

Product rows are derived from the warehouse itself: visits are product-detail
page views (as in monitoring) and sales are paid order lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import ratio, round_half_up
from wareflow.operators import align_metrics, in_window, top_k_per_group


def _rate(num, den) -> F.Column:
    return round_half_up(ratio(num, den), 4, 10)


def product_daily_rows(visits: DataFrame, paid_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Cleaned product rows per (dt, sku): visitors, buyers, units, sales.

    Missing names become 'unknown'; units and sales default to 0.
    """
    v = visits.groupBy("dt", "sku_id").agg(F.count_distinct("device_id").alias("visitors"))
    p = paid_lines.groupBy("dt", "sku_id").agg(
        F.count_distinct("user_id").alias("buyers"), F.sum("sku_num").alias("units"),
        F.sum("split_payment_amount").cast("decimal(18,2)").alias("sales"))
    rows = align_metrics([v, p], ["dt", "sku_id"])
    attrs = sku_dim.select("sku_id", "category3_id", "sku_name")
    z = F.lit(0).cast("bigint")
    return rows.join(attrs, "sku_id", "left").select(
        "dt", "category3_id", "sku_id",
        F.coalesce(F.col("sku_name"), F.lit("unknown")).alias("sku_name"),
        F.coalesce("visitors", z).alias("visitors"), F.coalesce("buyers", z).alias("buyers"),
        F.coalesce("units", z).alias("units"),
        F.coalesce("sales", F.lit(0).cast("decimal(18,2)")).alias("sales"))


def with_conversion(rows: DataFrame) -> DataFrame:
    """Adds buyers / visitors (4 decimals); NULL when there are no visitors."""
    return rows.withColumn("conversion", _rate("buyers", "visitors"))


def product_sales_ranking(rows: DataFrame) -> DataFrame:
    """Rank every product by sales within its category and day (no cut-off)."""
    w = Window.partitionBy("category3_id", "dt").orderBy(F.col("sales").desc(), F.col("sku_id"))
    return with_conversion(rows).withColumn("rank", F.row_number().over(w).cast("int")).select(
        "dt", "category3_id", "sku_id", "sku_name", "visitors", "buyers", "units", "sales",
        "conversion", "rank")


def top_traffic_sources(visits: DataFrame, paid_lines: DataFrame, d: _dt.date,
                        days: int = 30, k: int = 10) -> DataFrame:
    """Per SKU over W(days): top-k channels by visitors with their conversion.

    Only the first k channels of each SKU are collected into its list.
    """
    v = visits.where(in_window("dt", d, days))
    buyers = (paid_lines.where(in_window("dt", d, days) & F.col("user_id").isNotNull())
                        .select("sku_id", F.col("user_id").alias("buyer")).distinct())
    tagged = v.join(buyers, (v["sku_id"] == buyers["sku_id"]) & (v["user_id"] == buyers["buyer"]),
                    "left").select(v["sku_id"], F.col("channel").alias("source"), "device_id",
                                   "buyer")
    per = tagged.groupBy("sku_id", "source").agg(
        F.count_distinct("device_id").alias("visitors"),
        F.count_distinct("buyer").alias("converted"))
    ranked = top_k_per_group(per, ["sku_id"], [F.col("visitors").desc(), F.col("source")], k)
    entry = F.struct("rank", "source", "visitors", _rate("converted", "visitors").alias("conversion"))
    nested = ranked.groupBy("sku_id").agg(F.sort_array(F.collect_list(entry)).alias("l"))
    sources = F.transform("l", lambda x: F.struct(
        x["source"].alias("source"), x["visitors"].alias("visitors"),
        x["conversion"].alias("conversion")))
    return nested.select(F.lit(d).alias("dt"), F.lit(f"{days}d").alias("period"), "sku_id",
                         sources.alias("sources"))


def top_skus_per_spu(paid_lines: DataFrame, sku_dim: DataFrame, d: _dt.date, days: int = 30,
                     k: int = 5) -> DataFrame:
    """Per SPU over W(days): its top-k SKUs by paid units with unit share.

    Units are summed before the catalogue is joined, so a best-seller is one row.
    """
    spu = sku_dim.select("sku_id", "spu_id")
    per_sku = (paid_lines.where(in_window("dt", d, days))
                         .groupBy("sku_id").agg(F.sum("sku_num").alias("units"))
                         .join(spu, "sku_id", "inner").select("spu_id", "sku_id", "units"))
    totals = per_sku.groupBy("spu_id").agg(F.sum("units").alias("spu_units"))
    ranked = top_k_per_group(per_sku, ["spu_id"], [F.col("units").desc(), F.col("sku_id")], k)
    nested = ranked.groupBy("spu_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "sku_id", "units"))).alias("l"))
    per_spu = totals.join(nested, "spu_id", "inner")
    tops = F.transform("l", lambda x: F.struct(
        x["sku_id"].alias("sku_id"), x["units"].alias("units"),
        round_half_up(ratio(x["units"], F.col("spu_units")), 4, 10).alias("share")))
    return per_spu.where(F.col("spu_units") > 0).select(
        F.lit(d).alias("dt"), "spu_id", "spu_units", tops.alias("top_skus"))


def product_sales_summary(visits: DataFrame, paid_lines: DataFrame, sku_dim: DataFrame,
                          d: _dt.date, days: int = 30) -> DataFrame:
    """Per SPU over W(days): visitors, buyers, conversion, amount and units.

    Rows are reduced to one per SKU and device or user before the catalogue is
    joined, so a best-seller doesn't send all its lines to one task.
    """
    spu = sku_dim.select("sku_id", "spu_id")
    v = (visits.where(in_window("dt", d, days)).select("sku_id", "device_id").distinct()
               .join(spu, "sku_id", "inner")
               .groupBy("spu_id").agg(F.count_distinct("device_id").alias("visitors")))
    p = (paid_lines.where(in_window("dt", d, days)).groupBy("sku_id", "user_id").agg(
             F.sum("split_payment_amount").alias("amount"), F.sum("sku_num").alias("units"))
                   .join(spu, "sku_id", "inner")
                   .groupBy("spu_id").agg(
                       F.count_distinct("user_id").alias("buyers"),
                       F.sum("amount").cast("decimal(18,2)").alias("pay_amount"),
                       F.sum("units").alias("pay_units")))
    cat = sku_dim.groupBy("spu_id").agg(F.min("category3_id").alias("category3_id"))
    rows = align_metrics([v, p], ["spu_id"]).join(cat, "spu_id", "left")
    z = F.lit(0).cast("bigint")
    return rows.select(
        F.lit(d).alias("dt"), F.lit(f"{days}d").alias("period"), "spu_id", "category3_id",
        F.coalesce("visitors", z).alias("visitors"), F.coalesce("buyers", z).alias("buyers"),
        _rate("buyers", "visitors").alias("conversion"),
        F.coalesce("pay_amount", F.lit(0).cast("decimal(18,2)")).alias("pay_amount"),
        F.coalesce("pay_units", z).alias("pay_units"))
