"""Product feeds: typed daily tables from text lines, price-strength reports.

Six feeds arrive as lines of tab-separated text in one landing table with the
feed's name and the load date.  Header lines, cut lines and exact repeats are
dropped; a value that does not parse becomes NULL instead of failing the load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import END_OF_TIME
from wareflow.operators import top_k

_PERIOD = {"data_dt": "date", "time_type": "string"}

# The fields of each feed's lines, in order, with their types.
FEED_TYPES = {
    "base_info": {"sku_id": "bigint", "product_id": "bigint", "shop_id": "bigint",
                  "sku_name": "string", "color": "string", "price": "decimal(16,2)",
                  "category_id": "bigint", "category_name": "string",
                  "create_time": "timestamp"},
    "price_strength": {"product_id": "bigint", "shop_id": "bigint",
                       "price_strength_level": "int", "product_strength_score": "decimal(10,2)",
                       "coupon_after_price": "decimal(16,2)", "is_warn": "int",
                       "warn_type": "string", "data_dt": "date"},
    "search_words": {"product_id": "bigint", "shop_id": "bigint", "search_word": "string",
                     "visitor_count": "bigint", **_PERIOD},
    "traffic_sources": {"product_id": "bigint", "shop_id": "bigint", "traffic_source": "string",
                        "visitor_count": "bigint", "pay_conversion_rate": "decimal(10,4)",
                        **_PERIOD},
    "product_sales": {"product_id": "bigint", "shop_id": "bigint", "visitor_count": "bigint",
                      "pay_buyer_count": "bigint", "pay_conversion_rate": "decimal(10,4)",
                      **_PERIOD},
    "sku_sales": {"sku_id": "bigint", "product_id": "bigint", "shop_id": "bigint",
                  "pay_count": "bigint", "pay_amount": "decimal(18,2)",
                  "sales_ratio": "decimal(10,4)", "stock_count": "bigint",
                  "stock_days": "decimal(10,1)", **_PERIOD},
}

# Stars at or above which a product's price is strong, at or below which it is weak.
STRONG_STARS, WEAK_STARS = 4, 2


def _record(name: str) -> Column:
    """The line's typed fields; NULL for other feeds, headers and cut lines."""
    types = FEED_TYPES[name]
    fields = F.split("line", "\t")
    values = [F.nullif(F.trim(F.get(fields, F.lit(i))), F.lit("")).try_cast(kind).alias(column)
              for i, (column, kind) in enumerate(types.items())]
    whole = (F.size(fields) == len(types)) & (F.get(fields, F.lit(0)) != next(iter(types)))
    return F.when((F.col("feed") == name) & whole, F.struct(*values))


def _without_copies(rows: DataFrame) -> DataFrame:
    """Distinct rows, dealt out first so that no task holds a large file's rows in memory."""
    return rows.repartition(*rows.columns).distinct()


def conform_feed(lines: DataFrame, name: str) -> DataFrame:
    """Typed table of feed ``name``, with the load date ``dt``."""
    rows = lines.where(F.col("feed") == name).select("dt", _record(name).alias("record"))
    return _without_copies(rows.where("record is not null").select("dt", "record.*"))


def conform_feeds(lines: DataFrame) -> DataFrame:
    """All feeds in one pass: each row fills the typed column of its feed."""
    rows = lines.select("feed", "dt", *[_record(name).alias(name) for name in FEED_TYPES])
    return _without_copies(rows.where(" or ".join(f"{name} is not null" for name in FEED_TYPES)))


def product_days(price_strength: DataFrame) -> DataFrame:
    """One row per product, shop and day described: the one loaded last."""
    keys = ["product_id", "shop_id", "data_dt"]
    values = [c for c in price_strength.columns if c not in ("dt", *keys)]
    return price_strength.dropna(subset=["product_id", "data_dt"]).groupBy(*keys).agg(
        F.max(F.struct("dt", *values)).alias("last")).select(
        *keys, *[F.col(f"last.{c}") for c in values])


def price_strength_ranking(price_strength: DataFrame, k: int = 1000) -> DataFrame:
    """Top-k product-days by price stars, then product score."""
    order = [F.col("price_strength_level").desc_nulls_last(),
             F.col("product_strength_score").desc_nulls_last(), F.col("product_id"),
             F.col("shop_id"), F.col("data_dt")]
    ranked = top_k(product_days(price_strength), order, k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_id", "shop_id",
                         "data_dt", "price_strength_level", "product_strength_score")


def price_strength_summary(price_strength: DataFrame, d: _dt.date) -> DataFrame:
    """Per product and shop on day d: price level, price after coupon, warnings."""
    stars = F.col("price_strength_level")
    level = (F.when(stars >= STRONG_STARS, "strong").when(stars <= WEAK_STARS, "weak")
              .when(stars.isNotNull(), "medium"))
    return product_days(price_strength.where(F.col("data_dt") == F.lit(d))).select(
        F.col("data_dt").alias("dt"), "product_id", "shop_id", level.alias("price_level"),
        "coupon_after_price", (F.col("is_warn") == 1).alias("warning_flag"), "warn_type")


def item_history_zip(base_info: DataFrame, d: _dt.date) -> DataFrame:
    """Which name, category, price and shop an item had on any date up to d.

    A version starts when a SKU's state differs from its previous snapshot,
    so days without the SKU change nothing and a return to an earlier state is
    a new version.  Where rows of one day differ, the largest one counts.
    """
    state = ["sku_name", "category_id", "price", "shop_id"]
    days = base_info.where(F.col("dt") <= F.lit(d)).dropna(
        subset=["sku_id", "category_id", "price"]).groupBy("sku_id", "dt").agg(
        F.max(F.struct(*state)).alias("state"))
    by_day = Window.partitionBy("sku_id").orderBy("dt")
    starts = days.withColumn("before", F.lag("state").over(by_day)).where(
        ~F.col("state").eqNullSafe(F.col("before")))
    following = F.lead("dt").over(by_day)
    return starts.select(
        "sku_id", "state.sku_name", "state.category_id",
        F.col("state.price").cast("decimal(18,2)").alias("price"), "state.shop_id",
        F.col("dt").alias("start_date"),
        F.coalesce(F.date_sub(following, 1), F.lit(END_OF_TIME)).alias("end_date"),
        following.isNull().alias("is_current"))
