"""What sessions did next: searches that led to a product, checkouts left unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import digits_to_long, ratio, round_half_up


def search_term_report(page_views: DataFrame) -> DataFrame:
    """Per day and search term: searches, devices and the share that led to a product.

    Terms are compared without case and surrounding spaces or tabs.  A search
    counts as clicked when the session's next views include a product page;
    views of the same time come next together, and a session may run past
    midnight.
    """
    views = page_views.withColumn("is_product", F.col("page_id") == "good_detail")
    in_order = Window.partitionBy("session_id").orderBy("view_time", F.desc("is_product"))
    # Products sort first among views of one time, so the view behind the last
    # one of a time tells whether the next time has a product page.
    leads = F.when(F.lead("view_time").over(in_order) > F.col("view_time"),
                   F.lead("is_product").over(in_order))
    same_time = Window.partitionBy("session_id", "view_time")
    searches = views.withColumn("leads", leads).withColumn(
        "clicked", F.coalesce(F.max("leads").over(same_time), F.lit(False))).where(
        (F.col("page_id") == "search") & (F.col("item_type") == "keyword"))
    terms = searches.withColumn("term", F.lower(F.btrim("item", F.lit(" \t")))).where("term != ''")
    return terms.groupBy("dt", "term").agg(
        F.count("*").alias("search_count"), F.count_distinct("device_id").alias("visitor_count"),
        F.count_if("clicked").alias("click_count")).withColumn(
        "click_rate", round_half_up(ratio("click_count", "search_count"), 4, 10))


def checkout_drop_off(page_views: DataFrame, sku_dimension: DataFrame) -> DataFrame:
    """Per day and SKU: sessions that took it to checkout and how many never
    saw the payment page that day.

    A checkout view lists its SKUs with commas; what is not a number is skipped.
    """
    is_checkout = (F.col("page_id") == "trade") & (F.col("item_type") == "sku_ids")
    views = page_views.where(is_checkout | (F.col("page_id") == "payment"))
    paid = F.max(F.col("page_id") == "payment").over(Window.partitionBy("dt", "session_id"))
    listed = F.explode(F.split(F.when(is_checkout, F.col("item")), ","))
    taken = views.withColumn("paid", paid).select(
        "dt", "session_id", "paid", listed.alias("sku")).withColumn("sku", F.trim("sku"))
    sku_id = F.when(~F.col("sku").startswith("-"), digits_to_long("sku"))
    sessions = taken.withColumn("sku_id", sku_id).where("sku_id is not null").select(
        "dt", "session_id", "sku_id", "paid").distinct()
    skus = sessions.groupBy("dt", "sku_id").agg(F.count("*").alias("checkout_sessions"),
                                                F.count_if(~F.col("paid")).alias("unpaid_sessions"))
    names = sku_dimension.select("sku_id", "sku_name", "category3_id")
    return skus.join(names, "sku_id", "left").select(
        "dt", "sku_id", "sku_name", "category3_id", "checkout_sessions", "unpaid_sessions",
        round_half_up(ratio("unpaid_sessions", "checkout_sessions"), 4, 10).alias("drop_off_rate"))
