"""Publishing steps of the product reports: where and how they are stored."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import SparkSession

from wareflow.plans.warehouse import DEFAULT_DAY, Warehouse
from wareflow.sources import jdbc, sinks


def publish_cross_sell(spark: SparkSession, root: str, out_dir: str, d: _dt.date = DEFAULT_DAY) -> None:
    """Cross-sell effect as Parquet (nested related list kept) and as headed
    CSV (the related list as a JSON string)."""
    report = Warehouse(spark, root, d).cross_sell_effect
    sinks.write_parquet(report, os.path.join(out_dir, "parquet"))
    sinks.write_csv(report, os.path.join(out_dir, "csv"))


def publish_sales_ranking(spark: SparkSession, root: str, out_dir: str, d: _dt.date = DEFAULT_DAY,
                          jdbc_url: str | None = None, table: str = "product_sales_ranking",
                          properties: dict | None = None) -> None:
    """Store the product ranking chain: cleaned daily product rows by date,
    the product table by category and date, and the ranking itself, which
    also overwrites a serving table when ``jdbc_url`` is given."""
    wh = Warehouse(spark, root, d)
    sinks.write_partitioned(wh.product_daily_rows, os.path.join(out_dir, "clean"), "dt")
    sinks.write_partitioned(wh.product_daily_rows, os.path.join(out_dir, "daily"),
                            ["category3_id", "dt"])
    ranking = wh.product_sales_ranking
    sinks.write_partitioned(ranking, os.path.join(out_dir, "ranking"), "dt")
    if jdbc_url:
        jdbc.write_jdbc(ranking, jdbc_url, table, properties)
