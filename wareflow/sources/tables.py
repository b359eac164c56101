"""Raw feeds as landed: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = ("app_log", "user_info", "sku_info", "order_info", "order_detail",
                 "payment_info", "cart_info", "favor_info")
LOGISTICS_TABLES = ("waybill", "transport_task", "hub_bound", "geo_area", "courier_info",
                    "shipper_info", "shipper_address")
ALL_TABLES = (*RETAIL_TABLES, *LOGISTICS_TABLES, "product_feed")


def table_path(root: str, name: str) -> str:
    """Location of a raw table: ``<root>/<name>.parquet`` (file or folder)."""
    return os.path.join(root, f"{name}.parquet")


class RawTables:
    """Lazy access to the raw tables under ``root``.

    Each table is read once per instance; reads are plain Parquet scans, so
    column pruning and filter push-down reach the files.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]
