"""Publishing steps write readable Parquet and CSV."""

from __future__ import annotations

import json
import os
import tempfile

from tests.compare import data_root, spark_rows
from wareflow.plans import publish
from wareflow.plans.warehouse import Warehouse


def test_cross_sell_is_written_as_parquet_and_csv(spark):
    out = tempfile.mkdtemp(prefix="wareflow-pub-")
    publish.publish_cross_sell(spark, data_root("sf0.01"), out)
    parquet = spark.read.parquet(os.path.join(out, "parquet"))
    expected = Warehouse(spark, data_root("sf0.01")).cross_sell_effect
    assert spark_rows(parquet.select(*expected.columns)) == spark_rows(expected)
    csv = {int(r["rank"]): json.loads(r["related"]) for r in
           spark.read.option("header", True).csv(os.path.join(out, "csv")).collect()}
    nested = {r["rank"]: [x.asDict() for x in r["related"]] for r in expected.collect()}
    assert csv == nested


def test_sales_ranking_chain_is_stored(spark):
    out = tempfile.mkdtemp(prefix="wareflow-pub-")
    publish.publish_sales_ranking(spark, data_root("sf0.01"), out)
    daily = spark.read.parquet(os.path.join(out, "daily"))
    ranking = spark.read.parquet(os.path.join(out, "ranking"))
    assert daily.count() == ranking.count() > 0
    assert {"category3_id", "dt"} <= set(daily.columns)
