"""Invariants on the real test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import data_root, spark_rows
from wareflow.plans.warehouse import Warehouse
from wareflow.sources.tables import RawTables


def _wh(spark):
    return Warehouse(spark, data_root("sf0.01"))


def test_trailing_windows_nest(spark):
    t = _wh(spark).user_sku_orders_trailing
    assert t.where(F.col("order_count_7d") > F.col("order_count_30d")).count() == 0
    assert t.where(F.col("order_total_amount_7d") > F.col("order_total_amount_30d")).count() == 0


def test_user_ranges_never_overlap_and_leave_no_gaps(spark):
    z = _wh(spark).user_history_zip
    nxt = F.lead("start_date").over(Window.partitionBy("user_id").orderBy("start_date"))
    bad = z.withColumn("nxt", nxt).where(
        F.col("nxt").isNotNull() & (F.date_add("end_date", 1) != F.col("nxt")))
    assert bad.count() == 0
    assert z.groupBy("user_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0


def test_channel_visitor_estimates_within_five_percent(spark):
    wh = _wh(spark)
    approx = {(r.recent_days, r.channel): r.uv_estimate for r in wh.channel_visitors_approx.collect()}
    exact = {(r.recent_days, r.channel): r.uv_count for r in wh.channel_traffic_report.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 5 if n < 100 else 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keys_are_unique(spark, scale):
    wh = Warehouse(spark, data_root(scale))
    for name, keys in [("order_line_fact", ["detail_id"]), ("paid_line_fact", ["detail_id"]),
                       ("waybill_milestones", ["milestone", "waybill_id", "cargo_id"]),
                       ("trip_fact", ["task_id"]), ("registration_fact", ["user_id"]),
                       ("item_daily_monitor", ["dt", "sku_id"]),
                       ("coupon_dimension", ["coupon_id"]),
                       ("activity_dimension", ["activity_id", "activity_rule_id"]),
                       ("promo_slot_dimension", ["kind", "id"]),
                       ("courier_dimension", ["courier_id"]),
                       ("shipper_address_dimension", ["address_id", "start_date"]),
                       ("complex_dimension", ["complex_id"]),
                       ("shipper_dimension", ["user_id", "start_date"]),
                       ("product_efficiency", ["dt", "sku_id"]),
                       ("mobile_entry_board", ["period", "os_family", "entry_page"]),
                       ("item_band_board", ["shop_id", "category1_id", "category2_id",
                                            "category3_id", "price_band", "unit_band",
                                            "amount_band"]),
                       ("region_dimension", ["region_id"])]:
        df = getattr(wh, name)
        assert df.groupBy(*keys).count().where("count > 1").count() == 0, name


def _windowed_jobs() -> list[str]:
    import inspect
    import re

    from wareflow import jobs
    return sorted(re.findall(r"event_window=_last\(\d+, d\)\)\.(\w+)", inspect.getsource(jobs)))


@pytest.mark.parametrize("name", _windowed_jobs())
def test_event_window_does_not_change_a_result(spark, name):
    from tests.compare import spark_rows
    from wareflow import jobs

    root = data_root("sf0.01")
    assert spark_rows(getattr(jobs, name)(spark, root)) == spark_rows(getattr(Warehouse(spark, root), name))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import types as T

    from tests.compare import spark_rows
    from wareflow import jobs

    root = data_root("sf0.01")
    names = ["log_page_views", "login_fact", "trip_fact", "waybill_milestones", "launch_heatmap",
             "open_cart_snapshot"]

    def run():
        out = {}
        for n in names:
            df = getattr(jobs, n)(spark, root)
            keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.TimestampType)]
            out[n] = spark_rows(df.select(*keep))
        return out

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [n for n in names if before[n] != after[n]] == []


def test_paid_lines_in_a_window_count_an_order_at_its_first_payment(spark):
    raw = Warehouse(spark, data_root("sf0.01")).raw
    # Every payment again two days later, made up for this test.
    again = raw.payment_info.withColumns({
        "payment_id": F.col("payment_id") + 10 ** 9,
        "callback_time": F.col("callback_time") + F.expr("interval 2 days")})
    raw = RawTables(spark, raw.root, {"payment_info": raw.payment_info.unionByName(again)})
    lo, hi = dt.date(2025, 6, 20), dt.date(2025, 6, 22)
    wanted = Warehouse(spark, raw).paid_line_fact.where(F.col("dt").between(F.lit(lo), F.lit(hi)))
    found = Warehouse(spark, raw, event_window=(lo, hi)).paid_line_fact
    assert spark_rows(found) == spark_rows(wanted)
