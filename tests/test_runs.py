"""Daily runs: a run stopped part-way resumes at the first unwritten table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import data_root, spark_rows
from wareflow.plans import runs
from wareflow.plans.warehouse import Warehouse
from wareflow.sources.tables import RawTables


def test_logistics_run_resumes_after_a_stop(spark, monkeypatch):
    root = data_root("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "carrier")

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "dispatches_daily", property(stop))
        with pytest.raises(RuntimeError):
            runs.logistics_daily_run(spark, root, "2025-07-01", out_dir=out)

    status = {r.table_name: r.status for r in
              runs.logistics_daily_run(spark, root, "2025-07-01", out_dir=out).collect()}
    assert status["waybill_milestones"] == "skipped"
    assert status["org_truck_trips_daily"] == "skipped"
    assert status["dispatches_daily"] == "written"
    assert status["express_by_area"] == "written"

    clean = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "carrier")
    runs.logistics_daily_run(spark, root, "2025-07-01", out_dir=clean)
    for layer, name in [("fact", "waybill_milestones"), ("summary", "dispatches_daily"),
                        ("report", "in_transit_to_date")]:
        a = spark.read.parquet(os.path.join(out, layer, name))
        b = spark.read.parquet(os.path.join(clean, layer, name))
        assert spark_rows(a) == spark_rows(b.select(*a.columns))


def test_daily_log_loads_add_up_to_the_batch_fact(spark):
    import datetime as dt

    from wareflow.sources import applog

    log = spark.read.parquet(os.path.join(data_root("sf0.01"), "app_log.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="wareflow-log-"), "page_views")
    runs.load_log_day(log, dt.date(2025, 6, 30), path)
    for day in (1, 1, 2, 3, 4):
        runs.load_log_day(log, dt.date(2025, 7, day), path)
    batch = applog.page_views(log)
    stored = spark.read.parquet(path).drop("line_key").select(*batch.columns)
    assert spark_rows(stored) == spark_rows(batch)


@pytest.mark.parametrize("name", ["order_state_upsert", "user_history_zip"])
def test_state_snapshots_applied_day_by_day_equal_a_full_build(spark, name):
    import datetime as dt

    from wareflow.sources import sinks

    root = data_root("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="wareflow-state-"), name)
    last = None
    for day in (dt.date(2025, 6, 27), dt.date(2025, 6, 28), dt.date(2025, 6, 30),
                dt.date(2025, 7, 1), dt.date(2025, 7, 1)):
        wh = Warehouse(spark, root, day)
        sinks.write_snapshot(runs.build_state(wh, name, path), path, day)
        last = wh
    stored = spark.read.parquet(path).where("dt = DATE'2025-07-01'").drop("dt")
    full = getattr(last, name)
    assert spark_rows(stored.select(*full.columns)) == spark_rows(full)


def _stored_equals_full_build(spark, raw, out, tables):
    until = {t: raw.table(t).where("dt <= DATE'2025-07-01'")
             for t in ("order_detail", "order_info", "payment_info", "cart_info", "favor_info", "app_log")
             if t != "app_log" or "log_page_views" in dict(sum((rows for _, rows in tables), []))}
    full = Warehouse(spark, RawTables(spark, raw.root, until), "2025-07-01")
    for layer, rows in tables:
        for name, mode in rows:
            stored = spark.read.parquet(os.path.join(out, layer, name))
            stored = stored.where("dt = DATE'2025-07-01'") if mode == "totals" else stored
            wanted = getattr(full, name)
            assert spark_rows(stored.select(*wanted.columns)) == spark_rows(wanted), name


def test_loads_by_changed_keys_equal_a_full_build(spark):
    """Days loaded one after the other, one skipped, and one loaded again after corrections."""
    modes = ("keys", "follow", "totals")
    layers = [(layer, [(n, mode) for n, mode in rows if mode in modes and n != "user_logins_to_date"])
              for layer, rows in runs.RETAIL_LAYERS]
    layers = [(layer, rows) for layer, rows in layers if rows]
    raw = RawTables(spark, data_root("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "shop")
    early = os.path.join(out, "fact", "order_line_fact", "dt=2025-05-20")
    for day in ("2025-06-28", "2025-06-30", "2025-07-01"):
        runs.run_layers(spark, raw, day, layers, (), out)
        files = sorted(os.listdir(early)) if day == "2025-06-28" else files
    assert sorted(os.listdir(early)) == files  # a date without changes is not written again
    _stored_equals_full_build(spark, raw, out, layers)

    # Corrections made up for this test, among the rows loaded last.
    late = "dt > DATE'2025-06-30'"
    more = F.expr(f"if({late}, sku_num + 1, sku_num)")
    other = F.expr(f"if({late} and order_id % 2 = 0, user_id + 1, user_id)")
    fixed = RawTables(spark, raw.root, {
        "order_detail": raw.order_detail.withColumn("sku_num", more),
        "order_info": raw.order_info.withColumn("user_id", other),
        "cart_info": raw.cart_info.withColumn("sku_num", more),
        "favor_info": raw.favor_info.withColumn("is_cancel", F.expr(f"if({late}, '1', is_cancel)"))})
    runs.run_layers(spark, fixed, "2025-07-01", layers, (), out)
    _stored_equals_full_build(spark, fixed, out, layers)


def test_logins_carried_from_day_to_day_equal_a_full_build(spark):
    names = ("log_page_views", "registration_fact", "login_fact", "session_summary_daily", "user_logins_to_date")
    layers = [(layer, [r for r in rows if r[0] in names]) for layer, rows in runs.RETAIL_LAYERS]
    layers = [(layer, rows) for layer, rows in layers if rows]
    raw = RawTables(spark, data_root("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "shop")
    for day in ("2025-06-28", "2025-06-30", "2025-07-01", "2025-07-01"):
        runs.run_layers(spark, raw, day, layers, (), out)
    _stored_equals_full_build(spark, raw, out, layers)


def test_carrier_facts_loaded_by_changed_keys_equal_a_full_build(spark):
    names = ("waybill_milestones", "trip_fact", "milestone_days")
    layers = [(layer, [r for r in rows if r[0] in names]) for layer, rows in runs.LOGISTICS_LAYERS]
    layers = [(layer, rows) for layer, rows in layers if rows]
    raw = RawTables(spark, data_root("sf0.001"))
    # Corrections made up for this test; some rows are gone and some have no key.
    fixed = RawTables(spark, raw.root, {
        "waybill": raw.waybill.where("waybill_id % 50 != 3").withColumn(
            "amount", F.expr("if(waybill_id % 40 = 0, amount + 1, amount)")).withColumn(
            "waybill_id", F.expr("if(waybill_id % 70 = 1, null, waybill_id)")),
        "transport_task": raw.transport_task.withColumn(
            "actual_end_time", F.expr("if(task_id % 9 = 0, actual_end_time + 86400000, actual_end_time)"))})
    out = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "carrier")
    for day, rows in (("2025-06-20", raw), ("2025-07-01", raw), ("2025-07-01", fixed)):
        runs.run_layers(spark, rows, day, layers, (), out)
        full = Warehouse(spark, rows, day)
        for layer, tables in layers:
            for name, _ in tables:
                wanted = getattr(full, name)
                stored = spark.read.parquet(os.path.join(out, layer, name)).select(*wanted.columns)
                assert spark_rows(stored) == spark_rows(wanted), (day, name)


def test_visitors_merged_from_daily_bitmaps_are_counted_exactly(spark):
    names = ("log_page_views", "session_summary_daily", "device_numbers", "channel_traffic_days",
             "channel_visitor_days", "channel_traffic_report")
    layers = [(layer, [r for r in rows if r[0] in names]) for layer, rows in runs.RETAIL_LAYERS]
    raw = RawTables(spark, data_root("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "shop")
    for day in ("2025-06-29", "2025-06-30", "2025-07-01", "2025-07-01"):
        runs.run_layers(spark, raw, day, layers, (), out)
    numbers = spark.read.parquet(os.path.join(out, "summary", "device_numbers"))
    count, distinct, last = numbers.agg(F.count("*"), F.count_distinct("number"), F.max("number")).first()
    assert count == distinct == last + 1
    until = RawTables(spark, raw.root, {"app_log": raw.app_log.where("dt <= DATE'2025-07-01'")})
    wanted = Warehouse(spark, until, "2025-07-01").channel_traffic_report
    stored = spark.read.parquet(os.path.join(out, "report", "channel_traffic_report"))
    stored = stored.where("dt = DATE'2025-07-01'").select(*wanted.columns)
    assert spark_rows(stored) == spark_rows(wanted)


def test_retail_run_stores_product_traffic_and_launch_tables(spark):
    names = set("""promo_slot_dimension item_history_zip conform_product_feeds store_visit_detail
        item_daily_monitor shop_daily_monitor product_efficiency product_zones recent_behaviour
        product_sales_ranking item_band_board top_traffic_sources top_skus_per_spu
        product_sales_summary entry_page_summary mobile_entry_board page_visit_ranking
        store_flow_paths anchor_products co_occurrence_pairs top_related_products cross_sell_effect
        top_guides guide_details recent_launch_totals recent_by_tag monthly_launches launch_list
        launch_monitor launch_heatmap tag_category_stats top_by_tag recent_top_by_tag
        price_histogram price_strength_ranking price_strength_summary""".split())
    layers = [(layer, [(name, mode) for name, mode in tables if name in names])
              for layer, tables in runs.RETAIL_LAYERS]
    modes = {name: mode for _, tables in layers for name, mode in tables}
    assert set(modes) == names
    root = data_root("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="wareflow-run-"), "shop")
    status = runs.run_layers(spark, root, "2025-07-01", layers, ("product_feed",), out).collect()
    fresh = Warehouse(spark, root, "2025-07-01")
    for row in status[1:]:
        built = getattr(fresh, row.table_name)
        stored = runs._stored(spark, row.path, modes[row.table_name], fresh.d, row.table_name)
        assert spark_rows(stored.select(*built.columns)) == spark_rows(built), row.table_name


def test_report_history_parses_the_log_once_for_all_days_and_reports(spark):
    # Log lines and users made up for this test.
    import datetime as dt
    import json

    def line(session, user, page, at):
        return json.dumps({"common": {"mid": f"m{user}", "sid": session, "uid": str(user), "ch": "web"},
                           "page": {"page_id": page, "during_time": 2000}, "ts": 1_751_241_600_000 + at})

    day = 86_400_000  # the first view is of 2025-06-30 00:00 UTC
    lines = [line("a", 1, "home", 0), line("a", 1, "search", 5000), line("b", 2, "home", 7000),
             line("c", 1, "home", day), line("d", 3, "home", day + 9000)]
    parsed = spark.sparkContext.accumulator(0)

    def count(text):
        parsed.add(1)
        return text

    log = spark.createDataFrame([(text, dt.date(2025, 7, 1)) for text in lines], "line string, dt date")
    log = log.withColumn("line", F.udf(count, "string").asNondeterministic()("line"))
    users = spark.createDataFrame([(n, dt.datetime(2025, 6, 29 + n % 2, 12)) for n in (1, 2, 3)],
                                  "user_id bigint, create_time timestamp")
    raw = RawTables(spark, "", {"app_log": log, "user_info": users})
    out = tempfile.mkdtemp(prefix="wareflow-history-")
    reports = ("channel_traffic_report", "new_and_active_users")
    runs.report_history_merge(spark, raw, "2025-07-01", reports, out_dir=out).collect()
    assert parsed.value == len(lines)
    for report in reports:
        stored = spark.read.parquet(os.path.join(out, report))
        for d in (dt.date(2025, 6, 30), dt.date(2025, 7, 1)):
            wanted = getattr(Warehouse(spark, raw, d), report)
            assert wanted.count() > 0
            assert spark_rows(stored.where(F.col("dt") == F.lit(d)).select(*wanted.columns)) == spark_rows(wanted)
