"""Daily loads: every warehouse table of a business day, written in layer order.

Each table is written as soon as it is built and later layers read the
written copy, so lineage is cut at every layer and a lost executor only
recomputes the current table.  Progress is recorded per business day; a run
restarted after a stop skips the tables already written and resumes at the
first one missing, while a day that finished is loaded anew.
"""

from __future__ import annotations

import datetime as _dt
import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.plans import retail_base as rb
from wareflow.plans import retail_reports as rr
from wareflow.plans import visitors
from wareflow.plans.warehouse import Warehouse
from wareflow.session import scratch_path
from wareflow.sources import applog, sinks
from wareflow.sources.tables import LOGISTICS_TABLES, RETAIL_TABLES, RawTables

# How a table is stored:
#   event   the whole fact, partitioned by event date
#   keys    as event, but only rows of keys with newly loaded source rows are
#           built again, and only dates on which they differ are written
#   prints  as keys, for feeds without load dates: a hash of each key's source
#           rows, kept beside the fact, tells which keys have changed
#   session as keys, for the sessions with newly loaded log lines
#   follow  daily sums of a fact: built again for the dates on which it changed
#   numbers numbers of all devices seen so far; new ones are added
#   merged  a report merged from daily sums and bitmaps instead of facts
#   totals  sums to date: taken over from the last run, except for changed users
#   day     the snapshot or report partition of the business day
#   dated   the same for rows without a report date, which is added as dt
#   full    the whole table replaced
#   log     lines loaded since the last run, appended under their event dates
#   state   a snapshot per business day, built from the previous one and the
#           changes loaded since
RETAIL_LAYERS = [
    ("dimension", [("sku_dimension", "full"), ("province_dimension", "full"),
                   ("calendar_dimension", "full"), ("user_history_zip", "state"),
                   ("coupon_dimension", "full"), ("activity_dimension", "full"),
                   ("promo_slot_dimension", "day"), ("item_history_zip", "dated")]),
    ("fact", [("log_page_views", "log"), ("order_state_upsert", "state"),
              ("order_line_fact", "keys"), ("paid_line_fact", "keys"),
              ("cart_add_fact", "keys"), ("favorite_fact", "keys"),
              ("open_cart_snapshot", "day"), ("order_flow_accumulating", "day"),
              ("registration_fact", "event"), ("login_fact", "session"),
              ("conform_product_feeds", "event")]),
    ("summary", [("user_sku_orders_daily", "event"), ("user_orders_daily", "follow"),
                 ("user_cart_adds_daily", "follow"), ("user_payments_daily", "follow"),
                 ("province_orders_daily", "event"), ("user_coupon_uses_daily", "follow"),
                 ("sku_favorites_daily", "event"), ("session_summary_daily", "follow"),
                 ("device_numbers", "numbers"), ("channel_traffic_days", "follow"),
                 ("channel_visitor_days", "follow"), ("visitor_page_daily", "follow"), ("search_term_report", "event"),
                 ("checkout_drop_off", "event"), ("user_sku_orders_trailing", "day"),
                 ("province_orders_trailing", "day"), ("user_orders_to_date", "totals"),
                 ("user_logins_to_date", "totals"), ("store_visit_detail", "event"),
                 ("item_daily_monitor", "event"), ("shop_daily_monitor", "event"),
                 ("product_efficiency", "event"), ("product_zones", "event"),
                 ("product_sales_ranking", "event"), ("recent_behaviour", "dated")]),
    ("report", [("channel_traffic_report", "merged"), ("page_path_report", "day"),
                ("churn_and_return_report", "day"), ("retention_report", "day"),
                ("new_and_active_users", "day"), ("conversion_funnel", "day"),
                ("new_buyer_report", "day"), ("streak_buyers", "day"),
                ("brand_repeat_rate", "day"), ("brand_order_report", "day"),
                ("category_order_report", "day"), ("top_carted_skus", "day"),
                ("top_favorited_skus", "day"), ("order_to_pay_seconds", "day"),
                ("province_order_report", "day"), ("coupon_usage_report", "day"),
                ("item_band_board", "day"), ("top_traffic_sources", "day"),
                ("top_skus_per_spu", "day"), ("product_sales_summary", "day"),
                ("entry_page_summary", "day"), ("mobile_entry_board", "day"),
                ("page_visit_ranking", "day"), ("store_flow_paths", "day"),
                ("anchor_products", "dated"), ("co_occurrence_pairs", "dated"),
                ("top_related_products", "dated"), ("cross_sell_effect", "dated"),
                ("top_guides", "dated"), ("guide_details", "dated"),
                ("recent_launch_totals", "day"), ("recent_by_tag", "day"),
                ("monthly_launches", "dated"), ("launch_list", "dated"),
                ("launch_monitor", "dated"), ("launch_heatmap", "dated"),
                ("tag_category_stats", "dated"), ("top_by_tag", "dated"),
                ("recent_top_by_tag", "dated"), ("price_histogram", "dated"),
                ("price_strength_ranking", "dated"), ("price_strength_summary", "day")]),
]

LOGISTICS_LAYERS = [
    ("dimension", [("logistics_org_dimension", "full"), ("shift_dimension", "full"),
                   ("truck_dimension", "full"), ("driver_dimension", "full"),
                   ("region_dimension", "full"), ("complex_dimension", "full"),
                   ("courier_dimension", "full"), ("shipper_dimension", "full"),
                   ("shipper_address_dimension", "full")]),
    ("fact", [("waybill_cargo_fact", "prints"), ("waybill_milestones", "prints"),
              ("waybill_lifecycle", "full"), ("trip_fact", "prints"), ("hub_events", "prints")]),
    ("summary", [("org_cargo_orders_daily", "event"), ("org_pickups_daily", "event"),
                 ("org_deliveries_daily", "event"), ("org_sorts_daily", "event"),
                 ("org_truck_trips_daily", "event"), ("milestone_days", "follow"),
                 ("dispatches_daily", "event"),
                 ("org_cargo_orders_trailing", "day"), ("org_pickups_trailing", "day"),
                 ("org_deliveries_trailing", "day"), ("org_sorts_trailing", "day"),
                 ("shift_trips_trailing", "day")]),
    ("report", [("waybill_stats", "day"), ("cargo_type_stats", "day"),
                ("pickup_dispatch_stats", "day"), ("dispatches_to_date", "day"),
                ("transfers_to_date", "day"), ("in_transit_to_date", "day"),
                ("transport_stats", "day"), ("city_logistics_stats", "day"),
                ("org_logistics_stats", "day"), ("shift_stats", "day"), ("line_stats", "day"),
                ("driver_stats", "day"), ("truck_type_stats", "day"), ("express_stats", "day"),
                ("express_by_area", "day"), ("lane_transit_times", "day"),
                ("waybill_status_report", "day")]),
]

_EVENT_PARTITIONS = {"waybill_milestones": ["milestone", "dt"], "hub_events": ["event", "dt"]}


FINISHED = "_finished"


class Progress:
    """Tables written for a business day, kept in the store.

    Each time the day is loaded is an attempt of its own.  An attempt that
    stopped is taken up again; after one that finished a new one starts, so
    corrected rows replace what is stored.
    """

    def __init__(self, spark: SparkSession, path: str, d: _dt.date):
        self.spark, self.path, self.d = spark, path, d
        rows = sinks.read_history(spark, path)
        marks = [] if rows is None else rows.where(F.col("run_dt") == F.lit(d)).select(
            "attempt", "table_name").collect()
        self.attempt = max((r.attempt for r in marks), default=0)
        if any(r.attempt == self.attempt and r.table_name == FINISHED for r in marks):
            self.attempt += 1
        self.done = {r.table_name for r in marks if r.attempt == self.attempt}
        earlier = None if rows is None else rows.where(F.col("run_dt") < F.lit(d))
        self.loaded_until = {} if earlier is None else {
            r.table_name: r.day for r in earlier.groupBy("table_name").agg(
                F.max("run_dt").alias("day")).collect()}

    def mark(self, name: str) -> None:
        (self.spark.createDataFrame([(name, self.attempt, self.d)],
                                    "table_name string, attempt int, run_dt date")
             .write.mode("append").partitionBy("run_dt").parquet(self.path))


def loaded_between(rows: DataFrame, after: _dt.date | None, until: _dt.date) -> DataFrame:
    """Rows with a load date up to ``until`` and, if given, later than ``after``."""
    rows = rows.where(F.col("dt") <= F.lit(until))
    return rows if after is None else rows.where(F.col("dt") > F.lit(after))


def load_log_day(app_log: DataFrame, d: _dt.date, path: str,
                 after: _dt.date | None = None) -> None:
    """Add the page views of the lines loaded up to ``d`` to the stored fact.

    Only lines loaded later than ``after``, the last day that was run, are
    parsed, so a skipped day is made up for.  Lines already stored (identical text, whatever
    day they were loaded) are skipped, late lines land in their event date,
    and rerunning a load date changes nothing.  Invalid lines go to
    ``<path>_quarantine`` by load date, and the event dates and sessions of
    valid ones to ``<path>_changes``.
    """
    day = loaded_between(app_log, after, d)
    views = sinks.staged(applog.page_views_with_key(day), "loaded-views")
    views.select("dt", "session_id").distinct().withColumn("run_dt", F.lit(d)).write.mode("append").partitionBy(
        "run_dt").parquet(path + "_changes")
    sinks.append_new_keys(views, path, "line_key", "dt")
    sinks.append_new_keys(applog.quarantine_with_key(day), path + "_quarantine", "line_key",
                          "load_dt")


# Facts loaded by changed keys: the key, and the source tables its rows depend on.
KEYED = {
    "order_line_fact": ("order_id", ("order_detail", "order_info")),
    "paid_line_fact": ("order_id", ("order_detail", "order_info", "payment_info")),
    "cart_add_fact": ("cart_id", ("cart_info",)),
    "favorite_fact": ("fav_id", ("favor_info",)),
}
# Daily sums whose rows of a date depend only on that date's rows of one fact.
FOLLOWS = {"user_orders_daily": "order_line_fact", "user_coupon_uses_daily": "order_line_fact",
           "user_cart_adds_daily": "cart_add_fact", "user_payments_daily": "paid_line_fact",
           "session_summary_daily": "log_page_views", "visitor_page_daily": "log_page_views",
           "channel_traffic_days": "log_page_views", "channel_visitor_days": "log_page_views",
           "milestone_days": "waybill_milestones"}
# Facts from feeds without load dates: the key, and the rows they are built from.
PRINTED = {"waybill_cargo_fact": ("waybill_id", "live_waybill_rows"),
           "waybill_milestones": ("waybill_id", "live_waybill_rows"),
           "trip_fact": ("task_id", "transport_task"), "hub_events": ("bound_id", "hub_bound")}


def load_changed_keys(wh: Warehouse, name: str, path: str, after: _dt.date | None = None) -> None:
    """Bring a stored fact up to the source rows loaded up to d.

    Keys with a source row loaded later than ``after``, the last day that was
    run, are built again from all their source rows, so late, corrected and
    cancelled rows replace what is stored.  The result equals a full build.
    """
    key, tables = KEYED[name]
    until = {t: wh.raw.table(t).where(F.col("dt") <= F.lit(wh.d)) for t in tables}
    keys = functools.reduce(DataFrame.union, (
        loaded_between(rows, after, wh.d).select(key) for rows in until.values())).distinct()
    if after is not None:
        keys = sinks.staged(keys, "changed-keys")
        until = {t: sinks.of_keys(rows, keys, key) for t, rows in until.items()}
    only = RawTables(wh.spark, wh.raw.root, until)
    sinks.replace_keys(getattr(Warehouse(wh.spark, only, wh.d), name), keys, path, key, wh.d)


def load_differing_keys(wh: Warehouse, name: str, path: str) -> None:
    """Bring a stored fact up to a feed whose rows don't say when they were loaded.

    The feed is read whole, but only a print of each key's rows is shuffled and
    compared with the last run's.  Keys that are new, gone or corrected are built
    again; the prints are stored last, so a run that stops finds the same keys.
    """
    key, source = PRINTED[name]
    feed = wh.raw.table(source) if source in LOGISTICS_TABLES else getattr(wh, source)
    bits = F.xxhash64(*feed.columns)
    prints = sinks.staged(feed.groupBy(key).agg(
        F.count("*").alias("rows"), F.sum(F.shiftright(bits, 32)).alias("high"),
        F.sum(bits.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")), "row-prints")
    earlier = None if sinks.read_history(wh.spark, path) is None else (
        sinks.read_history(wh.spark, path + "_prints"))
    both = prints if earlier is None else prints.unionByName(earlier.drop("feed"))
    keys = sinks.staged(both.groupBy(*prints.columns).agg(F.count("*").alias("times")).where(
        "times = 1").select(key).distinct(), "changed-keys")
    feed = sinks.of_keys(feed, keys, key)
    part = Warehouse(wh.spark, RawTables(wh.spark, wh.raw.root, {source: feed}), wh.d)
    if source not in LOGISTICS_TABLES:
        part.use_stored(source, feed)
    sinks.replace_keys(getattr(part, name), keys, path, key, wh.d, _EVENT_PARTITIONS.get(name, ["dt"]))
    sinks.write_partitioned(prints.withColumn("feed", F.lit(source)), path + "_prints", "feed")


def load_touched_sessions(wh: Warehouse, path: str, log_path: str, after: _dt.date | None) -> None:
    """Bring the stored logins up to the log lines loaded later than ``after``."""
    views, changes = wh.log_page_views, None
    if after is not None:
        changes = changes_since(wh.spark, log_path, after)
        if changes is None:
            return
    keys = sinks.staged((views if changes is None else changes).select("session_id").distinct(), "changed-sessions")
    if after is not None:
        views = sinks.of_keys(views, keys, "session_id")
    sinks.replace_keys(rb.login_fact(views, wh.login_zone), keys, path, "session_id", wh.d)


def changes_since(spark: SparkSession, fact_path: str, after: _dt.date) -> DataFrame | None:
    """Rows of a fact that differ from before, by runs later than ``after``."""
    changes = sinks.read_history(spark, fact_path + "_changes")
    return None if changes is None else changes.where(F.col("run_dt") > F.lit(after))


def follow_dates(wh: Warehouse, name: str, path: str, fact_path: str, after: _dt.date | None) -> None:
    """Build daily sums again for the dates on which their fact changed."""
    if after is None or sinks.read_history(wh.spark, path) is None:
        _write(getattr(wh, name), path, "event", name, wh.d)
        return
    changes = changes_since(wh.spark, fact_path, after)
    dates = [] if changes is None else [tuple(r) for r in changes.select("dt").distinct().collect()]
    if dates:
        part = Warehouse(wh.spark, wh.raw, wh.d)
        part.use_stored(FOLLOWS[name], getattr(wh, FOLLOWS[name]).where(sinks.within(dates, ["dt"])))
        if name == "channel_visitor_days":
            part.use_stored("device_numbers", wh.device_numbers)
        sinks.replace_partitions(getattr(part, name), path, dates, ["dt"])


def carry_totals(wh: Warehouse, path: str, fact_path: str, after: _dt.date | None) -> DataFrame:
    """Order totals to date, from the last run's and the users with changes since.

    A user without changed order lines, and without lines dated after the last
    run, keeps the stored totals; the others' are summed up anew.
    """
    earlier = None if after is None else sinks.read_history(wh.spark, path)
    if earlier is None:
        return wh.user_orders_to_date
    lines = wh.order_line_fact
    touched = lines.where((F.col("dt") > F.lit(after)) & (F.col("dt") <= F.lit(wh.d))).select("user_id")
    changes = changes_since(wh.spark, fact_path, after)
    if changes is not None:
        touched = touched.union(changes.select("user_id"))
    touched = sinks.staged(touched.distinct(), "changed-users")
    carried = earlier.where(F.col("dt") == F.lit(after)).join(touched, "user_id", "left_anti")
    summed = rr.user_orders_to_date(lines.join(touched, "user_id", "left_semi"), wh.d)
    return carried.withColumn("dt", F.lit(wh.d)).select(*summed.columns).unionByName(summed)


def carry_logins(wh: Warehouse, path: str, login_path: str, after: _dt.date | None) -> DataFrame:
    """Login totals to date, as ``carry_totals``; a user whose registration date
    differs from the stored one is counted anew as well."""
    earlier = None if after is None else sinks.read_history(wh.spark, path)
    if earlier is None:
        return wh.user_logins_to_date
    users, logins = wh.registration_fact.where(F.col("dt") <= F.lit(wh.d)), wh.login_fact
    touched = logins.where((F.col("dt") > F.lit(after)) & (F.col("dt") <= F.lit(wh.d))).select("user_id")
    changes = changes_since(wh.spark, login_path, after)
    if changes is not None:
        touched = touched.union(changes.select("user_id"))
    same = users.select("user_id", F.col("dt").alias("login_date_first"))
    kept = sinks.staged(earlier.where(F.col("dt") == F.lit(after)).join(
        same, ["user_id", "login_date_first"], "left_semi").join(
        touched.distinct(), "user_id", "left_anti"), "carried-logins")
    rest = users.join(kept.select("user_id"), "user_id", "left_anti")
    summed = rr.user_logins_to_date(rest, logins.join(rest.select("user_id"), "user_id", "left_semi"), wh.d)
    return kept.withColumn("dt", F.lit(wh.d)).select(*summed.columns).unionByName(summed)


TOTALS = {"user_orders_to_date": (carry_totals, "order_line_fact"),
          "user_logins_to_date": (carry_logins, "login_fact")}


def _previous_snapshot(spark: SparkSession, path: str, d: _dt.date):
    """(day, rows) of the latest stored snapshot before ``d``, or None."""
    stored = sinks.read_history(spark, path)
    if stored is None:
        return None
    row = stored.where(F.col("dt") < F.lit(d)).agg(F.max("dt").alias("m")).collect()[0]
    if row.m is None:
        return None
    return row.m, stored.where(F.col("dt") == F.lit(row.m)).drop("dt")


def build_state(wh: Warehouse, name: str, path: str) -> DataFrame:
    """Day-d snapshot of a current-state table.

    With an earlier snapshot stored, only the changes loaded after it are
    applied (an upsert by key); otherwise the state is built from the whole
    feed.  Both give the same rows, and rerunning a day rewrites its
    snapshot from the same inputs.
    """
    spark, d = wh.spark, wh.d
    prev = _previous_snapshot(spark, path, d)
    if name == "order_state_upsert":
        if prev is None:
            state = wh.order_state_upsert
        else:
            day, rows = prev
            changes = wh.raw.order_info.where((F.col("dt") > F.lit(day)) & (F.col("dt") <= F.lit(d)))
            state = rb.upsert_order_state(rows, changes)
    else:
        if prev is None:
            state = rb.close_ranges(rb.user_versions(wh.raw.user_info, d)).select(
                *rb.USER_ZIP_COLUMNS, "version_time")
        else:
            day, rows = prev
            state = rows
            for k in range((d - day).days):
                state = rb.merge_user_history(state, wh.raw.user_info, day + _dt.timedelta(days=k + 1))
    return state.withColumn("dt", F.lit(d))


def _stored(spark: SparkSession, path: str, mode: str, d: _dt.date, name: str) -> DataFrame:
    df = spark.read.parquet(path)
    if mode == "log":
        return df.drop("line_key")
    if mode == "state":
        df = df.where(F.col("dt") == F.lit(d)).drop("dt")
        return df.select(*rb.USER_ZIP_COLUMNS) if name == "user_history_zip" else df
    if mode == "dated":
        return df.where(F.col("dt") == F.lit(d)).drop("dt")
    return df.where(F.col("dt") == F.lit(d)) if mode in ("day", "totals", "merged") else df


def _write(df: DataFrame, path: str, mode: str, name: str, d: _dt.date) -> None:
    if mode == "event":
        # The fact is complete, so dates that lost all their rows go as well.
        by = _EVENT_PARTITIONS.get(name, ["dt"])
        df.hint("rebalance", *by).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(*by).parquet(path)
    elif mode == "day":
        sinks.write_report(df, path, d)
    elif mode == "dated":
        sinks.write_report(df.withColumn("dt", F.lit(d)), path, d)
    else:
        df.write.mode("overwrite").parquet(path)


def _raw_layer(wh: Warehouse, names, out_dir: str) -> list[tuple[str, str]]:
    """Land the day's raw rows (or the whole table when it has no load date)."""
    written = []
    for name in names:
        df = wh.raw.table(name)
        path = os.path.join(out_dir, "raw", name)
        if "dt" in df.columns:
            sinks.write_snapshot(df, path, wh.d)
        else:
            df.write.mode("overwrite").parquet(path)
        written.append((name, path))
    return written


def run_layers(spark: SparkSession, root: str, d, layers, raw_tables, out_dir: str | None = None) -> DataFrame:
    """Write every table of ``layers`` for day ``d`` under ``out_dir``.

    Returns one status row per table: written now or skipped because an
    earlier, interrupted run of the same day had already written it.
    """
    wh = Warehouse(spark, root, d)
    out_dir = out_dir or scratch_path(spark, f"warehouse-{uuid.uuid4().hex}")
    progress = Progress(spark, os.path.join(out_dir, "_progress"), wh.d)
    done = progress.done
    status = []
    if "raw" not in done:
        _raw_layer(wh, raw_tables, out_dir)
        progress.mark("raw")
    status.append(("raw", "raw", os.path.join(out_dir, "raw"), "skipped" if "raw" in done else "written"))
    for layer, tables in layers:
        for name, mode in tables:
            path = os.path.join(out_dir, layer, name)
            if name in done:
                state = "skipped"
            else:
                after = progress.loaded_until.get(name)
                if mode == "log":
                    load_log_day(wh.raw.app_log, wh.d, path, after)
                elif mode == "keys":
                    load_changed_keys(wh, name, path, after)
                elif mode == "follow":
                    follow_dates(wh, name, path, os.path.join(out_dir, "fact", FOLLOWS[name]), after)
                elif mode == "prints":
                    load_differing_keys(wh, name, path)
                elif mode == "session":
                    load_touched_sessions(wh, path, os.path.join(out_dir, "fact", "log_page_views"), after)
                elif mode == "totals":
                    carry, fact = TOTALS[name]
                    sinks.write_report(carry(wh, path, os.path.join(out_dir, "fact", fact), after), path, wh.d)
                elif mode == "numbers":
                    known = sinks.read_history(spark, path)
                    visitors.number_devices(wh.log_page_views, known).write.mode("append").parquet(path)
                elif mode == "merged":
                    sinks.write_report(visitors.merged_channel_traffic(
                        wh.channel_traffic_days, wh.channel_visitor_days, wh.d), path, wh.d)
                elif mode == "state":
                    sinks.write_snapshot(build_state(wh, name, path), path, wh.d)
                else:
                    _write(getattr(wh, name), path, mode, name, wh.d)
                progress.mark(name)
                state = "written"
            wh.use_stored(name, _stored(spark, path, mode, wh.d, name))
            status.append((layer, name, path, state))
    progress.mark(FINISHED)
    return spark.createDataFrame(status, "layer string, table_name string, path string, status string")


def retail_daily_run(spark: SparkSession, root: str, d, out_dir: str | None = None) -> DataFrame:
    """Load every retail table for day d: raw, dimensions, facts, summaries, reports."""
    return run_layers(spark, root, d, RETAIL_LAYERS, RETAIL_TABLES + ("geo_area", "product_feed"),
                      out_dir)


def logistics_daily_run(spark: SparkSession, root: str, d, out_dir: str | None = None) -> DataFrame:
    """Load every carrier table for day d, resuming after a stop."""
    return run_layers(spark, root, d, LOGISTICS_LAYERS, LOGISTICS_TABLES, out_dir)


# Reports that together read every feed of the shop and the carrier.
MERGED_REPORTS = ("channel_traffic_report", "new_and_active_users", "brand_order_report", "top_carted_skus",
                  "top_favorited_skus", "order_to_pay_seconds", "waybill_stats", "transport_stats",
                  "express_by_area")
# Layers of these reports that are the same on every business day, lowest first.
SHARED_LAYERS = {"channel_traffic_report": ("log_page_views", "session_summary_daily"),
                 "new_and_active_users": ("log_page_views", "registration_fact", "login_fact"),
                 "brand_order_report": ("user_sku_orders_daily",),
                 "top_favorited_skus": ("sku_favorites_daily",)}


def report_history_merge(spark: SparkSession, root: str, d, reports: tuple[str, ...] = MERGED_REPORTS,
                         history_days: int = 1, out_dir: str | None = None) -> DataFrame:
    """Store each report for the days before d, then for d, and once more for d.

    The stored history then holds every earlier day once and exactly one
    version of day d: the merge replaces the day instead of appending to it.
    Layers that don't depend on the day are built once for all days and reports,
    so the log is parsed once, and each day of a report is built once.
    Returns the rows stored per ``report`` and ``dt``.
    """
    wh = Warehouse(spark, root, d)
    days = [wh.at(wh.d - _dt.timedelta(days=back)) for back in range(history_days, 0, -1)] + [wh]
    out_dir = out_dir or scratch_path(spark, f"report-history-{uuid.uuid4().hex}")
    counts, shared = [], set()
    for report in reports:
        for layer in SHARED_LAYERS.get(report, ()):
            if layer not in shared:
                rows = sinks.staged(getattr(wh, layer), "shared-layer")
                for day in days:
                    day.use_stored(layer, rows)
                shared.add(layer)
        path = os.path.join(out_dir, report)
        for day in days:
            fresh = sinks.staged(getattr(day, report), "fresh-report")
            for _ in range(2 if day is wh else 1):
                sinks.write_report(fresh, path, day.d)
        counts.append(spark.read.parquet(path).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(report).alias("report"), "dt", "row_count"))
    return functools.reduce(DataFrame.union, counts)
