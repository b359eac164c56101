"""Searches and checkouts of sessions made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wareflow.plans import product_feeds, sessions
from wareflow.sources.applog import PAGE_VIEW_SCHEMA

DAY = dt.date(2025, 7, 1)


def _views(spark, rows):
    """Page views from (session, minute, page, item type, item)."""
    start = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("m" + s, None, s, None, None, None, None, page, None, item, kind, None,
          start + dt.timedelta(minutes=minute), DAY) for s, minute, page, kind, item in rows],
        PAGE_VIEW_SCHEMA)


def test_search_is_clicked_by_any_product_page_at_the_next_time(spark):
    views = _views(spark, [
        ("a", 0, "search", "keyword", " Tea\t"), ("a", 0, "search", "keyword", "tea"),
        ("a", 1, "home", None, None), ("a", 1, "good_detail", "sku_id", "1"),
        ("b", 0, "search", "keyword", "TEA"), ("b", 0, "good_detail", "sku_id", "1"),
        ("b", 1, "home", None, None), ("b", 2, "good_detail", "sku_id", "1"),
        ("c", 0, "search", "keyword", " "), ("c", 1, "search", "keyword", "Éclair"),
        ("c", 2, "search", "keyword", None)])
    rows = {r.term: tuple(r)[2:] for r in sessions.search_term_report(views).collect()}
    assert rows == {"tea": (3, 2, 2, Decimal("0.6667")), "éclair": (1, 1, 0, Decimal("0.0000"))}


def test_checkout_counts_each_session_once(spark):
    views = _views(spark, [
        ("a", 0, "trade", "sku_ids", "1, 2,x,-3,99999999999999999999,"),
        ("a", 1, "trade", "sku_ids", "2"), ("b", 0, "trade", "sku_ids", "2"),
        ("b", 1, "payment", None, None), ("c", 0, "trade", "sku_id", "1"),
        ("d", 0, "trade", "sku_ids", None), ("e", 0, "payment", None, None)])
    skus = spark.createDataFrame([(2, "cup", 7)], "sku_id long, sku_name string, category3_id long")
    rows = sorted(tuple(r)[1:] for r in sessions.checkout_drop_off(views, skus).collect())
    assert rows == [(1, None, None, 1, 1, Decimal("1.0000")), (2, "cup", 7, 2, 1, Decimal("0.5000"))]


def test_item_versions_begin_with_each_change(spark):
    days = [dt.date(2025, 6, n) for n in (1, 8, 15, 22)]
    rows = [(days[0], 1, "a", 5, Decimal(1), 9), (days[1], 1, "b", 5, Decimal(1), 9),
            (days[1], 1, "a", 5, Decimal(1), 9), (days[3], 1, "a", 5, Decimal(1), 9),
            (days[0], 2, None, 5, Decimal(1), None), (days[2], 2, None, 5, Decimal(1), None),
            (days[0], 3, "c", None, Decimal(1), 9)]
    items = spark.createDataFrame(rows, "dt date, sku_id long, sku_name string, category_id long, "
                                        "price decimal(16,2), shop_id long")
    found = sorted((r.sku_id, r.start_date, r.end_date, r.is_current, r.sku_name)
                   for r in product_feeds.item_history_zip(items, DAY).collect())
    open_end = dt.date(9999, 12, 31)
    assert found == [(1, days[0], dt.date(2025, 6, 7), False, "a"),
                     (1, days[1], dt.date(2025, 6, 21), False, "b"),
                     (1, days[3], open_end, True, "a"), (2, days[0], open_end, True, None)]
