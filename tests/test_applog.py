"""Client log parsing: validation, quarantine and de-duplication."""

from __future__ import annotations

import datetime as dt

from wareflow.plans import product_feeds
from wareflow.sources import applog

# Made-up log lines for the test.
GOOD = ('{"common":{"mid":"m1","sid":"s1","uid":"7","ch":" AppStore ","ar":"12"},'
        '"page":{"page_id":"home","during_time":1500},"ts":1751328000000}')
QUOTED_TS = ('{"common":{"mid":"m2","sid":"s2"},"page":{"page_id":"cart","item":"3",'
             '"item_type":"sku_id"},"ts":"1751414399999"}')
BAD_UID = '{"common":{"mid":"m3","sid":"s3","uid":"abc"},"page":{"page_id":"mine"},"ts":1751328000001}'
TRUNCATED = '{"common":{"mid":"m4","sid":"s4"},"page":{"pa'
FLOAT_TS = '{"common":{"mid":"m5","sid":"s5"},"page":{"page_id":"home"},"ts":1.7E12}'
NO_SID = '{"common":{"mid":"m6"},"page":{"page_id":"home"},"ts":1751328000000}'
START = '{"common":{"mid":"m7","sid":"s7"},"start":{"entry":"icon"},"ts":1751328000000}'


def _log(spark, lines):
    return spark.createDataFrame([(line, dt.date(2025, 7, 3)) for line in lines], "line string, dt date")


def test_page_views_keep_valid_page_lines_once(spark):
    log = _log(spark, [GOOD, GOOD, QUOTED_TS, BAD_UID, TRUNCATED, FLOAT_TS, NO_SID, START])
    rows = {r.device_id: r for r in applog.page_views(log).collect()}
    assert sorted(rows) == ["m1", "m2", "m3"]
    assert rows["m1"].channel == "appstore" and rows["m1"].user_id == 7
    assert rows["m1"].province_id == 12 and rows["m1"].during_time == 1500
    assert rows["m1"].dt == dt.date(2025, 7, 1)
    assert rows["m2"].dt == dt.date(2025, 7, 1) and rows["m2"].item == "3"
    assert rows["m3"].user_id is None


def test_quarantine_keeps_invalid_lines_with_load_date(spark):
    log = _log(spark, [GOOD, TRUNCATED, FLOAT_TS, NO_SID, START])
    bad = {r.line for r in applog.quarantine(log).collect()}
    assert bad == {TRUNCATED, FLOAT_TS, NO_SID}


def test_copies_are_searched_only_after_the_rows_are_dealt_out(spark):
    # Otherwise the task that reads a large file holds all its rows in memory.
    feed = spark.createDataFrame([("base_info", "made up", dt.date(2025, 7, 3))],
                                 "feed string, line string, dt date")
    for rows in (applog.page_views(_log(spark, [GOOD, GOOD])), product_feeds.conform_feeds(feed),
                 product_feeds.conform_feed(feed, "base_info")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_views_carry_only_the_columns_a_query_reads(spark):
    log = _log(spark, [GOOD, GOOD, GOOD.replace('"m1"', '"m1","md":"x"'), QUOTED_TS, BAD_UID])
    sessions = applog.page_views(log).where("page_id = 'home'").select("session_id")
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "session_id" in below and "channel" not in below and "app_version" not in below
    assert "= home" in below and "= home" not in above
    # Lines that differ only in fields nobody reads are still two views.
    assert [r.session_id for r in sessions.collect()] == ["s1", "s1"]
    assert applog.page_views(log).where("user_id is null").count() == 2


def test_line_hash_is_shuffled_as_bytes(spark):
    views = applog.page_views(_log(spark, [GOOD, GOOD, BAD_UID]))
    assert "unhex(sha2(" in views._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert sorted(r.device_id for r in views.collect()) == ["m1", "m3"]
    assert tuple(views.columns) == applog.PAGE_VIEW_COLUMNS
