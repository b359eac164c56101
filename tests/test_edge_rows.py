"""Values that once slipped through: long ids, stray text, skipped and corrected days."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from tests.compare import data_root, spark_rows
from wareflow.functions import digits_to_long
from wareflow.functions.columns import md5_if_match
from wareflow.plans import logistics_base as lb
from wareflow.plans import runs
from wareflow.plans.warehouse import Warehouse
from wareflow.sources import applog


def test_integers_of_19_digits_are_kept_and_larger_ones_are_null(spark):
    rows = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("12\n",),
                                  ("-7",), ("x1",), (None,)], "t string")
    assert [r[0] for r in rows.select(digits_to_long("t")).collect()] == [
        9223372036854775807, None, None, -7, None, None]


def test_a_final_line_break_is_not_a_full_match(spark):
    # Invented numbers, made up for this test.
    rows = spark.createDataFrame([("13800000000",), ("13800000000\n",)], "t string")
    hashed = [r[0] for r in rows.select(md5_if_match("t", r"^1[0-9]{10}$")).collect()]
    assert hashed == [hashlib.md5(b"13800000000").hexdigest(), None]


def test_a_log_line_must_be_one_object_and_nothing_else(spark):
    # Log lines made up for this test.
    good = ('{"common":{"mid":"m","sid":"s","uid":"9223372036854775807"},'
            '"page":{"page_id":"home"},"ts":1751328000000}')
    lines = [good, good + " tail", good + "," + good, "[" + good + "]", "1", "", good[:-1],
             good + "]", good + "] junk", good + ',{"ts":"1"}] junk', good + "}", good + ",", None]
    parsed = applog.parse_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.is_valid for r in parsed.select("is_valid").collect()] == [True] + [False] * 12
    view = applog.page_views(spark.createDataFrame([(good,)], "line string")).first()
    assert view.user_id == 9223372036854775807


def test_a_name_that_returns_starts_a_new_version(spark):
    # Customers made up for this test.
    day = 86_400_000
    def row(name, at, load, deleted="0"):
        return (1, "u", None, "pw", name, "13800000000", "a@b.cn", "1", 0, "F", 0, at, deleted, load)
    feed = spark.createDataFrame(
        [row("A", 1 * day, dt.date(2025, 6, 1)), row("B", 3 * day, dt.date(2025, 6, 2)),
         row("A", 5 * day, dt.date(2025, 6, 3)), row("C", 6 * day, dt.date(2025, 6, 9)),
         row("X", 7 * day, dt.date(2025, 6, 3), "1")],
        "user_id long, login_name string, nick_name string, passwd string, real_name string, "
        "phone_num string, email string, user_level string, birthday int, gender string, "
        "create_time long, update_time long, is_deleted string, dt date")
    rows = lb.shipper_dimension(feed, dt.date(2025, 6, 5)).orderBy("start_date").collect()
    names = [hashlib.md5(n).hexdigest() for n in (b"A", b"B", b"A")]
    assert [r.real_name_md5 for r in rows] == names
    assert [(r.start_date, r.end_date) for r in rows] == [
        (dt.date(1970, 1, 2), dt.date(1970, 1, 3)), (dt.date(1970, 1, 4), dt.date(1970, 1, 5)),
        (dt.date(1970, 1, 6), dt.date(9999, 12, 31))]
    assert [r.is_current for r in rows] == [False, False, True]


def test_later_days_of_one_store_equal_their_own_reports(spark):
    """Three days into one store: one skipped day, one loaded twice."""
    root, out = data_root("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="wareflow-days-"), "w")
    layers = [("fact", [("cart_add_fact", "keys"), ("order_line_fact", "event")]),
              ("summary", [("user_orders_daily", "event"), ("user_orders_to_date", "day")]),
              ("report", [("new_buyer_report", "day"), ("brand_repeat_rate", "day")])]
    for day in ("2025-06-28", "2025-06-30", "2025-07-01", "2025-07-01"):
        status = runs.run_layers(spark, root, day, layers, (), out)
        assert {r.status for r in status.where("layer != 'raw'").collect()} == {"written"}
    own = Warehouse(spark, root, "2025-07-01")
    for layer, name in [("summary", "user_orders_to_date"), ("report", "new_buyer_report"),
                        ("report", "brand_repeat_rate")]:
        stored = spark.read.parquet(os.path.join(out, layer, name)).where("dt = DATE'2025-07-01'")
        wanted = getattr(own, name)
        assert spark_rows(stored.select(*wanted.columns)) == spark_rows(wanted), name
    carts = spark.read.parquet(os.path.join(out, "fact", "cart_add_fact"))
    assert carts.count() == own.raw.cart_info.where("dt <= DATE'2025-07-01'").select(
        "cart_id").distinct().count()
