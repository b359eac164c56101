"""Product text feeds: typed records, dirty lines, ranking and day summary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wareflow.plans import product_feeds

DAY = dt.date(2025, 7, 1)
NEXT = dt.date(2025, 7, 2)
# Feed lines made up for the test, some of them deliberately damaged.
LINES = [
    ("price_strength", "product_id\tshop_id\tprice_strength_level\tproduct_strength_score\t"
                       "coupon_after_price\tis_warn\twarn_type\tdata_dt", DAY),
    ("price_strength", "1\t7\t4\t80\t9.50\t0\t\t2025-07-01", DAY),
    ("price_strength", "1\t7\t4\t80\t9.50\t0\t\t2025-07-01", DAY),  # repeated
    ("price_strength", "1\t7\t5\t90\t9.00\t0\t\t2025-07-01", NEXT),  # corrected a day later
    ("price_strength", "2\t7\t 5 \t95\tN/A\t1\tprice rise\t2025-07-01", DAY),
    ("price_strength", "3\t7\t-\t99\t1.00\t0\t\t2025-06-01", DAY),
    ("price_strength", "4\t7\t5", DAY),  # cut
    ("search_words", "1\t7\t tea \t12\t2025-07-01\tday", DAY),
    ("unknown", "1\t2", DAY), (None, None, None),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "feed string, line string, dt date")


def test_feeds_become_typed_records(spark):
    rows = product_feeds.conform_feeds(_lines(spark)).collect()
    assert sorted(r.feed for r in rows) == ["price_strength"] * 4 + ["search_words"]
    word = next(r for r in rows if r.feed == "search_words")
    assert tuple(word.search_words) == (1, 7, "tea", 12, DAY, "day")
    assert word.price_strength is None


def test_ranking_and_summary_use_the_last_load(spark):
    strength = product_feeds.conform_feed(_lines(spark), "price_strength")
    ranked = product_feeds.price_strength_ranking(strength).orderBy("rank").collect()
    assert [(r.product_id, r.price_strength_level) for r in ranked] == [(2, 5), (1, 5), (3, None)]
    rows = product_feeds.price_strength_summary(strength, DAY).orderBy("product_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 7, "strong", Decimal("9.00"), False, None), (2, 7, "strong", None, True, "price rise")]


def test_no_lines_give_empty_tables(spark):
    lines = _lines(spark, [])
    assert product_feeds.conform_feeds(lines).count() == 0
    strength = product_feeds.conform_feed(lines, "price_strength")
    assert product_feeds.price_strength_ranking(strength).count() == 0
