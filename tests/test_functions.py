"""Column helpers on hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from wareflow.functions import (
    band,
    digits_to_long,
    first_char_mask,
    parse_utc_text,
    ratio,
    round_half_up,
    trunc_long,
    utc_date,
)


def test_band_is_upper_inclusive_with_open_top(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 50.0, 50.5, 100.0, 200.0, 200.01, None)], "v double")
    got = [r[0] for r in df.select(band("v", (50, 100, 200), ("a", "b", "c", "d"))).collect()]
    assert got == ["a", "a", "b", "b", "c", "d", None]


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 0), (5, None)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up(ratio("n", "d"), 2)).collect()]
    assert got == [decimal.Decimal("0.13"), decimal.Decimal("0.33"), None, None]


def test_truncation_goes_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2)], "n long, d long")
    assert [r[0] for r in df.select(trunc_long(ratio("n", "d"))).collect()] == [3, -3]


def test_mask_takes_first_code_point_of_trimmed_text(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("  王小明",), ("\tÉmile ",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(first_char_mask("s")).collect()] == ["王*", "É*", None, None]


def test_text_times_are_read_as_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2025-05-15 16:08:57",), ("2025-05-15T23:59:59",), ("bad",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = [r[0] for r in df.select(utc_date(parse_utc_text("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2025, 5, 15), dt.date(2025, 5, 15), None]


def test_digits_to_long_rejects_non_integers(spark):
    df = spark.createDataFrame([("42",), ("-7",), ("1.5",), ("x1",), (None,)], "s string")
    assert [r[0] for r in df.select(digits_to_long(F.col("s"))).collect()] == [42, -7, None, None, None]


def test_mask_columns_applies_each_rule(spark):
    from wareflow.functions import mask_columns

    # Made-up personal data for the test.
    df = spark.createDataFrame([("Lee Ann", "13812345678", "x@y", "k")], "name string, phone string, email string, other string")
    out = mask_columns(df, {"name": ("first_char", None), "phone": ("md5_if", r"^1[3-9][0-9]{9}$"),
                            "email": ("md5_if", r"^[a-z]+@[a-z]+(\.[a-z]+)+$")}).collect()[0]
    assert out.name == "L*" and len(out.phone) == 32 and out.email is None and out.other == "k"
