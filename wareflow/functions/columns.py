"""Scalar column expressions shared by the jobs.

Dates and times are computed from epoch values so that results never depend
on the session time zone of the caller.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity range.
END_OF_TIME = _dt.date(9999, 12, 31)

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: _dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``."""
    days = (day - _dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(days * _MICROS_PER_DAY))


def epoch_ms_to_ts(ms) -> Column:
    """Epoch milliseconds (long) to a timestamp."""
    return F.timestamp_millis(_col(ms))


def parse_utc_text(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (``T`` separator allowed) read as UTC.

    Unparseable text gives NULL instead of an error.
    """
    cleaned = F.regexp_replace(F.trim(_col(text)), "T", " ")
    return F.try_to_timestamp(F.concat(cleaned, F.lit(" +0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss Z"))


def shift_zone(ts, zone: str) -> Column:
    """Wall-clock time of a UTC instant in ``zone``, as a timestamp."""
    return F.from_utc_timestamp(_col(ts), zone)


def digits_to_long(text) -> Column:
    """Text of an optionally signed integer to bigint; anything else, and
    what a bigint can't hold, is NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def strip_ws(text) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def first_char_mask(text) -> Column:
    """First character of the trimmed text followed by ``*``.

    NULL or blank text gives NULL.
    """
    s = strip_ws(text)
    return F.when(F.length(s) > 0, F.concat(F.substring(s, 1, 1), F.lit("*")))


def md5_if_match(text, pattern: str) -> Column:
    """Lower-case hex MD5 of the text when it fully matches ``pattern``."""
    c = _col(text)
    # "$" alone would also match before a final line break.
    return F.when(c.rlike(rf"^(?:{pattern})\z"), F.md5(c))


def round_half_up(value, scale: int, precision: int = 18) -> Column:
    """Round half up to ``scale`` decimals as a decimal(precision, scale).

    Doubles are moved to decimal first so that halves round exactly.
    """
    v = _col(value).cast("decimal(38,18)")
    return F.round(v, scale).cast(f"decimal({precision},{scale})")


def ratio(num, den) -> Column:
    """num / den as an exact decimal (18 places); NULL when den is 0 or NULL.

    Operands are cast to decimal(20,4), which makes Spark keep 18 fractional
    digits in the quotient, so a later half-up rounding is exact.
    """
    n = _col(num).cast("decimal(20,4)")
    d = _col(den).cast("decimal(20,4)")
    return F.when(d != 0, F.try_divide(n, d))


def trunc_long(value) -> Column:
    """Truncate toward zero to a bigint."""
    v = _col(value).cast("decimal(38,6)")
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("bigint")


def band(value, edges: Sequence, labels: Sequence[str]) -> Column:
    """Label of the upper-inclusive band that holds ``value``.

    ``labels`` has one more entry than ``edges``; the last one is the open
    top band.  NULL values get no band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    v = _col(value)
    expr = None
    for edge, label in zip(edges, labels):
        cond = v <= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(v.isNotNull(), labels[-1])


def mask_columns(df, policy: dict[str, tuple[str, str | None]]):
    """Apply a masking rule to each column named in ``policy``.

    Rules: ``("first_char", None)`` keeps the first character and adds ``*``;
    ``("md5", None)`` hashes the text; ``("md5_if", pattern)`` hashes only
    text that fully matches ``pattern`` and gives NULL otherwise.  Other
    columns pass through unchanged.
    """
    rules = {"first_char": lambda c, _: first_char_mask(c),
             "md5": lambda c, _: F.md5(F.col(c)),
             "md5_if": lambda c, p: md5_if_match(c, p)}
    cols = []
    for name in df.columns:
        if name in policy:
            kind, arg = policy[name]
            cols.append(rules[kind](name, arg).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
