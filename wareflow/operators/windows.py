"""Trailing-window roll-ups, latest-version picks and top-k selections."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_start(d: _dt.date, days: int) -> _dt.date:
    """First day of W(days) = [d - days + 1, d]."""
    return d - _dt.timedelta(days=days - 1)


def in_window(date_col: str | Column, d: _dt.date, days: int) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c.between(F.lit(window_start(d, days)), F.lit(d))


def explode_windows(df: DataFrame, d: _dt.date, days: Sequence[int],
                    date_col: str = "dt", name: str = "recent_days") -> DataFrame:
    """One copy of each row per trailing window W(n) that contains it.

    Rows are first restricted to the widest window with a literal range
    filter (pushed to the scan); a row of day ``x`` is then copied once per
    window length ``n`` with ``x >= d - n + 1``.  Over 1/7/30-day windows the
    average row is copied about 1.3 times.
    """
    widest = max(days)
    lengths = F.array(*[F.lit(int(n)) for n in sorted(days)])
    return (df.where(in_window(date_col, d, widest))
              .withColumn(name, F.explode(lengths))
              .where(F.col(date_col) >= F.date_sub(F.lit(d), F.col(name) - 1)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` tuple for each key.

    Computed as one aggregation of ``max(struct(order..., row...))`` (Spark
    plans it sort-based, as the struct buffer is not fixed-width) with a
    partial aggregate before the shuffle, so a key holding a large share of
    rows leaves each task as a single row.  NULL order values sort first
    (count as earliest).
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in cols]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key (NULLs first)."""
    cols = [c for c in (cols or df.columns) if c not in keys]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", keep_ties: bool = False) -> DataFrame:
    """First ``k`` rows of each group by ``order``.

    With ``keep_ties`` the rank is ``rank()`` (ties share a place, so a group
    may return more than k rows); otherwise ``row_number()`` over a total
    order.  The filter sits right above the window, so Spark plans a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most k rows per partition; the rank is numbered only on those k rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
