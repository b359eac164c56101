"""Putting independently aggregated measures side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_metrics(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer alignment of aggregates that share ``keys``.

    Each input holds at most one row per key.  The result has one row per key
    present in any input; a measure is NULL when its input has no row for
    the key.  NULL keys are one group (a union and one aggregation, instead
    of chained full joins that keep NULL keys apart and shuffle once per
    input).
    """
    measures: list[str] = []
    for f in frames:
        measures += [c for c in f.columns if c not in keys and c not in measures]
    stacked = None
    for f in frames:
        stacked = f if stacked is None else stacked.unionByName(f, allowMissingColumns=True)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])
