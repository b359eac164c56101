"""Co-occurrence against a brute-force count, and guided-visit edges."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from wareflow.plans import affinity


def _behaviour(spark, rows):
    return spark.createDataFrame(rows, "user_id long, sku_id long, visit_count long, "
                                       "fav_count long, pay_count long")


@pytest.mark.parametrize("per_task", [1000, 1])
def test_co_occurrence_matches_brute_force_and_is_symmetric(spark, per_task):
    rows = [(1, 10, 2, 0, 1), (1, 11, 1, 1, 0), (1, 12, 0, 1, 1),
            (2, 10, 1, 0, 0), (2, 11, 3, 0, 2), (3, 12, 5, 5, 5), (3, 12 + 1, 0, 0, 0)]
    got = {(r.sku_id, r.related_sku_id): (r.co_visit, r.co_fav, r.co_pay)
           for r in affinity.co_occurrence_pairs(
               _behaviour(spark, rows), products_per_task=per_task).collect()}
    expect = Counter()
    by_user = {}
    for u, s, v, f, p in rows:
        by_user.setdefault(u, []).append((s, v, f, p))
    sums = {}
    for recs in by_user.values():
        for (a, va, fa, pa), (b, vb, fb, pb) in itertools.permutations(recs, 2):
            if a != b:
                cur = sums.get((a, b), (0, 0, 0))
                sums[(a, b)] = (cur[0] + va * vb, cur[1] + fa * fb, cur[2] + pa * pb)
    expect = {k: v for k, v in sums.items() if any(v)}
    assert got == expect
    assert all(got[(b, a)] == v for (a, b), v in got.items())
    totals = Counter()
    for (a, _), (visits, _, _) in expect.items():
        totals[a] += visits
    assert dict(map(tuple, affinity.co_visit_totals(_behaviour(spark, rows)).collect())) == totals


def test_guided_edges_cross_hour_buckets_exactly(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    base = dt.datetime(2025, 6, 30, 0, 0, 0)
    # (user, sku, seconds after base): made-up visits around bucket edges.
    rows = [(1, 10, 3599), (1, 11, 3600),      # 1 s apart across a bucket edge: edge
            (1, 12, 7300), (1, 13, 10901),     # 3601 s apart: no edge
            (1, 14, 14600), (1, 15, 21000),    # next bucket but 3699 s, then 6400 s: none
            (2, 20, 100), (2, 20, 200), (2, 21, 3700)]  # same product, then 3500 s: edge
    views = spark.createDataFrame(
        [(u, "good_detail", str(s), base + dt.timedelta(seconds=t)) for u, s, t in rows],
        "user_id long, page_id string, item string, view_time timestamp")
    got = {tuple(r) for r in affinity.guided_edges(views, dt.date(2025, 7, 1)).select(
        "user_id", "sku_id", "next_sku_id").orderBy(F.col("user_id")).collect()}
    assert got == {(1, 10, 11), (2, 20, 21)}
