"""Bucketed positions and successors equal a group-wide ordering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wareflow.operators.sequence import sequence_in_groups


def test_positions_and_successors_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up rows: group, time, value; some buckets empty, some values NULL.
    rows = [(g, rng.randrange(0, 50) * 7 + rng.randrange(3), rng.choice(["a", "b", None, "c"]))
            for g in ("x", "y", "z") for _ in range(rng.randrange(1, 40))]
    rows = list({(g, t): (g, t, v) for g, t, v in rows}.values()) + [("solo", 5, "q")]
    df = spark.createDataFrame(rows, "g string, t long, v string")
    got = sequence_in_groups(df, ["g"], ["t"], F.floor(F.col("t") / 20), ["v"], ["v"]).collect()
    expect = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        for i, (_, t, v) in enumerate(seq):
            nxt = seq[i + 1][2] if i + 1 < len(seq) else None
            expect[(g, t)] = (i + 1, len(seq), nxt, seq[0][2])
    assert {(r.g, r.t): (r.pos, r.group_rows, r.next_v, r.first_v) for r in got} == expect


def test_rows_are_shuffled_once_for_positions_and_bucket_table(spark):
    # Made-up rows: ties in time and page, a group over three buckets, a missing key.
    df = spark.createDataFrame(
        [("x", 1, "a", "d2"), ("x", 1, "a", "d1"), ("x", 25, "b", None), ("x", 47, "a", "d1"),
         ("y", 3, None, None), (None, 1, "a", "d1")],
        "g string, t long, page string, device string")
    got = sequence_in_groups(df, ["g"], ["t", "page"], F.floor(F.col("t") / 20), ["page"], ["device"])
    rows = sorted((r.g, r.pos, r.t, r.group_rows, r.next_page, r.first_device)
                  for r in got.select("g", "pos", "t", "group_rows", "next_page", "first_device").collect())
    assert rows == [("x", 1, 1, 4, "a", "d1"), ("x", 2, 1, 4, "b", "d1"), ("x", 3, 25, 4, "a", "d1"),
                    ("x", 4, 47, 4, None, "d1"), ("y", 1, 3, 1, None, None)]
    visits = got.where("pos > 1").select("g", "t", "pos", "first_device")
    visits.collect()
    final = visits._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final
