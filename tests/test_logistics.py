"""Waybill milestones and shared driver credit on hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from wareflow.plans import logistics_base as lb
from wareflow.plans import logistics_reports as lr

CARGO_T = ("array<struct<cargo_id:bigint,cargo_type:string,volume_length:bigint,volume_width:bigint,"
           "volume_height:bigint,weight:decimal(16,2),create_time:string>>")


def _waybills(spark, rows):
    schema = ("waybill_id long, status string, update_time string, is_deleted string, "
              "amount decimal(16,2), payment_type string, sender_district_id long, "
              "receiver_district_id long")
    df = spark.createDataFrame(rows, schema)
    cargo = F.array(F.struct(F.col("waybill_id").alias("cargo_id"), F.lit("71001").alias("cargo_type"),
                             F.lit(1).cast("bigint").alias("volume_length"),
                             F.lit(1).cast("bigint").alias("volume_width"),
                             F.lit(1).cast("bigint").alias("volume_height"),
                             F.lit(1).cast("decimal(16,2)").alias("weight"),
                             F.lit("2025-06-01 00:00:00").alias("create_time"))).cast(CARGO_T)
    return df.withColumn("cargo", cargo)


def test_milestones_take_earliest_live_row_reaching_them(spark):
    amt = decimal.Decimal("10.00")
    rows = [(1, "60010", "2025-06-01 08:00:00", "0", amt, None, 5, 6),
            (1, "60020", "2025-06-01T09:00:00", "0", amt, "66001", 5, 6),
            (1, "60050", "2025-06-02 10:00:00", "0", amt, "66001", 5, 6),
            (1, "60080", "2025-06-03 10:00:00", "1", amt, "66001", 5, 6),
            (1, "60070", "2025-07-05 10:00:00", "0", amt, "66001", 5, 6)]
    live = lb.live_waybill_rows(_waybills(spark, rows), dt.date(2025, 7, 1))
    got = {r.milestone: (r.status, r.dt) for r in lb.waybill_milestones(live).collect()}
    assert got == {"paid": ("60020", dt.date(2025, 6, 1)),
                   "picked_up": ("60050", dt.date(2025, 6, 2)),
                   "dispatched": ("60050", dt.date(2025, 6, 2))}


def test_two_driver_trips_split_distance_but_count_fully(spark):
    schema = ("dt date, driver1_emp_id long, driver2_emp_id long, actual_distance decimal(16,2), "
              "trans_time_sec long, is_late boolean")
    trips = spark.createDataFrame([
        (dt.date(2025, 7, 1), 1, 2, decimal.Decimal("100.00"), 3601, True),
        (dt.date(2025, 6, 30), 1, None, decimal.Decimal("50.00"), 100, False)], schema)
    got = {(r.recent_days, r.driver_emp_id): r for r in lr.driver_stats(trips, dt.date(2025, 7, 1)).collect()}
    one = got[(7, 1)]
    assert one.trans_finish_count == 2 and one.trans_finish_late_count == 1
    assert one.trans_finish_distance == decimal.Decimal("100.00")
    assert one.trans_finish_dur_sec == decimal.Decimal("1900.5")
    two = got[(30, 2)]
    assert two.trans_finish_count == 1 and two.trans_finish_distance == decimal.Decimal("50.00")
