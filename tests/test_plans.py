"""Physical-plan checks over every job: no Python in the hot path, no
Cartesian products, and literal load-date filters pushed to the scan."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import data_root
from wareflow import jobs

# Jobs that write as they run; their plans are checked through the jobs they write.
WRITERS = {"retail_daily_run", "logistics_daily_run", "report_history_merge",
           "log_stream_page_views"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and n not in WRITERS and not n.startswith("_"))
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    assert not [w for w in FORBIDDEN if w in plan]


def test_load_date_filter_reaches_the_scan(spark):
    plan = _plan(jobs.order_state_upsert(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(dt), LessThanOrEqual(dt,2025-07-01)]" in plan


def test_trailing_report_pushes_its_event_window_to_the_scan(spark):
    plan = _plan(jobs.brand_order_report(spark, data_root("sf0.001")))
    # The plan text truncates long filter lists, so check the lower bound.
    assert "PushedFilters: [IsNotNull(create_time), GreaterThanOrEqual(create_time,2025-06-02" in plan


def test_a_log_line_is_parsed_once(spark):
    assert _plan(jobs.log_page_views(spark, data_root("sf0.001"))).count("from_json") == 1
