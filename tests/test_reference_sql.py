"""Each job with reference SQL returns exactly the rows DuckDB computes.

Run on the regular small scale and on the odd tables (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from tests.compare import data_root, diff, duck_rows, spark_rows
from wareflow import jobs
from wareflow.sql import reference_sql

REFERENCE = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    result = spark_rows(getattr(jobs, name)(spark, root))
    expected = duck_rows(REFERENCE[name], root)
    assert diff(result, expected) == ""
    assert sum(result[1].values()) > 0 or scale == "odd"
