"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb

from wareflow.sources.tables import ALL_TABLES, table_path


def data_root(scale: str) -> str:
    """Folder of one test scale, under the TEST_DATA_DIR environment variable."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    rows = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    return cols, rows


def duck_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    return cols, rows


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if list(scols) != list(dcols):
        return f"columns differ: spark={scols} duckdb={dcols}"
    if srows == drows:
        return ""
    only_s = list((srows - drows).elements())[:limit]
    only_d = list((drows - srows).elements())[:limit]
    return (f"rows differ: spark {sum(srows.values())} duckdb {sum(drows.values())}\n"
            f"  only in spark: {only_s}\n  only in duckdb: {only_d}")
