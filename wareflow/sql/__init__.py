"""Reference SQL for DuckDB, one file per query, used to test the jobs.

Each file computes what its job returns, written independently in plain
SQL over the raw tables (registered as views under their names).  A line
``-- include: NAME`` is replaced by the common table expression in
``_NAME.sql`` so shared steps (such as log parsing) are written once.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load(name: str) -> str:
    """SQL text of query ``name`` with its includes expanded."""
    return _INCLUDE.sub(lambda m: _read(f"_{m.group(1)}").strip() + ",", _read(name))


def reference_sql() -> dict[str, str]:
    """All reference queries by name."""
    names = sorted(f[:-4] for f in os.listdir(_HERE)
                   if f.endswith(".sql") and not f.startswith("_"))
    return {n: load(n) for n in names}
