"""Reusable relational building blocks composed from DataFrame operators."""

from wareflow.operators.align import align_metrics
from wareflow.operators.windows import (
    earliest_per_key,
    explode_windows,
    in_window,
    latest_per_key,
    top_k,
    top_k_per_group,
    window_start,
)

__all__ = ["align_metrics", "earliest_per_key", "explode_windows", "in_window",
           "latest_per_key", "top_k", "top_k_per_group", "window_start"]
