"""Column-level helpers built only from Spark's built-in functions.

Every helper returns a ``Column`` and stays inside whole-stage codegen; none
of them is a Python UDF.
"""

from wareflow.functions.columns import (
    END_OF_TIME,
    band,
    digits_to_long,
    epoch_ms_to_ts,
    first_char_mask,
    mask_columns,
    md5_if_match,
    parse_utc_text,
    ratio,
    round_half_up,
    shift_zone,
    strip_ws,
    trunc_long,
    utc_date,
    utc_midnight,
)

__all__ = [
    "END_OF_TIME", "band", "digits_to_long", "epoch_ms_to_ts",
    "first_char_mask", "mask_columns", "md5_if_match", "parse_utc_text", "ratio",
    "round_half_up", "shift_zone", "strip_ws", "trunc_long", "utc_date", "utc_midnight",
]
