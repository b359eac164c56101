"""Client log lines: explicit JSON schema, validation and quarantine.

Each line is one JSON object ``{"common": {...}, "page": {...} | "start":
{...}, "ts": epoch-ms}``.  App-start lines carry no page and are not read.
All leaf fields are read as text so that a field of an unexpected JSON type
never poisons the rest of the line; typed values are derived afterwards with
explicit, NULL-on-failure conversions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions import digits_to_long, epoch_ms_to_ts, strip_ws, utc_date

_COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc", "sid")
_PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type", "during_time",
                "from_pos_id", "from_pos_seq", "refer_id")

LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType(
        [T.StructField(f, T.StringType()) for f in _COMMON_FIELDS])),
    T.StructField("page", T.StructType(
        [T.StructField(f, T.StringType()) for f in _PAGE_FIELDS])),
    T.StructField("ts", T.StringType()),
])

PAGE_VIEW_COLUMNS = ("device_id", "user_id", "session_id", "channel", "province_id",
                     "app_version", "is_new", "page_id", "last_page_id", "item",
                     "item_type", "during_time", "view_time", "dt")

PAGE_VIEW_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("province_id", T.LongType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("is_new", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("last_page_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("during_time", T.LongType()),
    T.StructField("view_time", T.TimestampType()),
    T.StructField("dt", T.DateType()),
])


# Columns that queries pick page views by.
FILTER_COLUMNS = ("dt", "user_id", "page_id", "item_type")


def normalize_channel(ch) -> F.Column:
    """Channel text trimmed and lower-cased, so variants do not split it."""
    return F.lower(strip_ws(ch))


def parse_lines(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; adds ``j`` (the struct), ``ts_ms`` and ``is_valid``.

    A line is valid when it is a JSON object whose ``common`` has ``mid`` and
    ``sid`` and whose ``ts`` is an integer (a quoted digit string counts).
    """
    # The line becomes the first of two array elements.  The second, made from
    # the line's hash, is found there only if nothing but the object came before.
    # The generator fixes the parsed value: Spark would otherwise copy the parse
    # into every expression that reads a field.
    end = F.xxhash64(line_col).cast("string")
    pair = F.from_json(F.concat(F.lit("["), F.col(line_col), F.lit(',{"ts":"'), end, F.lit('"}]')),
                       T.ArrayType(LOG_SCHEMA), {"mode": "PERMISSIVE"})
    parsed = log.select("*", F.explode_outer(F.array(pair)).alias("_pair"))
    alone = (F.size("_pair") == 2) & (F.get("_pair", F.lit(1))["ts"] == end)
    parsed = parsed.withColumn("j", F.when(alone, F.get("_pair", F.lit(0)))).drop("_pair")
    ts_ms = F.when(~F.col("j.ts").startswith("-"), digits_to_long("j.ts"))
    valid = (F.col("j").isNotNull() & F.col("j.common.mid").isNotNull()
             & F.col("j.common.sid").isNotNull() & ts_ms.isNotNull())
    return parsed.withColumn("ts_ms", ts_ms).withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def page_view_columns(parsed: DataFrame, extra_common: tuple[str, ...] = ()) -> DataFrame:
    """Project parsed lines to the page-view fact columns (plus any extra
    ``common`` fields, e.g. ``os``)."""
    c = "j.common"
    p = "j.page"
    view_time = epoch_ms_to_ts(F.col("ts_ms"))
    return parsed.select(
        F.col(f"{c}.mid").alias("device_id"),
        digits_to_long(F.col(f"{c}.uid")).alias("user_id"),
        F.col(f"{c}.sid").alias("session_id"),
        normalize_channel(F.col(f"{c}.ch")).alias("channel"),
        digits_to_long(F.col(f"{c}.ar")).alias("province_id"),
        F.col(f"{c}.vc").alias("app_version"),
        F.col(f"{c}.is_new").alias("is_new"),
        F.col(f"{p}.page_id").alias("page_id"),
        F.col(f"{p}.last_page_id").alias("last_page_id"),
        F.col(f"{p}.item").alias("item"),
        F.col(f"{p}.item_type").alias("item_type"),
        digits_to_long(F.col(f"{p}.during_time")).alias("during_time"),
        view_time.alias("view_time"),
        utc_date(view_time).alias("dt"),
        *[F.col(f"{c}.{f}").alias(f) for f in extra_common],
        F.sha2(F.col("line"), 256).alias("line_key"),
    )


def page_views(log: DataFrame, extra_common: tuple[str, ...] = ()) -> DataFrame:
    """Page-view fact from raw log lines, one row per distinct line text.

    Lines are deduplicated on a SHA-256 of their text after parsing and
    filtering, so the shuffle carries only page views and their narrow
    columns rather than whole raw lines.  Equal hashes mean equal lines and
    so equal parsed columns.  Only the hash and ``FILTER_COLUMNS`` are grouped
    by: Spark then leaves the other columns out of the shuffle where a query
    does not read them, and still filters on the grouped ones before it.  The
    hash comes last, so that like views lie together and later shuffles pack
    well; after ``dropDuplicates`` Spark would not share those between readers.
    Few lines repeat, so the views are dealt out by hash first: a task that
    reads a large file would otherwise hold all its views in memory to find the
    few copies.  ``dt`` is the event date.
    """
    parsed = parse_lines(log.select("line"))
    views = parsed.where(F.col("is_valid") & F.col("j.page.page_id").isNotNull())
    # As bytes the hash takes half the room of its hex text.
    out = page_view_columns(views, extra_common).withColumn("line_key", F.unhex("line_key"))
    columns = [c for c in out.columns if c != "line_key"]
    others = [F.first(c).alias(c) for c in columns if c not in FILTER_COLUMNS]
    return out.repartition("line_key").groupBy(*FILTER_COLUMNS, "line_key").agg(*others).select(*columns)


def quarantine(log: DataFrame) -> DataFrame:
    """Invalid lines with their load date, kept as received for inspection."""
    parsed = parse_lines(log.select("line", "dt"))
    return parsed.where(~F.col("is_valid")).select("line", F.col("dt").alias("load_dt"))


def page_views_with_key(log: DataFrame) -> DataFrame:
    """Page views of ``log`` with ``line_key`` (SHA-256 of the line text)."""
    parsed = parse_lines(log.select("line"))
    views = parsed.where(F.col("is_valid") & F.col("j.page.page_id").isNotNull())
    return page_view_columns(views)


def quarantine_with_key(log: DataFrame) -> DataFrame:
    """Invalid lines with load date and ``line_key``."""
    return quarantine(log).withColumn("line_key", F.sha2(F.col("line"), 256))
