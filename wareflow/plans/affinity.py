"""Product affinity: recent behaviour, co-occurrence, anchors and guided visits.

Behaviour records are a user's product-detail visits, favourites and
payments in the eight days [D-7 00:00, D+1 00:00) UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions import digits_to_long, utc_midnight
from wareflow.operators import top_k, top_k_per_group

LOOKBACK_DAYS = 7
MAX_GAP_SECONDS = 3600


def _window(col: str, d: _dt.date, days: int) -> F.Column:
    lo = utc_midnight(d - _dt.timedelta(days=days))
    hi = utc_midnight(d + _dt.timedelta(days=1))
    return (F.col(col) >= lo) & (F.col(col) < hi)


def detail_visits(page_views: DataFrame, d: _dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Logged-in product-detail views with an integer SKU item, in the window."""
    sku = digits_to_long("item")
    return (page_views.where((F.col("page_id") == "good_detail") & F.col("user_id").isNotNull()
                             & sku.isNotNull() & _window("view_time", d, days))
                      .select("user_id", sku.alias("sku_id"), "view_time"))


def behaviour_records(page_views: DataFrame, favorites: DataFrame, paid_lines: DataFrame,
                      d: _dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stacked (user, sku, kind, time, amount) records of the window."""
    visits = detail_visits(page_views, d, days).select(
        "user_id", "sku_id", F.lit("visit").alias("kind"), F.col("view_time").alias("t"),
        F.lit(None).cast("decimal(16,2)").alias("amount"))
    favs = favorites.where(_window("add_time", d, days) & F.col("user_id").isNotNull()).select(
        "user_id", "sku_id", F.lit("fav").alias("kind"), F.col("add_time").alias("t"),
        F.lit(None).cast("decimal(16,2)").alias("amount"))
    pays = paid_lines.where(_window("callback_time", d, days) & F.col("user_id").isNotNull()).select(
        "user_id", "sku_id", F.lit("pay").alias("kind"), F.col("callback_time").alias("t"),
        F.col("split_payment_amount").alias("amount"))
    return visits.unionByName(favs).unionByName(pays)


def recent_behaviour(records: DataFrame) -> DataFrame:
    """Per (user, sku): visit, favourite and payment counts, amount, times."""
    kind = F.col("kind")
    return records.groupBy("user_id", "sku_id").agg(
        F.count_if(kind == "visit").alias("visit_count"),
        F.count_if(kind == "fav").alias("fav_count"),
        F.count_if(kind == "pay").alias("pay_count"),
        F.coalesce(F.sum(F.when(kind == "pay", F.col("amount"))), F.lit(0))
         .cast("decimal(18,2)").alias("pay_amount"),
        F.min(F.when(kind == "visit", F.col("t"))).alias("first_visit_time"),
        F.max(F.when(kind == "pay", F.col("t"))).alias("last_pay_time"))


def anchor_products(behaviour: DataFrame, sku_dim: DataFrame, k: int = 10) -> DataFrame:
    """Top-k products by distinct engaged users, then payments."""
    per_sku = behaviour.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("visit_count").alias("visit_count"), F.sum("pay_count").alias("pay_count"),
        F.sum("pay_amount").cast("decimal(18,2)").alias("pay_amount"))
    top = top_k(per_sku, [F.col("user_count").desc(), F.col("pay_count").desc(),
                          F.col("sku_id")], k)
    names = sku_dim.select("sku_id", "sku_name")
    return top.join(names, "sku_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "sku_id", "sku_name", "user_count",
        "visit_count", "pay_count", "pay_amount")


def co_occurrence_pairs(behaviour: DataFrame, only: DataFrame | None = None,
                        products_per_task: int = 1000) -> DataFrame:
    """Per ordered pair (a, b), a != b: sums over users of count products.

    The per-(user, sku) counts are joined to themselves on the user; the
    product sums are aggregated map-side right after the join, so only
    partial sums per pair leave each task.  A user's left rows are dealt by
    product hash into one bucket per ``products_per_task`` products and the
    right rows are copied once per bucket: every pair is formed exactly once,
    and the more products a user has, the more tasks form them.

    ``only``, a few distinct ``sku_id`` rows, limits a to these products
    before any pair is formed.
    """
    sizes = behaviour.groupBy("user_id").agg(
        F.ceil(F.count(F.lit(1)) / products_per_task).alias("buckets"))
    tagged = behaviour.join(sizes, "user_id")
    left = tagged if only is None else tagged.join(only.select("sku_id"), "sku_id", "left_semi")
    a = left.select("user_id", F.pmod(F.xxhash64("sku_id"), F.col("buckets")).alias("bucket"),
                    F.col("sku_id").alias("a"), F.col("visit_count").alias("va"),
                    F.col("fav_count").alias("fa"), F.col("pay_count").alias("pa"))
    b = tagged.select("user_id", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                      F.col("buckets") - 1)).alias("bucket"),
                      F.col("sku_id").alias("b"), F.col("visit_count").alias("vb"),
                      F.col("fav_count").alias("fb"), F.col("pay_count").alias("pb"))
    pairs = a.join(b, ["user_id", "bucket"]).where(F.col("a") != F.col("b"))
    agg = pairs.groupBy("a", "b").agg(
        F.sum(F.col("va") * F.col("vb")).alias("co_visit"),
        F.sum(F.col("fa") * F.col("fb")).alias("co_fav"),
        F.sum(F.col("pa") * F.col("pb")).alias("co_pay"))
    return agg.where((F.col("co_visit") > 0) | (F.col("co_fav") > 0) | (F.col("co_pay") > 0)).select(
        F.col("a").alias("sku_id"), F.col("b").alias("related_sku_id"), "co_visit", "co_fav", "co_pay")


def top_related_products(anchors: DataFrame, behaviour: DataFrame, k: int = 30) -> DataFrame:
    """Each anchor's k most related products by co-payments."""
    anchor = anchors.select("sku_id", F.col("sku_name").alias("anchor_name"))
    rows = co_occurrence_pairs(behaviour, only=anchor).join(anchor, "sku_id")
    ranked = top_k_per_group(rows, ["sku_id"], [F.col("co_pay").desc(), F.col("co_visit").desc(),
                                                 F.col("related_sku_id")], k)
    return ranked.select(F.col("sku_id").alias("anchor_sku_id"), "anchor_name", "related_sku_id",
                         "co_visit", "co_fav", "co_pay", F.col("rank").cast("int").alias("rank"))


def co_visit_totals(behaviour: DataFrame) -> DataFrame:
    """Each product's co-visits summed over all its related products.

    Over one user's products b != a, the sum of va * vb is va * (all of the
    user's visits - va), so no pair has to be formed.  Products without any
    common visit, favourite or payment have no row.
    """
    kinds = ["visit", "fav", "pay"]
    users = behaviour.groupBy("user_id").agg(
        *[F.sum(f"{kind}_count").alias(f"all_{kind}") for kind in kinds])
    sums = behaviour.join(users, "user_id").groupBy("sku_id").agg(*[
        F.sum(F.col(f"{kind}_count") * (F.col(f"all_{kind}") - F.col(f"{kind}_count")))
         .alias(f"co_{kind}") for kind in kinds])
    return sums.where("co_visit > 0 or co_fav > 0 or co_pay > 0").select(
        "sku_id", F.col("co_visit").alias("total_co_visit"))


def cross_sell_effect(behaviour: DataFrame, k: int = 10, related_k: int = 10) -> DataFrame:
    """Top-k products by total co-visits with their top related products nested."""
    top = top_k(co_visit_totals(behaviour), [F.col("total_co_visit").desc(), F.col("sku_id")], k)
    rel = co_occurrence_pairs(behaviour, only=top).where(F.col("co_visit") > 0)
    rel = top_k_per_group(rel, ["sku_id"], [F.col("co_visit").desc(), F.col("related_sku_id")],
                          related_k, rank_col="r")
    nested = rel.groupBy("sku_id").agg(F.sort_array(F.collect_list(F.struct(
        "r", "related_sku_id", "co_visit", "co_pay"))).alias("l"))
    related = F.transform(F.coalesce("l", F.array()), lambda x: F.struct(
        x["related_sku_id"].alias("related_sku_id"), x["co_visit"].alias("co_visit"),
        x["co_pay"].alias("co_pay")))
    empty = "array<struct<related_sku_id:bigint,co_visit:bigint,co_pay:bigint>>"
    return top.join(nested, "sku_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "sku_id", "total_co_visit",
        F.coalesce(related, F.array().cast(empty)).alias("related"))


def guided_edges(page_views: DataFrame, d: _dt.date, max_gap: int = MAX_GAP_SECONDS,
                 days: int = LOOKBACK_DAYS) -> DataFrame:
    """(user, sku_id, next_sku_id) moves to a different product within max_gap s.

    A user's visits are ordered by time (ties by SKU) and each visit is
    paired with the next one.  The ordering window is keyed on (user, time
    bucket of max_gap seconds) rather than the user alone, so one very
    active user is spread over many tasks.  A next visit close enough to
    count lies in the same bucket or the following one; for the last visit
    of a bucket it is the first visit of the next bucket, found with two
    aggregations and a join on (user, bucket).
    """
    secs = F.floor(F.unix_millis("view_time") / 1000)
    visits = detail_visits(page_views, d, days).select(
        "user_id", "sku_id", "view_time", secs.alias("s"),
        F.floor(secs / max_gap).alias("bucket"))
    w = Window.partitionBy("user_id", "bucket").orderBy("view_time", "sku_id")
    inner = visits.select("user_id", "sku_id", "s", F.lead("sku_id").over(w).alias("next_sku_id"),
                          F.lead("s").over(w).alias("next_s"))
    ends = visits.groupBy("user_id", "bucket").agg(
        F.max(F.struct("view_time", "sku_id", "s")).alias("last"),
        F.min(F.struct("view_time", "sku_id", "s")).alias("first"))
    last = ends.select("user_id", (F.col("bucket") + 1).alias("bucket"),
                       F.col("last.sku_id").alias("sku_id"), F.col("last.s").alias("s"))
    first = ends.select("user_id", "bucket", F.col("first.sku_id").alias("next_sku_id"),
                        F.col("first.s").alias("next_s"))
    across = last.join(first, ["user_id", "bucket"]).select(
        "user_id", "sku_id", "s", "next_sku_id", "next_s")
    steps = inner.where(F.col("next_sku_id").isNotNull()).unionByName(across)
    return (steps.where((F.col("next_sku_id") != F.col("sku_id"))
                        & ((F.col("next_s") - F.col("s")) <= max_gap))
                 .select("user_id", "sku_id", "next_sku_id").distinct())


def _edge_outcomes(edges: DataFrame, behaviour: DataFrame) -> DataFrame:
    outcome = behaviour.select("user_id", F.col("sku_id").alias("next_sku_id"), "fav_count",
                               "pay_count", "pay_amount")
    return edges.join(outcome, ["user_id", "next_sku_id"], "left")


def top_guides(edges: DataFrame, behaviour: DataFrame, k: int = 10) -> DataFrame:
    """Top-k products leading users to another product, with next-product outcomes."""
    rows = _edge_outcomes(edges, behaviour)
    per = rows.groupBy("sku_id").agg(
        F.count_distinct("user_id").alias("guided_user_count"),
        F.count_if(F.col("fav_count") > 0).alias("next_fav_count"),
        F.count_if(F.col("pay_count") > 0).alias("next_pay_count"),
        F.coalesce(F.sum(F.when(F.col("pay_count") > 0, F.col("pay_amount"))), F.lit(0))
         .cast("decimal(18,2)").alias("next_pay_amount"))
    top = top_k(per, [F.col("guided_user_count").desc(), F.col("sku_id")], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "sku_id", "guided_user_count",
                      "next_fav_count", "next_pay_count", "next_pay_amount")


def guide_details(edges: DataFrame, behaviour: DataFrame, guides: DataFrame) -> DataFrame:
    """Per top guiding product and next product: users, favourites, payments."""
    top = F.broadcast(guides.select("sku_id"))
    rows = _edge_outcomes(edges.join(top, "sku_id", "inner"), behaviour)
    return rows.groupBy("sku_id", "next_sku_id").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(F.col("fav_count") > 0).alias("fav_count"),
        F.count_if(F.col("pay_count") > 0).alias("pay_count"))
