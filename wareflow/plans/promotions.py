"""Coupon, promotion and promotion-slot dimensions derived from the feeds.

The shop feeds carry no coupon or promotion catalogue, only the ids on
order lines and the slots a page view came from.  These dimensions describe
each id from how it was used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.functions.codes import decode
from wareflow.sources import applog

# Coupon type codes: spend X save Y, buy N at a discount, save Y.
COUPON_SPEND_SAVE, COUPON_DISCOUNT, COUPON_CASH = "3201", "3202", "3203"
# Promotion type codes: spend X save Y, buy N at a discount, flat discount.
ACTIVITY_SPEND_SAVE, ACTIVITY_DISCOUNT, ACTIVITY_FLAT = "3101", "3102", "3103"
# Usage range codes: category, brand, single SKU.
RANGE_CATEGORY, RANGE_BRAND, RANGE_SKU = "3301", "3302", "3303"

MIN_USES = 20  # fewer orders tell too little about a rule
AGREEING = 0.9  # share of the orders that must follow it
UNDETERMINED = "undetermined"


def fit_rules(order_lines: DataFrame, sku_dim: DataFrame, keys: list[str], reduced: str) -> DataFrame:
    """Per promotion: the rule that its uses follow, and what it applies to.

    A use is one order's lines with the promotion.  If nearly all uses save the
    same amount, that is the saving, and there is a least amount to spend if
    none of them is among the smallest fifth of all purchases with a promotion,
    which chance alone gives once in a hundred rules; it is taken to be a round
    number, a multiple of 5, 50, 500 and so on.  If nearly all save the same share, that is the discount,
    and the fewest pieces bought are its condition.  Orders that save nothing
    are left out.  The range is the narrowest that covers all products.
    """
    lines = order_lines.where(F.col(keys[0]).isNotNull())
    uses = lines.groupBy(*keys, "order_id").agg(
        F.sum("split_original_amount").alias("base"), F.sum(reduced).alias("cut"),
        F.sum("sku_num").alias("pieces")).where("cut > 0 and base > 0")
    # Savings are split over lines, which moves them by a cent or two.
    uses = uses.withColumns({"saving": F.round("cut", 1), "share": F.round(F.col("cut") / F.col("base"), 2)})
    saving, share = (uses.groupBy(*keys, c).agg(
        F.count(F.lit(1)).alias("n"), F.min("base").alias("least"), F.min("pieces").alias("pieces"))
        .groupBy(*keys).agg(F.sum("n").alias(f"{c}_uses"),
                            F.max(F.struct("n", c, "least", "pieces")).alias(f"by_{c}"))
        for c in ("saving", "share"))
    products = lines.select(*keys, "sku_id").distinct().join(
        sku_dim.select("sku_id", "tm_id", "category3_id"), "sku_id", "left").groupBy(*keys).agg(
        F.count_distinct("sku_id").alias("skus"), F.count_distinct("tm_id").alias("brands"),
        F.count_distinct("category3_id").alias("categories"))
    enough = F.col("saving_uses") >= MIN_USES
    fixed = enough & (F.col("by_saving.n") >= AGREEING * F.col("saving_uses"))
    part = enough & ~fixed & (F.col("by_share.n") >= AGREEING * F.col("share_uses"))
    step = F.pow(F.lit(10.0), F.floor(F.log10("by_saving.least"))) / 2
    small = uses.agg(F.percentile_approx("base", 0.2)).scalar()
    spend = F.when(fixed & (F.col("by_saving.least") > small),
                   F.floor(F.col("by_saving.least") / step) * step)
    return products.join(saving, keys, "left").join(share, keys, "left").select(
        *keys, F.coalesce("saving_uses", F.lit(0).cast("bigint")).alias("use_count"),
        spend.cast("decimal(16,2)").alias("condition_amount"),
        F.when(part, F.col("by_share.pieces")).alias("condition_num"),
        F.when(fixed, F.col("by_saving.saving")).cast("decimal(16,2)").alias("benefit_amount"),
        F.when(part, F.col("by_share.share")).cast("decimal(16,2)").alias("benefit_share"),
        F.when(F.col("skus") == 1, RANGE_SKU).when(F.col("brands") == 1, RANGE_BRAND)
         .when(F.col("categories") == 1, RANGE_CATEGORY).alias("range_code"))


def _described(rules: DataFrame, type_code: F.Column, group: str) -> DataFrame:
    percent = (F.col("benefit_share") * 100).cast("int")
    text = (F.when(F.col("condition_amount").isNotNull(), F.format_string(
                "spend %s, save %s", "condition_amount", "benefit_amount"))
             .when(F.col("benefit_amount").isNotNull(), F.format_string("save %s", "benefit_amount"))
             .when(F.col("condition_num") > 1, F.format_string(
                 "buy %d, %d%% off", "condition_num", percent))
             .when(F.col("benefit_share").isNotNull(), F.format_string("%d%% off", percent))
             .otherwise(F.lit(UNDETERMINED)))
    return decode(rules.withColumns({"type_code": type_code, "rule_text": text}), {
        "type_name": ("type_code", group), "range_name": ("range_code", "usage_range")})


def coupon_dimension(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """One row per coupon: type and usage range with labels, and its rule."""
    rules = fit_rules(order_lines, sku_dim, ["coupon_id"], "split_coupon_amount")
    kind = (F.when(F.col("condition_amount").isNotNull(), COUPON_SPEND_SAVE)
             .when(F.col("benefit_amount").isNotNull(), COUPON_CASH)
             .when(F.col("benefit_share").isNotNull(), COUPON_DISCOUNT))
    return _described(rules, kind, "coupon_type")


def activity_dimension(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """One row per promotion rule: activity type with its label, and the rule."""
    rules = fit_rules(order_lines, sku_dim, ["activity_id", "activity_rule_id"], "split_activity_amount")
    kind = (F.when(F.col("benefit_amount").isNotNull(), ACTIVITY_SPEND_SAVE)
             .when(F.col("condition_num") > 1, ACTIVITY_DISCOUNT)
             .when(F.col("benefit_share").isNotNull(), ACTIVITY_FLAT))
    return _described(rules, kind, "activity_type")


def promo_slot_dimension(app_log: DataFrame, d: _dt.date) -> DataFrame:
    """Day-d snapshot of promotion slots and of marketing channels seen up to d.

    A slot is a ``from_pos_id`` of a page view: its location is the page it
    led to most often, its slot type the item type shown there, and its
    promotion type whether it carried a referral id.  Channels are the
    normalised channel names.
    """
    parsed = applog.parse_lines(app_log.select("line"))
    views = parsed.where(F.col("is_valid") & F.col("j.page.page_id").isNotNull()
                         & (F.floor(F.col("ts_ms") / 86_400_000) <=
                            F.lit((d - _dt.date(1970, 1, 1)).days)))
    slots = views.where(F.col("j.page.from_pos_id").isNotNull()).select(
        F.col("j.page.from_pos_id").alias("slot_id"), F.col("j.page.page_id").alias("page_id"),
        F.col("j.page.item_type").alias("item_type"),
        F.col("j.page.refer_id").isNotNull().alias("referred"))
    per_page = slots.groupBy("slot_id", "page_id", "item_type").agg(
        F.count(F.lit(1)).alias("n"), F.max("referred").alias("referred"))
    slot_rows = per_page.groupBy("slot_id").agg(
        F.max(F.struct("n", "page_id", "item_type")).alias("top"),
        F.max("referred").alias("referred")).select(
        F.lit("slot").alias("kind"), "slot_id", F.col("top.page_id").alias("location"),
        F.col("top.item_type").alias("slot_type"),
        F.when(F.col("referred"), F.lit("referral")).otherwise(F.lit("plain")).alias("promotion_type"))
    channels = (views.select(applog.normalize_channel(F.col("j.common.ch")).alias("slot_id"))
                     .where(F.col("slot_id").isNotNull()).distinct()
                     .select(F.lit("channel").alias("kind"), "slot_id",
                             F.lit(None).cast("string").alias("location"),
                             F.lit(None).cast("string").alias("slot_type"),
                             F.lit(None).cast("string").alias("promotion_type")))
    return slot_rows.unionByName(channels).select(
        F.lit(d).alias("dt"), "kind", F.col("slot_id").alias("id"), "location", "slot_type",
        "promotion_type")
