"""Promotion rules found again in orders made up for these tests."""

from __future__ import annotations

import random

from wareflow.functions.codes import decode
from wareflow.plans import promotions

SKUS = "sku_id long, tm_id long, category3_id long"
LINES = ("order_id long, sku_id long, sku_num long, split_original_amount decimal(18,2), "
         "split_coupon_amount decimal(16,2), split_activity_amount decimal(16,2), coupon_id long, "
         "activity_id long, activity_rule_id long")


def _orders(rule, promotion: int, uses: int = 60) -> list[tuple]:
    """Orders of one or two lines; ``rule`` gives the saving, or None if it doesn't apply."""
    rng, out = random.Random(promotion), []
    while len(out) < uses:
        pieces, price = rng.randint(1, 4), rng.randint(500, 30000) / 100
        saved = rule(pieces * price, pieces)
        if saved is not None:
            order, sku = promotion * 1000 + len(out), 10 * promotion + rng.randint(0, 1)
            first = round(saved / 3, 2)
            out.append([(order, sku, pieces - 1, round((pieces - 1) * price, 2), first, first),
                        (order, sku, 1, price, round(saved - first, 2), round(saved - first, 2))])
    return [(*line, promotion, promotion, 7) for order in out for line in order]


def test_planted_rules_are_found(spark):
    rng = random.Random(2)
    rows = (_orders(lambda base, n: 30.0 if base >= 200 else None, 1)
            + _orders(lambda base, n: round(base * 0.1, 2) if n >= 2 else None, 2)
            + _orders(lambda base, n: 5.0 if base > 5 else None, 3)
            + _orders(lambda base, n: round(base * 0.25, 2), 4)
            + _orders(lambda base, n: round(rng.uniform(1, base / 3), 2), 5)
            + _orders(lambda base, n: 30.0 if base >= 200 else None, 6, uses=5))
    lines = spark.createDataFrame([(*r[:3], *(str(x) for x in r[3:6]), *r[6:]) for r in rows], LINES.replace(
        "decimal(18,2)", "string").replace("decimal(16,2)", "string")).selectExpr(
        *[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in LINES.split(", ")])
    skus = spark.createDataFrame([(s, s // 10 if s < 30 else s, 1 if s < 50 else s) for s in range(70)], SKUS)
    coupons = {r.coupon_id: r for r in promotions.coupon_dimension(lines, skus).collect()}
    assert [coupons[i].rule_text for i in range(1, 7)] == [
        "spend 200.00, save 30.00", "buy 2, 10% off", "save 5.00", "25% off", "undetermined", "undetermined"]
    assert [coupons[i].type_name for i in range(1, 7)] == [
        "spend and save", "buy several at a discount", "cash", "buy several at a discount", None, None]
    assert [coupons[i].range_name for i in range(1, 7)] == ["brand", "brand", "category", "category", None, None]
    rules = {r.activity_id: r for r in promotions.activity_dimension(lines, skus).collect()}
    assert [rules[i].type_name for i in range(1, 6)] == [
        "spend and save", "buy several at a discount", "spend and save", "discount", None]


def test_many_code_columns_are_labelled_at_once(spark):
    rows = spark.createDataFrame([("60080", "1101"), ("60999", None), ("1", "x")], "status string, pay string")
    named = decode(rows, {"a": ("status", "waybill_status"), "b": ("pay", "payment_type")})
    assert [(r.a, r.b) for r in named.collect()] == [("signed", "Alipay"), ("cancelled", None), (None, None)]
