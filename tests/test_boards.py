"""Values of boards and derived dimensions on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

from wareflow.plans import logistics_base as lb
from wareflow.plans import monitoring as pm
from wareflow.plans import promotions
from wareflow.plans import traffic

D1, D2 = dt.date(2025, 6, 30), dt.date(2025, 7, 1)


def test_band_board_weights_exact_bounce_rates_by_visitors(spark):
    sums = spark.createDataFrame(
        [(D1, 1, 9, 3, 4, 1, 1, 2, 2, Decimal("30.00"), 1), (D2, 1, 9, 1, 3, 1, 0, 1, 0, Decimal("0.00"), 0),
         (D2, 2, 9, 2, 2, 2, 2, 0, 1, Decimal("25.00"), 1), (dt.date(2025, 5, 1), 1, 9, 50, 50, 50, 9, 9, 9,
                                                              Decimal("900.00"), 9)],
        "dt date, sku_id long, shop_id long, uv long, pv long, bounces long, fav_count long, cart_num long, "
        "pay_num long, pay_amount decimal(18,2), buyer_count long")
    skus = spark.createDataFrame([(i, Decimal("20.00"), 1, 2, 3) for i in (1, 2)],
                                 "sku_id long, price decimal(16,2), category1_id long, category2_id long, category3_id long")
    (row,) = pm.item_band_board(sums, skus, D2).collect()
    assert (row.item_count, row.uv, row.pv, row.units, row.amount) == (2, 6, 9, 3, Decimal("55.00"))
    assert row.bounce_rate == Decimal("0.5139")  # (3/4 + 1/3 + 2) / 6
    assert (row.pay_rate, row.fav_rate, row.cart_rate) == tuple(map(Decimal, ("0.3333", "0.5000", "0.5000")))
    assert (row.amount_per_uv, row.unit_price) == (Decimal("9.17"), Decimal("18.33"))


def test_product_efficiency_of_one_sku(spark):
    visits = spark.createDataFrame([(D2, 1, "a", 4000, True), (D2, 1, "b", 2000, False), (D2, 1, "b", 0, False)],
                                   "dt date, sku_id long, device_id string, during_time long, is_bounce boolean")
    people = spark.createDataFrame([(D2, 1, 7, 2), (D2, 1, 7, 1), (D2, 1, 8, 1)],
                                   "dt date, sku_id long, user_id long, sku_num long")
    orders = people.selectExpr("*", "cast(10 * sku_num as decimal(16,2)) split_total_amount")
    paid = spark.createDataFrame([(D1, 1, 7, 1, Decimal("5.00")), (D2, 1, 7, 2, Decimal("20.00")),
                                  (D2, 1, 8, 1, Decimal("10.00"))],
                                 "dt date, sku_id long, user_id long, sku_num long, split_payment_amount decimal(16,2)")
    skus = spark.createDataFrame([(1, 33)], "sku_id long, category3_id long")
    rows = {r.dt: r for r in pm.product_efficiency(visits, people, people, orders, paid, skus).collect()}
    row = rows[D2]
    assert (row.category3_id, row.uv, row.pv, row.stay_per_uv_sec, row.bounce_rate) == (33, 2, 2, 3, Decimal("0.5000"))
    assert (row.fav_users, row.cart_users, row.cart_units, row.order_users, row.order_amount) == (
        2, 2, 4, 2, Decimal("40.00"))
    assert (row.pay_users, row.new_buyers, row.returning_buyers, row.returning_amount) == (2, 1, 1, Decimal("20.00"))
    assert (row.amount_per_buyer, row.amount_per_uv) == (Decimal("15.00"), Decimal("15.00"))
    assert (rows[D1].is_visited, rows[D1].is_sold, rows[D1].pay_rate) == (False, True, None)


def test_mobile_entries_are_split_by_system(spark):
    visits = spark.createDataFrame(
        [("1", D2, "home", "a", 3000, True, "Android 13"), ("2", D2, "home", "b", 2000, False, "android"),
         ("3", D1, "home", "c", 1000, False, "iOS 17"), ("4", D2, "home", "d", 9000, True, "Windows"),
         ("5", D2, "home", "e", 9000, True, None)],
        "session_id string, dt date, entry_page string, device_id string, stay_ms long, paid boolean, os string")
    rows = {(r.period, r.os_family): (r.visitor_count, r.order_visitor_count, r.avg_stay_seconds, r.conversion_rate)
            for r in traffic.mobile_entry_board(visits, D2).collect()}
    assert rows == {("day", "android"): (2, 1, 2, Decimal("0.5000")), ("7day", "android"): (2, 1, 2, Decimal("0.5000")),
                    ("7day", "ios"): (1, 0, 1, Decimal("0.0000"))}


def test_couriers_serve_the_complexes_of_their_station(spark):
    couriers = spark.createDataFrame(
        [(1, 11, 50, "13800000000", "72001", "0"), (2, 12, 50, "12", "72003", "0"), (3, 13, 60, None, "72002", "0"),
         (4, 14, 50, None, "72002", "1")],
        "courier_id long, emp_id long, org_id long, working_phone string, express_type string, is_deleted string")
    orgs = spark.createDataFrame([(50, "North", 2)], "org_id long, org_name string, org_level int")
    rows = {r.courier_id: r for r in lb.courier_dimension(couriers, orgs).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].org_name, rows[1].courier_type_name) == ("North", "收货")
    assert rows[1].phone_md5 == hashlib.md5(b"13800000000").hexdigest()
    assert (rows[2].courier_type_name, rows[2].phone_md5, rows[3].org_name) == (None, None, None)
    waybills = spark.createDataFrame([(900, 5, 901, 6), (900, 7, None, 5)],
                                     "sender_complex_id long, sender_district_id long, receiver_complex_id long, "
                                     "receiver_district_id long")
    places = spark.createDataFrame([(5, 50, 2, "C", 1, "P"), (6, None, 2, "C", 1, "P"), (7, 60, 3, "E", 1, "P")],
                                   "district_id long, org_id long, city_id long, city_name string, "
                                   "province_id long, province_name string")
    served = {r.complex_id: r for r in lb.complex_dimension(waybills, couriers, places).collect()}
    assert (served[900].city_name, served[900].station_ids, served[900].courier_ids) == ("C", [50, 60], [1, 2, 3])
    assert (served[901].station_ids, served[901].courier_ids) == ([], [])


def test_promotion_slots_lead_where_most_views_went(spark):
    def line(page: str, slot: str | None, ms: int, refer: str | None = None) -> tuple[str]:
        return (json.dumps({"common": {"mid": "m", "sid": "s", "ch": " Web "}, "ts": ms, "page": {
            "page_id": page, "item_type": "sku_id", "from_pos_id": slot, "refer_id": refer}}),)

    noon = 1751371200000  # on D2
    log = spark.createDataFrame([line("home", "1", noon), line("detail", "1", noon + 1), line("detail", "1", noon + 2, "r"),
                                 line("home", "2", noon + 86_400_000), line("home", None, noon)], "line string")
    rows = sorted(map(tuple, promotions.promo_slot_dimension(log, D2).collect()))
    assert rows == [(D2, "channel", "web", None, None, None), (D2, "slot", "1", "detail", "sku_id", "referral")]
