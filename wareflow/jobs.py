"""Runnable jobs: one function per warehouse table or report.

Each job takes a Spark session, the folder holding the raw feeds (one
Parquet dataset per table) and optionally the business date, and returns the
table as a lazy DataFrame.  Nothing is computed until the caller acts on it.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wareflow.plans import runs
from wareflow.plans.warehouse import DEFAULT_DAY, Warehouse, as_date
from wareflow.session import scratch_path
from wareflow.streaming import log_stream


def _job(table: str, description: str, days: int | None = None) -> Callable[..., DataFrame]:
    """The job that builds one table of the warehouse.  ``days`` says how many
    event dates up to the business date it reads, if not all."""
    def job(spark: SparkSession, root: str, d: _dt.date = DEFAULT_DAY) -> DataFrame:
        last = as_date(d)
        window = None if days is None else (last - _dt.timedelta(days=days - 1), last)
        return getattr(Warehouse(spark, root, d, event_window=window), table)

    job.__name__ = job.__qualname__ = table
    job.__doc__ = description
    return job


log_page_views = _job("log_page_views", "Page-view fact parsed from the raw client log, dated by event time.")
order_state_upsert = _job("order_state_upsert", "Current state of each order from the change feed, as of d.")
user_history_zip = _job("user_history_zip", "Validity-range user dimension: one row per surviving version.")
user_dimension_first_load = _job(
    "user_dimension_first_load", "First load of the user validity-range table: latest state, valid from d.")
user_masked_export = _job(
    "user_masked_export", "Latest user state with name masked and phone / e-mail hashed.")
sku_dimension = _job("sku_dimension", "One row per SKU with product, brand, category path and attributes.")
province_dimension = _job(
    "province_dimension", "Provinces (area level 1) with area code, ISO code and sales region.")
calendar_dimension = _job("calendar_dimension", "Every day of each calendar year that has an order.")
logistics_org_dimension = _job(
    "logistics_org_dimension", "Live organisations with region, city and province resolved.")
recent_launch_totals = _job(
    "recent_launch_totals", "Products listed in the last 31 days: count, paid units and amount.")
recent_by_tag = _job("recent_by_tag", "Per launch tag: products listed in the last 31 days and their amount.")
monthly_launches = _job(
    "monthly_launches", "Per month number (years merged): products listed and their amount.")
launch_list = _job("launch_list", "Recent products (newest first for display), optionally of one tag.")
launch_monitor = _job(
    "launch_monitor", "Certified products listed in [lo, hi]: counts, units, amounts, mean price.")
launch_heatmap = _job(
    "launch_heatmap", "Certified products' amount for every day of ``year`` on two level scales.")
tag_category_stats = _job(
    "tag_category_stats", "Certified new products per tag and top category: count, units, amount.")
top_by_tag = _job("top_by_tag", "Per launch tag: the ten certified new products with the largest amount.")
recent_top_by_tag = _job(
    "recent_top_by_tag", "Per launch tag: the ten recently listed products with the largest amount.")
price_histogram = _job("price_histogram", "Certified new products per tag and price band: count and amount.")
waybill_cargo_fact = _job(
    "waybill_cargo_fact", "One row per cargo line of each waybill's latest row, dated by cargo creation.")
waybill_milestones = _job(
    "waybill_milestones", "Cargo lines per milestone, dated by the earliest live row reaching it.")
waybill_lifecycle = _job(
    "waybill_lifecycle", "Per cargo line: valid from order date to signing / cancellation, else open.")
trip_fact = _job("trip_fact", "Completed live trips with duration, estimated end and masked names.")
hub_events = _job("hub_events", "Inbound, sort and outbound events; identical source rows count once.")
org_cargo_orders_daily = _job(
    "org_cargo_orders_daily", "Per date, sender district (its station) and cargo type: waybills, amount.")
org_pickups_daily = _job(
    "org_pickups_daily", "Per pickup date and sender district: waybills picked up and amount.")
org_sorts_daily = _job("org_sorts_daily", "Per date and organisation: sort events, with city and province.")
org_deliveries_daily = _job(
    "org_deliveries_daily", "Per delivery date and receiver district: distinct waybills delivered.")
in_transit_to_date = _job(
    "in_transit_to_date", "Waybills dispatched but not yet transferred as of d, with amount.")
pickup_dispatch_stats = _job(
    "pickup_dispatch_stats", "Per 1/7/30 days: waybills picked up and dispatched, with amounts.")
waybill_stats = _job(
    "waybill_stats", "Per 1/7/30 days: waybills placed and amount (a waybill counts once per type).")
cargo_type_stats = _job("cargo_type_stats", "Per 1/7/30 days and cargo type: waybills placed and amount.")
transport_stats = _job("transport_stats", "Per 1/7/30 days: completed trips, distance and driving time.", 30)
city_logistics_stats = _job(
    "city_logistics_stats", "Per 1/7/30 days and city: waybills and amount beside trip totals and means.")
org_logistics_stats = _job(
    "org_logistics_stats", "Per 1/7/30 days and organisation: waybills, amount, trip totals and means.")
shift_stats = _job("shift_stats", "Per 7/30 days and shift: trips, distance, time and waybills carried.", 30)
line_stats = _job("line_stats", "Per 7/30 days and line: trips, distance, time and waybills carried.", 30)
driver_stats = _job(
    "driver_stats", "Per 7/30 days and driver: trips and distance; a two-driver trip gives each driver half.", 30)
truck_type_stats = _job("truck_type_stats", "Per 7/30 days and truck type: trip totals and means.", 30)
express_stats = _job("express_stats", "Per 1/7/30 days: distinct waybills delivered and sort events.", 30)
express_by_area = _job(
    "express_by_area", "Per 1/7/30 days, for each province, city and organisation: pickups, deliveries and sorts.", 30)
dispatches_daily = _job(
    "dispatches_daily", "Per dispatch date: waybills dispatched and their amount (once each).")
dispatches_to_date = _job("dispatches_to_date", "Waybills dispatched up to d and their amount.")
transfers_to_date = _job(
    "transfers_to_date", "Waybills whose line-haul transfer completed up to d, and their amount.")
org_truck_trips_daily = _job(
    "org_truck_trips_daily", "Per trip end date, origin organisation and truck type: trip totals.")
shift_trips_trailing = _job(
    "shift_trips_trailing", "Per 7/30 days and shift, line, origin, driver pair and truck: totals.", 30)
org_cargo_orders_trailing = _job(
    "org_cargo_orders_trailing", "Per 7/30 days, sender district and cargo type: waybills and amount.")
org_pickups_trailing = _job(
    "org_pickups_trailing", "Per 7/30 days and sender district: waybills picked up and amount.")
org_deliveries_trailing = _job(
    "org_deliveries_trailing", "Per 7/30 days and receiver district: waybills delivered.")
org_sorts_trailing = _job("org_sorts_trailing", "Per 7/30 days and organisation: sort events.", 30)
shift_dimension = _job(
    "shift_dimension", "Shifts as last seen in a live trip (latest start, then largest task).")
truck_dimension = _job(
    "truck_dimension", "Trucks with type and hashed / masked plate, as last seen in a trip.")
driver_dimension = _job(
    "driver_dimension", "Drivers with masked names from their latest trip, and trip counts.")
item_daily_monitor = _job(
    "item_daily_monitor", "Per day and visited SKU: traffic, favourites, carts, payments and rates.")
shop_daily_monitor = _job(
    "shop_daily_monitor", "Per day and shop: summed item visitors, amount, units and buyers.")
item_band_board = _job(
    "item_band_board", "Per shop, category path and price / units / amount band over 30 days: traffic and sales.", 30)
product_efficiency = _job(
    "product_efficiency", "Per day, SKU and leaf category: traffic, engagement, conversion and money.")
product_zones = _job("product_zones", "Per day, paid-amount band and leaf category: SKUs, amount, units.")
product_sales_ranking = _job(
    "product_sales_ranking", "Rank every product by sales within its category and day (no cut-off).")
top_traffic_sources = _job(
    "top_traffic_sources", "Per SKU over 30 days: the channels with most visitors and their conversion.", 30)
top_skus_per_spu = _job(
    "top_skus_per_spu", "Per SPU over 30 days: its best-selling SKUs with their share of units.", 30)
product_sales_summary = _job(
    "product_sales_summary", "Per SPU over 30 days: visitors, buyers, conversion, amount and units.", 30)
store_visit_detail = _job("store_visit_detail", "One row per visit and destination page with its position.")
recent_behaviour = _job(
    "recent_behaviour", "Per (user, sku): visit, favourite and payment counts, amount, times.", 8)
complex_dimension = _job(
    "complex_dimension", "Residential complexes with city, province, stations and couriers.")
courier_dimension = _job(
    "courier_dimension", "Couriers with their organisation, type label and hashed phone number.")
shipper_dimension = _job("shipper_dimension", "Validity ranges of carrier customers, personal data hashed.")
shipper_address_dimension = _job(
    "shipper_address_dimension", "Validity ranges of carrier customers' addresses, phones hashed.")
cart_add_fact = _job("cart_add_fact", "Cart additions dated by the time of adding, ordered or not.")
open_cart_snapshot = _job("open_cart_snapshot", "Carts created by the end of ``d`` and not ordered by then.")
order_line_fact = _job(
    "order_line_fact", "Order lines with user and province, dated by the line's create time.")
paid_line_fact = _job("paid_line_fact", "Lines of successfully paid orders, dated by the payment callback.")
order_flow_accumulating = _job(
    "order_flow_accumulating", "One row per order with its order, payment and receipt milestones.")
favorite_fact = _job("favorite_fact", "Favourites that are not cancelled, dated by when they were added.")
registration_fact = _job(
    "registration_fact", "Registrations with channel, province and device of the first logged view.")
login_fact = _job("login_fact", "One login per session: its earliest page view carrying a user id.")
brand_order_report = _job(
    "brand_order_report", "Per 1/7/30 days and brand: order lines and distinct buyers.", 30)
category_order_report = _job(
    "category_order_report", "Per 1/7/30 days and three-level category path: lines and buyers.", 30)
top_carted_skus = _job(
    "top_carted_skus", "Top-k SKUs by open-cart quantity within each category path, ties kept.")
top_favorited_skus = _job(
    "top_favorited_skus", "Top-k SKUs by favourites added on d within each brand, ties kept.", 1)
province_order_report = _job(
    "province_order_report", "Per 1/7/30 days and province: orders and final amount with map codes.", 30)
coupon_usage_report = _job("coupon_usage_report", "Per coupon used on d: uses and distinct users.", 1)
user_coupon_uses_daily = _job("user_coupon_uses_daily", "Per date, user and coupon: number of coupon uses.")
user_cart_adds_daily = _job("user_cart_adds_daily", "Per date and user: cart additions and quantity added.")
province_orders_trailing = _job(
    "province_orders_trailing", "Per province: five order measures over W(7) and W(30).", 30)
channel_visitors_approx = _job(
    "channel_visitors_approx", "Approximate distinct devices per channel over 1/7/30 days (HyperLogLog++).")
channel_traffic_report = _job(
    "channel_traffic_report", "Per 1/7/30 days and channel: visitors, session means, bounce rate.")
page_path_report = _job(
    "page_path_report", "Counts of step-numbered page-to-page moves within the sessions of d.")
churn_and_return_report = _job(
    "churn_and_return_report", "Users last seen exactly 7 days ago; users back after 8+ idle days.")
retention_report = _job(
    "retention_report", "Registration cohorts of D-7..D-1: size, users active on D, rate x 100.")
new_and_active_users = _job(
    "new_and_active_users", "Per 1/7/30 days: users first seen and users active in the window.")
conversion_funnel = _job(
    "conversion_funnel", "Day-d funnel: devices on home and detail pages; carting, ordering, paying users.", 1)
new_buyer_report = _job(
    "new_buyer_report", "Per 1/7/30 days: users whose first ever order falls in the window.")
streak_buyers = _job(
    "streak_buyers", "Users who ordered on ``run`` consecutive days within the last ``days``.", 7)
brand_repeat_rate = _job(
    "brand_repeat_rate", "Per brand over W(30): buyers with 2+ order lines / buyers with 1+.", 30)
order_to_pay_seconds = _job(
    "order_to_pay_seconds", "Mean seconds from order to payment for orders paid on d (truncated).")
user_sku_orders_daily = _job(
    "user_sku_orders_daily", "Per date, user and SKU: lines, quantity, four amounts; SKU attributes.")
user_orders_daily = _job(
    "user_orders_daily", "Per date and user: distinct orders, quantity and four amounts.")
user_payments_daily = _job(
    "user_payments_daily", "Per payment date and user: distinct paid orders, quantity, amount.")
province_orders_daily = _job(
    "province_orders_daily", "Per date and province: distinct orders, four amounts, province codes.")
sku_favorites_daily = _job(
    "sku_favorites_daily", "Per date and SKU: favourites added, with category and brand.")
session_summary_daily = _job("session_summary_daily", "Per date and session: total stay (ms) and page count.")
visitor_page_daily = _job("visitor_page_daily", "Per date, device and page: total stay (ms) and views.")
user_sku_orders_trailing = _job(
    "user_sku_orders_trailing", "Per user and SKU: six measures over W(7) and W(30).", 30)
user_orders_to_date = _job(
    "user_orders_to_date", "Per user: first and last order date and lifetime totals up to d.")
user_logins_to_date = _job(
    "user_logins_to_date", "Per registered user: first login (= registration), last login, count.")
entry_page_summary = _job(
    "entry_page_summary", "Per period ('day' = d, '7day' = W(7)) and entry page: visitors, paying visitors and stay.")
mobile_entry_board = _job(
    "mobile_entry_board", "Entry-page summary rows of mobile devices, per operating system.")
page_visit_ranking = _job("page_visit_ranking", "The twenty entry pages with the most visitors on d.")
store_flow_paths = _job(
    "store_flow_paths", "Page-to-page moves of d: visitors per move and share of all flow.")
conform_product_feeds = _job(
    "conform_product_feeds", "The six product text feeds as typed records, one column per feed.")
price_strength_ranking = _job(
    "price_strength_ranking", "Top 1,000 product-days by price stars, then product score.")
price_strength_summary = _job(
    "price_strength_summary", "Per product and shop for day d: price level, price after coupon, warnings.")
item_history_zip = _job("item_history_zip", "Validity ranges of each item's name, category, price and shop.")
anchor_products = _job("anchor_products", "Top-k products by distinct engaged users, then payments.", 8)
co_occurrence_pairs = _job(
    "co_occurrence_pairs", "Per ordered pair (a, b), a != b: sums over users of count products.", 8)
top_related_products = _job(
    "top_related_products", "Each anchor's k most related products by co-payments.", 8)
cross_sell_effect = _job(
    "cross_sell_effect", "Top-k products by total co-visits with their top related products nested.", 8)
top_guides = _job(
    "top_guides", "Top-k products leading users to another product, with next-product outcomes.", 8)
guide_details = _job(
    "guide_details", "Per top guiding product and next product: users, favourites, payments.", 8)
coupon_dimension = _job("coupon_dimension", "One row per coupon: decoded type, usage range and rule text.")
activity_dimension = _job(
    "activity_dimension", "One row per promotion rule: decoded activity type and rule text.")
promo_slot_dimension = _job(
    "promo_slot_dimension", "Day-d snapshot of promotion slots and of marketing channels.")
log_quarantine = _job(
    "log_quarantine", "Client log lines that fail validation, with the day they were loaded.")
region_dimension = _job(
    "region_dimension", "Live areas (provinces, cities, districts) with parent, level and codes.")
lane_transit_times = _job(
    "lane_transit_times", "Waybills signed per province pair in 30 days, with hours from order.")
waybill_status_report = _job(
    "waybill_status_report", "Waybills and amount per status, with its label, and payment type.")
search_term_report = _job(
    "search_term_report", "Searches per day and term, with the share that led to a product page.")
checkout_drop_off = _job(
    "checkout_drop_off", "Sessions per day and SKU at checkout, with the share never paying.")


def retail_daily_run(spark: SparkSession, root: str,
                     d: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Load every retail table of day d in layer order; status per table."""
    return runs.retail_daily_run(spark, root, d)


def logistics_daily_run(spark: SparkSession, root: str,
                        d: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Load every carrier table of day d in layer order, resuming after a stop."""
    return runs.logistics_daily_run(spark, root, d)


def report_history_merge(spark: SparkSession, root: str,
                         d: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Nine reports stored for d - 1 and twice for d: rows per report and day."""
    return runs.report_history_merge(spark, root, d)


def log_stream_page_views(spark: SparkSession, root: str,
                          d: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Page views built by the streaming job over every landed log file."""
    landing = os.path.join(root, "app_log")
    source = landing if os.path.isdir(landing) else os.path.join(root, "{app_log.parquet}")
    out_dir = scratch_path(spark, f"log-stream-{uuid.uuid4().hex}")
    return log_stream.run_to_end(spark, source, out_dir)
