"""Wiring of the warehouse layers for one business date.

``Warehouse`` names every dimension, fact, summary and report as a lazily
built DataFrame.  Each layer is built once per instance from the layer below,
so a report's plan reads the raw feeds only once per table.  A daily run may
replace any layer with its stored copy (``use_stored``), which cuts the
lineage at a written table.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.plans import affinity as af
from wareflow.plans import launches as nl
from wareflow.plans import logistics_base as lb
from wareflow.plans import monitoring as pm
from wareflow.plans import product_feeds as pf
from wareflow.plans import promotions as pp
from wareflow.plans import ranking as pr
from wareflow.plans import traffic as tr
from wareflow.plans import logistics_reports as lr
from wareflow.plans import retail_base as rb
from wareflow.plans import retail_reports as rr
from wareflow.plans import sessions
from wareflow.plans import visitors as vs
from wareflow.sources import applog
from wareflow.sources.tables import RawTables

DEFAULT_DAY = _dt.date(2025, 7, 1)


def as_date(d) -> _dt.date:
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


class Warehouse:
    """All tables of the shop and carrier warehouses for business date ``d``."""

    def __init__(self, spark: SparkSession, root: str | RawTables, d=DEFAULT_DAY,
                 login_zone: str = "+08:00", event_window: tuple | None = None):
        """``event_window`` (lo, hi), when given, limits the order-line,
        paid-line, cart, favourite, trip and hub-event facts to events on those UTC dates,
        with the bounds pushed into the raw scans.  Use it only for tables that read no
        other dates of those facts (trailing reports do, to-date ones not)."""
        self.spark = spark
        self.raw = root if isinstance(root, RawTables) else RawTables(spark, root)
        self.d = as_date(d)
        self.login_zone = login_zone
        self.event_window = (tuple(as_date(x) for x in event_window)
                             if event_window is not None else None)

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Serve layer ``name`` from ``df`` (e.g. its written copy) from now on.

        Layers are cached properties, so an instance attribute set here takes
        precedence over building the layer.
        """
        if not hasattr(type(self), name):
            raise AttributeError(f"unknown layer {name}")
        self.__dict__[name] = df

    def at(self, d) -> "Warehouse":
        """The same warehouse on another business date (shares the raw reads)."""
        return Warehouse(self.spark, self.raw, d, self.login_zone, self.event_window)

    # --------------------------------------------------------- promotions
    @cached_property
    def coupon_dimension(self) -> DataFrame:
        return pp.coupon_dimension(self.order_line_fact, self.sku_dimension)

    @cached_property
    def activity_dimension(self) -> DataFrame:
        return pp.activity_dimension(self.order_line_fact, self.sku_dimension)

    @cached_property
    def promo_slot_dimension(self) -> DataFrame:
        return pp.promo_slot_dimension(self.raw.app_log, self.d)

    # ------------------------------------------------------ product feeds
    @cached_property
    def conform_product_feeds(self) -> DataFrame:
        return pf.conform_feeds(self.raw.product_feed)

    @cached_property
    def price_strength_feed(self) -> DataFrame:
        return pf.conform_feed(self.raw.product_feed, "price_strength")

    @cached_property
    def price_strength_ranking(self) -> DataFrame:
        return pf.price_strength_ranking(self.price_strength_feed)

    @cached_property
    def price_strength_summary(self) -> DataFrame:
        return pf.price_strength_summary(self.price_strength_feed, self.d)

    @cached_property
    def item_history_zip(self) -> DataFrame:
        return pf.item_history_zip(pf.conform_feed(self.raw.product_feed, "base_info"), self.d)

    # ----------------------------------------------------------- launches
    @cached_property
    def launched_products(self) -> DataFrame:
        return nl.launched_products(self.raw.sku_info, self.paid_line_fact, self.d)

    @cached_property
    def recent_launch_totals(self) -> DataFrame:
        return nl.recent_launch_totals(self.launched_products, self.d)

    @cached_property
    def recent_by_tag(self) -> DataFrame:
        return nl.recent_by_tag(self.launched_products, self.d)

    @cached_property
    def monthly_launches(self) -> DataFrame:
        return nl.monthly_launches(self.launched_products, self.d)

    @cached_property
    def launch_list(self) -> DataFrame:
        return nl.launch_list(self.launched_products)

    @cached_property
    def launch_monitor(self) -> DataFrame:
        return nl.launch_monitor(self.launched_products, self.d - _dt.timedelta(days=30), self.d)

    @cached_property
    def launch_heatmap(self) -> DataFrame:
        return nl.launch_heatmap(self.launched_products, self.d.year, self.d)

    @cached_property
    def tag_category_stats(self) -> DataFrame:
        return nl.tag_category_stats(self.launched_products, self.d)

    @cached_property
    def top_by_tag(self) -> DataFrame:
        return nl.top_by_tag(self.launched_products, self.d)

    @cached_property
    def recent_top_by_tag(self) -> DataFrame:
        return nl.recent_top_by_tag(self.launched_products)

    @cached_property
    def price_histogram(self) -> DataFrame:
        return nl.price_histogram(self.launched_products, self.d)

    # ----------------------------------------------------------- affinity
    @cached_property
    def behaviour_records(self) -> DataFrame:
        return af.behaviour_records(self.log_page_views, self.favorite_fact, self.paid_line_fact,
                                    self.d)

    @cached_property
    def recent_behaviour(self) -> DataFrame:
        return af.recent_behaviour(self.behaviour_records)

    @cached_property
    def anchor_products(self) -> DataFrame:
        return af.anchor_products(self.recent_behaviour, self.sku_dimension)

    @cached_property
    def co_occurrence_pairs(self) -> DataFrame:
        return af.co_occurrence_pairs(self.recent_behaviour)

    @cached_property
    def top_related_products(self) -> DataFrame:
        return af.top_related_products(self.anchor_products, self.recent_behaviour)

    @cached_property
    def cross_sell_effect(self) -> DataFrame:
        return af.cross_sell_effect(self.recent_behaviour)

    @cached_property
    def guided_edges(self) -> DataFrame:
        return af.guided_edges(self.log_page_views, self.d)

    @cached_property
    def top_guides(self) -> DataFrame:
        return af.top_guides(self.guided_edges, self.recent_behaviour)

    @cached_property
    def guide_details(self) -> DataFrame:
        return af.guide_details(self.guided_edges, self.recent_behaviour, self.top_guides)

    # --------------------------------------------------------- monitoring
    @cached_property
    def sku_visits(self) -> DataFrame:
        return pm.sku_visits(self.log_page_views)

    @cached_property
    def item_day_sums(self) -> DataFrame:
        return pm.item_day_sums(self.sku_visits, self.favorite_fact, self.cart_add_fact,
                                self.paid_line_fact, self.sku_dimension)

    @cached_property
    def item_daily_monitor(self) -> DataFrame:
        return pm.item_daily_monitor(self.item_day_sums)

    @cached_property
    def shop_daily_monitor(self) -> DataFrame:
        return pm.shop_daily_monitor(self.item_daily_monitor)

    @cached_property
    def item_band_board(self) -> DataFrame:
        return pm.item_band_board(self.item_day_sums, self.sku_dimension, self.d)

    @cached_property
    def product_efficiency(self) -> DataFrame:
        return pm.product_efficiency(self.sku_visits, self.favorite_fact, self.cart_add_fact,
                                     self.order_line_fact, self.paid_line_fact, self.sku_dimension)

    @cached_property
    def product_zones(self) -> DataFrame:
        return pm.product_zones(self.paid_line_fact, self.sku_dimension)

    # ------------------------------------------------------------ ranking
    @cached_property
    def product_daily_rows(self) -> DataFrame:
        return pr.product_daily_rows(self.sku_visits, self.paid_line_fact, self.sku_dimension)

    @cached_property
    def product_sales_ranking(self) -> DataFrame:
        return pr.product_sales_ranking(self.product_daily_rows)

    @cached_property
    def top_traffic_sources(self) -> DataFrame:
        return pr.top_traffic_sources(self.sku_visits, self.paid_line_fact, self.d)

    @cached_property
    def top_skus_per_spu(self) -> DataFrame:
        return pr.top_skus_per_spu(self.paid_line_fact, self.sku_dimension, self.d)

    @cached_property
    def product_sales_summary(self) -> DataFrame:
        return pr.product_sales_summary(self.sku_visits, self.paid_line_fact, self.sku_dimension,
                                        self.d)

    # ------------------------------------------------------------ traffic
    @cached_property
    def store_visit_detail(self) -> DataFrame:
        return tr.store_visit_detail(self.log_page_views)

    @cached_property
    def store_visits(self) -> DataFrame:
        return tr.store_visits(self.log_page_views)

    @cached_property
    def entry_page_summary(self) -> DataFrame:
        return tr.entry_page_summary(self.store_visits, self.d)

    @cached_property
    def mobile_entry_board(self) -> DataFrame:
        views = applog.page_views(self.raw.app_log, ("os",))
        visits = tr.store_visits(views).join(
            views.groupBy("session_id", "dt").agg(F.min("os").alias("os")), ["session_id", "dt"])
        return tr.mobile_entry_board(visits, self.d)

    @cached_property
    def page_visit_ranking(self) -> DataFrame:
        return tr.page_visit_ranking(self.entry_page_summary, self.d)

    @cached_property
    def store_flow_paths(self) -> DataFrame:
        return tr.store_flow_paths(self.log_page_views, self.d)

    # ------------------------------------------------------------- logistics
    @cached_property
    def logistics_org_dimension(self) -> DataFrame:
        return lb.logistics_org_dimension(self.raw.geo_area)

    @cached_property
    def region_dimension(self) -> DataFrame:
        return lb.region_dimension(self.raw.geo_area)

    @cached_property
    def district_geography(self) -> DataFrame:
        return lb.district_geography(self.raw.geo_area, self.logistics_org_dimension)

    @cached_property
    def area_names(self) -> DataFrame:
        return lb.area_names(self.raw.geo_area)

    @cached_property
    def live_waybill_rows(self) -> DataFrame:
        return lb.live_waybill_rows(self.raw.waybill, self.d)

    @cached_property
    def latest_waybills(self) -> DataFrame:
        return lb.latest_waybills(self.live_waybill_rows)

    @cached_property
    def waybill_cargo_fact(self) -> DataFrame:
        return lb.waybill_cargo_fact(self.latest_waybills)

    @cached_property
    def waybill_milestones(self) -> DataFrame:
        return lb.waybill_milestones(self.live_waybill_rows)

    @cached_property
    def waybill_lifecycle(self) -> DataFrame:
        return lb.waybill_lifecycle(self.latest_waybills)

    @cached_property
    def trip_fact(self) -> DataFrame:
        tasks = self.raw.transport_task
        if self.event_window is not None:
            tasks = tasks.where(lb.end_time_bounds(self.event_window))
        return lb.trip_fact(tasks)

    @cached_property
    def hub_events(self) -> DataFrame:
        if self.event_window is None:
            return lb.hub_events(self.raw.hub_bound)
        lo, hi = self.event_window
        rows = self.raw.hub_bound.where(lb.hub_rows_in(self.event_window))
        return lb.hub_events(rows).where(F.col("dt").between(F.lit(lo), F.lit(hi)))

    @cached_property
    def shift_dimension(self) -> DataFrame:
        return lb.shift_dimension(self.raw.transport_task)

    @cached_property
    def truck_dimension(self) -> DataFrame:
        return lb.truck_dimension(self.raw.transport_task)

    @cached_property
    def driver_dimension(self) -> DataFrame:
        return lb.driver_dimension(self.raw.transport_task)

    @cached_property
    def courier_dimension(self) -> DataFrame:
        return lb.courier_dimension(self.raw.courier_info, self.logistics_org_dimension)

    @cached_property
    def complex_dimension(self) -> DataFrame:
        return lb.complex_dimension(self.latest_waybills, self.raw.courier_info,
                                    self.district_geography)

    @cached_property
    def shipper_dimension(self) -> DataFrame:
        return lb.shipper_dimension(self.raw.shipper_info, self.d)

    @cached_property
    def shipper_address_dimension(self) -> DataFrame:
        return lb.shipper_address_dimension(self.raw.shipper_address, self.d)

    @cached_property
    def org_cargo_orders_daily(self) -> DataFrame:
        return lr.org_cargo_orders_daily(self.waybill_cargo_fact, self.district_geography,
                                         self.area_names)

    @cached_property
    def org_pickups_daily(self) -> DataFrame:
        return lr.org_pickups_daily(self.waybill_milestones, self.district_geography)

    @cached_property
    def org_deliveries_daily(self) -> DataFrame:
        return lr.org_deliveries_daily(self.waybill_milestones, self.district_geography)

    @cached_property
    def org_sorts_daily(self) -> DataFrame:
        return lr.org_sorts_daily(self.hub_events, self.logistics_org_dimension)

    @cached_property
    def org_truck_trips_daily(self) -> DataFrame:
        return lr.org_truck_trips_daily(self.trip_fact, self.logistics_org_dimension)

    @cached_property
    def milestone_days(self) -> DataFrame:
        return lr.milestone_days(self.waybill_milestones)

    @cached_property
    def dispatches_daily(self) -> DataFrame:
        return lr.dispatches_daily(self.milestone_days)

    @cached_property
    def org_cargo_orders_trailing(self) -> DataFrame:
        return lr.org_cargo_orders_trailing(self.org_cargo_orders_daily, self.d)

    @cached_property
    def org_pickups_trailing(self) -> DataFrame:
        return lr.org_pickups_trailing(self.org_pickups_daily, self.d)

    @cached_property
    def org_deliveries_trailing(self) -> DataFrame:
        return lr.org_deliveries_trailing(self.org_deliveries_daily, self.d)

    @cached_property
    def org_sorts_trailing(self) -> DataFrame:
        return lr.org_sorts_trailing(self.org_sorts_daily, self.d)

    @cached_property
    def shift_trips_trailing(self) -> DataFrame:
        return lr.shift_trips_trailing(self.trip_fact, self.logistics_org_dimension, self.d)

    @cached_property
    def waybill_stats(self) -> DataFrame:
        return lr.waybill_stats(self.org_cargo_orders_daily, self.d)

    @cached_property
    def cargo_type_stats(self) -> DataFrame:
        return lr.cargo_type_stats(self.org_cargo_orders_daily, self.d)

    @cached_property
    def pickup_dispatch_stats(self) -> DataFrame:
        return lr.pickup_dispatch_stats(self.milestone_days, self.d)

    @cached_property
    def dispatches_to_date(self) -> DataFrame:
        return lr.dispatches_to_date(self.dispatches_daily, self.d)

    @cached_property
    def transfers_to_date(self) -> DataFrame:
        return lr.transfers_to_date(self.milestone_days, self.d)

    @cached_property
    def in_transit_to_date(self) -> DataFrame:
        return lr.in_transit_to_date(self.milestone_days, self.d)

    @cached_property
    def transport_stats(self) -> DataFrame:
        return lr.transport_stats(self.trip_fact, self.d)

    @cached_property
    def city_logistics_stats(self) -> DataFrame:
        return lr.city_logistics_stats(self.org_cargo_orders_daily, self.trip_fact,
                                       self.logistics_org_dimension, self.area_names, self.d)

    @cached_property
    def org_logistics_stats(self) -> DataFrame:
        return lr.org_logistics_stats(self.org_cargo_orders_daily, self.trip_fact,
                                      self.logistics_org_dimension, self.d)

    @cached_property
    def shift_stats(self) -> DataFrame:
        return lr.shift_stats(self.trip_fact, self.d)

    @cached_property
    def line_stats(self) -> DataFrame:
        return lr.line_stats(self.trip_fact, self.raw.transport_task, self.d)

    @cached_property
    def driver_stats(self) -> DataFrame:
        return lr.driver_stats(self.trip_fact, self.d)

    @cached_property
    def truck_type_stats(self) -> DataFrame:
        return lr.truck_type_stats(self.trip_fact, self.d)

    @cached_property
    def express_stats(self) -> DataFrame:
        return lr.express_stats(self.waybill_milestones, self.hub_events, self.d)

    @cached_property
    def express_by_area(self) -> DataFrame:
        return lr.express_by_area(self.org_pickups_daily, self.org_deliveries_daily,
                                  self.org_sorts_daily, self.raw.geo_area, self.d)

    @cached_property
    def waybill_status_report(self) -> DataFrame:
        return lr.waybill_status_report(self.latest_waybills, self.d)

    @cached_property
    def lane_transit_times(self) -> DataFrame:
        return lr.lane_transit_times(self.live_waybill_rows, self.province_dimension, self.d)

    # ---------------------------------------------------------------- retail
    @cached_property
    def log_page_views(self) -> DataFrame:
        return applog.page_views(self.raw.app_log)

    @cached_property
    def log_quarantine(self) -> DataFrame:
        return applog.quarantine(self.raw.app_log)

    @cached_property
    def sku_dimension(self) -> DataFrame:
        return rb.sku_dimension(self.raw.sku_info)

    @cached_property
    def province_dimension(self) -> DataFrame:
        return rb.province_dimension(self.raw.geo_area)

    @cached_property
    def calendar_dimension(self) -> DataFrame:
        return rb.calendar_dimension(self.raw.order_info)

    @cached_property
    def user_dimension_first_load(self) -> DataFrame:
        return rb.user_dimension_first_load(self.raw.user_info, self.d)

    @cached_property
    def user_history_zip(self) -> DataFrame:
        return rb.user_history_zip(self.raw.user_info, self.d)

    @cached_property
    def user_masked_export(self) -> DataFrame:
        return rb.user_masked_export(self.raw.user_info, self.d)

    @cached_property
    def order_state_upsert(self) -> DataFrame:
        return rb.order_state(self.raw.order_info, self.d)

    @cached_property
    def order_headers(self) -> DataFrame:
        return rb.order_headers(self.raw.order_info)

    @cached_property
    def order_line_fact(self) -> DataFrame:
        if self.event_window is None:
            return rb.order_line_fact(self.raw.order_detail, self.order_headers)
        lines = self.raw.order_detail.where(rb.event_bounds("create_time", self.event_window))
        orders = self.raw.order_info.join(lines.select("order_id").distinct(), "order_id",
                                          "left_semi")
        return rb.order_line_fact(lines, rb.order_headers(orders))

    @cached_property
    def paid_line_fact(self) -> DataFrame:
        if self.event_window is None:
            return rb.paid_line_fact(self.raw.order_detail, self.order_headers, self.raw.payment_info)
        # Only lines and headers of orders with a payment in the window are read on.
        lo, hi = self.event_window
        payments = rb.payments_around(self.raw.payment_info, self.event_window)
        orders = payments.select("order_id").distinct()
        lines = self.raw.order_detail.join(orders, "order_id", "left_semi")
        headers = rb.order_headers(self.raw.order_info.join(orders, "order_id", "left_semi"))
        return rb.paid_line_fact(lines, headers, payments).where(
            F.col("dt").between(F.lit(lo), F.lit(hi)))

    @cached_property
    def cart_add_fact(self) -> DataFrame:
        carts = self.raw.cart_info
        if self.event_window is not None:
            carts = carts.where(rb.event_bounds("create_time", self.event_window))
        return rb.cart_add_fact(carts)

    @cached_property
    def favorite_fact(self) -> DataFrame:
        favs = self.raw.favor_info
        if self.event_window is not None:
            favs = favs.where(rb.event_bounds("create_time", self.event_window))
        return rb.favorite_fact(favs)

    @cached_property
    def open_cart_snapshot(self) -> DataFrame:
        return rb.open_cart_snapshot(self.raw.cart_info, self.d)

    @cached_property
    def order_flow_accumulating(self) -> DataFrame:
        return rb.order_flow_accumulating(self.raw.order_info, self.raw.payment_info, self.d)

    @cached_property
    def registration_fact(self) -> DataFrame:
        return rb.registration_fact(self.raw.user_info, self.log_page_views)

    @cached_property
    def login_fact(self) -> DataFrame:
        return rb.login_fact(self.log_page_views, self.login_zone)

    @cached_property
    def user_sku_orders_daily(self) -> DataFrame:
        return rr.user_sku_orders_daily(self.order_line_fact, self.sku_dimension)

    @cached_property
    def user_orders_daily(self) -> DataFrame:
        return rr.user_orders_daily(self.order_line_fact)

    @cached_property
    def user_cart_adds_daily(self) -> DataFrame:
        return rr.user_cart_adds_daily(self.cart_add_fact)

    @cached_property
    def user_payments_daily(self) -> DataFrame:
        return rr.user_payments_daily(self.paid_line_fact)

    @cached_property
    def province_orders_daily(self) -> DataFrame:
        return rr.province_orders_daily(self.order_line_fact, self.province_dimension)

    @cached_property
    def user_coupon_uses_daily(self) -> DataFrame:
        return rr.user_coupon_uses_daily(self.order_line_fact)

    @cached_property
    def sku_favorites_daily(self) -> DataFrame:
        return rr.sku_favorites_daily(self.favorite_fact, self.sku_dimension)

    @cached_property
    def session_summary_daily(self) -> DataFrame:
        return rr.session_summary_daily(self.log_page_views)

    @cached_property
    def visitor_page_daily(self) -> DataFrame:
        return rr.visitor_page_daily(self.log_page_views)

    @cached_property
    def user_sku_orders_trailing(self) -> DataFrame:
        return rr.user_sku_orders_trailing(self.user_sku_orders_daily, self.d)

    @cached_property
    def province_orders_trailing(self) -> DataFrame:
        return rr.province_orders_trailing(self.province_orders_daily, self.province_dimension, self.d)

    @cached_property
    def user_orders_to_date(self) -> DataFrame:
        return rr.user_orders_to_date(self.order_line_fact, self.d)

    @cached_property
    def user_logins_to_date(self) -> DataFrame:
        return rr.user_logins_to_date(self.registration_fact, self.login_fact, self.d)

    @cached_property
    def channel_traffic_report(self) -> DataFrame:
        return rr.channel_traffic_report(self.session_summary_daily, self.d)

    @cached_property
    def device_numbers(self) -> DataFrame:
        return vs.number_devices(self.log_page_views)

    @cached_property
    def channel_traffic_days(self) -> DataFrame:
        return vs.channel_traffic_days(self.session_summary_daily)

    @cached_property
    def channel_visitor_days(self) -> DataFrame:
        return vs.channel_visitor_days(self.session_summary_daily, self.device_numbers)

    @cached_property
    def channel_visitors_approx(self) -> DataFrame:
        return rr.channel_visitors_approx(self.log_page_views, self.d)

    @cached_property
    def page_path_report(self) -> DataFrame:
        return rr.page_path_report(self.log_page_views, self.d)

    @cached_property
    def churn_and_return_report(self) -> DataFrame:
        prev = rr.user_logins_to_date(self.registration_fact, self.login_fact,
                                      self.d - _dt.timedelta(days=1))
        return rr.churn_and_return_report(self.user_logins_to_date, prev, self.d)

    @cached_property
    def retention_report(self) -> DataFrame:
        return rr.retention_report(self.user_logins_to_date, self.d)

    @cached_property
    def new_and_active_users(self) -> DataFrame:
        return rr.new_and_active_users(self.user_logins_to_date, self.d)

    @cached_property
    def conversion_funnel(self) -> DataFrame:
        return rr.conversion_funnel(self.log_page_views, self.cart_add_fact, self.order_line_fact,
                                    self.paid_line_fact, self.d)

    @cached_property
    def new_buyer_report(self) -> DataFrame:
        return rr.new_buyer_report(self.user_orders_to_date, self.d)

    @cached_property
    def streak_buyers(self) -> DataFrame:
        return rr.streak_buyers(self.order_line_fact, self.d)

    @cached_property
    def brand_repeat_rate(self) -> DataFrame:
        return rr.brand_repeat_rate(self.user_sku_orders_trailing, self.sku_dimension, self.d)

    @cached_property
    def brand_order_report(self) -> DataFrame:
        return rr.brand_order_report(self.user_sku_orders_daily, self.sku_dimension, self.d)

    @cached_property
    def category_order_report(self) -> DataFrame:
        return rr.category_order_report(self.user_sku_orders_daily, self.sku_dimension, self.d)

    @cached_property
    def top_carted_skus(self) -> DataFrame:
        return rr.top_carted_skus(self.open_cart_snapshot, self.sku_dimension, self.d)

    @cached_property
    def top_favorited_skus(self) -> DataFrame:
        return rr.top_favorited_skus(self.sku_favorites_daily, self.d)

    @cached_property
    def order_to_pay_seconds(self) -> DataFrame:
        return rr.order_to_pay_seconds(self.order_flow_accumulating, self.d)

    @cached_property
    def province_order_report(self) -> DataFrame:
        return rr.province_order_report(self.province_orders_daily, self.province_dimension, self.d)

    @cached_property
    def coupon_usage_report(self) -> DataFrame:
        return rr.coupon_usage_report(self.order_line_fact, self.d)

    @cached_property
    def search_term_report(self) -> DataFrame:
        return sessions.search_term_report(self.log_page_views)

    @cached_property
    def checkout_drop_off(self) -> DataFrame:
        return sessions.checkout_drop_off(self.log_page_views, self.sku_dimension)
