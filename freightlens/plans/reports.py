"""Report jobs: each reads the tables it needs from a dataset folder.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet table
per name, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import baskets, costs, delivery, forecast, orders, planning, stock, tracking
from freightlens.tables import Tables, table_path


def on_time_delivery(spark: SparkSession, root: str) -> DataFrame:
    return delivery.on_time_delivery(Tables(spark, root).shipments)


def delivery_time_by_route(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.delivery_time_by_route(t.shipments, t.warehouses, t.order_shipments)


def delay_reasons_by_route(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.delay_reasons_by_route(t.shipments, t.delivery_events, t.warehouses)


def monthly_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.monthly_delay_rate(t.shipments, t.delivery_events)


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.failure_reasons(t.delivery_events, t.shipments)


def monthly_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.monthly_failure_rate(t.shipments, t.delivery_events)


def cost_by_carrier_route(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.cost_by_carrier_route(t.shipments, t.warehouses)


def monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    return costs.monthly_cost(Tables(spark, root).shipments)


def arrival_losses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.arrival_losses(t.shipment_items, t.shipments, t.products)


def warehouse_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.warehouse_utilization(t.warehouses, t.inventory, t.products)


def warehouse_type_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.warehouse_type_summary(t.warehouses, t.inventory, t.products)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.inventory_turnover(t.products, t.shipment_items, t.inventory)


def stockout_frequency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.stockout_frequency(t.inventory, t.products, t.warehouses)


def fulfillment_time(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.fulfillment_time(t.orders, t.order_shipments, t.shipments, t.customers)


def monthly_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.monthly_fulfillment(t.orders, t.order_shipments, t.shipments)


def volume_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.volume_by_customer_type(t.customers, t.orders)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.top_customers(t.customers, t.orders)


def monthly_orders_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.monthly_orders_by_type(t.orders, t.customers)


def order_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_count_percentiles(Tables(spark, root).orders)


def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.carrier_scorecard(t.shipments, t.delivery_events)


def perfect_order_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.perfect_order_rate(t.orders, t.order_shipments, t.shipments, t.shipment_items)


def warehouse_flow_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.warehouse_flow_vs_budget(t.warehouses, t.shipments, t.shipment_items, t.products)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.replenishment_plan(t.inventory, t.products, t.shipments, t.shipment_items)


def tracking_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.tracking_dwell_times(t.delivery_events, t.shipments)


def late_tracking_events(spark: SparkSession, root: str) -> DataFrame:
    receipts = spark.read.parquet(table_path(root, "event_receipts"))
    return tracking.late_tracking_events(Tables(spark, root).delivery_events, receipts)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecast.demand_forecast(t.shipments, t.shipment_items, t.products)


def delivery_time_curves(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_time_curves(Tables(spark, root).shipments)


def delay_level_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery.delay_level_changes(t.shipments, t.delivery_events)


def peak_shipments_under_way(spark: SparkSession, root: str) -> DataFrame:
    return planning.peak_shipments_under_way(Tables(spark, root).shipments)


def stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.stock_transfers(t.inventory, t.products, t.warehouses)


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return baskets.products_ordered_together(t.order_shipments, t.shipment_items, t.products)


def tracking_departures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.tracking_departures(t.shipments, t.delivery_events)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.customer_retention(t.customers, t.orders)


def misfit_shipment_costs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.misfit_shipment_costs(t.shipments, t.warehouses)
