"""Derivation, sampling and fault-injection jobs over a dataset folder.

Each function takes ``(spark, root)`` and applies one operator with its
default parameters to the stored tables, returning the documented columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import format_date
from freightlens.functions.draws import uniform_int
from freightlens.functions.sequence import with_sequence
from freightlens.operators import derive, sampling
from freightlens.tables import Tables

SEED = 42


def backfill_shipment_weight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive.backfill_shipment_weight(t.shipments, t.shipment_items, t.products)


def classify_stock(spark: SparkSession, root: str) -> DataFrame:
    return derive.classify_stock(Tables(spark, root).inventory)


def assign_reorder_level(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive.assign_reorder_level(t.inventory, t.products)


def enrich_routes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive.enrich_routes(t.shipments, t.warehouses)


def price_shipments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive.price_shipments(t.shipments, t.warehouses)


def throughput_weights(spark: SparkSession, root: str) -> DataFrame:
    return derive.throughput_weights(Tables(spark, root).warehouses)


def link_by_rank(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive.link_by_rank(t.orders, t.shipments, seed=SEED)


def assign_sequence(spark: SparkSession, root: str) -> DataFrame:
    return derive.assign_sequence(Tables(spark, root).delivery_events)


def format_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive.format_labels(t.warehouses, t.products)


def assign_weighted(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).shipments.select("shipment_id")
    return sampling.assign_weighted(s, "shipment_id", seed=SEED, name="assigned_carrier")


def allocate_total(spark: SparkSession, root: str) -> DataFrame:
    w = Tables(spark, root).warehouses.select("warehouse_id", "capacitySqft")
    return sampling.allocate_total(w, "warehouse_id", "capacitySqft", total=1000000, minimum=1).select("warehouse_id", "allocated")


def explode_counts(spark: SparkSession, root: str) -> DataFrame:
    items = Tables(spark, root).shipment_items.select("shipment_item_id", "shipment_id", "product_id", "quantity")
    return sampling.explode_counts(items, "quantity").select("shipment_item_id", "unit_no", "shipment_id", "product_id")


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    o = Tables(spark, root).orders.filter(F.col("order_status").isin("delivered", "shipped")).select("order_id", "order_date")
    return sampling.sample_exact(o, "order_id", "0.9", seed=SEED)


# Capacity ranges (square feet, ends included) drawn per warehouse type.
CAPACITY_RANGES = {
    "hub": ("uniform_int", 100000, 500000),
    "regional": ("uniform_int", 20000, 100000),
    "micro-fulfillment": ("uniform_int", 2000, 20000),
}


def draw_by_group(spark: SparkSession, root: str) -> DataFrame:
    w = Tables(spark, root).warehouses.select("warehouse_id", "warehouse_type")
    d = sampling.draw_by_group(w, "warehouse_id", "warehouse_type", CAPACITY_RANGES, seed=SEED, name="drawn_capacity")
    return d.select("warehouse_id", F.col("drawn_capacity").cast("int").alias("drawn_capacity"))


def inject_nulls(spark: SparkSession, root: str) -> DataFrame:
    o = Tables(spark, root).orders.select("order_id", "orderPriority")
    return sampling.inject_nulls(o, "order_id", "orderPriority", "0.04", seed=SEED)


def inject_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).products.select("product_id", "sku")
    return sampling.inject_duplicate_keys(p, "product_id", "sku", "0.005", seed=SEED)


def inject_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    items = t.shipment_items.select("shipment_item_id", "product_id")
    return sampling.inject_orphans(items, "shipment_item_id", "product_id", t.products, "product_id", "0.09", seed=SEED)


def inject_backdated(spark: SparkSession, root: str) -> DataFrame:
    o = Tables(spark, root).orders.select("order_id", "order_date", "requested_delivery_date")
    return sampling.inject_backdated(o, "order_id", "requested_delivery_date", "order_date", "0.05", seed=SEED).select(
        "order_id", "requested_delivery_date"
    )


def inject_negatives(spark: SparkSession, root: str) -> DataFrame:
    inv = Tables(spark, root).inventory.select("inventory_id", "quantity_on_hand")
    return sampling.inject_negatives(inv, "inventory_id", "quantity_on_hand", "0.03", seed=SEED)


def drop_children(spark: SparkSession, root: str) -> DataFrame:
    return sampling.drop_children(Tables(spark, root).delivery_events, "shipment_id", "0.15", seed=SEED)


def perturb_values(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).shipments.select("shipment_id", "totalWeight")
    return sampling.perturb_values(s, "shipment_id", "totalWeight", "0.5", "1.8", "0.10", seed=SEED)


def calendar_weights(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal daily weights over the span of order dates in the dataset."""
    span = Tables(spark, root).orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    return derive.calendar_weights(spark, str(span["lo"]), str(span["hi"]))


def shift_dates(spark: SparkSession, root: str) -> DataFrame:
    """Simulated actual delivery dates: each estimate moved by -2 to 3 whole days."""
    s = Tables(spark, root).shipments.select("shipment_id", F.col("estimated_delivery").alias("actual_delivery"))
    shifted = sampling.shift_dates(s, "shipment_id", "actual_delivery", -2, 3, seed=SEED)
    return shifted.withColumn("actual_delivery", F.date_format("actual_delivery", "yyyy-MM-dd"))


# Shares of order priorities and statuses, in percent.
PRIORITY_SHARES = {"standard": 70, "express": 25, "critical": 5}
STATUS_SHARES = {"delivered": 70, "shipped": 15, "processing": 10, "cancelled": 5}
# Median order amount by priority; amounts are log-normal within fixed limits.
MEDIAN_AMOUNTS = {"standard": 100, "express": 250, "critical": 500}
AMOUNT_SIGMA, LEAST_AMOUNT, MOST_AMOUNT = 0.7, 5, 50000
ORDER_DAYS = ("2021-01-01", "2024-12-31")


def rebuild_orders(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A synthetic orders table with the stored order and customer ids and everything else drawn anew.

    Dates follow the seasonal calendar and never fall as ``order_id`` rises:
    they are drawn per order, then both are numbered in order and matched.
    """
    t = Tables(spark, root)
    orders = t.orders.select("order_id", "customer_id")
    calendar = derive.calendar_weights(spark, *ORDER_DAYS)
    days = sampling.draw_from_table(orders.select("order_id"), "order_id", calendar, "day", "weight", seed, "order_date", "order_date")
    by_day = with_sequence(days, [F.col("order_date"), F.col("order_id")], "_n").select("_n", "order_date")
    dated = with_sequence(orders, [F.col("order_id")], "_n").join(by_day, "_n").drop("_n")
    sent = sampling.draw_from_table(
        dated, "order_id", derive.throughput_weights(t.warehouses), "warehouse_id", "throughput_weight", seed, "fulfillment_warehouse_id", "warehouse"
    )
    drawn = sampling.assign_weighted(sent, "order_id", PRIORITY_SHARES, seed, "orderPriority", "priority")
    drawn = sampling.assign_weighted(drawn, "order_id", STATUS_SHARES, seed, "order_status", "status")
    amounts = {p: ("lognormal", math.log(m), AMOUNT_SIGMA, LEAST_AMOUNT, MOST_AMOUNT) for p, m in MEDIAN_AMOUNTS.items()}
    drawn = sampling.draw_by_group(drawn, "order_id", "orderPriority", amounts, seed, "total_amount", "amount")
    due = F.date_add("order_date", uniform_int(3, 14, seed, "requested", "order_id").cast("int"))
    return drawn.select(
        "order_id",
        "customer_id",
        "order_date",
        "orderPriority",
        format_date(due).alias("requested_delivery_date"),
        "fulfillment_warehouse_id",
        "order_status",
        F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
    )
