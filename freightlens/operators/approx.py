"""Approximate variants of the distribution and distinct-count reports.

They trade exactness for constant-size mergeable sketches: Greenwald–Khanna
quantile summaries (``percentile_approx``) with rank error ``n/accuracy``,
and HyperLogLog++ (``approx_count_distinct``) with the requested relative
standard deviation.  Counts, sums, minima and maxima stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start
from freightlens.functions.numeric import round_decimal, round_ratio
from freightlens.operators.delivery import delivered_with_actual
from freightlens.operators.routes import with_known_route

# Quantile sketch accuracy: rank error at most n / ACCURACY (0.01% of the rows).
ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_order_count_percentiles(orders: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate percentiles of orders per customer; maximum and mean exact."""
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    probs = [0.5, 0.75, 0.9, 0.95, 0.99]
    names = ["p50_orders", "p75_orders", "p90_orders", "p95_orders", "p99_orders"]
    g = per.agg(
        F.percentile_approx("_c", probs, accuracy).alias("_q"),
        F.max("_c").alias("max_orders"),
        F.sum("_c").alias("_total"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.select(
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)],
        F.col("max_orders").cast("long").alias("max_orders"),
        round_ratio(F.col("_total"), F.col("_n"), 1).alias("avg_orders"),
    )


def approx_delivery_time_by_route(shipments: DataFrame, warehouses: DataFrame, order_shipments: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Delivery days by carrier, route type and region pair with an approximate median.

    Same rows as the exact report, once per order link; the median comes
    from a quantile sketch merged across partitions.
    """
    kept = delivered_with_actual(shipments.filter(F.col("carrier").isNotNull()))
    routed = with_known_route(kept, warehouses)
    linked = routed.join(order_shipments.select("shipment_id"), "shipment_id")
    keys = ["carrier", "route_type", "origin_region", "dest_region"]
    days = F.datediff("actual", "shipment_date")
    g = linked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum(days).alias("_days"),
        F.percentile_approx(days, 0.5, accuracy).alias("approx_median_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )
    return g.select(
        *keys,
        "shipment_count",
        round_ratio(F.col("_days"), F.col("shipment_count"), 1).alias("avg_delivery_days"),
        F.col("approx_median_days").cast("int").alias("approx_median_days"),
        F.col("min_days").cast("int").alias("min_days"),
        F.col("max_days").cast("int").alias("max_days"),
    ).orderBy("carrier", "route_type", "avg_delivery_days", "origin_region", "dest_region")


def approx_monthly_active_customers(orders: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Monthly orders, revenue and approximate distinct buyers per customer type.

    Each order goes into its group's HyperLogLog sketch, so no row per customer
    and month is ever exchanged; a hot customer's orders are split by the join.
    """
    typed = orders.select("customer_id", "total_amount", month_start("order_date").alias("month")).join(
        customers.select("customer_id", "customerType"), "customer_id"
    )
    g = typed.groupBy("month", "customerType").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_active_customers"),
        F.sum("total_amount").alias("_amount"),
    )
    return g.select(
        "month",
        "customerType",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("approx_active_customers").cast("long").alias("approx_active_customers"),
        round_decimal(F.col("_amount"), 2, 2).alias("monthly_revenue"),
    ).orderBy("month", "customerType")
