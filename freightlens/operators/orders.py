"""Fulfilment, customer and order-volume reports.

Customer keys are skewed: a few business accounts place a large share of the
orders.  Each report therefore aggregates orders per customer (or per
customer and month) before joining the customer table, so a hot account is a
single pre-aggregated row by the time it meets a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start, parse_date
from freightlens.functions.distribution import summarize
from freightlens.functions.numeric import mean_decimal, round_decimal, round_ratio

DELIVERED = "delivered"


def _fulfilled_links(orders: DataFrame, order_shipments: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order link of a delivered shipment with valid dates, with ``days``."""
    delivered = (
        shipments.filter(F.col("shipment_status") == DELIVERED)
        .select("shipment_id", parse_date("actual_delivery").alias("actual"))
        .filter(F.col("actual").isNotNull())
    )
    o = orders.filter(F.col("orderPriority").isNotNull()).select("order_id", "customer_id", "order_date", "orderPriority")
    links = order_shipments.select("order_id", "shipment_id")
    joined = links.join(delivered, "shipment_id").join(o, "order_id")
    return joined.filter(F.col("actual") >= F.col("order_date")).withColumn(
        "days", F.datediff("actual", "order_date")
    )


def fulfillment_time(orders: DataFrame, order_shipments: DataFrame, shipments: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from order to delivery by priority and customer type, once per order link.

    Links are reduced to ``(customer, priority, days)`` counts before the
    customer join, then to a frequency table for the exact mean, median and
    95th percentile.
    """
    links = _fulfilled_links(orders, order_shipments, shipments)
    per_customer = links.groupBy("customer_id", "orderPriority", "days").agg(F.count(F.lit(1)).alias("_n"))
    typed = per_customer.join(customers.select("customer_id", "customerType"), "customer_id")
    keys = ["orderPriority", "customerType"]
    freq = typed.groupBy(*keys, F.col("days").alias("v")).agg(F.sum("_n").alias("n"))
    s = summarize(freq, keys, {"median_days": "0.5", "p95_days": "0.95"}, places=1)
    return s.select(
        *keys,
        F.col("count").alias("order_count"),
        round_ratio(F.col("total"), F.col("count"), 1).alias("avg_fulfillment_days"),
        "median_days",
        "p95_days",
        F.col("min").cast("int").alias("min_days"),
        F.col("max").cast("int").alias("max_days"),
    ).orderBy(*keys)


def monthly_fulfillment(orders: DataFrame, order_shipments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Monthly (order month) mean days from order to delivery by priority, per link."""
    links = _fulfilled_links(orders, order_shipments, shipments)
    g = links.groupBy(month_start("order_date").alias("month"), "orderPriority").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("days").alias("_days")
    )
    return g.select(
        "month", "orderPriority", "order_count", round_ratio(F.col("_days"), F.col("order_count"), 1).alias("avg_fulfillment_days")
    ).orderBy("month", "orderPriority")


def _orders_per_customer(orders: DataFrame, *extra_keys) -> DataFrame:
    return orders.groupBy("customer_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_amount"),
        F.count("total_amount").alias("_amount_n"),
    )


def volume_by_customer_type(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders, mean order value and revenue per customer type.

    Customers without orders count with 0 orders; orders of unknown
    customers are ignored; every status counts.
    """
    per = _orders_per_customer(orders)
    c = customers.select("customer_id", "customerType").join(per, "customer_id", "left")
    g = c.groupBy("customerType").agg(
        F.count("customer_id").alias("customer_count"),
        F.sum(F.coalesce(F.col("_orders"), F.lit(0))).alias("total_orders"),
        F.sum("_amount").alias("_amount"),
        F.sum("_amount_n").alias("_amount_n"),
    )
    return g.select(
        "customerType",
        "customer_count",
        F.col("total_orders").cast("long").alias("total_orders"),
        mean_decimal(F.col("_amount"), F.col("_amount_n"), 2, 2).alias("avg_order_value"),
        round_decimal(F.col("_amount"), 2, 2).alias("total_revenue"),
    ).orderBy(F.desc("total_orders"), "customerType")


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` known customers with the most orders (ties by ``customer_id``), with spend."""
    per = _orders_per_customer(orders)
    c = customers.select("customer_id", "customer_name", "customerType").join(per, "customer_id")
    ranked = c.select(
        "customer_id",
        "customer_name",
        "customerType",
        F.col("_orders").alias("order_count"),
        round_decimal(F.col("_amount"), 2, 2).alias("total_spent"),
        mean_decimal(F.col("_amount"), F.col("_amount_n"), 2, 2).alias("avg_order_value"),
    )
    return ranked.orderBy(F.desc("order_count"), "customer_id").limit(n)


def monthly_orders_by_type(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly orders, distinct buyers and revenue per customer type (known customers)."""
    per = _orders_per_customer(orders, month_start("order_date").alias("month"))
    c = per.join(customers.select("customer_id", "customerType"), "customer_id")
    g = c.groupBy("month", "customerType").agg(
        F.sum("_orders").alias("order_count"),
        F.count("customer_id").alias("active_customers"),
        F.sum("_amount").alias("_amount"),
    )
    return g.select(
        "month",
        "customerType",
        F.col("order_count").cast("long").alias("order_count"),
        "active_customers",
        round_decimal(F.col("_amount"), 2, 2).alias("monthly_revenue"),
    ).orderBy("month", "customerType")


def order_count_percentiles(orders: DataFrame) -> DataFrame:
    """Percentiles, maximum and mean of the number of orders per ``customer_id``.

    Counts per customer are reduced to a frequency table of counts, so the
    single global group has one row per distinct count.
    """
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    freq = per.groupBy(F.col("_c").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    probs = {"p50_orders": "0.5", "p75_orders": "0.75", "p90_orders": "0.9", "p95_orders": "0.95", "p99_orders": "0.99"}
    s = summarize(freq, [], probs, places=1)
    return s.select(
        *probs.keys(),
        F.col("max").cast("long").alias("max_orders"),
        round_ratio(F.col("total"), F.col("count"), 1).alias("avg_orders"),
    )


def perfect_order_rate(orders: DataFrame, order_shipments: DataFrame, shipments: DataFrame, shipment_items: DataFrame) -> DataFrame:
    """Monthly share of delivered orders that arrived complete, undamaged and by the requested date.

    Orders with a delivered shipment whose actual date is missing or before
    its shipment date can't be judged and are left out.
    """
    harmed = shipment_items.filter(F.col("conditionOnArrival").isin("damaged", "missing")).select("shipment_id").distinct()
    arrived = F.coalesce(F.col("shipment_status") == DELIVERED, F.lit(False))
    trips = shipments.select("shipment_id", "shipment_date", arrived.alias("_arrived"), parse_date("actual_delivery").alias("_actual")).join(
        harmed.withColumn("_harmed", F.lit(True)), "shipment_id", "left"
    )
    undated = F.col("_arrived") & (F.col("_actual").isNull() | (F.col("_actual") < F.col("shipment_date")))
    per_order = (
        order_shipments.select("order_id", "shipment_id")
        .distinct()
        .join(trips, "shipment_id")
        .groupBy("order_id")
        .agg(F.bool_or(undated).alias("_undated"), F.bool_and("_arrived").alias("_complete"), F.max("_actual").alias("_last"), F.count("_harmed").alias("_harmed"))
    )
    due = parse_date("requested_delivery_date")
    wanted = orders.filter((F.col("order_status") == DELIVERED) & (due >= F.col("order_date"))).select("order_id", "order_date", due.alias("_due"))
    on_time, intact = F.col("_complete") & (F.col("_last") <= F.col("_due")), F.col("_harmed") == 0
    counts = wanted.join(per_order.filter(~F.col("_undated")), "order_id").groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(on_time).alias("on_time_orders"),
        F.count_if(intact).alias("intact_orders"),
        F.count_if(on_time & intact).alias("perfect_orders"),
    )
    return counts.withColumn("perfect_pct", 100 * F.col("perfect_orders") / F.col("orders"))


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers order again in the months after their first order, by type and month of that order.

    Orders are reduced to one row per customer and month before customers are joined.
    """
    months = orders.groupBy("customer_id", month_start("order_date").alias("month")).agg(F.lit(1).alias("_one")).drop("_one")
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    known = first.join(customers.select("customer_id", "customerType"), "customer_id")
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = known.groupBy("customerType", "cohort", since).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in month 0.
    cohort = F.first_value("active_customers").over(Window.partitionBy("customerType", "cohort").orderBy("months_since"))
    sized = active.withColumn("cohort_customers", cohort)
    return sized.select("customerType", "cohort", "months_since", "cohort_customers", "active_customers", (100 * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"))
