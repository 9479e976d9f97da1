"""Hot keys: results stay exact and the plan aggregates before it joins."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import orders as order_reports
from tests.frames import frame


def _skewed(spark):
    # Made-up data: customer 1 places a third of all orders.
    customers = frame(
        spark, schemas.CUSTOMERS,
        [{"customer_id": c, "customer_name": f"c{c}", "customerType": "B2B" if c % 3 == 0 else "B2C", "country": "A"} for c in range(1, 40)],
    )
    rows = []
    for i in range(3000):
        cid = 1 if i % 3 == 0 else 2 + i % 45
        rows.append({"order_id": i, "customer_id": cid, "order_date": dt.date(2024, 1 + i % 12, 1),
                     "total_amount": Decimal(f"{i % 97}.{i % 100:02d}") if i % 11 else None})
    return customers, frame(spark, schemas.ORDERS, rows)


def test_customer_reports_match_a_direct_join(spark):
    customers, orders = _skewed(spark)
    got = {r.customerType: (r.customer_count, r.total_orders, r.total_revenue) for r in order_reports.volume_by_customer_type(customers, orders).collect()}
    naive = (
        customers.join(orders, "customer_id", "left")
        .groupBy("customerType")
        .agg(F.countDistinct("customer_id").alias("c"), F.count("order_id").alias("n"), F.sum("total_amount").alias("s"))
        .collect()
    )
    assert got == {r.customerType: (r.c, r.n, float(r.s) if r.s is not None else None) for r in naive}
    monthly = {(r.month, r.customerType): (r.order_count, r.active_customers) for r in order_reports.monthly_orders_by_type(orders, customers).collect()}
    direct = (
        orders.join(customers, "customer_id")
        .groupBy(F.trunc("order_date", "month").alias("month"), "customerType")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("b"))
        .collect()
    )
    assert monthly == {(r.month, r.customerType): (r.n, r.b) for r in direct}


def test_orders_are_aggregated_before_the_customer_join(spark):
    customers, orders = _skewed(spark)
    plan = order_reports.top_customers(customers, orders)._jdf.queryExecution().executedPlan().toString()
    join_at = plan.find("Join")
    agg_at = plan.find("HashAggregate(keys=[customer_id", join_at)
    assert join_at >= 0 and agg_at > join_at
