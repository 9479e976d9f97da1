"""Expected values worked out by hand from a few rows of each table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import costs, delivery, derive, orders, planning, quality, sampling, tracking, validation
from freightlens.plans import derivations
from freightlens.plans.tracking import rebuild_tracking_events
from tests.frames import d, frame, money, warehouses


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def shipment(key, **values):
    return {"shipment_id": key, "shipment_date": d("2024-01-10"), "origin_warehouse_id": 1, "shipment_status": "delivered", **values}


def test_mean_costs_and_gaps_by_carrier_and_route(spark):
    sites = warehouses(spark, [{"warehouse_id": 1, "country": "A"}, {"warehouse_id": 2, "country": "B"}, {"warehouse_id": 3, "country": "A"}])
    trips = [  # carrier, destination, three records of the cost
        ("X", 2, "10.00", "10.10", "9.00"), ("X", 2, "20.01", None, "22.01"), ("X", 3, "5.00", "5.00", None),
        ("X", None, "7.00", "7.00", "7.00"), ("X", 99, "7.00", "7.00", "7.00"), (None, 2, "7.00", "7.00", "7.00"), ("Y", 3, None, "7.00", "7.00"),
    ]
    table = frame(spark, schemas.SHIPMENTS, [shipment(i, carrier=c, dest_warehouse_id=to, **{n: v and money(v) for n, v in zip(("shipment_cost", "total_cost", "cost_amount"), own)}) for i, (c, to, *own) in enumerate(trips)])
    assert rows(costs.cost_by_carrier_route(table, sites), "route_type") == [
        ("X", "Cross-Border", 2, 15.01, 10.1, 15.51, 0.1, 1.5),  # means of 15.005 and 15.505 round up
        ("X", "Domestic", 1, 5.0, 5.0, None, 0.0, None),
    ]


ORDERS = [  # priority, ordered, requested, status
    ("express", "2024-01-31", "2024-02-10", "delivered"),
    ("express", "2024-01-01", "2023-12-31", "delivered"),
    (None, "2024-02-01", "", "delivered"),
    ("standard", "2024-02-01", None, "shipped"),
]


def order_table(spark):
    return frame(spark, schemas.ORDERS, [
        {"order_id": i, "customer_id": 1, "orderPriority": p, "order_date": d(a), "requested_delivery_date": b, "order_status": s, "fulfillment_warehouse_id": 1 if i else None} for i, (p, a, b, s) in enumerate(ORDERS)
    ])


def links(spark, pairs):
    return frame(spark, schemas.ORDER_SHIPMENTS, [{"order_shipment_id": i, "order_id": o, "shipment_id": s} for i, (o, s) in enumerate(pairs)])


def test_monthly_fulfilment_counts_links(spark):
    table = frame(spark, schemas.SHIPMENTS, [shipment(1, actual_delivery="2024-02-05"), shipment(2, actual_delivery="2024-01-02"), shipment(3, actual_delivery="2024-02-30"), shipment(4, actual_delivery="2024-02-07", shipment_status="returned")])
    pairs = [(0, 1), (0, 1), (0, 2), (1, 2), (1, 1), (2, 1), (3, 1), (3, 3), (3, 4), (9, 1)]
    # Order 0 took 5 days twice and got one shipment before it was placed; order 1 took 1 and 35 days.
    assert rows(orders.monthly_fulfillment(order_table(spark), links(spark, pairs), table), "month", "orderPriority") == [(d("2024-01-01"), "express", 4, 11.5), (d("2024-02-01"), "standard", 1, 4.0)]


def stock(spark):
    records = [(-1, None), (0, 5), (None, 5), (7, 5), (-3, 5), (2, 1), (1, 1)]
    return frame(spark, schemas.INVENTORY, [{"inventory_id": i, "warehouse_id": 1, "product_id": i, "quantity_on_hand": q, "reorder_level": level} for i, (q, level) in enumerate(records)])


def test_quality_rates(spark):
    table = order_table(spark)
    assert rows(quality.dq_past_requested_dates(table)) == [("Past Requested Delivery Date", 3, 1, 33.33, "5%")]
    assert rows(validation.validate_past_requested_dates(table)) == [(1, 2, 50.0, "~5%")]
    assert rows(quality.dq_negative_inventory(stock(spark))) == [("Negative Inventory", 6, 2, 33.33, "~3%")]
    assert rows(validation.validate_negative_inventory(stock(spark))) == [(2, 6, 33.33, "~3%")]
    trips = frame(spark, schemas.SHIPMENTS, [shipment(1, carrier="X"), shipment(2, shipment_cost=money("1.00")), shipment(3, carrier="", shipment_cost=money("1.00"))])
    nulls = {"orders.orderPriority": (4, 1, 25.0), "orders.fulfillment_warehouse_id": (4, 1, 25.0), "shipments.carrier": (3, 1, 33.33), "shipments.shipment_cost": (3, 1, 33.33), "inventory.quantity_on_hand": (7, 1, 14.29), "inventory.reorder_level": (7, 1, 14.29)}
    profile = quality.dq_null_profile(table, trips, stock(spark)).collect()
    assert {r.field.removeprefix("Nulls in "): (r.total, r.null_count, r.null_pct) for r in profile} == nulls
    checks = validation.validate_null_rates(table, stock(spark), trips).collect()
    assert {r.column_check.replace('"', ""): r.null_pct for r in checks} == {k: v[2] for k, v in nulls.items()}


def test_summary_passes_within_three_points_and_reviews_the_rest(spark):
    goods = frame(spark, schemas.PRODUCTS, [{"product_id": i, "sku": f"s{min(i, 18)}"} for i in range(20)])  # 1 of 20 surplus: 5 %
    lines = frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": i, "shipment_id": 0, "product_id": 99 if i < 3 else 1} for i in range(25)])  # 12 %
    trips = frame(spark, schemas.SHIPMENTS, [shipment(i, actual_delivery="2024-01-01" if i < 1 else "2024-02-01") for i in range(10)])  # 10 %
    events = frame(spark, schemas.DELIVERY_EVENTS, [{"event_id": i, "shipment_id": i} for i in range(9)])  # 10 %
    got = {r[0]: r[1:] for r in rows(quality.dq_summary(lines, goods, trips, events, order_table(spark).limit(0), stock(spark)))}
    assert got == {
        "Duplicate SKUs": (5.0, "2%", "PASS"), "Orphaned Product IDs": (12.0, "8-10%", "PASS"), "Impossible Delivery Dates": (10.0, "5%", "REVIEW"),
        "Shipments Missing Events": (10.0, "15%", "REVIEW"), "Negative Inventory": (33.33, "~3%", "REVIEW"), "Past Requested Delivery Date": (None, "5%", "REVIEW"),
    }


def test_row_counts_and_gate_verdicts(spark):
    counts = validation.validate_row_counts({"orders": order_table(spark), "inventory": stock(spark)}, {"orders": 4, "inventory": 9})
    assert rows(counts, "table_name") == [("inventory", 7, 9), ("orders", 4, 4)]
    gate = spark.createDataFrame([("a", True), ("b", False), ("c", True)], "rule string, passed boolean")
    assert rows(validation.quality_gate_summary(gate)) == [(2, 1, 3, False)]
    assert rows(validation.quality_gate_summary(gate.filter("passed"))) == [(2, 0, 2, True)]


def test_routes_calendar_and_milestones(spark):
    sites = warehouses(spark, [{"warehouse_id": 1, "country": "A"}, {"warehouse_id": 2, "country": "B"}])
    trips = frame(spark, schemas.SHIPMENTS, [shipment(1, dest_warehouse_id=2), shipment(2), shipment(3, dest_warehouse_id=99), shipment(4, origin_warehouse_id=99, dest_warehouse_id=2)])
    got = {r.shipment_id: (r.origin_country, r.dest_country, r.is_cross_border) for r in derive.enrich_routes(trips, sites).collect()}
    assert got == {1: ("A", "B", True), 2: ("A", "A", False), 3: ("A", "A", False), 4: (None, "B", False)}
    # Friday, Saturday and Sunday, December against January with a year's growth: 2, 1.2, 0.8, then 0.8 * 1.15.
    days = rows(derive.calendar_weights(spark, "2023-12-29", "2024-01-01"), "day")
    total = 2 + 1.2 + 0.8 + 0.92
    assert days == [(d(day), pytest.approx(w / total)) for day, w in (("2023-12-29", 2), ("2023-12-30", 1.2), ("2023-12-31", 0.8), ("2024-01-01", 0.92))]
    trips = frame(spark, schemas.SHIPMENTS, [shipment(5, shipment_status="returned"), shipment(3)])
    steps, hours = F.when(F.col("shipment_id") == 5, 3).otherwise(2), F.array(*[F.lit(h) for h in (2, 24, 36, 12, 12)])
    at = [dt.datetime(2024, 1, 10, 2), dt.datetime(2024, 1, 11, 2), dt.datetime(2024, 1, 12, 14)]
    assert rows(derive.expand_milestones(trips, steps, hours), "shipment_id", "step") == [(3, 1, "picked", at[0]), (3, 2, "delivered", at[1]), (5, 1, "picked", at[0]), (5, 2, "in_transit", at[1]), (5, 3, "failed", at[2])]

    def never_but_address(key):
        return {"weather": F.lit(99), "capacity": F.lit(99), "customs": F.lit(99), "address_issue": F.lit(0)}

    built = rebuild_tracking_events(trips, steps, hours, never_but_address)
    assert [(r[0], r[1], r[2], r[4]) for r in rows(built, "event_id")] == [(1, 3, "picked", "none"), (2, 3, "delivered", "none"), (3, 5, "picked", "none"), (4, 5, "in_transit", "none"), (5, 5, "failed", "address_issue")]


def test_scorecard_and_perfect_orders(spark):
    trips = frame(spark, schemas.SHIPMENTS, [
        shipment(1, carrier="X", estimated_delivery=d("2024-01-12"), actual_delivery="2024-01-12", shipment_cost=money("1.00")),
        shipment(2, carrier="X", estimated_delivery=d("2024-01-12"), actual_delivery="2024-02-11", shipment_cost=money("2.01")),
        shipment(3, carrier="X", shipment_status="failed"),
        shipment(4, actual_delivery="soon"),
    ])
    events = frame(spark, schemas.DELIVERY_EVENTS, [{"event_id": i, "shipment_id": 3, "eventType": "failed"} for i in (1, 1, 2)])
    assert rows(delivery.carrier_scorecard(trips, events)) == [("X", d("2024-01-01"), 3, 66.67, 50.0, 33.33, 1.51)]
    placed = frame(spark, schemas.ORDERS, [{"order_id": i, "order_date": d("2024-01-05"), "requested_delivery_date": r, "order_status": s} for i, r, s in [
        (1, "2024-01-12", "delivered"), (2, "2024-01-20", "delivered"), (3, "2024-01-20", "delivered"), (4, "2024-03-01", "delivered"), (5, "2024-03-01", "shipped"), (6, "2024-01-04", "delivered"), (7, "2024-03-01", "delivered")]])
    pairs = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 3), (4, 4), (5, 1), (6, 1), (7, 2), (7, 99)]
    lines = frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": i, "shipment_id": s, "conditionOnArrival": c} for i, (s, c) in enumerate([(1, "good"), (1, None), (2, "damaged"), (2, "missing")])])
    # 1 is perfect, 2 late and damaged, 3 incomplete, 7 damaged; 4 can't be judged, 5 and 6 aren't covered.
    assert rows(orders.perfect_order_rate(placed, links(spark, pairs), trips, lines)) == [(d("2024-01-01"), 4, 2, 2, 1, 25.0)]


def test_flow_and_replenishment(spark):
    sites = warehouses(spark, [{"warehouse_id": 1, "capacitySqft": 3000}, {"warehouse_id": 2, "capacitySqft": 1000}])
    goods = frame(spark, schemas.PRODUCTS, [{"product_id": 1, "productCategory": "toys", "weightKg": money("1.50")}, {"product_id": 2}])
    trips = frame(spark, schemas.SHIPMENTS, [shipment(1), shipment(2, origin_warehouse_id=9), shipment(3, shipment_date=d("2024-04-08")), shipment(4, origin_warehouse_id=2, shipment_date=d("2024-04-09"))])
    lines = frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": i, "shipment_id": s, "product_id": p, "quantity": q} for i, (s, p, q) in enumerate([(1, 1, 2), (1, 2, 3), (1, 77, 4), (2, 1, 9), (3, 1, 6)])])
    flow = rows(planning.warehouse_flow_vs_budget(sites, trips, lines, goods), "month", "warehouse_id")
    budget = {r.warehouse_id: r.throughput_weight for r in derive.throughput_weights(sites).collect()}
    assert budget[1] == pytest.approx(3 * budget[2])
    january, april = d("2024-01-01"), d("2024-04-01")
    assert [r[:5] for r in flow] == [(1, january, 1, 9, money("3.00")), (2, january, 0, 0, money("0.00")), (1, april, 1, 6, money("9.00")), (2, april, 1, 0, money("0.00"))]
    assert [r[5:] for r in flow] == [(budget[w], share, pytest.approx(share - budget[w])) for w, share in ((1, 1.0), (2, 0.0), (1, 0.5), (2, 0.5))]
    records = [(1, 1, 50, 9, "2024-01-01 00:00:00"), (1, 1, 12, None, "2024-01-02 00:00:00"), (1, 1, None, 1, "2024-01-03 00:00:00"), (1, 1, 70, 9, "lately"), (1, 77, -4, 6, None), (1, 77, 3, 6, "")]
    held = frame(spark, schemas.INVENTORY, [dict(zip(("inventory_id", "warehouse_id", "product_id", "quantity_on_hand", "reorder_level", "last_updated"), (i, *r))) for i, r in enumerate(records)])
    # The 90 days end on April 9 and begin on January 11, so only 6 toys were sent.
    assert rows(planning.replenishment_plan(held, goods, trips, lines), "product_id") == [(1, 1, 12, 100, 88, 6, 180.0), (1, 77, 3, 6, 3, 0, None)]


def test_dwell_times_and_late_events(spark):
    trips = frame(spark, schemas.SHIPMENTS, [shipment(1, carrier="X"), shipment(2, carrier="X")])
    seen = [(1, 1, "a", "2024-01-01 00:00:00"), (2, 1, "b", "2024-01-01 01:30:00"), (2, 1, "b", "2024-01-01 01:30:00"), (3, 1, "x", "2024-01-01T02:00:00Z"), (4, 1, "c", "2024-01-01 02:00:00"), (5, 2, "a", "2024-02-01 00:00:00"), (6, 2, "b", "2024-02-01 00:30:00"), (7, 9, "a", "2024-02-01 00:00:00")]
    events = frame(spark, schemas.DELIVERY_EVENTS, [dict(zip(("event_id", "shipment_id", "eventType", "event_timestamp"), e)) for e in seen])
    assert rows(tracking.tracking_dwell_times(events, trips), "from_event") == [("X", "a", "b", 2, 1.0, pytest.approx(1.45)), ("X", "b", "c", 1, 0.5, 0.5)]
    received = [(1, 1, "2024-01-01 00:10:00"), (2, 4, "2024-01-01 02:20:00"), (3, 2, None), (4, 2, "2024-01-01 02:30:00"), (5, 5, None), (6, 3, "2024-01-01 03:00:00"), (7, 6, "2024-02-01 00:31:00"), (8, 55, "2024-02-01 00:31:00")]
    receipts = spark.createDataFrame([(a, b, c and dt.datetime.fromisoformat(c)) for a, b, c in received], "receipt_id long, event_id long, received_at timestamp_ntz")
    # Event 2 came after the later event 4, and twice.
    assert rows(tracking.late_tracking_events(events, receipts), "month") == [(None, 1, 0, 0, 0.0, None), (d("2024-01-01"), 3, 1, 1, pytest.approx(100 / 3), 20.0), (d("2024-02-01"), 3, 0, 0, 0.0, 1.0)]


def within(count, n, chance):
    return abs(count - n * chance) <= 5 * (n * chance * (1 - chance)) ** 0.5


def test_normal_draws_and_nulls_by_chance(spark):
    n = 20_000
    table = spark.range(n).withColumn("kind", F.when(F.col("id") % 2 == 0, "a").otherwise("b"))
    drawn = sampling.draw_by_group(table, "id", "kind", {"a": ("normal", 10, 2)})
    assert drawn.filter("kind = 'b' AND drawn IS NOT NULL").isEmpty()
    low, mid, far, mean = drawn.filter("kind = 'a'").agg(*[F.count_if(F.expr(c)) for c in ("drawn < 10", "abs(drawn - 10) < 2", "abs(drawn - 10) > 4")], F.avg("drawn")).first()
    assert within(low, n / 2, 0.5) and within(mid, n / 2, 0.6827) and within(far, n / 2, 0.0455) and mean == pytest.approx(10, abs=0.1)
    assert sampling.draw_by_group(table.repartition(7), "id", "kind", {"a": ("normal", 10, 2)}).exceptAll(drawn).isEmpty()
    holes = sampling.inject_nulls(table, "id", "kind", "0.04", exact=False)
    assert within(holes.filter("kind IS NULL").count(), n, 0.04)
    assert holes.filter("kind IS NOT NULL").exceptAll(table).isEmpty()
    assert sampling.inject_nulls(table.repartition(5), "id", "kind", "0.04", exact=False).exceptAll(holes).isEmpty()


def test_rebuilt_orders_keep_their_shares(spark, data_dir):
    table = derivations.rebuild_orders(spark, f"{data_dir}/sf0.01").toPandas()
    n = len(table)
    for column, shares in {"orderPriority": {"standard": 0.7, "express": 0.25, "critical": 0.05}, "order_status": {"delivered": 0.7, "shipped": 0.15, "processing": 0.1, "cancelled": 0.05}}.items():
        assert all(within((table[column] == value).sum(), n, share) for value, share in shares.items())
        assert set(table[column]) == set(shares)
    wait = table.requested_delivery_date.map(dt.date.fromisoformat) - table.order_date
    assert all(within((wait == dt.timedelta(k)).sum(), n, 1 / 12) for k in range(3, 15))
    dates = table.order_date.map(lambda x: x)
    factors = {day: {5: 0.6, 6: 0.4}.get(day.weekday(), 1) * ([0.8] * 3 + [1] * 6 + [1.5, 1.75, 2])[day.month - 1] * 1.15 ** (day.year - 2021) for day in (dt.date(2021, 1, 1) + dt.timedelta(k) for k in range(1461))}
    for month in range(1, 13):
        assert within(sum(x.month == month for x in dates), n, sum(f for day, f in factors.items() if day.month == month) / sum(factors.values()))
    for priority, median in (("standard", 100), ("express", 250), ("critical", 500)):
        own = table[table.orderPriority == priority].total_amount.astype(float)
        assert within((own < median).sum(), len(own), 0.5)
