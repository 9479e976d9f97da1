"""Hand-computed cases for boundaries and join quirks of each operator."""

from decimal import Decimal

from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.functions.numeric import pct, round_ratio
from freightlens.operators import costs, delivery, derive, orders, quality, stock, validation
from freightlens.sources.csv import repair_integer_text
from tests.frames import d, frame, money, warehouses


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2), (7, -2)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None, -3.5]
    assert df.select(pct(F.lit(1), F.lit(8))).first()[0] == 12.5


def test_on_time_delivery_counts_only_valid_delivered(spark):
    s = frame(
        spark,
        schemas.SHIPMENTS,
        [
            {"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d("2024-01-10"), "estimated_delivery": d("2024-01-13"),
             "actual_delivery": a, "shipment_status": "delivered"}
            for i, a in enumerate(["2024-01-13", "2024-01-14", "2024-01-09", None, "2024-1-14", " 2024-01-14"])
        ],
    )
    (r,) = rows(delivery.on_time_delivery(s))
    assert (r["total_delivered"], r["on_time"], r["late"], r["on_time_pct"]) == (2, 1, 1, 50.0)
    assert r["month"] == d("2024-01-01")


def test_delivery_time_counts_once_per_link_and_drops_unrouted(spark):
    w = warehouses(spark, [{"warehouse_id": 1, "country": "A"}, {"warehouse_id": 2, "country": "B"}])
    base = {"origin_warehouse_id": 1, "shipment_date": d("2024-01-01"), "carrier": "X", "actual_delivery": "2024-01-03", "shipment_status": "delivered"}
    s = frame(spark, schemas.SHIPMENTS, [{**base, "shipment_id": 1, "dest_warehouse_id": 2}, {**base, "shipment_id": 2, "dest_warehouse_id": 2}, {**base, "shipment_id": 3}])
    links = frame(spark, schemas.ORDER_SHIPMENTS, [{"order_shipment_id": 1, "order_id": 1, "shipment_id": 1}, {"order_shipment_id": 2, "order_id": 2, "shipment_id": 1}, {"order_shipment_id": 3, "order_id": 3, "shipment_id": 3}])
    (r,) = rows(delivery.delivery_time_by_route(s, w, links))
    assert r["shipment_count"] == 2 and r["route_type"] == "Cross-Border" and r["median_delivery_days"] == 2.0


def test_delay_reports_count_events_and_shipments(spark):
    w = warehouses(spark, [{"warehouse_id": 1}])
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "dest_warehouse_id": 1, "shipment_date": d("2024-02-02")} for i in (1, 2)])
    e = frame(
        spark,
        schemas.DELIVERY_EVENTS,
        [{"event_id": 1, "shipment_id": 1, "eventType": "picked", "delay_reason": "weather"},
         {"event_id": 2, "shipment_id": 1, "eventType": "in_transit", "delay_reason": "weather"},
         {"event_id": 2, "shipment_id": 1, "eventType": "in_transit", "delay_reason": "weather"}],
    )
    (by_route,) = rows(delivery.delay_reasons_by_route(s, e, w))
    assert (by_route["event_count"], by_route["pct_of_total"], by_route["route_type"]) == (2, 100.0, "Domestic")
    (monthly,) = rows(delivery.monthly_delay_rate(s, e))
    assert (monthly["total_shipments"], monthly["delayed_shipments"], monthly["delay_pct"]) == (2, 1, 50.0)


def test_failure_reasons_keep_none_and_null_groups(spark):
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": 1, "origin_warehouse_id": 1, "shipment_date": d("2024-01-01")}])
    e = frame(
        spark,
        schemas.DELIVERY_EVENTS,
        [{"event_id": 1, "shipment_id": 1, "eventType": "failed", "delay_reason": "none"},
         {"event_id": 2, "shipment_id": 1, "eventType": "failed", "delay_reason": None},
         {"event_id": 3, "shipment_id": 9, "eventType": "failed", "delay_reason": "weather"}],
    )
    got = {r["delay_reason"]: (r["failed_count"], r["pct_of_failures"]) for r in rows(delivery.failure_reasons(e, s))}
    assert got == {"none": (1, 50.0), None: (1, 50.0)}


def test_warehouse_utilization_edge_sites(spark):
    w = warehouses(spark, [{"warehouse_id": 1, "capacitySqft": 1000}, {"warehouse_id": 2}, {"warehouse_id": 3, "capacitySqft": 0}, {"warehouse_id": 4}])
    p = frame(spark, schemas.PRODUCTS, [{"product_id": 1, "sku": "A", "product_name": "a", "productCategory": "toys", "weightKg": money("2.00")}])
    inv = frame(
        spark,
        schemas.INVENTORY,
        [{"inventory_id": 1, "warehouse_id": 2, "product_id": 1, "quantity_on_hand": None},
         {"inventory_id": 2, "warehouse_id": 3, "product_id": 1, "quantity_on_hand": 5},
         {"inventory_id": 3, "warehouse_id": 4, "product_id": 99, "quantity_on_hand": 10}],
    )
    got = {r["warehouse_id"]: r for r in rows(stock.warehouse_utilization(w, inv, p))}
    assert set(got) == {1, 3, 4}
    assert (got[1]["total_units"], got[1]["total_weight_kg"], got[1]["utilization_flag"]) == (0, 0.0, "Under-utilized")
    assert got[3]["weight_per_sqft"] is None and got[3]["utilization_flag"] == "Normal"
    assert (got[4]["total_units"], got[4]["total_weight_kg"], got[4]["unique_products"]) == (10, 0.0, 1)
    (summary,) = [r for r in rows(stock.warehouse_type_summary(w.filter("warehouse_id = 4"), inv, p))]
    assert summary["avg_units_stored"] == 0.0


def test_inventory_turnover_example(spark):
    p = frame(spark, schemas.PRODUCTS, [{"product_id": i, "sku": str(i), "product_name": "x", "productCategory": "toys"} for i in (1, 2)])
    items = frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": 1, "shipment_id": 1, "product_id": 1, "quantity": 10}, {"shipment_item_id": 2, "shipment_id": 1, "product_id": 2, "quantity": 5}])
    inv = frame(spark, schemas.INVENTORY, [{"inventory_id": 1, "warehouse_id": 1, "product_id": 1, "quantity_on_hand": 2}, {"inventory_id": 2, "warehouse_id": 1, "product_id": 1, "quantity_on_hand": 4}])
    (r,) = rows(stock.inventory_turnover(p, items, inv))
    assert (r["avg_inventory"], r["avg_shipped"], r["turnover_ratio"]) == (3.0, 7.5, 5.0)


def test_stockout_frequency_example(spark):
    w = warehouses(spark, [{"warehouse_id": 1}])
    p = frame(spark, schemas.PRODUCTS, [{"product_id": 1, "sku": "A", "product_name": "a", "productCategory": "toys"}])
    inv = frame(spark, schemas.INVENTORY, [{"inventory_id": i, "warehouse_id": 1, "product_id": 1, "quantity_on_hand": q} for i, q in enumerate([-1, 0, 5, None])])
    (r,) = rows(stock.stockout_frequency(inv, p, w))
    assert (r["inventory_records"], r["stockout_count"], r["negative_inventory"], r["stockout_pct"]) == (3, 2, 1, 66.67)


def test_monthly_cost_exact_mean_and_median(spark):
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d("2024-03-05"), "shipment_cost": money(c)} for i, c in enumerate(["1.01", "1.02"])])
    (r,) = rows(costs.monthly_cost(s))
    assert (r["avg_cost"], r["median_cost"], r["total_cost_sum"]) == (1.02, 1.02, Decimal("2.03"))


def test_fulfillment_percentiles_example(spark):
    o = frame(spark, schemas.ORDERS, [{"order_id": 1, "customer_id": 1, "order_date": d("2024-01-01"), "orderPriority": "express"}])
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d("2024-01-01"), "actual_delivery": a, "shipment_status": "delivered"}
                                        for i, a in enumerate(["2024-01-02", "2024-01-02", "2024-01-02", "2024-01-05"])])
    links = frame(spark, schemas.ORDER_SHIPMENTS, [{"order_shipment_id": i, "order_id": 1, "shipment_id": i} for i in range(4)])
    c = frame(spark, schemas.CUSTOMERS, [{"customer_id": 1, "customer_name": "n", "customerType": "B2B", "country": "A"}])
    (r,) = rows(orders.fulfillment_time(o, links, s, c))
    assert (r["order_count"], r["avg_fulfillment_days"], r["median_days"], r["p95_days"], r["min_days"], r["max_days"]) == (4, 1.8, 1.0, 3.6, 1, 4)


def test_volume_by_customer_type_keeps_customers_without_orders(spark):
    c = frame(spark, schemas.CUSTOMERS, [{"customer_id": 1, "customer_name": "n", "customerType": "B2C", "country": "A"}])
    o = frame(spark, schemas.ORDERS, [{"order_id": 1, "customer_id": 9, "order_date": d("2024-01-01"), "total_amount": money("5.00")}])
    (r,) = rows(orders.volume_by_customer_type(c, o))
    assert (r["customer_count"], r["total_orders"], r["avg_order_value"], r["total_revenue"]) == (1, 0, None, None)


def _weights_case(spark):
    p = frame(spark, schemas.PRODUCTS, [{"product_id": 1, "sku": "A", "product_name": "a", "productCategory": "toys", "weightKg": money("10.00")}])
    items = frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": i, "shipment_id": i, "product_id": 1, "quantity": 10} for i in range(4)])
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d("2024-01-01"), "totalWeight": money(w)} for i, w in enumerate(["101", "110", "115", "116"])])
    return s, items, p


def test_weight_mismatch_tolerances(spark):
    s, items, p = _weights_case(spark)
    assert rows(quality.dq_weight_mismatch(s, items, p))[0]["mismatch_count"] == 1
    assert rows(validation.validate_weight_mismatch(s, items, p))[0]["mismatched_count"] == 3


def test_duplicate_sku_definitions_differ(spark):
    p = frame(spark, schemas.PRODUCTS, [{"product_id": i, "sku": s, "product_name": "x", "productCategory": "toys"} for i, s in enumerate("AAABC")])
    dq = rows(quality.dq_duplicate_skus(p))[0]
    v = rows(validation.validate_duplicate_skus(p))[0]
    assert (dq["duplicate_sku_count"], dq["duplicate_pct"]) == (2, 40.0)
    assert (v["duplicate_sku_count"], v["duplicate_pct"]) == (1, 33.33)


def test_impossible_dates_blank_handling(spark):
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d("2024-01-10"), "actual_delivery": a} for i, a in enumerate(["", None, "2024-01-01", "2024-01-11"])])
    v = rows(validation.validate_impossible_dates(s))[0]
    assert (v["impossible_count"], v["total_with_actual"], v["impossible_pct"]) == (1, 2, 50.0)
    dq = rows(quality.dq_impossible_dates(s))[0]
    assert (dq["impossible_count"], dq["total_with_actual"]) == (1, 3)


def test_gate_turns_null_rate_into_zero(spark, data_dir):
    import os

    from freightlens.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    inv = t.inventory.withColumn("quantity_on_hand", F.lit(None).cast("int"))
    gate = {r["name"]: r for r in rows(validation.quality_gate(t.orders, inv, t.shipments, t.products, t.shipment_items, t.delivery_events))}
    neg = gate["Negative inventory"]
    assert (neg["value"], neg["passed"]) == (0.0, False)


def test_repair_integer_text(spark):
    df = spark.createDataFrame([("181.0",), ("-7.0",), ("1.05",), ("1.00",), (None,), ("x.0",)], "v string")
    assert [r.v for r in repair_integer_text(df, ["v"]).collect()] == ["181", "-7", "1.05", "1.00", None, "x.0"]


def test_backfill_weight_orphans_and_empty(spark):
    p = frame(spark, schemas.PRODUCTS, [{"product_id": 1, "sku": "A", "product_name": "a", "productCategory": "toys", "weightKg": money("1.25")}])
    items = frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": 1, "shipment_id": 1, "product_id": 99, "quantity": 3}, {"shipment_item_id": 2, "shipment_id": 3, "product_id": 1, "quantity": 3}])
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d("2024-01-01")} for i in (1, 2, 3)])
    got = {r["shipment_id"]: r["totalWeight"] for r in rows(derive.backfill_shipment_weight(s, items, p))}
    assert got == {1: Decimal("0.00"), 2: None, 3: Decimal("3.75")}


def test_estimate_delivery_rounds_half_to_even(spark):
    w = warehouses(spark, [{"warehouse_id": 1, "country": "A"}, {"warehouse_id": 2, "country": "B"}])
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": 1, "origin_warehouse_id": 1, "shipment_date": d("2024-01-01")},
                                         {"shipment_id": 2, "origin_warehouse_id": 1, "dest_warehouse_id": 2, "shipment_date": d("2024-01-01")}])
    got = {r["shipment_id"]: r["transit_days"] for r in rows(derive.estimate_delivery(s, w, F.lit(5), F.lit(False)))}
    assert got == {1: 6, 2: 16}
    half = {r["shipment_id"]: r["transit_days"] for r in rows(derive.estimate_delivery(s.filter("shipment_id = 1"), w, F.lit(5), F.lit(True)))}
    assert half == {1: 5}


def test_format_labels_title_cases_letter_runs(spark):
    w = warehouses(spark, [{"warehouse_id": 3, "city": "Westford", "warehouse_type": "micro-fulfillment"}, {"warehouse_id": 1234, "city": "X", "warehouse_type": "HUB"}])
    p = frame(spark, schemas.PRODUCTS, [{"product_id": 123456, "sku": "s", "product_name": "n", "productCategory": "toys"}, {"product_id": 7, "sku": "s", "product_name": "n", "productCategory": "garden"}])
    got = {(r["entity"], r["id"]): r["label"] for r in rows(derive.format_labels(w, p))}
    assert got == {("warehouse", 3): "Westford Micro-Fulfillment WH-003", ("warehouse", 1234): "X Hub WH-1234", ("product", 123456): "TOY-23456", ("product", 7): None}


def test_classify_stock_undecidable_is_null(spark):
    inv = frame(spark, schemas.INVENTORY, [{"inventory_id": i, "warehouse_id": 1, "product_id": 1, "quantity_on_hand": q, "reorder_level": r}
                                           for i, (q, r) in enumerate([(0, None), (5, None), (5, 10), (10, 10), (None, 3), (-2, 5)])])
    assert [r["stock_class"] for r in sorted(rows(derive.classify_stock(inv)), key=lambda r: r["inventory_id"])] == [
        "out_of_stock", None, "low_stock", "in_stock", None, "out_of_stock"]


def test_parse_dates_rejects_malformed_text(spark):
    from freightlens.functions.dates import parse_date, parse_timestamp

    texts = ["2023-02-28", "2023-02-30", " 2023-02-28", "2023-02-28\n", "28/02/2023", "20230228", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(parse_date("t")).collect()] == [True] + [False] * 7
    ts = spark.createDataFrame([("2024-05-21 02:34:38",), ("2024-05-21T02:34:38Z",), ("2024-05-21 24:00:00",), ("2024-05-21 10:00:60",)], "t string")
    assert [r[0] is not None for r in ts.select(parse_timestamp("t")).collect()] == [True, False, False, False]


def test_check_constraints_counts_each_kind(spark):
    from freightlens.sources.constraints import check_constraints

    w = frame(
        spark,
        schemas.WAREHOUSES,
        [
            {"warehouse_id": 1, "warehouse_name": "a", "warehouse_type": "hub", "country": "A", "city": "C", "region": "R", "capacitySqft": 1},
            {"warehouse_id": 1, "warehouse_name": "b", "warehouse_type": "hub", "country": "A", "city": "C", "region": "R", "capacitySqft": 1},
            {"warehouse_id": None, "warehouse_name": "c", "warehouse_type": "hub", "country": "A", "city": "C", "region": "R", "capacitySqft": 1},
            {"warehouse_id": 4, "warehouse_name": "x" * 101, "warehouse_type": "hub", "country": "A", "city": None, "region": "R", "capacitySqft": 1},
        ],
    )
    r = rows(check_constraints(w, schemas.WAREHOUSES))[0]
    # 4 rows - 2 distinct keys + 1 NULL key; NULL key and NULL city are NOT NULL violations.
    assert (r["key_violations"], r["not_null_violations"], r["length_violations"], r["valid"]) == (3, 2, 1, False)


def test_link_by_rank_single_order_takes_first_shipment(spark):
    o = frame(spark, schemas.ORDERS, [{"order_id": 5, "customer_id": 1, "order_date": d("2024-01-05"), "order_status": "shipped"},
                                      {"order_id": 6, "customer_id": 1, "order_date": d("2024-01-01"), "order_status": "cancelled"}])
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d(f"2024-01-0{i}")} for i in (3, 1, 2)])
    (r,) = rows(derive.link_by_rank(o, s))
    assert r["order_id"] == 5 and r["shipment_id"] == 1
    assert d("2024-01-01") <= r["fulfillment_date"] < d("2024-01-05")


def test_throughput_weights_zero_capacity_and_unlisted_type(spark):
    w = warehouses(spark, [{"warehouse_id": 1, "capacitySqft": 300}, {"warehouse_id": 2, "capacitySqft": 0},
                           {"warehouse_id": 3, "warehouse_type": "regional", "capacitySqft": 50}, {"warehouse_id": 4, "warehouse_type": "depot", "capacitySqft": 90}])
    got = {r["warehouse_id"]: r["throughput_weight"] for r in rows(derive.throughput_weights(w))}
    assert got[2] == 0.0 and got[4] == 0.0
    assert abs(got[1] - 0.6 / 0.9) < 1e-12 and abs(got[3] - 0.3 / 0.9) < 1e-12


def test_price_shipments_factors_and_surcharge(spark):
    w = warehouses(spark, [{"warehouse_id": 1, "country": "A"}, {"warehouse_id": 2, "country": "B"}])
    base = {"origin_warehouse_id": 1, "shipment_date": d("2024-01-01")}
    s = frame(spark, schemas.SHIPMENTS, [
        {**base, "shipment_id": 1, "carrier": "AeroParcel", "totalWeight": money("10.00"), "dest_warehouse_id": 2},
        {**base, "shipment_id": 2, "carrier": "DeltaLink", "totalWeight": money("3.33")},
        {**base, "shipment_id": 3, "carrier": None, "totalWeight": money("1.01"), "dest_warehouse_id": 99},
        {**base, "shipment_id": 4, "carrier": "UniFreight", "totalWeight": None},
    ])
    got = {r["shipment_id"]: r["priced_cost"] for r in rows(derive.price_shipments(s, w))}
    assert got == {1: Decimal("54.00"), 2: Decimal("9.57"), 3: Decimal("2.53"), 4: None}


def test_assign_reorder_level_defaults_and_offset(spark):
    p = frame(spark, schemas.PRODUCTS, [{"product_id": 1, "sku": "s", "product_name": "n", "productCategory": "food"},
                                        {"product_id": 2, "sku": "s", "product_name": "n", "productCategory": "garden"}])
    inv = frame(spark, schemas.INVENTORY, [{"inventory_id": i, "warehouse_id": 1, "product_id": pid} for i, pid in ((1, 1), (2, 2), (3, 9))])
    got = {r["inventory_id"]: r["assigned_reorder_level"] for r in rows(derive.assign_reorder_level(inv, p))}
    assert got == {1: 200, 2: 100, 3: 100}
    shifted = {r["inventory_id"]: r["assigned_reorder_level"] for r in rows(derive.assign_reorder_level(inv, p, offset=F.lit(-5)))}
    assert shifted == {1: 195, 2: 95, 3: 95}


def test_delay_rules_first_match_wins(spark):
    e = frame(spark, schemas.DELIVERY_EVENTS, [
        {"event_id": 1, "shipment_id": 1, "eventType": "failed", "event_timestamp": "2024-12-05 10:00:00"},
        {"event_id": 2, "shipment_id": 1, "eventType": "failed", "event_timestamp": "2024-11-05 10:00:00"},
        {"event_id": 3, "shipment_id": 1, "eventType": "failed", "event_timestamp": "bad"},
        {"event_id": 4, "shipment_id": 1, "eventType": "picked", "event_timestamp": "2024-06-05 10:00:00"},
    ])
    zero = {rule: F.lit(0) for rule in derive.DEFAULT_DELAY_CHANCES}
    got = {r["event_id"]: r["derived_reason"] for r in rows(derive.label_delay_reasons(e, zero))}
    assert got == {1: "weather", 2: "capacity", 3: "customs", 4: "customs"}
    no_customs = {**zero, "customs": F.lit(99)}
    got = {r["event_id"]: r["derived_reason"] for r in rows(derive.label_delay_reasons(e, no_customs))}
    assert got == {1: "weather", 2: "capacity", 3: "address_issue", 4: "none"}


def test_injectors_with_a_zero_quota_change_nothing(spark):
    from freightlens.operators import sampling

    df = spark.createDataFrame([(i, f"v{i}") for i in range(1, 20)], "k long, v string")
    assert sampling.inject_nulls(df, "k", "v", "0.04").exceptAll(df).count() == 0
    assert sampling.sample_exact(df, "k", "0").count() == 0
    assert sampling.drop_children(df, "k", "0.05").count() == 19
