"""Clean copies pass the checks that their originals fail, and every fault is listed once."""

import os

import pytest
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.plans import mending, quality
from freightlens.tables import Tables, read_table
from tests.frames import d, frame, money

# Check, its count of faulty rows, and whether the copies are free of them.
CHECKS = [
    ("dq_orphan_products", "orphaned_count", True),
    ("dq_impossible_dates", "impossible_count", True),
    ("dq_past_requested_dates", "past_date_count", True),
    ("dq_negative_inventory", "negative_count", True),
    ("dq_weight_mismatch", "mismatch_count", True),
    ("dq_missing_events", "missing_count", False),
    ("dq_duplicate_skus", "duplicate_sku_count", False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listed_faults_equal_the_checks_and_are_gone_from_the_copies(spark, data_dir, scratch, scale):
    root, out = os.path.join(data_dir, scale), f"{scratch}/out"
    faults = mending.mend_tables(spark, root, out)
    assert faults.count() == faults.select("table_name", "row_id", "fault").distinct().count()
    listed = {r.fault: r["count"] for r in faults.groupBy("fault").count().collect()}
    for check, count, cleaned in CHECKS:
        assert listed.get(check, 0) == getattr(quality, check)(spark, root).first()[count], check
        if cleaned:
            assert getattr(quality, check)(spark, out).first()[count] == 0, check
    events = Tables(spark, root).delivery_events
    assert listed.get("repeated_events", 0) == events.groupBy("event_id").count().filter("count > 1").count()
    assert Tables(spark, out).delivery_events.count() == events.select("event_id").distinct().count()
    lines = [Tables(spark, root).shipment_items, Tables(spark, out).shipment_items, spark.read.parquet(f"{out}/{mending.REMOVED_LINES}")]
    assert lines[1].unionByName(lines[2]).exceptAll(lines[0]).isEmpty() and lines[1].count() + lines[2].count() == lines[0].count()


def test_only_faulty_values_change(spark, scratch):
    root = f"{scratch}/in"
    trips = [
        {"shipment_id": 1, "shipment_date": d("2024-01-10"), "actual_delivery": "2024-01-09", "totalWeight": money("3.00")},
        {"shipment_id": 2, "shipment_date": d("2024-01-10"), "actual_delivery": "soon", "totalWeight": money("9.00")},
        {"shipment_id": 3, "shipment_date": d("2024-01-10"), "carrier": "X"},
    ]
    lines = [{"shipment_item_id": i, "shipment_id": s, "product_id": p, "quantity": 2} for i, (s, p) in enumerate([(1, 5), (2, 5), (2, 6)])]
    held = [
        (schemas.SHIPMENTS, trips), (schemas.SHIPMENT_ITEMS, lines), (schemas.PRODUCTS, [{"product_id": 5, "sku": "a", "weightKg": money("1.50")}]),
        (schemas.DELIVERY_EVENTS, [{"event_id": 1, "shipment_id": 1}] * 3 + [{"event_id": 2, "shipment_id": 2}]), (schemas.INVENTORY, []), (schemas.ORDERS, []),
    ]
    for spec, rows in held:
        frame(spark, spec, rows).write.parquet(f"{root}/{spec.name}.parquet")
    faults = mending.mend_tables(spark, root, f"{scratch}/out")
    assert sorted(map(tuple, faults.collect())) == [
        ("delivery_events", 1, "repeated_events", "removed"), ("shipment_items", 2, "dq_orphan_products", "removed"), ("shipments", 1, "dq_impossible_dates", "emptied"),
        ("shipments", 2, "dq_weight_mismatch", "replaced"), ("shipments", 3, "dq_missing_events", "kept"),
    ]
    want = [{**trips[0], "actual_delivery": None}, {**trips[1], "totalWeight": money("3.00")}, trips[2]]
    assert read_table(spark, f"{scratch}/out", "shipments").orderBy("shipment_id").collect() == frame(spark, schemas.SHIPMENTS, want).orderBy(F.col("shipment_id")).collect()
