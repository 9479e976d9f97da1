"""CSV round trips, dataset loads and streaming restarts."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.sources import csv, snapshots
from freightlens.sources.constraints import check_all
from freightlens.sources.dataset import export_dataset, load_dataset, load_violations
from freightlens.streaming import failures, ingest
from freightlens.tables import Tables
from tests.frames import frame


def test_csv_round_trip_keeps_text_byte_for_byte(spark, scratch):
    # Made-up awkward values: quotes, separators, line breaks, padding, blanks and non-ASCII text.
    texts = ['a,"b"', "line\nbreak", "x\r\ny", " lead", "trail ", "", None, "ünï", '"', "\\N"]
    rows = [
        {"order_id": i, "customer_id": 1, "order_date": dt.date(2024, 1, 1), "orderPriority": t, "requested_delivery_date": t,
         "total_amount": Decimal("12.30") if i % 2 else None}
        for i, t in enumerate(texts)
    ]
    df = frame(spark, schemas.ORDERS, rows)
    path = os.path.join(scratch, "orders")
    csv.write_csv_table(df.select(*reversed(df.columns)), path)
    back = csv.read_csv_table(spark, path, schemas.ORDERS)
    assert back.columns == schemas.ORDERS.column_names
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")), "rb") as fh:
        head = fh.read()
    assert head.startswith(b"total_amount,") and b"\r\n" not in head.split(b"\n", 1)[0]


def test_write_csv_append_keeps_earlier_files(spark, scratch):
    path = os.path.join(scratch, "events")
    first = spark.createDataFrame([(1, "a"), (1, "a")], "event_id long, location string")
    csv.write_csv_table(first, path)
    csv.write_csv_table(spark.createDataFrame([(2, None)], "event_id long, location string"), path, mode="append")
    back = sorted((r.event_id, r.location) for r in csv.read_csv_text(spark, path).collect())
    assert back == [("1", "a"), ("1", "a"), ("2", None)]
    csv.write_csv_table(first.limit(1), path, mode="overwrite")
    assert csv.read_csv_text(spark, path).count() == 1


def test_apply_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([(1, 2, dt.date(2024, 1, 1), None)], "order_id long, customer_id long, order_date date, order_status string")
    out = csv.apply_defaults(df, schemas.ORDERS).first()
    assert out.order_status is None and out.total_amount is None
    out2 = csv.apply_defaults(df.drop("order_status"), schemas.ORDERS).first()
    assert out2.order_status == "processing"
    items = spark.createDataFrame([(1, 1, 1)], "shipment_item_id long, shipment_id long, product_id long")
    assert csv.apply_defaults(items, schemas.SHIPMENT_ITEMS).first().quantity == 1


def test_export_then_load_reproduces_tables(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    tables = t.all()
    tables["products"] = tables["products"].withColumn("product_name", F.substring("product_name", 1, 150))
    exported = {r.table_name: r.rows_written for r in export_dataset(tables, os.path.join(scratch, "csv")).collect()}
    assert exported["orders"] == tables["customer_orders"].count()
    report = {r.table_name: r for r in load_dataset(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "typed")).collect()}
    tables["delivery_events"] = tables["delivery_events"].distinct()
    valid = {r.table_name: r.valid for r in check_all(tables, list(schemas.TABLES)).collect()}
    assert report["delivery_events"].rows_read == exported["delivery_events"] > report["delivery_events"].rows_loaded
    assert {n: r.status for n, r in report.items() if n != "TOTAL"} == {n: "LOADED" if v else "REJECTED" for n, v in valid.items()}
    loaded = Tables(spark, os.path.join(scratch, "typed"))
    for name, df in tables.items():
        if not valid[schemas.spec(name).report_name]:
            continue
        back = getattr(loaded, name)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_load_rejects_violations_and_loads_missing_as_empty(spark, scratch):
    src = os.path.join(scratch, "csv")
    w = spark.createDataFrame([(1, "a"), (1, "b")], "warehouse_id long, warehouse_name string")
    csv.write_csv_table(w, os.path.join(src, "warehouses"))
    report = {r.table_name: r for r in load_dataset(spark, src, os.path.join(scratch, "typed"), (schemas.WAREHOUSES, schemas.PRODUCTS)).collect()}
    assert (report["warehouses"].status, report["warehouses"].rows_loaded) == ("REJECTED", 0)
    assert (report["products"].status, report["products"].rows_read) == ("LOADED", 0)
    assert report["TOTAL"].rows_read == 2


def test_snapshots_switch_versions(spark, scratch):
    table = os.path.join(scratch, "snap")
    snapshots.publish(spark.range(3), table)
    snapshots.publish(spark.range(5), table)
    assert snapshots.read_latest(spark, table).count() == 5


def test_rejected_load_keeps_the_previous_table(spark, scratch):
    src, typed = os.path.join(scratch, "csv"), os.path.join(scratch, "typed")
    row = {"event_id": 1, "shipment_id": 7, "eventType": "failed"}
    csv.write_csv_table(frame(spark, schemas.DELIVERY_EVENTS, [row, row]), os.path.join(src, "delivery_events"))
    first = load_dataset(spark, src, typed, (schemas.DELIVERY_EVENTS,)).first()
    assert (first.rows_read, first.rows_loaded, first.status) == (2, 1, "LOADED")
    csv.write_csv_table(frame(spark, schemas.DELIVERY_EVENTS, [row, {**row, "shipment_id": 8}]), os.path.join(src, "delivery_events"))
    assert load_dataset(spark, src, typed, (schemas.DELIVERY_EVENTS,)).first().status == "REJECTED"
    assert [r.shipment_id for r in Tables(spark, typed).delivery_events.collect()] == [7]


def test_load_violations_names_one_kind_per_value(spark, scratch):
    # Made-up faults: each value below breaks exactly one rule.
    good = ("1", "5", "2024-01-01", "9.50", "express")
    rows = [good, good, ("2", "x", "2023-02-30", "12345678901.00", "p" * 21), ("3", None, "2024-01-01", "-0.5", None), (None, "99999999999999999999", "", "1", None)]
    text = spark.createDataFrame(rows, "order_id string, customer_id string, order_date string, total_amount string, orderPriority string")
    csv.write_csv_table(text, os.path.join(scratch, "orders"))
    found = {(r.table_name, r.column_name, r.kind): r.violations for r in load_violations(spark, scratch).collect()}
    assert found == {
        ("orders", "order_id", "key"): 1,
        ("orders", "order_id", "null"): 1,
        ("orders", "customer_id", "type"): 1,
        ("orders", "customer_id", "null"): 1,
        ("orders", "customer_id", "precision"): 1,
        ("orders", "order_date", "type"): 2,
        ("orders", "total_amount", "precision"): 1,
        ("orders", "orderPriority", "length"): 1,
    }


def test_streams_count_each_event_once_across_restarts(spark, data_dir, scratch):
    events = Tables(spark, os.path.join(data_dir, "sf0.001")).delivery_events
    shipments = Tables(spark, os.path.join(data_dir, "sf0.001")).shipments
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    out, ckpt2 = os.path.join(scratch, "fail"), os.path.join(scratch, "fail_ckpt")
    half = F.pmod(F.xxhash64("event_id"), F.lit(2))
    for part in (events.filter(half == 0), events.filter(half == 1), events.filter(half == 0)):
        part.write.mode("append").parquet(landing)
        ingest.run_ingest(spark, landing, table, ckpt)
        failures.stream_failures(spark, landing, out, ckpt2).awaitTermination()
    got = ingest.read_event_table(spark, table)
    assert got.count() == events.select("event_id").distinct().count() == got.select("event_id").distinct().count()
    from freightlens.operators.delivery import failure_reasons

    assert set(map(tuple, failures.failure_reasons_report(spark, shipments, out).collect())) == set(map(tuple, failure_reasons(events, shipments).collect()))


def test_refresh_is_idempotent_and_keeps_other_columns(spark, data_dir, scratch):
    from freightlens.plans import operations, quality

    root = os.path.join(data_dir, "sf0.001")
    copy = os.path.join(scratch, "dataset")
    for name in ("shipments", "shipment_items", "products"):
        getattr(Tables(spark, root), name).write.parquet(os.path.join(copy, f"{name}.parquet"))
    first = operations.refresh_shipment_weights(spark, copy, copy)
    second = operations.refresh_shipment_weights(spark, copy, copy)
    # Reports over the folder now read the new weights.
    assert quality.dq_weight_mismatch(spark, copy).first().mismatch_count == 0
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    stored = Tables(spark, root).shipments
    assert first.columns == stored.columns
    assert first.drop("totalWeight").exceptAll(stored.drop("totalWeight")).count() == 0


def test_monthly_failure_stream_matches_batch_after_restarts(spark, data_dir, scratch):
    from freightlens.operators.delivery import monthly_failure_rate

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    events, shipments = t.delivery_events, t.shipments
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "months", "ckpt"))
    third = F.pmod(F.xxhash64("event_id"), F.lit(3))
    for part in (events.filter(third == 0), events.filter(third == 1), events.filter(third != 1)):
        part.write.mode("append").parquet(landing)
        failures.stream_failures(spark, landing, out, ckpt, once_per="shipment_id").awaitTermination()
    got = set(map(tuple, failures.monthly_failure_rate_report(spark, shipments, out).collect()))
    assert got == set(map(tuple, monthly_failure_rate(shipments, events).collect()))
