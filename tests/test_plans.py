"""Physical plans stay on the JVM, prune their scans and avoid pairwise joins."""

import os
import re

import pytest

from freightlens.operators import tracking
from tests.jobs import MODULES, job

WRITERS = {"write_csv_table", "export_dataset_csv", "refresh_shipment_weights", "publish_analysis_reports", "run_quality_gate", "defect_injection_audit"}
QUERIES = sorted(
    name
    for module in MODULES
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
    and name not in WRITERS and name not in {"report_tables", "quality_run", "refreshed_shipments", "GateRun"}
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_pairwise_join(spark, data_dir, name):
    df = job(name)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = job("on_time_delivery")(spark, os.path.join(data_dir, "sf0.001"))
    text = formatted(spark, df)
    assert "EqualTo(shipment_status,delivered)" in text and "IsNotNull(estimated_delivery)" in text
    assert "ReadSchema: struct<shipment_date:date,estimated_delivery:date,actual_delivery:string,shipment_status:string>" in text


def test_late_events_get_partitions_by_their_rows(spark, monkeypatch):
    """Ids and times compress so well that partitions of a size in bytes would hold ever more rows."""
    monkeypatch.setattr(tracking, "TASK_ROWS", 100)
    at = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, id)"
    events = spark.range(1000).selectExpr("id AS event_id", "id % 50 AS shipment_id", f"date_format({at}, 'yyyy-MM-dd HH:mm:ss') AS event_timestamp")
    # Received in the reverse order, so all but the last event of a shipment are late.
    receipts = spark.range(1000).selectExpr("1000 - id AS receipt_id", "id AS event_id", f"{at} + INTERVAL 1 HOUR AS received_at")
    report = tracking.late_tracking_events(events, receipts)
    text = plan_text(report)
    for key in ("event_id", "shipment_id"):
        assert re.search(rf"hashpartitioning\({key}#\d+L, 21\)", text), key
    assert [(r.events, r.late_events, r.median_delay_minutes) for r in report.collect()] == [(1000, 950, 60.0)]
