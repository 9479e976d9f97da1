"""Multi-step jobs: exports, refreshes, report publishing, gate runs and audits.

Library entry points take explicit folders.  The ``(spark, root)`` job
variants write into a fresh folder under the session's checkpoint root
(:mod:`freightlens.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import accounts, approx, derive, parsing, quality, sampling, validation
from freightlens.plans import quality as quality_jobs
from freightlens.plans import reports as report_jobs
from freightlens.session import fresh_dir, parallel
from freightlens.sources.constraints import check_all
from freightlens.sources import csv
from freightlens.sources.dataset import export_dataset
from freightlens.tables import Tables, replace_table


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, NOT NULL and length violations of all nine tables."""
    return check_all(Tables(spark, root).all(), list(schemas.TABLES))


def parse_text_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parsing.shipment_and_event_dates(t.shipments, t.delivery_events)


def write_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the event feed as a CSV folder and return its rows read back as text."""
    out = fresh_dir(spark, "delivery_events_csv")
    csv.write_csv_table(Tables(spark, root).delivery_events, out, mode="overwrite")
    return csv.read_csv_text(spark, out)


def export_dataset_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine tables as CSV folders; rows written per folder."""
    return export_dataset(Tables(spark, root).all(), out_dir or fresh_dir(spark, "dataset_csv"))


def refreshed_shipments(tables: Tables) -> DataFrame:
    """The shipments table with ``totalWeight`` recomputed from its lines; other columns as stored."""
    s = tables.shipments
    weights = derive.shipped_weights(tables.shipment_items, tables.products)
    cols = [F.col("shipped_weight").cast("decimal(10,2)").alias("totalWeight") if c == "totalWeight" else F.col(c) for c in s.columns]
    return s.join(weights, "shipment_id", "left").select(*cols)


def refresh_shipment_weights(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Replace the shipments of ``target_root`` by the refreshed ones, in one step, and return them.

    Give ``root`` itself as the target to have its reports use the new weights;
    without a target a new dataset folder is made and ``root`` stays as it is.
    """
    target = target_root or fresh_dir(spark, "refreshed-dataset")
    replace_table(refreshed_shipments(Tables(spark, root)), target, "shipments")
    return Tables(spark, target).shipments


def merge_duplicate_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts opened more than once and move their orders; totals per surviving account.

    Writes ``accounts`` (every customer id with its surviving id) and
    ``customer_orders`` (all orders under surviving ids) to ``out_dir``.
    """
    out = (out_dir or fresh_dir(spark, "merged_customers")).rstrip("/")
    t = Tables(spark, root)
    accounts.surviving_accounts(t.customers).write.parquet(f"{out}/accounts")
    survivors = spark.read.parquet(f"{out}/accounts")
    accounts.reassign_orders(t.orders, survivors).write.parquet(f"{out}/customer_orders")
    return accounts.merged_account_totals(survivors, spark.read.parquet(f"{out}/customer_orders"))


BUSINESS_REPORTS = (
    "on_time_delivery",
    "delivery_time_by_route",
    "delay_reasons_by_route",
    "monthly_delay_rate",
    "failure_reasons",
    "monthly_failure_rate",
    "warehouse_utilization",
    "warehouse_type_summary",
    "inventory_turnover",
    "stockout_frequency",
    "cost_by_carrier_route",
    "monthly_cost",
    "fulfillment_time",
    "monthly_fulfillment",
    "volume_by_customer_type",
    "top_customers",
    "monthly_orders_by_type",
    "order_count_percentiles",
)

QUALITY_REPORTS = (
    "dq_orphan_products",
    "dq_weight_mismatch",
    "dq_impossible_dates",
    "dq_missing_events",
    "dq_past_requested_dates",
    "dq_negative_inventory",
    "dq_duplicate_skus",
    "dq_null_profile",
    "dq_summary",
)


def publish_analysis_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all eighteen business reports and nine quality reports, one Parquet folder each.

    Returns ``report, kind, rows, path`` per report.
    """
    out = (out_dir or fresh_dir(spark, "analysis_reports")).rstrip("/")
    work = [(name, kind, module) for kind, names, module in (("business", BUSINESS_REPORTS, report_jobs), ("quality", QUALITY_REPORTS, quality_jobs)) for name in names]

    def publish(name: str, kind: str, module):
        path = f"{out}/{name}"
        getattr(module, name)(spark, root).write.mode("overwrite").parquet(path)
        return (name, kind, spark.read.parquet(path).count(), path)

    rows = parallel(spark, [lambda n=n, k=k, m=m: publish(n, k, m) for n, k, m in work])
    return spark.createDataFrame(rows, "report string, kind string, rows bigint, path string")


@dataclass
class GateRun:
    """The outputs of one validation run."""

    reconcile: DataFrame
    gate: DataFrame
    summary: DataFrame


def quality_run(spark: SparkSession, root: str, expected: dict[str, int] | None = None, rules=validation.DEFAULT_RULES) -> GateRun:
    """Row-count reconciliation, the banded rules and their verdict for one dataset."""
    t = Tables(spark, root)
    reconcile = validation.reconcile_row_counts(spark, quality_jobs.report_tables(spark, root), expected)
    gate = validation.quality_gate(t.orders, t.inventory, t.shipments, t.products, t.shipment_items, t.delivery_events, rules)
    return GateRun(reconcile, gate, validation.quality_gate_summary(gate))


def run_quality_gate(spark: SparkSession, root: str, out_dir: str | None = None, expected: dict[str, int] | None = None) -> DataFrame:
    """Run the validation, write its three outputs, and return the rule rows.

    Failed rules do not fail the run; an unreadable table does.
    """
    out = (out_dir or fresh_dir(spark, "quality_run")).rstrip("/")
    run = quality_run(spark, root, expected)
    parallel(
        spark,
        [
            lambda: run.gate.write.mode("overwrite").parquet(f"{out}/gate"),
            lambda: run.reconcile.write.mode("overwrite").parquet(f"{out}/reconcile"),
        ],
    )
    spark.read.parquet(f"{out}/gate").transform(validation.quality_gate_summary).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/gate")


AUDIT_SEED = 42


def defect_injection_audit(spark: SparkSession, root: str, seed: int = AUDIT_SEED) -> DataFrame:
    """Plant known defects in copies of the tables and count what each check detects.

    One row per injector: ``defect, planted, detected_before, detected_after``.
    """
    t = Tables(spark, root)
    orders, inventory, items, products, events, shipments = t.orders, t.inventory, t.shipment_items, t.products, t.delivery_events, t.shipments

    def one(defect: str, planted: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        key = F.lit(defect).alias("defect")
        p = planted.select(key, F.col("planted").cast("long").alias("planted"))
        b = before.agg(F.first("c").cast("long").alias("detected_before")).select(key, "detected_before")
        a = after.agg(F.first("c").cast("long").alias("detected_after")).select(key, "detected_after")
        return p.join(b, "defect").join(a, "defect")

    def nulls_of(o: DataFrame) -> DataFrame:
        return o.agg(F.count_if(F.col("orderPriority").isNull()).alias("c"))

    o1 = sampling.inject_nulls(orders, "order_id", "orderPriority", "0.04", seed, mark="_planted")
    o2 = sampling.inject_backdated(orders, "order_id", "requested_delivery_date", "order_date", "0.05", seed, mark="_planted")
    i1 = sampling.inject_negatives(inventory, "inventory_id", "quantity_on_hand", "0.03", seed, mark="_planted")
    s1 = sampling.inject_orphans(items, "shipment_item_id", "product_id", products, "product_id", "0.09", seed, mark="_planted")
    p1 = sampling.inject_duplicate_keys(products, "product_id", "sku", "0.005", seed, mark="_planted")
    e1 = sampling.drop_children(events, "shipment_id", "0.15", seed)

    def planted(df: DataFrame) -> DataFrame:
        return df.agg(F.count_if(F.col("_planted")).alias("planted"))

    dropped = events.select("shipment_id").distinct().join(e1.select("shipment_id").distinct(), "shipment_id", "left_anti")
    rows = [
        one("inject_nulls", planted(o1), nulls_of(orders), nulls_of(o1.drop("_planted"))),
        one(
            "inject_backdated",
            planted(o2),
            quality.dq_past_requested_dates(orders).select(F.col("past_date_count").alias("c")),
            quality.dq_past_requested_dates(o2.drop("_planted")).select(F.col("past_date_count").alias("c")),
        ),
        one(
            "inject_negatives",
            planted(i1),
            quality.dq_negative_inventory(inventory).select(F.col("negative_count").alias("c")),
            quality.dq_negative_inventory(i1.drop("_planted")).select(F.col("negative_count").alias("c")),
        ),
        one(
            "inject_orphans",
            planted(s1),
            quality.dq_orphan_products(items, products).select(F.col("orphaned_count").alias("c")),
            quality.dq_orphan_products(s1.drop("_planted"), products).select(F.col("orphaned_count").alias("c")),
        ),
        one(
            "inject_duplicate_keys",
            planted(p1),
            validation.validate_duplicate_skus(products).select(F.col("duplicate_sku_count").alias("c")),
            validation.validate_duplicate_skus(p1.drop("_planted")).select(F.col("duplicate_sku_count").alias("c")),
        ),
        one(
            "drop_children",
            dropped.agg(F.count(F.lit(1)).alias("planted")),
            quality.dq_missing_events(shipments, events).select(F.col("missing_count").alias("c")),
            quality.dq_missing_events(shipments, e1).select(F.col("missing_count").alias("c")),
        ),
    ]
    collected = parallel(spark, [lambda r=r: r.first() for r in rows])
    return spark.createDataFrame([tuple(r) for r in collected], "defect string, planted bigint, detected_before bigint, detected_after bigint")


def approx_order_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_count_percentiles(Tables(spark, root).orders)


def approx_delivery_time_by_route(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx.approx_delivery_time_by_route(t.shipments, t.warehouses, t.order_shipments)


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx.approx_monthly_active_customers(t.orders, t.customers)
