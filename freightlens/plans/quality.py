"""Quality dashboard and validation jobs over a dataset folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import quality, validation
from freightlens.tables import Tables, read_table


def report_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine tables keyed by report name (``orders`` for ``customer_orders``)."""
    t = Tables(spark, root)
    return {name: getattr(t, "orders" if name == "orders" else name) for name in validation.VALIDATION_ORDER}


def _stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine tables keyed by report name, without those that the folder lacks."""
    found = {}
    for name in validation.VALIDATION_ORDER:
        try:
            found[name] = read_table(spark, root, name)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def dq_orphan_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.dq_orphan_products(t.shipment_items, t.products)


def dq_weight_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.dq_weight_mismatch(t.shipments, t.shipment_items, t.products)


def dq_impossible_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_impossible_dates(Tables(spark, root).shipments)


def dq_missing_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.dq_missing_events(t.shipments, t.delivery_events)


def dq_past_requested_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_past_requested_dates(Tables(spark, root).orders)


def dq_negative_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_negative_inventory(Tables(spark, root).inventory)


def dq_duplicate_skus(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicate_skus(Tables(spark, root).products)


def dq_null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.dq_null_profile(t.orders, t.shipments, t.inventory)


def dq_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.dq_summary(t.shipment_items, t.products, t.shipments, t.delivery_events, t.orders, t.inventory)


def validate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_row_counts(report_tables(spark, root))


def validate_null_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.validate_null_rates(t.orders, t.inventory, t.shipments)


def validate_duplicate_skus(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_duplicate_skus(Tables(spark, root).products)


def validate_orphan_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.validate_orphan_products(t.shipment_items, t.products)


def validate_impossible_dates(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_impossible_dates(Tables(spark, root).shipments)


def validate_missing_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.validate_missing_events(t.shipments, t.delivery_events)


def validate_weight_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.validate_weight_mismatch(t.shipments, t.shipment_items, t.products)


def validate_negative_inventory(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_negative_inventory(Tables(spark, root).inventory)


def validate_past_requested_dates(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_past_requested_dates(Tables(spark, root).orders)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.quality_gate(t.orders, t.inventory, t.shipments, t.products, t.shipment_items, t.delivery_events)


def quality_gate_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation.quality_gate_summary(quality_gate(spark, root))


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.reconcile_row_counts(spark, _stored_tables(spark, root))
