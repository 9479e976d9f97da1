"""Data-quality dashboard: one labelled row per defect, with its target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators import checks
from freightlens.operators.checks import rate


def dq_orphan_products(shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of shipment lines whose product is not in the catalogue."""
    c = checks.orphan_counts(shipment_items, "product_id", products, "product_id")
    return c.select(
        F.lit("Orphaned Product IDs in shipment_items").alias("issue"),
        F.col("total").alias("total_items"),
        F.col("orphaned").alias("orphaned_count"),
        rate("orphaned", "total").alias("orphaned_pct"),
        F.lit("8-10%").alias("target"),
    )


def dq_weight_mismatch(shipments: DataFrame, shipment_items: DataFrame, products: DataFrame, tolerance: str = "0.15") -> DataFrame:
    """Share of shipments whose declared weight is off its lines' weight by more than 15%."""
    c = checks.weight_mismatch_counts(shipments, shipment_items, products, tolerance, strict=False)
    return c.select(
        F.lit("Weight Mismatches in shipments").alias("issue"),
        F.col("total").alias("total_checked"),
        F.col("mismatched").alias("mismatch_count"),
        rate("mismatched", "total").alias("mismatch_pct"),
        F.lit("10%").alias("target"),
    )


def dq_impossible_dates(shipments: DataFrame) -> DataFrame:
    """Share of recorded actual deliveries (any text) that precede the shipment date."""
    c = checks.date_order_counts(shipments, "actual_delivery", "shipment_date", exclude_blank=False)
    return c.select(
        F.lit("Impossible Delivery Dates").alias("issue"),
        F.col("total").alias("total_with_actual"),
        F.col("before").alias("impossible_count"),
        rate("before", "total").alias("impossible_pct"),
        F.lit("5%").alias("target"),
    )


def dq_missing_events(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Share of shipments without any tracking event."""
    c = checks.childless_counts(shipments, "shipment_id", delivery_events, "shipment_id")
    return c.select(
        F.lit("Shipments Missing Delivery Events").alias("issue"),
        F.col("total").alias("total_shipments"),
        F.col("missing").alias("missing_count"),
        rate("missing", "total").alias("missing_pct"),
        F.lit("15%").alias("target"),
    )


def dq_past_requested_dates(orders: DataFrame) -> DataFrame:
    """Share of requested delivery dates (any text) before the order date."""
    c = checks.date_order_counts(orders, "requested_delivery_date", "order_date", exclude_blank=False)
    return c.select(
        F.lit("Past Requested Delivery Date").alias("issue"),
        F.col("total").alias("total_orders_checked"),
        F.col("before").alias("past_date_count"),
        rate("before", "total").alias("past_date_pct"),
        F.lit("5%").alias("target"),
    )


def dq_negative_inventory(inventory: DataFrame) -> DataFrame:
    """Share of known stock quantities below zero."""
    c = checks.negative_counts(inventory, "quantity_on_hand")
    return c.select(
        F.lit("Negative Inventory").alias("issue"),
        F.col("total").alias("total_records"),
        F.col("negative").alias("negative_count"),
        rate("negative", "total").alias("negative_pct"),
        F.lit("~3%").alias("target"),
    )


def dq_duplicate_skus(products: DataFrame) -> DataFrame:
    """Surplus product rows beyond one per distinct SKU (exact comparison)."""
    c = checks.sku_counts(products).withColumn("_dup", F.col("rows") - F.col("distinct_skus"))
    return c.select(
        F.lit("Duplicate SKUs").alias("issue"),
        F.col("rows").alias("total_products"),
        F.col("_dup").alias("duplicate_sku_count"),
        rate("_dup", "rows").alias("duplicate_pct"),
        F.lit("2%").alias("target"),
    )


NULL_PROFILE = (
    ("orders", "orderPriority"),
    ("orders", "fulfillment_warehouse_id"),
    ("shipments", "carrier"),
    ("shipments", "shipment_cost"),
    ("inventory", "quantity_on_hand"),
    ("inventory", "reorder_level"),
)


def null_profile_rows(orders: DataFrame, shipments: DataFrame, inventory: DataFrame, label) -> DataFrame:
    """``(_label, total, null_count)`` for the six critical columns, one aggregate per table."""
    frames = {"orders": orders, "shipments": shipments, "inventory": inventory}
    out = None
    for table in ("orders", "shipments", "inventory"):
        cols = [c for t, c in NULL_PROFILE if t == table]
        agg = frames[table].agg(*checks.null_aggs(cols))
        part = agg.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(label(table, c)).alias("_label"), F.col("rows").alias("total"), F.col(c).alias("null_count")) for c in cols]
                )
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def dq_null_profile(orders: DataFrame, shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """NULL counts and rates of six critical columns (blank text is not NULL)."""
    rows = null_profile_rows(orders, shipments, inventory, lambda t, c: f"Nulls in {t}.{c}")
    return rows.select(
        F.col("_label").alias("field"),
        "total",
        "null_count",
        rate("null_count", "total").alias("null_pct"),
        F.lit("3-5%").alias("target"),
    )


SUMMARY_TARGETS = (
    ("Orphaned Product IDs", "8-10%", 9),
    ("Impossible Delivery Dates", "5%", 5),
    ("Shipments Missing Events", "15%", 15),
    ("Past Requested Delivery Date", "5%", 5),
    ("Negative Inventory", "~3%", 3),
    ("Duplicate SKUs", "2%", 2),
)


def dq_summary(
    shipment_items: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
    delivery_events: DataFrame,
    orders: DataFrame,
    inventory: DataFrame,
    tolerance: str = "3",
) -> DataFrame:
    """Six defect rates against their targets: ``PASS`` within ``tolerance`` points, else ``REVIEW``."""
    rates = [
        dq_orphan_products(shipment_items, products).select(F.col("orphaned_pct").alias("actual_pct")),
        dq_impossible_dates(shipments).select(F.col("impossible_pct").alias("actual_pct")),
        dq_missing_events(shipments, delivery_events).select(F.col("missing_pct").alias("actual_pct")),
        dq_past_requested_dates(orders).select(F.col("past_date_pct").alias("actual_pct")),
        dq_negative_inventory(inventory).select(F.col("negative_pct").alias("actual_pct")),
        dq_duplicate_skus(products).select(F.col("duplicate_pct").alias("actual_pct")),
    ]
    out = None
    tol = F.lit(tolerance).cast("decimal(10,4)")
    for (issue, target, number), r in zip(SUMMARY_TARGETS, rates):
        gap = F.abs(F.col("actual_pct").cast("decimal(20,4)") - F.lit(number))
        row = r.select(
            F.lit(issue).alias("issue"),
            "actual_pct",
            F.lit(target).alias("target"),
            F.when(gap <= tol, F.lit("PASS")).otherwise(F.lit("REVIEW")).alias("status"),
        )
        out = row if out is None else out.unionByName(row)
    return out.orderBy("issue")
