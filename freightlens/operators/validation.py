"""Validation statements and the banded quality gate.

These overlap the dashboard in :mod:`freightlens.operators.quality` but
differ in columns and sometimes in meaning (a blank date text is excluded
here; duplicate SKUs are counted as repeated values rather than surplus
rows; weight mismatches use a 1% tolerance).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.operators import checks
from freightlens.operators.checks import rate
from freightlens.operators.quality import null_profile_rows
from freightlens.schemas import REFERENCE_ROW_COUNTS
from freightlens.session import parallel

# Share of the lines' weight by which a declared weight may be off.
WEIGHT_TOLERANCE = "0.01"

VALIDATION_ORDER = (
    "warehouses",
    "products",
    "customers",
    "inventory",
    "orders",
    "shipments",
    "order_shipments",
    "shipment_items",
    "delivery_events",
)


def _counts_frame(spark: SparkSession, tables: dict[str, DataFrame], names) -> DataFrame:
    """``(table_name, row_count)`` of the named tables present, counted concurrently.

    A Parquet row count reads only file footers, so nine counts are nine small
    jobs; their results are nine numbers.
    """
    present = [n for n in names if n in tables]
    counts = parallel(spark, [lambda n=n: (n, int(tables[n].count())) for n in present])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _expected_frame(spark: SparkSession, expected: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "table_name string, expected bigint")


def validate_row_counts(tables: dict[str, DataFrame], expected: dict[str, int] | None = None) -> DataFrame:
    """Row count of each table (all rows, repeats included) beside its expected count.

    ``tables`` maps report names (``orders`` for ``customer_orders``) to frames.
    """
    expected = dict(expected or REFERENCE_ROW_COUNTS)
    spark = next(iter(tables.values())).sparkSession
    counts = _counts_frame(spark, tables, [n for n in VALIDATION_ORDER if n in expected])
    # The expectations are a parameter with one row per table.
    return counts.join(F.broadcast(_expected_frame(spark, expected)), "table_name").select(
        "table_name", "row_count", "expected"
    ).orderBy("table_name")


def validate_null_rates(orders: DataFrame, inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """NULL rates of six critical columns as ``table.column`` check rows."""

    def label(table: str, column: str) -> str:
        return f'{table}."{column}"' if column == "orderPriority" else f"{table}.{column}"

    rows = null_profile_rows(orders, shipments, inventory, label)
    return rows.select(
        F.col("_label").alias("column_check"), rate("null_count", "total").alias("null_pct"), F.lit("3-5%").alias("target")
    )


def validate_duplicate_skus(products: DataFrame) -> DataFrame:
    """SKU values held by more than one row, as a share of distinct SKU values."""
    c = checks.sku_counts(products)
    return c.select(
        F.col("repeated_skus").alias("duplicate_sku_count"),
        F.col("distinct_skus").alias("total_distinct_skus"),
        rate("repeated_skus", "distinct_skus").alias("duplicate_pct"),
        F.lit("~2%").alias("target"),
    )


def validate_orphan_products(shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """Shipment lines naming unknown products, as a share of all lines."""
    c = checks.orphan_counts(shipment_items, "product_id", products, "product_id")
    return c.select(
        F.col("orphaned").alias("orphaned_count"),
        F.col("total").alias("total_items"),
        rate("orphaned", "total").alias("orphaned_pct"),
        F.lit("8-10%").alias("target"),
    )


def validate_impossible_dates(shipments: DataFrame) -> DataFrame:
    """Actual deliveries before the shipment date, over non-blank actual date texts."""
    c = checks.date_order_counts(shipments, "actual_delivery", "shipment_date", exclude_blank=True)
    return c.select(
        F.col("before").alias("impossible_count"),
        F.col("total").alias("total_with_actual"),
        rate("before", "total").alias("impossible_pct"),
        F.lit("~5%").alias("target"),
    )


def validate_missing_events(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Shipments without any tracking event, as a share of all shipments."""
    c = checks.childless_counts(shipments, "shipment_id", delivery_events, "shipment_id")
    return c.select(
        F.col("missing").alias("missing_count"),
        F.col("total").alias("total_shipments"),
        rate("missing", "total").alias("missing_pct"),
        F.lit("~15%").alias("target"),
    )


def validate_weight_mismatch(shipments: DataFrame, shipment_items: DataFrame, products: DataFrame, tolerance: str = WEIGHT_TOLERANCE) -> DataFrame:
    """Shipments whose declared weight is off the lines' weight by more than 1% (``calc > 0``)."""
    c = checks.weight_mismatch_counts(shipments, shipment_items, products, tolerance, strict=True)
    return c.select(
        F.col("mismatched").alias("mismatched_count"),
        F.col("total").alias("total_comparable"),
        rate("mismatched", "total").alias("mismatch_pct"),
        F.lit("~10%").alias("target"),
    )


def validate_negative_inventory(inventory: DataFrame) -> DataFrame:
    """Negative stock quantities as a share of known quantities."""
    c = checks.negative_counts(inventory, "quantity_on_hand")
    return c.select(
        F.col("negative").alias("negative_count"),
        F.col("total").alias("total_with_qty"),
        rate("negative", "total").alias("negative_pct"),
        F.lit("~3%").alias("target"),
    )


def validate_past_requested_dates(orders: DataFrame) -> DataFrame:
    """Requested delivery dates before the order date, over non-blank texts."""
    c = checks.date_order_counts(orders, "requested_delivery_date", "order_date", exclude_blank=True)
    return c.select(
        F.col("before").alias("past_count"),
        F.col("total").alias("total_with_rdd"),
        rate("before", "total").alias("past_rdd_pct"),
        F.lit("~5%").alias("target"),
    )


@dataclass(frozen=True)
class Rule:
    """One banded gate rule: its name, the measure it reads, and the inclusive band."""

    name: str
    measure: str
    lo: float
    hi: float


# Names, measures and inclusive bands of the thirteen default rules.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule('Null "orderPriority" (orders)', "null:orders.orderPriority", 2.0, 6.0),
    Rule("Null fulfillment_wh_id (orders)", "null:orders.fulfillment_warehouse_id", 2.0, 6.0),
    Rule("Null quantity_on_hand (inventory)", "null:inventory.quantity_on_hand", 2.0, 6.0),
    Rule("Null reorder_level (inventory)", "null:inventory.reorder_level", 2.0, 6.0),
    Rule("Null carrier (shipments)", "null:shipments.carrier", 2.0, 6.0),
    Rule("Null shipment_cost (shipments)", "null:shipments.shipment_cost", 2.0, 6.0),
    Rule("Duplicate SKUs (products)", "duplicate_skus", 1.0, 3.0),
    Rule("Orphaned product_ids (ship_items)", "orphan_products", 7.0, 11.0),
    Rule("Impossible dates (shipments)", "impossible_dates", 3.5, 6.5),
    Rule("Missing delivery events", "missing_events", 12.0, 18.0),
    Rule("Weight mismatches (shipments)", "weight_mismatch", 7.0, 13.0),
    Rule("Negative inventory", "negative_inventory", 1.5, 4.5),
    Rule("Past requested_delivery_date", "past_requested_dates", 3.5, 6.5),
)


def gate_measures(orders: DataFrame, inventory: DataFrame, shipments: DataFrame, products: DataFrame, shipment_items: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """``(measure, value)`` for every measure a rule can name.

    Each table's NULL rates and date, sign, event and weight checks share one
    aggregate, so orders, stock and shipments are scanned once.
    """
    o = orders.agg(*checks.null_aggs(["orderPriority", "fulfillment_warehouse_id"]), *checks.date_order_aggs("requested_delivery_date", "order_date", True, "rdd_"))
    i = inventory.agg(*checks.null_aggs(["quantity_on_hand", "reorder_level"]), *checks.negative_aggs("quantity_on_hand", "q_"))
    tracked = delivery_events.select("shipment_id").distinct().withColumn("_tracked", F.lit(True))
    weighed = checks.line_weights(shipment_items, products)
    s = shipments.join(tracked, "shipment_id", "left").join(weighed, "shipment_id", "left").agg(
        *checks.null_aggs(["carrier", "shipment_cost"]),
        *checks.date_order_aggs("actual_delivery", "shipment_date", True, "act_"),
        *checks.weight_aggs(WEIGHT_TOLERANCE, True, "w_"),
        F.count_if(F.col("_tracked").isNull()).alias("untracked"),
    )
    per_table = [
        checks.as_rows(o, [
            ("null:orders.orderPriority", rate("orderPriority", "rows")),
            ("null:orders.fulfillment_warehouse_id", rate("fulfillment_warehouse_id", "rows")),
            ("past_requested_dates", rate("rdd_before", "rdd_total")),
        ]),
        checks.as_rows(i, [
            ("null:inventory.quantity_on_hand", rate("quantity_on_hand", "rows")),
            ("null:inventory.reorder_level", rate("reorder_level", "rows")),
            ("negative_inventory", rate("q_negative", "q_total")),
        ]),
        checks.as_rows(s, [
            ("null:shipments.carrier", rate("carrier", "rows")),
            ("null:shipments.shipment_cost", rate("shipment_cost", "rows")),
            ("impossible_dates", rate("act_before", "act_total")),
            ("missing_events", rate("untracked", "rows")),
            ("weight_mismatch", rate("w_mismatched", "w_total")),
        ]),
    ]
    joined = {
        "duplicate_skus": validate_duplicate_skus(products).select(F.col("duplicate_pct").alias("value")),
        "orphan_products": validate_orphan_products(shipment_items, products).select(F.col("orphaned_pct").alias("value")),
    }
    out = per_table[0]
    for part in per_table[1:]:
        out = out.unionByName(part)
    for name, frame in joined.items():
        out = out.unionByName(frame.select(F.lit(name).alias("measure"), "value"))
    return out


def rules_frame(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("_order", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("measure", T.StringType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(i, r.name, r.measure, float(r.lo), float(r.hi)) for i, r in enumerate(rules)], schema)


def quality_gate(orders: DataFrame, inventory: DataFrame, shipments: DataFrame, products: DataFrame, shipment_items: DataFrame, delivery_events: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Each rule's rate (2 places; NULL becomes 0.0) checked against its inclusive band."""
    measures = gate_measures(orders, inventory, shipments, products, shipment_items, delivery_events)
    r = rules_frame(orders.sparkSession, rules)
    joined = r.join(measures, "measure", "left")
    value = F.coalesce(F.col("value"), F.lit(0.0))
    return joined.select(
        "_order", "name", value.alias("value"), "lo", "hi", ((F.col("lo") <= value) & (value <= F.col("hi"))).alias("passed")
    ).orderBy("_order").drop("_order")


def quality_gate_summary(gate: DataFrame) -> DataFrame:
    """Passed and failed rule counts; ``all_passed`` only when nothing failed."""
    return gate.agg(
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("all_passed", F.col("failed") == 0)


def reconcile_row_counts(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, int] | None = None, floor: str = "0.95") -> DataFrame:
    """Counts against expectations: ``OK`` at ``floor`` of expected or more, else ``LOW``; ``MISSING`` if absent.

    Adds a ``TOTAL`` row with the sums of present counts and of expectations.
    """
    expected = dict(expected or REFERENCE_ROW_COUNTS)
    exp = _expected_frame(spark, expected)
    counts = _counts_frame(spark, tables, list(expected))
    joined = exp.join(counts, "table_name", "left")
    fl = F.lit(floor).cast("decimal(10,6)")
    status = (
        F.when(F.col("row_count").isNull(), F.lit("MISSING"))
        .when(F.col("row_count") >= fl * F.col("expected"), F.lit("OK"))
        .otherwise(F.lit("LOW"))
    )
    per = joined.select(
        "table_name",
        "row_count",
        "expected",
        F.coalesce(F.col("row_count") != F.col("expected"), F.lit(True)).alias("differs"),
        status.alias("status"),
        F.lit(0).alias("_total_row"),
    )
    total = joined.agg(
        F.lit("TOTAL").alias("table_name"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.sum("expected").cast("long").alias("expected"),
    ).select(
        "table_name",
        "row_count",
        "expected",
        (F.col("row_count") != F.col("expected")).alias("differs"),
        F.lit(None).cast("string").alias("status"),
        F.lit(1).alias("_total_row"),
    )
    return per.unionByName(total).orderBy("_total_row", "table_name").drop("_total_row")
