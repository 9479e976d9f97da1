"""Clean copies of faulty tables, with an account of every fault.

What can be told from other data is put right, what is certainly wrong is emptied
or taken out, and what could be either stays.  Each fault is that of the quality
check of the same name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators.checks import before, line_weights, weight_off
from freightlens.operators.derive import shipped_weights
from freightlens.session import fresh_dir, parallel
from freightlens.tables import Tables, replace_table

REMOVED_LINES = "removed_shipment_items"


class Rule(NamedTuple):
    """A fault of some rows: ``condition`` tells them, and ``value`` goes into ``column`` if the action changes one."""

    fault: str
    condition: Column
    action: str
    column: str | None = None
    value: Column | None = None


class Mended(NamedTuple):
    clean: DataFrame
    faults: DataFrame


def mend(rows: DataFrame, spec: schemas.TableSpec, rules: list[Rule]) -> Mended:
    """The declared columns of ``rows`` after all rules, and ``(table_name, row_id, fault, action)`` of each fault."""
    out = {c: F.col(c) for c in spec.column_names}
    removed = F.lit(False)
    for rule in rules:
        if rule.column:
            out[rule.column] = F.when(rule.condition, rule.value).otherwise(out[rule.column])
        elif rule.action == "removed":
            removed = removed | rule.condition
    found = F.array(*[F.when(r.condition, F.struct(F.lit(r.fault).alias("fault"), F.lit(r.action).alias("action"))) for r in rules])
    faults = rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"), F.inline(F.array_compact(found)))
    return Mended(rows.filter(~removed).select(*[c.cast(spec.schema[name].dataType).alias(name) for name, c in out.items()]), faults)


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys with a flag, for a left join."""
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def mended_tables(t: Tables) -> dict[str, Mended]:
    """The six tables that quality checks look into."""
    nothing = F.lit(None)
    stock = [Rule("dq_negative_inventory", F.coalesce(F.col("quantity_on_hand") < 0, F.lit(False)), "emptied", "quantity_on_hand", nothing)]
    orders = [Rule("dq_past_requested_dates", before("requested_delivery_date", "order_date"), "emptied", "requested_delivery_date", nothing)]
    # The smallest id of each SKU is its first.
    first = t.products.groupBy("sku").agg(F.min("product_id").alias("_first"))
    products = t.products.join(first, "sku", "left")
    lines = t.shipment_items.join(_known(t.products, "product_id", "_in_catalogue"), "product_id", "left")
    weights = line_weights(t.shipment_items, t.products).join(shipped_weights(t.shipment_items, t.products), "shipment_id", "full")
    shipments = t.shipments.join(weights, "shipment_id", "left").join(_known(t.delivery_events, "shipment_id", "_tracked"), "shipment_id", "left")
    trips = [
        Rule("dq_impossible_dates", before("actual_delivery", "shipment_date"), "emptied", "actual_delivery", nothing),
        Rule("dq_weight_mismatch", weight_off("0.15"), "replaced", "totalWeight", F.col("shipped_weight")),
        Rule("dq_missing_events", F.col("_tracked").isNull(), "kept"),
    ]
    # Repeats are equal rows, so grouping by all columns leaves one of each.
    events = t.delivery_events.groupBy(*schemas.DELIVERY_EVENTS.column_names).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = mend(events, schemas.DELIVERY_EVENTS, [Rule("repeated_events", F.col("_copies") > 1, "removed")]).faults
    return {
        "inventory": mend(t.inventory, schemas.INVENTORY, stock),
        "customer_orders": mend(t.orders, schemas.ORDERS, orders),
        "products": mend(products, schemas.PRODUCTS, [Rule("dq_duplicate_skus", F.col("product_id") > F.col("_first"), "kept")]),
        "shipment_items": mend(lines, schemas.SHIPMENT_ITEMS, [Rule("dq_orphan_products", F.col("_in_catalogue").isNull(), "removed")]),
        "shipments": mend(shipments, schemas.SHIPMENTS, trips),
        "delivery_events": Mended(events.select(*schemas.DELIVERY_EVENTS.column_names), repeated),
    }


def mend_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write clean copies of six tables as a dataset folder, and list every faulty row with what became of it.

    Lines of unknown products go to ``removed_shipment_items`` beside the tables, so
    that they can be put back once the catalogue is complete.  The list is stored as
    ``faults``.
    """
    out, t = (out_dir or fresh_dir(spark, "mended-dataset")).rstrip("/"), Tables(spark, root)
    mended = mended_tables(t)
    faults = None
    for one in mended.values():
        faults = one.faults if faults is None else faults.unionByName(one.faults)
    lost = t.shipment_items.join(t.products.select("product_id"), "product_id", "left_anti").select(*schemas.SHIPMENT_ITEMS.column_names)
    writes = [lambda n=n, m=m: replace_table(m.clean, out, n) for n, m in mended.items()]
    parallel(spark, [*writes, lambda: lost.write.parquet(f"{out}/{REMOVED_LINES}"), lambda: faults.write.parquet(f"{out}/faults")])
    return spark.read.parquet(f"{out}/faults")
