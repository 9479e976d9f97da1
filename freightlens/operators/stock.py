"""Warehouse utilisation, stock and turnover reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.numeric import WIDE, mean_decimal, pct, round_ratio, unscaled

OVER_UTILIZED = "Over-utilized"
UNDER_UTILIZED = "Under-utilized"
NORMAL = "Normal"

# Decimals that a category's summed mean stock is rounded to.
MEAN_SCALE = 8
# Decimals of one product's mean.
PRODUCT_SCALE = 17


def _weights(products: DataFrame) -> DataFrame:
    return products.select(F.col("product_id").alias("_pid"), F.col("weightKg").alias("_w"))


def warehouse_utilization(warehouses: DataFrame, inventory: DataFrame, products: DataFrame, over: str = "0.5", under: str = "0.05") -> DataFrame:
    """Per warehouse: units and weight stored, weight per square foot and a utilisation flag.

    Inventory is aggregated per warehouse before it meets the warehouse
    table.  A warehouse whose inventory rows all lack a quantity is omitted;
    one without inventory shows zeros.  Unknown products count in units and
    distinct products but add no weight.  The flag compares the unrounded
    ratio exactly: above ``over`` is over-utilised, below ``under``
    under-utilised, anything else (zero capacity included) normal.
    """
    w = _weights(products)
    inv = inventory.join(w, inventory["product_id"] == w["_pid"], "left")
    has_qty = F.col("quantity_on_hand").isNotNull()
    per = inv.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("quantity_on_hand").alias("_known_rows"),
        F.countDistinct(F.when(has_qty, F.col("product_id"))).alias("unique_products"),
        F.sum("quantity_on_hand").alias("total_units"),
        F.sum(F.col("quantity_on_hand") * F.col("_w")).alias("_weight"),
    )
    joined = warehouses.join(per, "warehouse_id", "left").filter(
        F.col("_rows").isNull() | (F.col("_known_rows") > 0)
    )
    weight = F.coalesce(F.col("_weight"), F.lit(0).cast("decimal(38,2)"))
    num = unscaled(weight, 2)
    den = F.col("capacitySqft").cast(WIDE) * 100
    o, u = Fraction(over), Fraction(under)
    flag = (
        F.when(den == 0, F.lit(NORMAL))
        .when(num * o.denominator > den * o.numerator, F.lit(OVER_UTILIZED))
        .when(num * u.denominator < den * u.numerator, F.lit(UNDER_UTILIZED))
        .otherwise(F.lit(NORMAL))
    )
    ratio = round_ratio(num, den, 4)
    out = joined.select(
        "warehouse_id",
        "warehouse_name",
        "warehouse_type",
        "country",
        "capacitySqft",
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("long").alias("unique_products"),
        F.coalesce(F.col("total_units"), F.lit(0)).cast("long").alias("total_units"),
        weight.cast("double").alias("total_weight_kg"),
        ratio.alias("weight_per_sqft"),
        flag.alias("utilization_flag"),
        (num / F.when(den != 0, den)).alias("_ratio"),
    )
    return out.orderBy("warehouse_type", F.desc_nulls_first("_ratio"), "warehouse_id").drop("_ratio")


def warehouse_type_summary(warehouses: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Average capacity, units and weight stored per warehouse type, over known products."""
    known = products.select(F.col("product_id"), F.col("weightKg").alias("_w"))
    per = (
        inventory.filter(F.col("quantity_on_hand").isNotNull())
        .join(known, "product_id")
        .groupBy("warehouse_id")
        .agg(
            F.sum("quantity_on_hand").alias("_units"),
            F.sum(F.col("quantity_on_hand") * F.col("_w")).alias("_weight"),
        )
    )
    w = warehouses.join(per, "warehouse_id", "left")
    g = w.groupBy("warehouse_type").agg(
        F.count(F.lit(1)).alias("warehouse_count"),
        F.sum("capacitySqft").alias("_cap"),
        F.sum(F.coalesce(F.col("_units"), F.lit(0))).alias("_units"),
        F.sum(F.coalesce(F.col("_weight"), F.lit(0).cast("decimal(38,2)"))).alias("_weight"),
    )
    return g.select(
        "warehouse_type",
        "warehouse_count",
        round_ratio(F.col("_cap"), F.col("warehouse_count"), 0).alias("avg_capacity_sqft"),
        round_ratio(F.col("_units"), F.col("warehouse_count"), 0).alias("avg_units_stored"),
        mean_decimal(F.col("_weight"), F.col("warehouse_count"), 2, 2).alias("avg_weight_stored"),
    ).orderBy("warehouse_type")


def inventory_turnover(products: DataFrame, shipment_items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per category: mean stock, mean units shipped and turnover (shipped over stock).

    Shipped units and stock are aggregated per product first (partial
    aggregation collapses hot products), then joined to the catalogue.
    Per-product mean stock keeps 17 decimals; the category sums are rounded to
    8, so that thirds add up to wholes and ties round as they should.
    """
    shipped = shipment_items.groupBy("product_id").agg(F.sum("quantity").alias("_shipped"))
    units = F.col("_qsum").cast(WIDE) * F.lit(10**PRODUCT_SCALE).cast(WIDE)
    stock = (
        inventory.filter(F.col("quantity_on_hand").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_on_hand").alias("_qsum"), F.count(F.lit(1)).alias("_qn"))
        .select(
            "product_id",
            ((units - units % F.col("_qn")) / F.col("_qn")).cast(WIDE).alias("_stock"),
        )
    )
    p = products.select("product_id", "productCategory").join(shipped, "product_id", "left").join(stock, "product_id", "left")
    g = p.groupBy("productCategory").agg(
        F.countDistinct("product_id").alias("product_count"),
        F.sum("_stock").alias("_stock_sum"),
        F.count("_stock").alias("_stock_n"),
        F.sum("_shipped").alias("_shipped_sum"),
        F.count("_shipped").alias("_shipped_n"),
    )
    drop = PRODUCT_SCALE - MEAN_SCALE
    stock_units = (F.round("_stock_sum", -drop) / F.lit(10**drop)).cast(WIDE)
    turnover = round_ratio(F.col("_shipped_sum").cast(WIDE) * F.lit(10**MEAN_SCALE), stock_units, 2)
    out = g.select(
        "productCategory",
        "product_count",
        round_ratio(stock_units, F.col("_stock_n").cast(WIDE) * F.lit(10**MEAN_SCALE), 1).alias("avg_inventory"),
        round_ratio(F.col("_shipped_sum"), F.col("_shipped_n"), 1).alias("avg_shipped"),
        F.when(F.col("_shipped_sum").isNotNull(), turnover).alias("turnover_ratio"),
    )
    return out.orderBy(F.desc_nulls_last("turnover_ratio"), "productCategory")


def stockout_frequency(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock-outs (quantity <= 0) and negatives by category and warehouse type.

    Rows with a quantity whose product and warehouse both exist;
    ``stockStatus`` is not consulted.
    """
    kept = (
        inventory.filter(F.col("quantity_on_hand").isNotNull())
        .join(products.select("product_id", "productCategory"), "product_id")
        .join(warehouses.select("warehouse_id", "warehouse_type"), "warehouse_id")
    )
    g = kept.groupBy("productCategory", "warehouse_type").agg(
        F.count(F.lit(1)).alias("inventory_records"),
        F.count_if(F.col("quantity_on_hand") <= 0).alias("stockout_count"),
        F.count_if(F.col("quantity_on_hand") < 0).alias("negative_inventory"),
    )
    return g.select(
        "productCategory",
        "warehouse_type",
        "inventory_records",
        "stockout_count",
        "negative_inventory",
        pct(F.col("stockout_count"), F.col("inventory_records")).alias("stockout_pct"),
    ).orderBy(F.desc("stockout_pct"), "productCategory", "warehouse_type")

