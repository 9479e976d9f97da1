"""Table-agnostic data-quality measurements.

Each function returns a one-row DataFrame of counts computed in a single
aggregate, so a dashboard or gate that needs several figures from one table
scans it once.  Joins against a key set use an equi left join to the
distinct keys (never ``NOT IN``, which Spark plans as a nested-loop join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_date
from freightlens.functions.numeric import pct


def orphan_counts(children: DataFrame, key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """``total`` child rows and ``orphaned``: those whose key matches no parent."""
    keys = parents.select(F.col(parent_key).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    # Counted per key first, so that a hot key reaches the join as one row.
    counts = children.groupBy(F.col(key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(keys, F.col("_ck") == F.col("_pk"), "left")
    orphaned = F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(F.lit(0)))
    return joined.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("total"), F.coalesce(orphaned, F.lit(0)).alias("orphaned"))


def childless_counts(parents: DataFrame, key: str, children: DataFrame, child_key: str) -> DataFrame:
    """``total`` parent rows and ``missing``: those without any child row."""
    keys = children.select(F.col(child_key).alias("_ck")).distinct().withColumn("_hit", F.lit(True))
    joined = parents.select(key).join(keys, F.col(key) == F.col("_ck"), "left")
    return joined.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_hit").isNull()).alias("missing"))


def before(text_column: str, anchor: str) -> Column:
    """Whether a date kept as text is real and lies before ``anchor``."""
    return F.coalesce(parse_date(text_column) < F.col(anchor), F.lit(False))


def date_order_aggs(text_column: str, anchor: str, exclude_blank: bool, prefix: str = "") -> list[Column]:
    """Aggregates ``<prefix>total`` (rows with date text) and ``<prefix>before`` (valid dates before ``anchor``).

    The denominator tests the raw text: non-null, and also not ``''`` when
    ``exclude_blank``; malformed text counts there but never as ``before``.
    """
    text = F.col(text_column)
    present = text.isNotNull() & (text != F.lit("")) if exclude_blank else text.isNotNull()
    return [F.count_if(present).alias(f"{prefix}total"), F.count_if(present & before(text_column, anchor)).alias(f"{prefix}before")]


def date_order_counts(df: DataFrame, text_column: str, anchor: str, exclude_blank: bool) -> DataFrame:
    """One row: ``total`` rows with date text and ``before`` (see :func:`date_order_aggs`)."""
    return df.agg(*date_order_aggs(text_column, anchor, exclude_blank))


def negative_aggs(column: str, prefix: str = "") -> list[Column]:
    """Aggregates ``<prefix>total`` non-null values of ``column`` and ``<prefix>negative`` below zero."""
    c = F.col(column)
    return [F.count(c).alias(f"{prefix}total"), F.count_if(c < 0).alias(f"{prefix}negative")]


def negative_counts(df: DataFrame, column: str) -> DataFrame:
    return df.agg(*negative_aggs(column))


def null_aggs(columns: list[str], prefix: str = "") -> list[Column]:
    """Aggregates ``<prefix>rows`` and ``<prefix><column>`` = NULL count per column."""
    return [F.count(F.lit(1)).alias(f"{prefix}rows"), *[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in columns]]


def as_rows(one_row: DataFrame, rows: list[tuple[str, Column]], name: str = "measure", value: str = "value") -> DataFrame:
    """Turn a one-row aggregate into ``(name, value)`` rows without scanning its input again."""
    return one_row.select(F.inline(F.array(*[F.struct(F.lit(label).alias(name), v.alias(value)) for label, v in rows])))


def sku_counts(products: DataFrame) -> DataFrame:
    """``rows``, ``distinct_skus`` and ``repeated_skus`` (values held by several rows)."""
    per = products.groupBy("sku").agg(F.count(F.lit(1)).alias("_c"))
    return per.agg(
        F.sum("_c").alias("rows"),
        F.count_if(F.col("sku").isNotNull()).alias("distinct_skus"),
        F.count_if(F.col("sku").isNotNull() & (F.col("_c") > 1)).alias("repeated_skus"),
    ).select(F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), "distinct_skus", "repeated_skus")


def line_weights(shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """``(shipment_id, calc)``: Σ quantity × weightKg over lines of known products.

    Shipments without a line of a known product are absent; ``calc`` is NULL
    when every known product lacks a weight.  Products are a dimension that
    Spark broadcasts when it fits, otherwise AQE splits the hot product.
    """
    w = products.select("product_id", "weightKg")
    return (
        shipment_items.select("shipment_id", "product_id", "quantity")
        .join(w, "product_id")
        .groupBy("shipment_id")
        .agg(F.sum(F.col("quantity") * F.col("weightKg")).alias("calc"))
    )


def weight_off(tolerance: str) -> Column:
    """Whether ``totalWeight`` is off a positive ``calc`` by more than ``tolerance`` of it."""
    gap = F.abs(F.col("totalWeight") - F.col("calc"))
    return F.coalesce((F.col("calc") > 0) & (gap > F.lit(tolerance).cast("decimal(10,6)") * F.col("calc")), F.lit(False))


def weight_aggs(tolerance: str, strict: bool, prefix: str = "") -> list[Column]:
    """Aggregates ``<prefix>total`` and ``<prefix>mismatched`` over ``totalWeight`` beside ``calc``."""
    tol = F.lit(tolerance).cast("decimal(10,6)")
    gap = F.abs(F.col("totalWeight") - F.col("calc"))
    if strict:
        compared = F.col("totalWeight").isNotNull() & (F.col("calc") > 0)
        off = compared & (gap > tol * F.greatest(F.col("calc"), F.lit("0.001").cast("decimal(10,3)")))
    else:
        compared = F.col("totalWeight").isNotNull()
        off = weight_off(tolerance)
    return [F.count_if(compared).alias(f"{prefix}total"), F.count_if(off).alias(f"{prefix}mismatched")]


def weight_mismatch_counts(shipments: DataFrame, shipment_items: DataFrame, products: DataFrame, tolerance: str, strict: bool) -> DataFrame:
    """``total`` shipments compared and ``mismatched`` beyond ``tolerance`` (exact decimals).

    ``strict=False``: shipments with a stored weight and a line of a known
    product; a zero or NULL calculation never mismatches.
    ``strict=True``: only ``calc > 0``, dividing by ``greatest(calc, 0.001)``.
    """
    calc = line_weights(shipment_items, products)
    s = shipments.filter(F.col("totalWeight").isNotNull()).select("shipment_id", "totalWeight").join(calc, "shipment_id")
    return s.agg(*weight_aggs(tolerance, strict))


def rate(part: str, whole: str) -> Column:
    """``100·part/whole`` of two count columns, rounded to 2 places; NULL on an empty whole."""
    return pct(F.col(part), F.col(whole))
