"""Forecasting the units shipped per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start
from freightlens.session import checkpoint_root

HORIZON = 12


def monthly_units(shipments: DataFrame, shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """``(productCategory, month, units)`` over lines of known shipments and products."""
    # Summed per shipment month and product first, so a hot product is a few rows at its join.
    per_product = (
        shipment_items.select("shipment_id", "product_id", "quantity")
        .join(shipments.select("shipment_id", month_start("shipment_date").alias("month")), "shipment_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
    )
    typed = per_product.join(products.select("product_id", "productCategory"), "product_id")
    return typed.groupBy("productCategory", "month").agg(F.sum("units").alias("units"))


def seasonal_forecast(units: DataFrame, last: str) -> DataFrame:
    """``(productCategory, month, forecast_units)`` for the twelve months after ``last``, from months up to it.

    A category's units of the past year are scaled by the growth of all
    categories over the year before, then spread over the months as all
    categories together were in the past two years, which evens out the
    chance swings of small ones.  Without two full years there is no growth.
    """
    age = F.months_between(F.lit(last).cast("date"), "month").cast("int")
    past = units.withColumn("_age", age).filter("_age >= 0")
    year, before = F.col("_age") < HORIZON, F.col("_age").between(HORIZON, 2 * HORIZON - 1)
    totals = past.agg(
        F.sum(F.when(year, F.col("units"))).alias("now"), F.sum(F.when(before, F.col("units"))).alias("then"), F.max("_age").alias("oldest")
    ).first()
    full = (totals.oldest or 0) >= 2 * HORIZON - 1 and (totals.then or 0) > 0
    growth = max(totals.now or 0, 0) / totals.then if full else 1.0
    seen = past.filter(F.col("_age") < (2 * HORIZON if full else HORIZON))
    # One row per month of the year, and one per category.
    season = seen.groupBy(F.month("month").alias("_m")).agg(F.greatest(F.sum("units"), F.lit(0)).alias("_s"))
    whole = season.agg(F.sum("_s")).first()[0] or 1
    level = past.groupBy("productCategory").agg(F.greatest(F.coalesce(F.sum(F.when(year, F.col("units"))), F.lit(0)), F.lit(0)).alias("_level"))
    months = F.explode(F.sequence(F.add_months(F.lit(last).cast("date"), 1), F.add_months(F.lit(last).cast("date"), HORIZON), F.expr("interval 1 month")))
    ahead = level.withColumn("month", months).withColumn("_m", F.month("month")).join(season, "_m", "left")
    share = F.coalesce(F.col("_s"), F.lit(0)) / F.lit(whole)
    return ahead.select("productCategory", "month", (F.col("_level") * F.lit(float(growth)) * share).alias("forecast_units"))


def demand_forecast(shipments: DataFrame, shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category for the last twelve months, beside what was forecast for them, and the next twelve.

    Forecasts of past months use only what was known before all of them.
    """
    checkpoint_root(shipments.sparkSession)
    # A few rows for each category and month, which the steps below read again and again.
    units = monthly_units(shipments, shipment_items, products).filter("month IS NOT NULL").checkpoint()
    latest = units.filter("units > 0").agg(F.max("month"), F.add_months(F.max("month"), -HORIZON)).first()
    if latest[0] is None:
        return units.select("productCategory", "month", F.col("units").alias("actual_units"), F.lit(0.0).alias("forecast_units")).limit(0)
    forecasts = seasonal_forecast(units, str(latest[1])).unionByName(seasonal_forecast(units, str(latest[0])))
    months = F.explode(
        F.sequence(F.add_months(F.lit(latest[0]), 1 - HORIZON), F.add_months(F.lit(latest[0]), HORIZON), F.expr("interval 1 month"))
    )
    grid = units.select("productCategory").distinct().withColumn("month", months)
    known = F.when(F.col("month") <= F.lit(latest[0]), F.coalesce(F.col("units"), F.lit(0)))
    return (
        grid.join(units, ["productCategory", "month"], "left")
        .join(forecasts, ["productCategory", "month"], "left")
        .select("productCategory", "month", known.cast("long").alias("actual_units"), F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"))
    )
