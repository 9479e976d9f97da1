"""Route attributes shared by the route reports and derivations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CROSS_BORDER = "Cross-Border"
DOMESTIC = "Domestic"


def _side(warehouses: DataFrame, prefix: str) -> DataFrame:
    return warehouses.select(
        F.col("warehouse_id").alias(f"_{prefix}_wid"),
        F.col("country").alias(f"{prefix}_country"),
        F.col("region").alias(f"{prefix}_region"),
    )


def route_type(origin_country: Column, dest_country: Column) -> Column:
    """``Cross-Border`` when the two countries differ, else ``Domestic``."""
    return F.when(origin_country != dest_country, F.lit(CROSS_BORDER)).otherwise(F.lit(DOMESTIC))


def with_known_route(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Inner-join both warehouses: NULL or unknown origins and destinations drop out.

    Adds ``origin_country``, ``origin_region``, ``dest_country``,
    ``dest_region`` and ``route_type``.  The warehouse table is a small
    dimension, which Spark broadcasts when its measured size allows.
    """
    o = _side(warehouses, "origin")
    d = _side(warehouses, "dest")
    joined = shipments.join(o, shipments["origin_warehouse_id"] == o["_origin_wid"], "inner").join(
        d, shipments["dest_warehouse_id"] == d["_dest_wid"], "inner"
    )
    return joined.drop("_origin_wid", "_dest_wid").withColumn(
        "route_type", route_type(F.col("origin_country"), F.col("dest_country"))
    )


def with_route_countries(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Left-join both warehouses; a NULL or unknown destination takes the origin's country.

    Adds ``origin_country``, ``dest_country`` and ``is_cross_border`` (true
    only when both countries are known and differ).  Unlike
    :func:`with_known_route` no shipment is dropped.
    """
    o = _side(warehouses, "origin").drop("origin_region")
    d = _side(warehouses, "dest").drop("dest_region")
    joined = shipments.join(o, shipments["origin_warehouse_id"] == o["_origin_wid"], "left").join(
        d, shipments["dest_warehouse_id"] == d["_dest_wid"], "left"
    )
    dest_country = F.coalesce(F.col("dest_country"), F.col("origin_country"))
    return (
        joined.drop("_origin_wid", "_dest_wid")
        .withColumn("dest_country", dest_country)
        .withColumn(
            "is_cross_border",
            F.coalesce(F.col("origin_country") != F.col("dest_country"), F.lit(False)),
        )
    )
