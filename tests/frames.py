"""Small typed frames for hand-computed cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from freightlens import schemas


def frame(spark, spec: schemas.TableSpec, rows: list[dict]):
    """Rows of ``spec``'s table; columns not given are NULL."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in spec.schema.fields])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def warehouses(spark, rows):
    base = {"warehouse_name": "W", "warehouse_type": "hub", "country": "A", "city": "C", "region": "R", "capacitySqft": 1000}
    return frame(spark, schemas.WAREHOUSES, [{**base, **r} for r in rows])
