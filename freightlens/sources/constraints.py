"""Constraint checks of a table against its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.schemas import TableSpec, max_length


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def violation_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Aggregates: key, NOT NULL and length violations (one pass, one key shuffle)."""
    key = F.col(spec.key)
    required = [F.col(c).isNull() for c in spec.required if c in df.columns]
    too_long = [
        F.coalesce(F.length(F.col(c)) > max_length(spec, c), F.lit(False)) for c in spec.text_columns() if c in df.columns
    ]
    return [
        (F.count(F.lit(1)) - F.countDistinct(key) + F.count_if(key.isNull())).alias("key_violations"),
        F.count_if(_any(required)).alias("not_null_violations"),
        F.count_if(_any(too_long)).alias("length_violations"),
    ]


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: ``table_name, key_violations, not_null_violations, length_violations, valid``.

    Key violations are rows minus distinct key values plus rows with a NULL
    key; lengths are counted in characters.
    """
    agg = df.agg(*violation_columns(df, spec))
    return agg.select(
        F.lit(spec.report_name).alias("table_name"),
        "key_violations",
        "not_null_violations",
        "length_violations",
        ((F.col("key_violations") == 0) & (F.col("not_null_violations") == 0) & (F.col("length_violations") == 0)).alias("valid"),
    )


def check_all(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """:func:`check_constraints` of every table, one row each."""
    parts = [check_constraints(tables[s.name], s) for s in specs if s.name in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)
