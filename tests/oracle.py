"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLE_NAMES = (
    "warehouses",
    "products",
    "customers",
    "inventory",
    "customer_orders",
    "shipments",
    "order_shipments",
    "shipment_items",
    "delivery_events",
    "event_receipts",
)

SQL_DIR = Path(__file__).resolve().parent.parent / "freightlens" / "operators" / "sql"


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql() -> dict[str, str]:
    return {f.stem: f.read_text() for f in sorted(SQL_DIR.glob("*.sql"))}


def run_duckdb(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, (str, dt.date)) else (2, float(v)) if isinstance(v, (int, float)) else (3, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems
