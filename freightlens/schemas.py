"""Declared schemas of the nine logistics tables.

Each table has a Spark ``StructType`` in declared column order plus the
constraint metadata the loader checks: the primary key (always the first
column), NOT NULL columns, maximum text lengths in characters and column
defaults.  Dataset folders hold one Parquet table per name, for example
``<root>/shipments.parquet``; the orders table is stored as
``customer_orders`` and reported under its logical name ``orders``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS_NTZ = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of one table."""

    name: str
    report_name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # Identical rows are one message received again, not repeated keys.
    repeats: bool = False

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.required) for c, t in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    def integer_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, (T.IntegerType, T.LongType))]


# Text columns without an entry here are limited to this many characters.
DEFAULT_TEXT_LENGTH = 20

# Sentinel meaning "the load time" for a timestamp default.
LOAD_TIME = "load_time"

WAREHOUSES = TableSpec(
    "warehouses",
    "warehouses",
    (
        ("warehouse_id", LONG),
        ("warehouse_name", STR),
        ("warehouse_type", STR),
        ("country", STR),
        ("city", STR),
        ("region", STR),
        ("capacitySqft", INT),
        ("operational_since", STR),
        ("is_active", BOOL),
    ),
    ("warehouse_id", "warehouse_name", "warehouse_type", "country", "city", "region", "capacitySqft"),
    {"warehouse_name": 100, "warehouse_type": 30, "country": 50, "city": 80, "region": 30},
    {"is_active": True},
)

PRODUCTS = TableSpec(
    "products",
    "products",
    (
        ("product_id", LONG),
        ("sku", STR),
        ("product_name", STR),
        ("productCategory", STR),
        ("weightKg", _dec(8, 2)),
        ("unitCost", _dec(10, 2)),
        ("fragile_flag", BOOL),
        ("supplierID", LONG),
        ("created_at", TS_NTZ),
    ),
    ("product_id", "sku", "product_name", "productCategory"),
    {"product_name": 150, "productCategory": 50},
    {"created_at": LOAD_TIME},
)

CUSTOMERS = TableSpec(
    "customers",
    "customers",
    (
        ("customer_id", LONG),
        ("customer_name", STR),
        ("customerType", STR),
        ("email", STR),
        ("country", STR),
        ("city", STR),
        ("account_status", STR),
        ("onboarded_date", DATE),
        ("create_date", STR),
    ),
    ("customer_id", "customer_name", "customerType", "country"),
    {"customer_name": 120, "customerType": 10, "email": 150, "country": 50, "city": 80, "create_date": 30},
    {"account_status": "active"},
)

INVENTORY = TableSpec(
    "inventory",
    "inventory",
    (
        ("inventory_id", LONG),
        ("warehouse_id", LONG),
        ("product_id", LONG),
        ("quantity_on_hand", INT),
        ("reorder_level", INT),
        ("stockStatus", STR),
        ("last_updated", STR),
    ),
    ("inventory_id", "warehouse_id", "product_id"),
    {"last_updated": 30},
)

ORDERS = TableSpec(
    "customer_orders",
    "orders",
    (
        ("order_id", LONG),
        ("customer_id", LONG),
        ("order_date", DATE),
        ("orderPriority", STR),
        ("requested_delivery_date", STR),
        ("fulfillment_warehouse_id", LONG),
        ("order_status", STR),
        ("total_amount", _dec(12, 2)),
    ),
    ("order_id", "customer_id", "order_date"),
    {},
    {"order_status": "processing", "total_amount": None},
)

SHIPMENTS = TableSpec(
    "shipments",
    "shipments",
    (
        ("shipment_id", LONG),
        ("origin_warehouse_id", LONG),
        ("dest_warehouse_id", LONG),
        ("shipment_date", DATE),
        ("carrier", STR),
        ("estimated_delivery", DATE),
        ("actual_delivery", STR),
        ("shipment_status", STR),
        ("totalWeight", _dec(10, 2)),
        ("shipment_cost", _dec(10, 2)),
        ("total_cost", _dec(10, 2)),
        ("cost_amount", _dec(10, 2)),
    ),
    ("shipment_id", "origin_warehouse_id", "shipment_date"),
    {"carrier": 30},
    {"shipment_status": "in_transit"},
)

ORDER_SHIPMENTS = TableSpec(
    "order_shipments",
    "order_shipments",
    (
        ("order_shipment_id", LONG),
        ("order_id", LONG),
        ("shipment_id", LONG),
        ("fulfillment_date", DATE),
    ),
    ("order_shipment_id", "order_id", "shipment_id"),
)

SHIPMENT_ITEMS = TableSpec(
    "shipment_items",
    "shipment_items",
    (
        ("shipment_item_id", LONG),
        ("shipment_id", LONG),
        ("product_id", LONG),
        ("quantity", INT),
        ("conditionOnArrival", STR),
    ),
    ("shipment_item_id", "shipment_id", "product_id", "quantity"),
    {},
    {"quantity": 1},
)

DELIVERY_EVENTS = TableSpec(
    "delivery_events",
    "delivery_events",
    (
        ("event_id", LONG),
        ("shipment_id", LONG),
        ("eventType", STR),
        ("event_timestamp", STR),
        ("location", STR),
        ("delay_reason", STR),
    ),
    ("event_id", "shipment_id", "eventType"),
    {"eventType": 30, "event_timestamp": 30, "location": 100, "delay_reason": 50},
    repeats=True,
)

TABLES: tuple[TableSpec, ...] = (
    WAREHOUSES,
    PRODUCTS,
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    ORDER_SHIPMENTS,
    SHIPMENT_ITEMS,
    DELIVERY_EVENTS,
)

BY_NAME: dict[str, TableSpec] = {t.name: t for t in TABLES}


def spec(name: str) -> TableSpec:
    """Spec by stored name (``customer_orders``) or report name (``orders``)."""
    if name in BY_NAME:
        return BY_NAME[name]
    for t in TABLES:
        if t.report_name == name:
            return t
    raise KeyError(name)


def max_length(table: TableSpec, column: str) -> int:
    return table.lengths.get(column, DEFAULT_TEXT_LENGTH)


# Default expected row counts of a full-size dataset; callers with other data pass their own.
REFERENCE_ROW_COUNTS: dict[str, int] = {
    "warehouses": 50,
    "products": 10000,
    "customers": 50000,
    "inventory": 25000,
    "orders": 500000,
    "shipments": 800000,
    "order_shipments": 500000,
    "shipment_items": 2000000,
    "delivery_events": 1500000,
}
