"""Table derivations: rules that compute one table's columns from others.

Inputs that a rule needs but the tables do not store (base transit days, an
urban flag, step counts, random draws) are explicit Column arguments, so a
caller can bind them to real data or to keyed-hash draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_timestamp
from freightlens.functions.draws import uniform_int
from freightlens.functions.numeric import WIDE
from freightlens.functions.sequence import with_sequence
from freightlens.operators.events import distinct_events
from freightlens.operators.routes import with_route_countries


def _lookup(mapping: dict, key: Column) -> Column:
    """Exact-match lookup of ``key`` in a small literal mapping (NULL when absent)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None)


def shipped_weights(shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """``(shipment_id, shipped_weight)``: Σ quantity × stored ``weightKg``, unknown weights adding 0."""
    per = (
        shipment_items.select("shipment_id", "product_id", "quantity")
        .join(products.select("product_id", "weightKg"), "product_id", "left")
        .groupBy("shipment_id")
        .agg(F.sum(F.col("quantity") * F.coalesce(F.col("weightKg"), F.lit(0).cast("decimal(8,2)"))).alias("_w"))
    )
    return per.select("shipment_id", F.round("_w", 2).cast("decimal(12,2)").alias("shipped_weight"))


def backfill_shipment_weight(shipments: DataFrame, shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """``(shipment_id, totalWeight)``: Σ quantity × stored ``weightKg`` over the shipment's lines.

    Lines of unknown products or products without a weight add 0, so an
    all-orphan shipment gets 0.00; a shipment without lines gets NULL.
    """
    weights = shipped_weights(shipment_items, products)
    return shipments.select("shipment_id").join(weights, "shipment_id", "left").withColumnRenamed("shipped_weight", "totalWeight")


OUT_OF_STOCK = "out_of_stock"
LOW_STOCK = "low_stock"
IN_STOCK = "in_stock"


def stock_class(quantity: Column, reorder_level: Column) -> Column:
    """Out of stock at ``<= 0``, low below the reorder level, else in stock; NULL when undecidable."""
    return (
        F.when(quantity.isNull(), F.lit(None).cast("string"))
        .when(quantity <= 0, F.lit(OUT_OF_STOCK))
        .when(reorder_level.isNull(), F.lit(None).cast("string"))
        .when(quantity < reorder_level, F.lit(LOW_STOCK))
        .otherwise(F.lit(IN_STOCK))
    )


def classify_stock(inventory: DataFrame) -> DataFrame:
    """``(inventory_id, stock_class)`` from quantity and reorder level; ``stockStatus`` is ignored."""
    return inventory.select("inventory_id", stock_class(F.col("quantity_on_hand"), F.col("reorder_level")).alias("stock_class"))


# Reorder level per product category, and the level for anything else.
DEFAULT_REORDER_LEVELS = {
    "electronics": 80,
    "furniture": 30,
    "clothing": 150,
    "food": 200,
    "automotive": 50,
    "health": 120,
    "toys": 100,
    "office": 180,
}
DEFAULT_REORDER_LEVEL = 100


def category_reorder_level(category: Column, levels: dict[str, int] | None = None, default: int = DEFAULT_REORDER_LEVEL) -> Column:
    """The reorder level of a product category; ``default`` for NULL and unlisted ones."""
    return F.coalesce(_lookup(DEFAULT_REORDER_LEVELS if levels is None else levels, category), F.lit(default))


def assign_reorder_level(inventory: DataFrame, products: DataFrame, levels: dict[str, int] | None = None, default: int = DEFAULT_REORDER_LEVEL, offset: Column | None = None) -> DataFrame:
    """``(inventory_id, assigned_reorder_level)`` from the product's category.

    Unknown products and unlisted categories get ``default``; ``offset`` is
    an optional per-row adjustment added to the level.
    """
    cats = products.select(F.col("product_id"), F.col("productCategory"))
    joined = inventory.select("inventory_id", "product_id").join(cats, "product_id", "left")
    level = category_reorder_level(F.col("productCategory"), levels, default)
    if offset is not None:
        level = level + offset
    return joined.select("inventory_id", level.cast("int").alias("assigned_reorder_level"))


def enrich_routes(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """``(shipment_id, origin_country, dest_country, is_cross_border)``; NULL destinations are domestic."""
    r = with_route_countries(shipments.select("shipment_id", "origin_warehouse_id", "dest_warehouse_id"), warehouses)
    return r.select("shipment_id", "origin_country", "dest_country", "is_cross_border")


def estimate_delivery(
    shipments: DataFrame,
    warehouses: DataFrame,
    base_days: Column,
    is_urban: Column,
    rural_factor: str = "1.3",
    urban_cross_border: str = "2.0",
    rural_cross_border: str = "2.5",
) -> DataFrame:
    """``(shipment_id, transit_days, est_delivery)``.

    Transit days = base × ``rural_factor`` if the origin is rural, × the
    cross-border factor of the origin kind if the route crosses a border,
    rounded half to even in exact decimals; added to the shipment date.
    ``base_days`` and ``is_urban`` are Columns over the shipments row.
    """
    s = shipments.select("*", base_days.alias("_base"), is_urban.alias("_urban"))
    r = with_route_countries(s, warehouses)
    dec = "decimal(10,4)"
    base = F.col("_base").cast(dec)
    rural = ~F.col("_urban")
    days = F.when(rural, base * F.lit(rural_factor).cast(dec)).otherwise(base)
    cross = F.when(F.col("_urban"), F.lit(urban_cross_border).cast(dec)).otherwise(F.lit(rural_cross_border).cast(dec))
    days = F.when(F.col("is_cross_border"), days * cross).otherwise(days)
    transit = F.bround(days, 0).cast("int")
    return r.select("shipment_id", transit.alias("transit_days"), F.date_add("shipment_date", transit).alias("est_delivery"))


# Carrier price factors; any other carrier, or none, prices at 1.0.
DEFAULT_CARRIER_FACTORS = {"AeroParcel": "1.20", "UniFreight": "1.20", "DeltaLink": "1.15"}


def price_shipments(shipments: DataFrame, warehouses: DataFrame, rate: str = "2.50", carrier_factors: dict[str, str] | None = None, cross_border: str = "1.8") -> DataFrame:
    """``(shipment_id, priced_cost)`` = weight × rate × carrier factor × surcharge, exact decimals."""
    factors = DEFAULT_CARRIER_FACTORS if carrier_factors is None else carrier_factors
    r = with_route_countries(shipments.select("shipment_id", "origin_warehouse_id", "dest_warehouse_id", "carrier", "totalWeight"), warehouses)
    dec = "decimal(10,4)"
    factor = F.coalesce(_lookup({k: str(v) for k, v in factors.items()}, F.col("carrier")).cast(dec), F.lit("1.0").cast(dec))
    surcharge = F.when(F.col("is_cross_border"), F.lit(cross_border).cast(dec)).otherwise(F.lit("1").cast(dec))
    cost = F.col("totalWeight") * F.lit(rate).cast(dec) * factor * surcharge
    return r.select("shipment_id", F.round(cost, 2).cast("decimal(14,2)").alias("priced_cost"))


# Share of throughput budgeted to each warehouse type.
DEFAULT_TYPE_BUDGETS = {"hub": 0.60, "regional": 0.30, "micro-fulfillment": 0.10}


def throughput_weights(warehouses: DataFrame, budgets: dict[str, float] | None = None) -> DataFrame:
    """``(warehouse_id, throughput_weight)``: type budget split by capacity, normalised to sum to 1."""
    budgets = DEFAULT_TYPE_BUDGETS if budgets is None else budgets
    per_type = warehouses.groupBy("warehouse_type").agg(F.sum("capacitySqft").alias("_type_cap"))
    w = warehouses.select("warehouse_id", "warehouse_type", "capacitySqft").join(per_type, "warehouse_type", "left")
    budget = F.coalesce(_lookup({k: float(v) for k, v in budgets.items()}, F.col("warehouse_type")), F.lit(0.0))
    raw = F.when(F.col("_type_cap") > 0, budget * F.col("capacitySqft") / F.col("_type_cap")).otherwise(F.lit(0.0))
    with_raw = w.withColumn("_raw", raw)
    total = with_raw.agg(F.sum("_raw")).first()[0] or 0.0
    return with_raw.select("warehouse_id", (F.col("_raw") / F.lit(total) if total > 0 else F.lit(None).cast("double")).alias("throughput_weight"))


def link_by_rank(orders: DataFrame, shipments: DataFrame, statuses: tuple[str, ...] = ("delivered", "shipped"), seed: int = 42) -> DataFrame:
    """Link eligible orders to shipments by aligning their date orders.

    Order rank ``i`` of ``n`` (by ``order_date, order_id``) takes shipment
    rank ``floor(i·(m-1)/(n-1))`` of ``m`` (by ``shipment_date,
    shipment_id``), all from 0.  Ranks come from distributed global
    sequences; the fulfilment date is the earlier date plus a keyed-hash
    offset in ``[0, max(gap, 1))``.
    """
    o = orders.filter(F.col("order_status").isin(*statuses)).select("order_id", "order_date")
    s = shipments.select("shipment_id", "shipment_date")
    n, m = o.count(), s.count()
    ro = with_sequence(o, [F.col("order_date"), F.col("order_id")], "_i", start=0)
    rs = with_sequence(s, [F.col("shipment_date"), F.col("shipment_id")], "_j", start=0)
    a = F.col("_i").cast(WIDE) * F.lit(max(m - 1, 0)).cast(WIDE)
    b = F.lit(max(n - 1, 1)).cast(WIDE)
    target = ((a - a % b) / b).cast("long") if n > 1 else F.lit(0).cast("long")
    linked = ro.withColumn("_j", target).join(rs, "_j")
    gap = F.abs(F.datediff("shipment_date", "order_date"))
    span = F.greatest(gap, F.lit(1))
    offset = uniform_int(F.lit(0), span - 1, seed, "link_by_rank", "order_id").cast("int")
    fulfil = F.date_add(F.least("order_date", "shipment_date"), offset)
    return linked.select("order_id", "shipment_id", fulfil.alias("fulfillment_date"))


def assign_sequence(delivery_events: DataFrame) -> DataFrame:
    """``(event_id, seq)``: gap-free numbers by shipment, parsed time (unparseable last), event id."""
    e = distinct_events(delivery_events, "shipment_id", "event_timestamp").withColumn("_t", parse_timestamp("event_timestamp"))
    order = [F.col("shipment_id"), F.col("_t").isNull(), F.col("_t"), F.col("event_id")]
    return with_sequence(e, order, "seq").select("event_id", "seq")


FINAL_FAILED_STATUSES = ("failed", "returned")


def milestone_types(step_count: Column, status: Column) -> Column:
    """Array of event types for a 2–5 step template; the final step is ``failed`` or ``delivered``."""
    final = F.when(status.isin(*FINAL_FAILED_STATUSES), F.lit("failed")).otherwise(F.lit("delivered"))
    p, t, o = F.lit("picked"), F.lit("in_transit"), F.lit("out_for_delivery")
    return (
        F.when(step_count == 2, F.array(p, final))
        .when(step_count == 3, F.array(p, t, final))
        .when(step_count == 4, F.array(p, t, o, final))
        .when(step_count == 5, F.array(p, t, t, o, final))
    )


def expand_milestones(shipments: DataFrame, step_count: Column, hours: Column) -> DataFrame:
    """``(shipment_id, step, eventType, event_time)``: one row per milestone of each shipment.

    ``step_count`` (2–5) picks the template; ``hours`` is an array whose
    ``j``-th entry is the hours elapsed before step ``j``.  Event times are
    the shipment date at midnight plus the cumulative hours, computed with
    array functions inside the row, so no shuffle is needed.
    """
    s = shipments.select(
        "shipment_id",
        "shipment_date",
        milestone_types(step_count, F.col("shipment_status")).alias("_types"),
        hours.alias("_hours"),
    )
    exploded = s.select("shipment_id", "shipment_date", "_hours", F.posexplode("_types").alias("_pos", "eventType"))
    step = F.col("_pos") + 1
    elapsed = F.aggregate(F.slice("_hours", 1, step), F.lit(0).cast("long"), lambda acc, x: acc + x)
    start = F.col("shipment_date").cast("timestamp_ntz")
    return exploded.select(
        "shipment_id",
        step.cast("int").alias("step"),
        "eventType",
        F.timestamp_add("HOUR", elapsed, start).alias("event_time"),
    )


# Chances (in percent) that each delay rule fires once its condition holds.
DEFAULT_DELAY_CHANCES = {"weather": 20, "capacity": 15, "customs": 5, "address_issue": 30}


def delay_reason(month: Column, event_type: Column, draws: dict[str, Column], chances: dict[str, int] | None = None) -> Column:
    """First matching rule: weather (Dec–Jan), capacity (Nov–Dec), customs, address issue (failed), else ``none``.

    ``draws`` maps each rule to a Column uniform on 0–99; a rule fires when
    its condition holds and its draw is below its chance.
    """
    c = DEFAULT_DELAY_CHANCES if chances is None else chances
    return (
        F.when(month.isin(12, 1) & (draws["weather"] < c["weather"]), F.lit("weather"))
        .when(month.isin(11, 12) & (draws["capacity"] < c["capacity"]), F.lit("capacity"))
        .when(draws["customs"] < c["customs"], F.lit("customs"))
        .when((event_type == "failed") & (draws["address_issue"] < c["address_issue"]), F.lit("address_issue"))
        .otherwise(F.lit("none"))
    )


def hash_draws(seed: int, key: str) -> dict[str, Column]:
    """Independent keyed-hash draws on 0–99 for each delay rule."""
    return {rule: uniform_int(0, 99, seed, f"delay:{rule}", key) for rule in DEFAULT_DELAY_CHANCES}


def label_delay_reasons(delivery_events: DataFrame, draws: dict[str, Column] | None = None, chances: dict[str, int] | None = None, seed: int = 42) -> DataFrame:
    """``(event_id, derived_reason)`` for each distinct event by first matching rule.

    The month comes from ``event_timestamp`` parsed strictly (NULL when
    unparseable, which only the customs and address rules can then match).
    Without ``draws``, each rule draws from a keyed hash of the event id.
    """
    e = distinct_events(delivery_events, "eventType", "event_timestamp")
    d = hash_draws(seed, "event_id") if draws is None else draws
    month = F.month(parse_timestamp("event_timestamp"))
    return e.select("event_id", delay_reason(month, F.col("eventType"), d, chances).alias("derived_reason"))


# SKU prefix of each product category.
CATEGORY_PREFIXES = {
    "electronics": "ELC",
    "furniture": "FRN",
    "clothing": "CLT",
    "food": "FOD",
    "automotive": "AUT",
    "health": "HLT",
    "toys": "TOY",
    "office": "OFC",
}


def title_runs(text: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
    )
    return F.array_join(cased, "")


def site_name(city: Column, warehouse_type: Column, warehouse_id: Column) -> Column:
    """``<city> <Title-Cased Type> WH-<id, 3 digits or more>``."""
    return F.concat(city, F.lit(" "), title_runs(warehouse_type), F.lit(" WH-"), F.format_string("%03d", warehouse_id))


def sku_code(category: Column, product_id: Column, prefixes: dict[str, str] | None = None) -> Column:
    """``<prefix>-<product_id mod 100000, 5 digits>``; NULL for categories without a prefix."""
    p = CATEGORY_PREFIXES if prefixes is None else prefixes
    return F.concat(_lookup(p, category), F.lit("-"), F.format_string("%05d", F.pmod(product_id, F.lit(100000))))


def format_labels(warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """``(entity, id, label)``: standard site names for warehouses and SKU codes for products."""
    w = warehouses.select(
        F.lit("warehouse").alias("entity"),
        F.col("warehouse_id").alias("id"),
        site_name(F.col("city"), F.col("warehouse_type"), F.col("warehouse_id")).alias("label"),
    )
    p = products.select(
        F.lit("product").alias("entity"),
        F.col("product_id").alias("id"),
        sku_code(F.col("productCategory"), F.col("product_id")).alias("label"),
    )
    return w.unionByName(p)


def calendar_weights(spark, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` with a seasonal weight normalised to 1.

    The days come from one generated sequence, so the row count is the
    number of days in the span, not the size of any table.  Weight = weekday factor (Saturday 0.6, Sunday 0.4, else 1) × month
    factor (Jan–Mar 0.8, Apr–Sep 1, Oct 1.5, Nov 1.75, Dec 2) × 1.15 to the
    power of years since the start year.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    dow = F.dayofweek("day")
    weekday = F.when(dow == 7, 0.6).when(dow == 1, 0.4).otherwise(1.0)
    m = F.month("day")
    month = F.when(m <= 3, 0.8).when(m <= 9, 1.0).when(m == 10, 1.5).when(m == 11, 1.75).otherwise(2.0)
    growth = F.pow(F.lit(1.15), F.year("day") - F.lit(int(start[:4])))
    raw = days.withColumn("_raw", weekday * month * growth)
    total = raw.agg(F.sum("_raw")).first()[0]
    return raw.select("day", (F.col("_raw") / F.lit(total)).alias("weight"))

