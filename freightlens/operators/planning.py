"""Planning reports: what warehouses send, have under way, must reorder and can pass on to each other.

Shipment lines are reduced to one row per shipment, or per warehouse and
product, before they meet another table, so a product on many lines is a few
pre-aggregated rows by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start, parse_date, parse_timestamp
from freightlens.operators.derive import category_reorder_level, throughput_weights


def warehouse_flow_vs_budget(warehouses: DataFrame, shipments: DataFrame, shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """What each warehouse sent per month, next to its budgeted share of throughput.

    Every warehouse has a row for every month in which any warehouse sent
    something, with zeros where it sent nothing.  Weights come from the
    catalogue; unknown products count as units and weigh nothing.
    """
    line_weight = F.col("quantity") * F.coalesce(F.col("weightKg"), F.lit(0).cast("decimal(8,2)"))
    loads = (
        shipment_items.select("shipment_id", "product_id", "quantity")
        .join(products.select("product_id", "weightKg"), "product_id", "left")
        .groupBy("shipment_id")
        .agg(F.sum("quantity").alias("_units"), F.sum(line_weight).alias("_weight"))
    )
    known = warehouses.select(F.col("warehouse_id").alias("origin_warehouse_id"))
    sent = shipments.select("shipment_id", "origin_warehouse_id", month_start("shipment_date").alias("month")).join(known, "origin_warehouse_id", "left_semi")
    flow = (
        sent.join(loads, "shipment_id", "left")
        .groupBy(F.col("origin_warehouse_id").alias("warehouse_id"), "month")
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum("_units").alias("units"), F.sum("_weight").cast("decimal(22,2)").alias("weight_kg"))
    )
    months = sent.agg(F.collect_set("month")).scalar()
    grid = throughput_weights(warehouses).withColumn("month", F.explode(months))
    filled = grid.join(flow, ["warehouse_id", "month"], "left").fillna(0, ["shipments", "units"])
    share = F.col("shipments") / F.sum("shipments").over(Window.partitionBy("month"))
    return filled.select(
        "warehouse_id",
        "month",
        "shipments",
        "units",
        F.coalesce("weight_kg", F.lit(0).cast("decimal(22,2)")).alias("weight_kg"),
        "throughput_weight",
        share.alias("shipment_share"),
        (share - F.col("throughput_weight")).alias("share_gap"),
    )


def current_stock(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """``(warehouse_id, product_id, quantity_on_hand, reorder_level)`` by the record updated last.

    An unreadable update time is the oldest, and ties go to the larger
    ``inventory_id``.  A missing level is that of the product's category.
    """
    newest = F.struct(parse_timestamp("last_updated"), F.col("inventory_id"))
    latest = (
        inventory.filter(F.col("quantity_on_hand").isNotNull())
        .groupBy("warehouse_id", "product_id")
        .agg(F.max_by(F.struct("quantity_on_hand", "reorder_level"), newest).alias("_last"))
        .select("warehouse_id", "product_id", "_last.*")
    )
    level = F.coalesce("reorder_level", category_reorder_level(F.col("productCategory"))).cast("int")
    return latest.join(products.select("product_id", "productCategory"), "product_id", "left").select("warehouse_id", "product_id", "quantity_on_hand", level.alias("reorder_level"))


def replenishment_plan(inventory: DataFrame, products: DataFrame, shipments: DataFrame, shipment_items: DataFrame, days: int = 90) -> DataFrame:
    """Units to reorder per warehouse and product, and the days that the stock lasts.

    Stock is that of :func:`current_stock`.  Demand is what the warehouse sent in the
    ``days`` that end with the latest shipment date.
    """
    last_day = shipments.agg(F.max("shipment_date")).scalar()
    recent = shipments.filter(F.col("shipment_date") > F.date_sub(last_day, days)).select("shipment_id", F.col("origin_warehouse_id").alias("warehouse_id"))
    demand = (
        shipment_items.select("shipment_id", "product_id", "quantity")
        .join(recent, "shipment_id")
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("quantity").alias("units_shipped"))
    )
    plan = current_stock(inventory, products).join(demand, ["warehouse_id", "product_id"], "left").fillna(0, ["units_shipped"])
    quantity = F.col("quantity_on_hand").cast("long")
    return plan.select(
        "warehouse_id",
        "product_id",
        "quantity_on_hand",
        "reorder_level",
        F.greatest(F.col("reorder_level") - quantity, F.lit(0).cast("long")).alias("units_to_order"),
        "units_shipped",
        F.try_divide(days * F.greatest(quantity, F.lit(0)), F.col("units_shipped")).alias("days_of_cover"),
    )


def peak_shipments_under_way(shipments: DataFrame) -> DataFrame:
    """The most shipments each origin warehouse had under way on one day, and on which days.

    A shipment is under way from its date to its actual delivery, or to the estimated
    one where no valid actual date is known; without either it is left out.  Starts and
    ends are counted by day, and a running sum over days gives the number under way,
    which holds until the next day with a start or an end.  So long shipments cost no
    more than short ones.
    """
    valid = [F.when(end >= F.col("shipment_date"), end) for end in (parse_date("actual_delivery"), F.col("estimated_delivery"))]
    trips = shipments.select(F.col("origin_warehouse_id").alias("warehouse_id"), F.col("shipment_date").alias("start"), F.coalesce(*valid).alias("end")).filter("end IS NOT NULL")
    changes = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change")))
    by_day = trips.select("warehouse_id", F.inline(changes)).groupBy("warehouse_id", "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("warehouse_id").orderBy("day")
    running = by_day.select("warehouse_id", "day", F.sum("change").over(days).alias("under_way"), F.datediff(F.lead("day").over(days), "day").alias("lasts"))
    levels = running.groupBy("warehouse_id", "under_way").agg(F.min("day").alias("first_day"), F.sum("lasts").alias("days"))
    top = levels.groupBy("warehouse_id").agg(F.max(F.struct("under_way", "first_day", "days")).alias("top"))
    return top.select("warehouse_id", F.col("top.under_way").alias("peak_shipments"), F.col("top.first_day").alias("first_peak_day"), F.col("top.days").alias("peak_days"))


def _matched(stock: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Pair ``surplus`` with ``need`` within each group: the transfers, and the stock left over.

    Both sides are laid end to end in warehouse order on one line of units.  Between
    two neighbouring borders one warehouse gives and one receives.
    """
    group = Window.partitionBy(*keys)
    line = Window.partitionBy(*keys, "side").orderBy("warehouse_id").rowsBetween(Window.unboundedPreceding, -1)
    total = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("units"))).over(group), F.lit(0)) for side in ("surplus", "need")]
    laid = stock.withColumn("start", F.coalesce(F.sum("units").over(line), F.lit(0))).withColumn("moved", F.least(*total))
    borders = laid.filter("start < moved").groupBy(*keys, "start", "moved").agg(
        *[F.max(F.when(F.col("side") == side, F.col("warehouse_id"))).alias(side) for side in ("surplus", "need")]
    )
    along = Window.partitionBy(*keys).orderBy("start")
    held = [F.last(side, ignorenulls=True).over(along).alias(name) for side, name in (("surplus", "from_warehouse_id"), ("need", "to_warehouse_id"))]
    units = F.coalesce(F.lead("start").over(along), "moved") - F.col("start")
    left = F.col("units") - F.greatest(F.least(F.col("moved") - F.col("start"), "units"), F.lit(0))
    rest = laid.withColumn("units", left).filter("units > 0").drop("start", "moved")
    return borders.select("product_id", *held, units.alias("units")), rest


def stock_transfers(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units to move from warehouses above their reorder level to those below it, at the least cost.

    As much as possible of each product's need is met, first within each country,
    since moving across a border costs more.  What is left then has its surplus and its
    need in different countries, so any way to pair them costs the same.  Stock is that
    of :func:`current_stock`; a negative level counts as 0, and unknown warehouses take
    no part.
    """
    gap = F.col("quantity_on_hand").cast("long") - F.greatest("reorder_level", F.lit(0))
    placed = current_stock(inventory, products).join(warehouses.select("warehouse_id", "country"), "warehouse_id")
    side = F.when(gap > 0, "surplus").otherwise("need")
    stock = placed.select("product_id", "country", "warehouse_id", side.alias("side"), F.abs(gap).alias("units")).filter("units > 0")
    near, rest = _matched(stock, ["product_id", "country"])
    far, _ = _matched(rest, ["product_id"])
    return near.withColumn("cross_border", F.lit(False)).unionByName(far.withColumn("cross_border", F.lit(True)))
