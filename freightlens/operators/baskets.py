"""Products that are ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root


def order_baskets(order_shipments: DataFrame, shipment_items: DataFrame, products: DataFrame) -> DataFrame:
    """``(order_id, items)``: the known products on all shipments linked to each order, each once."""
    lines = shipment_items.select("shipment_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")
    links = order_shipments.select("order_id", "shipment_id").distinct()
    return links.join(lines, "shipment_id").groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def products_ordered_together(
    order_shipments: DataFrame, shipment_items: DataFrame, products: DataFrame, min_orders: int = 5, one_in: int = 2000
) -> DataFrame:
    """Sets of two or more products that many orders hold in full, and how far that exceeds chance.

    A set counts from ``min_orders`` orders and one in ``one_in`` of all.  Spark's
    parallel FP-growth counts every such set exactly: each task grows prefix trees for
    its own share of the products, from those parts of the orders that matter to them.
    ``lift`` is the share of orders with the whole set over what independent products
    would give.
    """
    checkpoint_root(order_shipments.sparkSession)
    baskets = order_baskets(order_shipments, shipment_items, products).checkpoint()
    total = baskets.count()
    least = max(min_orders, -(-total // one_in))
    if total < least:
        return baskets.select(F.col("items").alias("product_ids"), F.lit(0).cast("long").alias("orders"), F.lit(0.0).alias("lift")).limit(0)
    # Half an order below the limit, so that rounding can't lose a set that just reaches it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets.checkpoint()
    single = found.filter(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("product_id"), (F.col("freq") / total).alias("share"))
    sets = found.filter(F.size("items") > 1).select(F.sort_array("items").alias("product_ids"), F.col("freq").alias("orders"))
    members = sets.withColumn("product_id", F.explode("product_ids")).join(single, "product_id")
    return members.groupBy("product_ids", "orders").agg((F.first("orders") / total / F.product("share")).alias("lift"))
