"""Shipping cost reports."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start
from freightlens.functions.distribution import frequencies, summarize
from freightlens.functions.numeric import WIDE, mean_decimal, round_ratio, unscaled
from freightlens.operators.routes import with_known_route, with_route_countries
from freightlens.session import checkpoint_root


def cost_by_carrier_route(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Mean costs and mean gaps between the three cost records, by carrier and route.

    Any status; carrier and ``shipment_cost`` present; both warehouses known.
    Means are exact (sum over count of the non-null values), rounded half
    away from zero to 2 places.
    """
    kept = shipments.filter(F.col("carrier").isNotNull() & F.col("shipment_cost").isNotNull())
    routed = with_known_route(kept, warehouses)
    gap_total = F.abs(F.col("shipment_cost") - F.col("total_cost"))
    gap_amount = F.abs(F.col("shipment_cost") - F.col("cost_amount"))
    g = routed.groupBy("carrier", "route_type").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("shipment_cost").alias("_sc"),
        F.sum("total_cost").alias("_tc"),
        F.count("total_cost").alias("_ntc"),
        F.sum("cost_amount").alias("_ca"),
        F.count("cost_amount").alias("_nca"),
        F.sum(gap_total).alias("_gt"),
        F.sum(gap_amount).alias("_ga"),
    )
    return g.select(
        "carrier",
        "route_type",
        "shipment_count",
        mean_decimal(F.col("_sc"), F.col("shipment_count"), 2, 2).alias("avg_shipment_cost"),
        mean_decimal(F.col("_tc"), F.col("_ntc"), 2, 2).alias("avg_total_cost"),
        mean_decimal(F.col("_ca"), F.col("_nca"), 2, 2).alias("avg_cost_amount"),
        mean_decimal(F.col("_gt"), F.col("_ntc"), 2, 2).alias("avg_diff_cost_vs_total"),
        mean_decimal(F.col("_ga"), F.col("_nca"), 2, 2).alias("avg_diff_cost_vs_amount"),
    ).orderBy("carrier", "route_type")


def cost_counts(shipments: DataFrame) -> DataFrame:
    """``(month, v, n)``: how many shipments of each month cost ``v`` cents."""
    kept = shipments.filter(F.col("shipment_cost").isNotNull())
    return frequencies(kept, [month_start("shipment_date").alias("month")], unscaled(F.col("shipment_cost"), 2))


def monthly_cost_of(counts: DataFrame) -> DataFrame:
    """The monthly cost report from :func:`cost_counts`."""
    s = summarize(counts, ["month"], {"median_cost": "0.5"}, places=2, scale=2)
    return s.select(
        "month",
        F.col("count").alias("shipment_count"),
        round_ratio(F.col("total"), F.col("count").cast(WIDE) * 100, 2).alias("avg_cost"),
        "median_cost",
        (F.col("total") / F.lit(100)).cast("decimal(22,2)").alias("total_cost_sum"),
    )


def monthly_cost(shipments: DataFrame) -> DataFrame:
    """Monthly count, exact mean, interpolated median and sum of ``shipment_cost``.

    Costs are reduced to a frequency table of cents per month, so the median
    is exact and no month's costs are held in one task.
    """
    return monthly_cost_of(cost_counts(shipments)).orderBy("month")


def arrival_losses(shipment_items: DataFrame, shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Value of goods that arrived damaged or missing, by carrier and product category.

    Covers lines with a known condition, shipment and product.  Lines without
    a unit cost count as lines and add no value.
    """
    lines = shipment_items.filter(F.col("conditionOnArrival").isNotNull()).select("shipment_id", "product_id", "quantity", "conditionOnArrival")
    known = lines.join(products.select("product_id", "productCategory", "unitCost"), "product_id").join(shipments.select("shipment_id", "carrier"), "shipment_id")
    value = F.coalesce(F.col("quantity") * F.col("unitCost"), F.lit(0).cast("decimal(10,2)"))
    damaged, missing = F.col("conditionOnArrival") == "damaged", F.col("conditionOnArrival") == "missing"
    totals = known.groupBy("carrier", "productCategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(damaged).alias("damaged_lines"),
        F.count_if(missing).alias("missing_lines"),
        F.sum(F.when(damaged | missing, value).otherwise(F.lit(0).cast("decimal(10,2)"))).cast("decimal(22,2)").alias("lost_value"),
        F.sum(value).alias("_value"),
    )
    share = F.try_divide(100 * F.col("lost_value").cast("double"), F.col("_value").cast("double"))
    return totals.withColumn("loss_pct", share).drop("_value")


# A residual of one tenth in the logarithm is where the loss turns from squares to absolute values.
SHARPNESS = 100


def _residual_sums(fitted: DataFrame) -> list:
    """Per carrier, the sums that both kinds of step need; one row for each carrier."""
    weight = 1 / F.sqrt(1 + SHARPNESS * F.col("r") * F.col("r"))
    x, size = F.col("cross"), F.col("size")
    sums = {"loss": 1 / weight, "g0": weight * F.col("r"), "gx": weight * F.col("r") * x, "gs": weight * F.col("r") * size}
    for name, h in (("safe", weight), ("fast", weight * weight * weight)):
        sums |= {f"{name}_1": h, f"{name}_x": h * x, f"{name}_s": h * size, f"{name}_xx": h * x * x, f"{name}_xs": h * x * size, f"{name}_ss": h * size * size}
    return fitted.groupBy("carrier").agg(*[F.sum(c).alias(name) for name, c in sums.items()]).collect()


def _step(sums: list, kind: str) -> tuple[dict, np.ndarray]:
    """Changes of the carriers' levels and of the two shared slopes, from one weighted least-squares problem."""
    matrix, target = np.zeros((2, 2)), np.zeros(2)
    for r in sums:
        h0, h1 = r[f"{kind}_1"], np.array([r[f"{kind}_x"], r[f"{kind}_s"]])
        matrix += np.array([[r[f"{kind}_xx"], r[f"{kind}_xs"]], [r[f"{kind}_xs"], r[f"{kind}_ss"]]]) - np.outer(h1, h1) / h0
        target += np.array([r.gx, r.gs]) - h1 * r.g0 / h0
    slopes = np.linalg.lstsq(matrix, target, rcond=1e-10)[0]
    return {r.carrier: (r.g0 - float(np.dot([r[f"{kind}_x"], r[f"{kind}_s"]], slopes))) / r[f"{kind}_1"] for r in sums}, slopes


def expected_costs(shipments: DataFrame, warehouses: DataFrame, tolerance: float = 1e-9, most_steps: int = 100) -> DataFrame:
    """Shipments with a cost and a weight, and the ``expected_cost`` by weight, carrier and route.

    The logarithm of the cost is a level for each carrier, one for crossing a border
    and a multiple of the logarithm of the weight.  They are fitted so that wrong
    weights and costs hardly move them: large residuals count by their size, not their
    square.  Each pass over the shipments sums up, by carrier, what the next step needs.
    A Newton step is taken while it lowers the loss, else a reweighted one, which always does.
    """
    known = shipments.filter((F.col("shipment_cost") > 0) & (F.col("totalWeight") > 0))
    routed = with_route_countries(known, warehouses)
    cost, size = F.ln(F.col("shipment_cost").cast("double")), F.ln(F.col("totalWeight").cast("double"))
    rows = routed.select("shipment_id", "carrier", "shipment_cost", F.col("is_cross_border").cast("double").alias("cross"), size.alias("size"), cost.alias("cost"))
    checkpoint_root(shipments.sparkSession)
    rows = rows.checkpoint()  # read in every pass
    start = rows.groupBy("carrier").agg(F.avg(F.col("cost") - F.col("size"))).collect()
    levels, slopes = {r[0]: r[1] for r in start}, np.array([0.0, 1.0])

    def fitted() -> DataFrame:
        named = [F.lit(x) for k, v in levels.items() if k is not None for x in (k, v)]
        level = F.coalesce(F.element_at(F.create_map(*named), F.col("carrier")) if named else F.lit(None), F.lit(levels.get(None, 0.0)))
        return rows.withColumn("r", F.col("cost") - level - float(slopes[0]) * F.col("cross") - float(slopes[1]) * F.col("size"))

    best = math.inf
    for step in range(most_steps if levels else 0):
        sums = _residual_sums(fitted())
        loss = sum(r.loss for r in sums)
        kind = "fast" if step else "safe"
        if loss > best * (1 + 1e-12):
            # Go back, and take the step that can't overshoot.
            levels, slopes, sums, kind = *before, "safe"
        else:
            best, before = loss, (levels, slopes, sums)
        up, turn = _step(sums, kind)
        levels, slopes = {k: v + up[k] for k, v in levels.items()}, slopes + turn
        if max(map(abs, [*up.values(), *turn])) < tolerance:
            break
    return fitted().select("shipment_id", "carrier", "shipment_cost", F.exp(F.col("cost") - F.col("r")).alias("expected_cost"), F.exp("r").alias("cost_ratio"))


def misfit_shipment_costs(shipments: DataFrame, warehouses: DataFrame, most: float = 1.25, least: float = 0.8) -> DataFrame:
    """Shipments that cost over ``most`` or under ``least`` times what :func:`expected_costs` gives for them."""
    return expected_costs(shipments, warehouses).filter((F.col("cost_ratio") > most) | (F.col("cost_ratio") < least))
