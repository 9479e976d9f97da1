"""Delivery performance, delay and failure reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start, parse_date
from freightlens.functions.distribution import summarize
from freightlens.functions.numeric import mean_decimal, pct, round_ratio
from freightlens.operators.events import FAILED, event_counts, real_delay, shipments_with
from freightlens.operators.routes import with_known_route

DELIVERED = "delivered"


def delivered_with_actual(shipments: DataFrame) -> DataFrame:
    """Delivered shipments with a valid actual date not before the shipment date."""
    s = shipments.filter(F.col("shipment_status") == DELIVERED).withColumn("actual", parse_date("actual_delivery"))
    return s.filter(F.col("actual").isNotNull() & (F.col("actual") >= F.col("shipment_date")))


def delivery_counts(shipments: DataFrame) -> DataFrame:
    """``(month, total_delivered, on_time)`` of delivered shipments with an estimate and a valid actual date."""
    kept = delivered_with_actual(shipments.filter(F.col("estimated_delivery").isNotNull()))
    return kept.groupBy(month_start("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_delivered"),
        F.count_if(F.col("actual") <= F.col("estimated_delivery")).alias("on_time"),
    )


def on_time_delivery_of(counts: DataFrame) -> DataFrame:
    """The on-time report from :func:`delivery_counts`."""
    return counts.select(
        "month",
        "total_delivered",
        "on_time",
        (F.col("total_delivered") - F.col("on_time")).alias("late"),
        pct(F.col("on_time"), F.col("total_delivered")).alias("on_time_pct"),
    )


def on_time_delivery(shipments: DataFrame) -> DataFrame:
    """Monthly on-time rate of delivered shipments.

    Keeps delivered shipments with an estimate and a valid actual date not
    before the shipment date; on time means ``actual <= estimated_delivery``.
    One row per shipment month: ``month, total_delivered, on_time, late,
    on_time_pct``.
    """
    return on_time_delivery_of(delivery_counts(shipments)).orderBy("month")


def delivery_time_by_route(shipments: DataFrame, warehouses: DataFrame, order_shipments: DataFrame) -> DataFrame:
    """Delivery days by carrier, route type and region pair, once per order link.

    Delivered shipments with a carrier and a valid actual date, inner-joined
    to both warehouses and to their order links.  Links are first counted per
    shipment, so a shipment with many links is one weighted row, and days are
    reduced to a frequency table before the exact mean and median.
    """
    kept = delivered_with_actual(shipments.filter(F.col("carrier").isNotNull()))
    routed = with_known_route(kept, warehouses)
    links = order_shipments.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("links"))
    keys = ["carrier", "route_type", "origin_region", "dest_region"]
    freq = (
        routed.join(links, "shipment_id")
        .groupBy(*keys, F.datediff("actual", "shipment_date").alias("v"))
        .agg(F.sum("links").alias("n"))
    )
    s = summarize(freq, keys, {"median_delivery_days": "0.5"}, places=1)
    return s.select(
        *keys,
        F.col("count").alias("shipment_count"),
        round_ratio(F.col("total"), F.col("count"), 1).alias("avg_delivery_days"),
        "median_delivery_days",
        F.col("min").cast("int").alias("min_days"),
        F.col("max").cast("int").alias("max_days"),
    ).orderBy("carrier", "route_type", "avg_delivery_days", "origin_region", "dest_region")


def delay_reasons_by_route(shipments: DataFrame, delivery_events: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Delay-bearing events by reason and route type, with the share of all of them.

    Counts distinct events whose reason is real (not NULL, not ``none``) on
    shipments whose two warehouses both exist.
    """
    per_shipment = event_counts(delivery_events, real_delay(F.col("delay_reason")), ["delay_reason"])
    routed = with_known_route(shipments.select("shipment_id", "origin_warehouse_id", "dest_warehouse_id"), warehouses)
    grouped = (
        per_shipment.join(routed.select("shipment_id", "route_type"), "shipment_id")
        .groupBy("delay_reason", "route_type")
        .agg(F.sum("events").alias("event_count"))
    )
    # One partition over the grouped rows: at most one per (reason, route type).
    total = F.sum("event_count").over(Window.partitionBy())
    return grouped.select(
        "delay_reason", "route_type", "event_count", pct(F.col("event_count"), total).alias("pct_of_total")
    ).orderBy(F.desc("event_count"), "delay_reason", "route_type")


def _monthly_share(shipments: DataFrame, flagged: DataFrame, count_name: str, pct_name: str) -> DataFrame:
    s = shipments.select("shipment_id", month_start("shipment_date").alias("month"))
    f = flagged.withColumn("_flag", F.lit(True))
    by_month = (
        s.join(f, "shipment_id", "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("total_shipments"), F.count("_flag").alias(count_name))
    )
    return by_month.select(
        "month", "total_shipments", count_name, pct(F.col(count_name), F.col("total_shipments")).alias(pct_name)
    ).orderBy("month")


def monthly_delay_rate(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Share of each month's shipments with at least one real delay reason."""
    flagged = shipments_with(delivery_events, real_delay(F.col("delay_reason")))
    return _monthly_share(shipments, flagged, "delayed_shipments", "delay_pct")


def failure_reasons(delivery_events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct ``failed`` events of known shipments by reason; NULL and ``none`` are groups."""
    per_shipment = event_counts(delivery_events, F.col("eventType") == FAILED, ["delay_reason"])
    known = per_shipment.join(shipments.select("shipment_id"), "shipment_id", "left_semi")
    grouped = known.groupBy("delay_reason").agg(F.sum("events").alias("failed_count"))
    # One partition over the grouped rows: one per reason.
    total = F.sum("failed_count").over(Window.partitionBy())
    return grouped.select(
        "delay_reason", "failed_count", pct(F.col("failed_count"), total).alias("pct_of_failures")
    ).orderBy(F.desc("failed_count"), F.asc_nulls_last("delay_reason"))


def monthly_failure_rate(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Share of each month's shipments with at least one ``failed`` event.

    ``shipment_status`` is not consulted.
    """
    flagged = shipments_with(delivery_events, F.col("eventType") == FAILED)
    return _monthly_share(shipments, flagged, "failed_shipments", "failed_pct")


def carrier_scorecard(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Monthly carrier scorecard: volume, delivered, on-time and failure shares, mean cost.

    Per carrier (non-null) and shipment month: ``shipments``; ``delivered_pct``
    of them with status ``delivered``; ``on_time_pct`` of the delivered ones
    with an estimate and a valid actual date not before the shipment date
    that arrived by the estimate; ``failed_pct`` of shipments with at least
    one ``failed`` event; ``avg_cost`` = exact mean of the non-null
    ``shipment_cost``.  Events are first reduced to distinct failing
    shipments, so the feed is joined once, one row per shipment.
    """
    failing = shipments_with(delivery_events, F.col("eventType") == FAILED).withColumn("_failed", F.lit(True))
    s = shipments.filter(F.col("carrier").isNotNull()).withColumn("actual", parse_date("actual_delivery"))
    delivered = F.col("shipment_status") == DELIVERED
    timed = delivered & F.col("estimated_delivery").isNotNull() & F.col("actual").isNotNull() & (F.col("actual") >= F.col("shipment_date"))
    g = (
        s.join(failing, "shipment_id", "left")
        .groupBy("carrier", month_start("shipment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(delivered).alias("_delivered"),
            F.count_if(timed).alias("_timed"),
            F.count_if(timed & (F.col("actual") <= F.col("estimated_delivery"))).alias("_on_time"),
            F.count("_failed").alias("_failed"),
            F.sum("shipment_cost").alias("_cost"),
            F.count("shipment_cost").alias("_cost_n"),
        )
    )
    return g.select(
        "carrier",
        "month",
        "shipments",
        pct(F.col("_delivered"), F.col("shipments")).alias("delivered_pct"),
        pct(F.col("_on_time"), F.col("_timed")).alias("on_time_pct"),
        pct(F.col("_failed"), F.col("shipments")).alias("failed_pct"),
        mean_decimal(F.col("_cost"), F.col("_cost_n"), 2, 2).alias("avg_cost"),
    ).orderBy("carrier", "month")


def delivery_time_curves(shipments: DataFrame) -> DataFrame:
    """Share of shipments delivered within each number of days, by carrier, counting those not delivered yet.

    A shipment is followed up to the latest shipment date in the table.  One that
    isn't delivered by then still tells how long it has taken at least, and leaving
    it out would make slow carriers look fast.  The share is one minus the product,
    over days, of the part of those still under way that wasn't delivered
    (Kaplan and Meier's estimate).  Delivered shipments without a valid actual date
    are left out.  Shipments are reduced to counts by carrier and day first.
    """
    last_day = shipments.agg(F.max("shipment_date")).scalar()
    actual = parse_date("actual_delivery")
    delivered = F.coalesce(F.col("shipment_status") == DELIVERED, F.lit(False))
    dated = shipments.select("carrier", "shipment_date", delivered.alias("_delivered"), actual.alias("_actual"), last_day.alias("_last"))
    known = dated.filter(~F.col("_delivered") | (F.col("_actual") >= F.col("shipment_date")))
    seen = F.col("_delivered") & (F.col("_actual") <= F.col("_last"))
    counts = known.groupBy("carrier", F.datediff(F.when(seen, F.col("_actual")).otherwise(F.col("_last")), "shipment_date").alias("days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(seen).alias("delivered")
    )
    by_days = Window.partitionBy("carrier").orderBy("days")
    at_risk = F.sum("_n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", at_risk).filter("delivered > 0")
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("carrier", "days", "at_risk", "delivered", (1 - left).alias("delivered_share"))


def weekly_delays(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """``(carrier, week, shipments, delayed)`` by shipment week, named by its Monday."""
    flagged = shipments_with(delivery_events, real_delay(F.col("delay_reason"))).withColumn("_flag", F.lit(True))
    weeks = shipments.select("shipment_id", "carrier", F.trunc("shipment_date", "week").alias("week"))
    return weeks.join(flagged, "shipment_id", "left").groupBy("carrier", "week").agg(F.count(F.lit(1)).alias("shipments"), F.count("_flag").alias("delayed"))


def delay_level_changes(shipments: DataFrame, delivery_events: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Periods in which each carrier's delay rate stayed on one level, and that level.

    Of all ways to cut a carrier's weeks into periods, the one with the best fit is
    taken.  A period's misfit is twice the negative log-likelihood of its delays at
    one rate, and each costs ``penalty`` times the logarithm of the number of weeks
    besides, so that chance swings make no periods.  The best cut up to each week
    extends a best cut up to an earlier one, so all are found in one pass over the
    weeks.  A carrier is one row by then, with a few numbers for each week.
    """
    so_far = Window.partitionBy("carrier").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = weekly_delays(shipments, delivery_events).select("carrier", "week", F.sum("shipments").over(so_far).alias("n"), F.sum("delayed").over(so_far).alias("d"))
    before = F.struct(F.lit(None).cast("date").alias("week"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("d"))
    carriers = totals.groupBy("carrier").agg(F.sort_array(F.collect_list(F.struct("week", "n", "d"))).alias("weeks")).withColumn("weeks", F.concat(F.array(before), "weeks"))
    last = F.size("weeks") - 1

    def entropy(count: Column) -> Column:
        return F.when(count > 0, count * F.ln(count)).otherwise(0.0)

    def period(start: Column, stop: Column) -> tuple[Column, Column]:
        first, end = F.get("weeks", start), F.get("weeks", stop)
        return end["n"] - first["n"], end["d"] - first["d"]

    def cost(start: Column, stop: Column) -> Column:
        n, d = period(start, stop)
        return 2 * (entropy(n) - entropy(d) - entropy(n - d)) + penalty * F.ln(last)

    def extended(best: Column, week: Column) -> Column:
        options = F.transform(best, lambda b, start: F.struct((b["cost"] + cost(start, week)).alias("cost"), start.alias("cut")))
        return F.concat(best, F.array(F.array_min(options)))

    def ends(best: Column) -> Column:
        """The last weeks of the periods, from the latest back to 0."""
        return F.aggregate(
            F.sequence(last, F.lit(1)), F.array(last), lambda out, week: F.when(F.element_at(out, -1) == week, F.concat(out, F.array(F.get(best, week)["cut"]))).otherwise(out)
        )

    nothing = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("cut")))
    cuts = carriers.withColumn("ends", F.aggregate(F.sequence(F.lit(1), last), nothing, extended, ends))
    each = cuts.select("carrier", "weeks", "ends", F.posexplode("ends").alias("k", "stop")).filter("stop > 0").withColumn("start", F.get("ends", F.col("k") + 1))
    n, d = period(F.col("start"), F.col("stop"))
    return each.select(
        "carrier",
        F.get("weeks", F.col("start") + 1)["week"].alias("from_week"),
        F.get("weeks", F.col("stop"))["week"].alias("to_week"),
        n.alias("shipments"),
        d.alias("delayed_shipments"),
        (100 * d / n).alias("delay_pct"),
    )
