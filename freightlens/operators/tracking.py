"""Reports on the tracking feed itself: where shipments wait, and how late events come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import month_start, parse_timestamp
from freightlens.functions.distribution import frequencies, summarize
from freightlens.operators.derive import FINAL_FAILED_STATUSES
from freightlens.operators.events import distinct_events


def _seconds(start: Column | str, end: str) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def tracking_dwell_times(delivery_events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Hours between consecutive tracking events of a shipment, by carrier and event types.

    Events without a readable time are passed over, so their neighbours become
    consecutive.  Equal times follow each other by event id.
    """
    events = distinct_events(delivery_events, "shipment_id", "eventType", "event_timestamp").select(
        "shipment_id", "event_id", F.col("eventType").alias("from_event"), parse_timestamp("event_timestamp").alias("_at")
    )
    known = events.filter(F.col("_at").isNotNull()).join(shipments.select("shipment_id", "carrier"), "shipment_id")
    following = Window.partitionBy("shipment_id").orderBy("_at", "event_id")
    steps = known.withColumn("to_event", F.lead("from_event").over(following)).withColumn("_next", F.lead("_at").over(following))
    keys = ["carrier", "from_event", "to_event"]
    waits = frequencies(steps.filter(F.col("_next").isNotNull()), keys, _seconds("_at", "_next"))
    # Interpolated whole seconds have at most two decimals at these percentiles, so nothing is rounded away.
    s = summarize(waits, keys, {"median": "0.5", "p95": "0.95"}, places=2)
    return s.select(*keys, F.col("count").alias("steps"), (F.col("median") / 3600).alias("median_hours"), (F.col("p95") / 3600).alias("p95_hours"))


# Messages and receipts that one task of a report holds at most, but for those of one event or shipment.
TASK_ROWS = 500_000


def late_tracking_events(delivery_events: DataFrame, event_receipts: DataFrame) -> DataFrame:
    """Per month of the event: events received out of time order, repeated messages and the delay of receipt.

    An event is late when one of the same shipment with a later time was
    received first.  ``receipt_id`` tells the order of receipt.

    Rows of ids and times compress so well that partitions of the usual size in
    bytes hold many millions of them, so the rows are counted to set the partitions.
    """
    rows = delivery_events.select(F.lit(1)).unionAll(event_receipts.select(F.lit(1))).count()
    parts = 1 + rows // TASK_ROWS
    receipts = event_receipts.repartition(parts, "event_id").groupBy("event_id").agg(
        F.min("receipt_id").alias("_first"), (F.count(F.lit(1)) - 1).alias("_repeats"), F.min("received_at").alias("_received")
    )
    messages = delivery_events.select("event_id", "shipment_id", parse_timestamp("event_timestamp").alias("_at")).repartition(parts, "event_id")
    events = (
        distinct_events(messages, "shipment_id", "_at")
        .join(receipts, "event_id", "left")
        .withColumn("_second", _seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "_at"))
        .withColumn("month", month_start("_at"))
    )
    # Events without a time come last, so they are in no other event's window.
    later = Window.partitionBy("shipment_id").orderBy(F.desc_nulls_last("_second")).rangeBetween(Window.unboundedPreceding, -1)
    judged = events.repartition(parts, "shipment_id").withColumn("_late", F.col("_second").isNotNull() & (F.min("_first").over(later) < F.col("_first")))
    counts = judged.groupBy("month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("_late").alias("late_events"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).alias("repeated_messages"),
    )
    delays = frequencies(events.filter(F.col("_at").isNotNull() & F.col("_received").isNotNull()), ["month"], _seconds("_at", "_received"))
    median = summarize(delays, ["month"], {"median": "0.5"}, places=1).select("month", "median")
    return counts.join(median, "month", "left").select(
        "month",
        "events",
        "late_events",
        "repeated_messages",
        (100 * F.col("late_events") / F.col("events")).alias("late_pct"),
        (F.col("median") / 60).alias("median_delay_minutes"),
    )


# The expected milestones by number of steps: picked, in transit, out for delivery, and the final event.
TEMPLATES = ("pf", "ptf", "ptof", "pttof")


def tracking_departures(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Shipments whose tracking events differ from the expected milestones, with events missing and too many.

    Of the templates of :func:`freightlens.operators.derive.milestone_types`, the one
    that needs the fewest events removed and added is expected; the shorter one of
    equals.  Events without a readable time can't be placed and count as missing.  What a
    template and the events have in common is their longest common subsequence, counted
    along the events for all templates at once.  A shipment's events are taken together.
    """
    events = distinct_events(delivery_events, "shipment_id", "eventType", "event_timestamp").withColumn("_at", parse_timestamp("event_timestamp"))
    placed = F.when(F.col("_at").isNotNull(), F.struct("_at", "event_id", "eventType"))
    by_shipment = events.groupBy("shipment_id").agg(F.sort_array(F.collect_list(placed)).alias("_events"))
    final = F.when(F.col("shipment_status").isin(*FINAL_FAILED_STATUSES), "failed").otherwise("delivered")
    known = shipments.select("shipment_id", final.alias("_final")).join(by_shipment, "shipment_id")
    letters = {"picked": "p", "in_transit": "t", "out_for_delivery": "o"}

    def letter(event: Column) -> Column:
        kind = F.when(event["eventType"] == F.col("_final"), "f")
        for name, value in letters.items():
            kind = kind.when(event["eventType"] == name, value)
        return kind.otherwise("-")

    def common(counts: Column, event: Column) -> Column:
        """Common events of the part seen so far with each beginning of each template, once ``event`` is added."""
        out = []
        for template in TEMPLATES:
            before, new = F.lit(0), F.lit(0)
            for i, step in enumerate(template, 1):
                old = counts[f"{template}{i}"]
                new = F.greatest(old, new, before + (event == step).cast("int"))
                out.append(new.alias(f"{template}{i}"))
                before = old
        return F.struct(*out)

    none = F.struct(*[F.lit(0).alias(f"{t}{i}") for t in TEMPLATES for i in range(1, len(t) + 1)])
    counted = known.select("shipment_id", F.size("_events").alias("_n"), F.aggregate(F.transform("_events", letter), none, common).alias("_common"))
    options = []
    for t in TEMPLATES:
        missing, extra = F.lit(len(t)) - F.col(f"_common.{t}{len(t)}"), F.col("_n") - F.col(f"_common.{t}{len(t)}")
        options.append(F.struct((missing + extra).alias("changes"), F.lit(len(t)).alias("expected_steps"), missing.alias("missing_events"), extra.alias("extra_events")))
    best = counted.select("shipment_id", F.array_min(F.array(*options)).alias("_best")).filter("_best.changes > 0")
    return best.select("shipment_id", "_best.expected_steps", "_best.missing_events", "_best.extra_events")
