"""Reductions of the tracking feed shared by several reports.

The feed may deliver a message twice; repeats are identical rows with the
same ``event_id``, which the reductions below rely on.  Every reduction here first keeps one row per event and
then collapses events to one row per shipment (and reason), so later joins
see at most a few rows per shipment whatever the skew of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_DELAY = "none"
FAILED = "failed"


def real_delay(reason: Column) -> Column:
    """A delay reason that is neither NULL nor the ``none`` sentinel."""
    return reason.isNotNull() & (reason != F.lit(NO_DELAY))


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_id`` with the requested columns.

    Repeated messages are identical rows, so a plain ``distinct`` over the
    projected columns keeps one per event.  It plans as a hash aggregate on
    all the columns, while ``dropDuplicates(["event_id"])`` has to keep the
    first value of each text column and falls back to a sort-based aggregate.
    """
    cols = ["event_id", *[c for c in columns if c != "event_id"]]
    return events.select(*cols).distinct()


def event_counts(events: DataFrame, condition: Column, by: list[str]) -> DataFrame:
    """``(shipment_id, by..., events)``: distinct events meeting ``condition``."""
    kept = distinct_events(events.filter(condition), "shipment_id", *by)
    return kept.groupBy("shipment_id", *by).agg(F.count(F.lit(1)).alias("events"))


def shipments_with(events: DataFrame, condition: Column) -> DataFrame:
    """Distinct ``shipment_id`` having at least one event meeting ``condition``."""
    return events.filter(condition).select("shipment_id").distinct()
