"""Building a complete tracking table from shipments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.sequence import with_sequence
from freightlens.operators.derive import delay_reason, expand_milestones, hash_draws


def rebuild_tracking_events(
    shipments: DataFrame,
    step_count: Column,
    hours: Column,
    draws: Callable[[str], dict[str, Column]] | None = None,
    chances: dict[str, int] | None = None,
    seed: int = 42,
) -> DataFrame:
    """``(event_id, shipment_id, eventType, event_time, delay_reason)`` for every milestone.

    Milestones come from :func:`expand_milestones`; ``event_id`` numbers
    them from 1 in ``(shipment_id, step)`` order with a distributed global
    sequence; each event then gets a delay reason by the first-match rules,
    with ``draws(event_id column name)`` giving the rule draws (keyed-hash
    draws by default).
    """
    steps = expand_milestones(shipments, step_count, hours)
    numbered = with_sequence(steps, [F.col("shipment_id"), F.col("step")], "event_id")
    d = (draws or (lambda key: hash_draws(seed, key)))("event_id")
    reason = delay_reason(F.month("event_time"), F.col("eventType"), d, chances)
    return numbered.select("event_id", "shipment_id", "eventType", "event_time", reason.alias("delay_reason"))
