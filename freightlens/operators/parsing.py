"""Typed values for text date columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_date, parse_timestamp
from freightlens.operators.events import distinct_events

PARSERS = {"date": parse_date, "timestamp": parse_timestamp}


def parse_text_dates(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Add typed columns: ``columns`` maps an output name to ``(text column, 'date' | 'timestamp')``.

    Values that are not exactly ``yyyy-MM-dd`` (or ``yyyy-MM-dd HH:mm:ss``)
    naming a real calendar value, blanks and padded text included, become NULL.
    """
    return df.withColumns({out: PARSERS[kind](F.col(src)) for out, (src, kind) in columns.items()})


def shipment_and_event_dates(shipments: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Typed actual delivery dates per shipment and event times per distinct event, stacked.

    Shipment rows carry ``shipment_id, actual_date``; event rows carry
    ``event_id, event_time``; the other two columns are NULL.
    """
    s = parse_text_dates(shipments.select("shipment_id", "actual_delivery"), {"actual_date": ("actual_delivery", "date")})
    e = parse_text_dates(
        distinct_events(delivery_events, "event_timestamp"),
        {"event_time": ("event_timestamp", "timestamp")},
    )
    return s.select(
        "shipment_id", "actual_date", F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("timestamp_ntz").alias("event_time")
    ).unionByName(
        e.select(F.lit(None).cast("long").alias("shipment_id"), F.lit(None).cast("date").alias("actual_date"), "event_id", "event_time")
    )
