"""Continuous ingest of the tracking feed into a typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_timestamp
from freightlens.streaming.feed import append_to, read_feed

EVENT_COLUMNS = ["event_id", "shipment_id", "eventType", "event_timestamp", "event_time", "location", "delay_reason"]


def typed_events(feed: DataFrame) -> DataFrame:
    """One row per ``event_id`` with ``event_time`` parsed strictly from the text.

    Every event id stays in the deduplication state, so a repeat is dropped
    however late it arrives.
    """
    return feed.dropDuplicates(["event_id"]).select(
        "event_id",
        "shipment_id",
        "eventType",
        "event_timestamp",
        parse_timestamp("event_timestamp").alias("event_time"),
        "location",
        "delay_reason",
    )


def ingest_delivery_events(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest stream from ``source_dir`` into the Parquet table ``table_dir``.

    Exactly once across restarts: the file source and the deduplication state
    are tracked in ``checkpoint_dir`` and the file sink commits each batch
    through its own log, which readers of ``table_dir`` honour.  With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.  Returns the ``StreamingQuery``.
    """
    return append_to(typed_events(read_feed(spark, source_dir, max_files_per_trigger)), table_dir, checkpoint_dir, available_now)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table as committed by the stream."""
    return spark.read.parquet(table_dir).select(*EVENT_COLUMNS)


def run_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything that has arrived, then return the event table."""
    q = ingest_delivery_events(spark, source_dir, table_dir, checkpoint_dir, available_now=True)
    q.awaitTermination()
    return read_event_table(spark, table_dir)

