"""Failure reports kept up to date as tracking events stream in.

A stream keeps only the failed events, each once, in a table of its own; a
micro-batch touches new messages and its state, never the shipments.  The
reports join shipments when they are read, by the same code as over the
stored feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.operators import delivery
from freightlens.operators.events import FAILED
from freightlens.streaming.feed import append_to, feed_schema, read_feed


def stream_failures(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, once_per: str = "event_id", available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends failed events to ``table_dir``, one per value of ``once_per``.

    ``event_id`` keeps every failure; ``shipment_id`` keeps one per failing
    shipment, with less state, which is enough for the monthly rate.
    """
    failed = read_feed(spark, source_dir).filter(F.col("eventType") == FAILED).dropDuplicates([once_per])
    return append_to(failed, table_dir, checkpoint_dir, available_now)


def read_failures(spark: SparkSession, table_dir: str) -> DataFrame:
    """The failed events as committed by the stream."""
    return spark.read.schema(feed_schema()).parquet(table_dir)


def failure_reasons_report(spark: SparkSession, shipments: DataFrame, table_dir: str) -> DataFrame:
    """The failure-reason breakdown of the events received so far."""
    return delivery.failure_reasons(read_failures(spark, table_dir), shipments)


def monthly_failure_rate_report(spark: SparkSession, shipments: DataFrame, table_dir: str) -> DataFrame:
    """Monthly share of shipments with a failed event among those received so far."""
    return delivery.monthly_failure_rate(shipments, read_failures(spark, table_dir))
