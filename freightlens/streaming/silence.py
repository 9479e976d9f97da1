"""Live alerts for shipments that have no tracking event in their first days.

Shipments and tracking events arrive as two streams.  A shipment's alert is raised
when the latest event time in the feed reaches the end of its first days, and
withdrawn when an event turns up, however late, that happened before that end.

A stream keeps the first event time of each shipment in its state.  With each batch
it renews a snapshot table of the shipments that are silent so far, from those that
the batch touches alone; all others drop out of it, so it stays small.  A batch is
committed under its own number.  So a stream that was stopped goes on where it
was, and no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.dates import parse_timestamp
from freightlens.sources import snapshots
from freightlens.streaming.feed import disk_state, read_feed

ARRIVED = "arrived"
CLOCK = "clock"
SILENT = "silent"


def _end(days: int) -> Column:
    return F.date_add("shipment_date", days).cast("timestamp_ntz")


def first_events(shipments: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Per shipment the end of its first days, whether an event came before that end or may have, and its latest event.

    An event whose timestamp is missing or malformed may have been in time.
    """
    time = parse_timestamp("event_timestamp")
    ends = shipments.select("shipment_id", _end(days).alias("due"), F.lit(None).cast("timestamp_ntz").alias("time"), F.lit(False).alias("untimed"))
    told = events.select("shipment_id", F.lit(None).cast("timestamp_ntz").alias("due"), time.alias("time"), time.isNull().alias("untimed"))
    seen = ends.union(told).groupBy("shipment_id").agg(F.min("due").alias("due"), F.min("time").alias("first"), F.max("time").alias("latest"), F.max("untimed").alias("untimed"))
    return seen.select("shipment_id", "due", (F.col("untimed") | F.coalesce(F.col("first") < F.col("due"), F.lit(False))).alias("heard"), "latest")


def _renew(folder: str):
    def renew(touched: DataFrame, batch: int) -> None:
        spark = touched.sparkSession
        arrived, clock, silent = (f"{folder}/{name}" for name in (ARRIVED, CLOCK, SILENT))
        # Written first, so that the stream's state is read and updated once.
        snapshots.publish(touched, arrived, version=batch)
        touched = snapshots.read_latest(spark, arrived)
        times, before = touched.select("latest"), None
        if snapshots.latest_version(spark, silent) is not None:
            times = times.union(snapshots.read_latest(spark, clock))
            before = snapshots.read_latest(spark, silent)
        snapshots.publish(times.agg(F.max("latest").alias("latest")), clock, version=batch)
        now = snapshots.read_latest(spark, clock).first()[0]

        waiting = touched.filter(F.col("due").isNotNull() & ~F.col("heard")).select("shipment_id", "due", F.lit(None).cast("long").alias("raised_in"))
        if before is not None:
            known = before.join(touched.filter("heard"), "shipment_id", "left_anti")
            waiting = known.union(waiting.join(before, "shipment_id", "left_anti"))
        over = F.col("due") <= F.lit(now).cast("timestamp_ntz")
        raised = F.coalesce("raised_in", F.when(over, F.lit(batch).cast("long")))
        snapshots.publish(waiting.withColumn("raised_in", raised), silent, version=batch)

    return renew


def stream_silence_alerts(spark: SparkSession, shipments_dir: str, events_dir: str, folder: str, checkpoint_dir: str, days: int = 3, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the alerts in ``folder`` up to date as files arrive in the two others."""
    shipments = spark.readStream.schema("shipment_id long, shipment_date date").parquet(shipments_dir)
    writer = first_events(shipments, read_feed(spark, events_dir), days).writeStream.outputMode("update").foreachBatch(_renew(folder))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with disk_state(spark):
        return writer.start()


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``(shipment_id, due, raised_in)`` of the alerts that stand; the last is the batch that raised it."""
    return snapshots.read_latest(spark, f"{folder}/{SILENT}").filter(F.col("raised_in").isNotNull())


def silent_shipments(spark: SparkSession, shipments: DataFrame, folder: str) -> DataFrame:
    """The shipments whose alert stands."""
    return shipments.join(alerts(spark, folder), "shipment_id", "left_semi").select("shipment_id", "origin_warehouse_id", "carrier", "shipment_date")
