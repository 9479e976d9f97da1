"""Monthly reports that are kept up to date from changed shipments alone.

Both reports follow from counts that can be added and taken away: how many shipments
of a month cost how much, and how many were delivered and on time.  The counts are a
snapshot table.  A batch of changes adds the counts of the new values, takes away
those of the old ones, and never reads an unchanged shipment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.costs import cost_counts, monthly_cost_of
from freightlens.operators.delivery import delivery_counts, on_time_delivery_of
from freightlens.sources import snapshots

COUNTS = "counts"
REPORTS = "reports"


def report_counts(shipments: DataFrame) -> DataFrame:
    """``(month, measure, v, n)``: ``cost`` by cents, and ``delivered`` and ``on_time`` with ``v`` 0."""
    costs = cost_counts(shipments).select("month", F.lit("cost").alias("measure"), "v", "n")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(0).cast("decimal(38,0)").alias("v"), F.col(c).alias("n")) for m, c in (("delivered", "total_delivered"), ("on_time", "on_time"))])
    return costs.unionByName(delivery_counts(shipments).select("month", F.inline(measures)))


def monthly_reports(counts: DataFrame) -> DataFrame:
    """The monthly cost and on-time reports side by side; a month that one of them lacks has nulls there."""
    months = counts.filter("measure <> 'cost'").groupBy("month").agg(
        F.sum(F.when(F.col("measure") == "delivered", F.col("n"))).alias("total_delivered"), F.coalesce(F.sum(F.when(F.col("measure") == "on_time", F.col("n"))), F.lit(0)).alias("on_time")
    )
    costs = monthly_cost_of(counts.filter("measure = 'cost'").select("month", "v", "n"))
    return costs.join(on_time_delivery_of(months), "month", "full")


def start_monthly_reports(shipments: DataFrame, folder: str) -> None:
    """Store the counts of all shipments in ``folder``, as batch 0 of :func:`refresh_monthly_reports`."""
    snapshots.publish(report_counts(shipments), f"{folder}/{COUNTS}", version=0)


def refresh_monthly_reports(spark: SparkSession, changes: DataFrame, folder: str, batch: int) -> DataFrame:
    """Apply a batch of changed shipments to the stored counts, and return the updated reports, which are stored too.

    ``changes`` has a row per changed shipment with its ``old`` and ``new`` values as
    structs; the former is null for an added shipment, the latter for a deleted one.
    ``batch`` rises from 1.  A batch that is applied again after a failure changes
    nothing twice.
    """
    counts = f"{folder}/{COUNTS}"
    if snapshots.latest_version(spark, counts) < batch:
        old, new = (report_counts(changes.filter(F.col(side).isNotNull()).select(f"{side}.*")) for side in ("old", "new"))
        parts = snapshots.read_latest(spark, counts).unionByName(new).unionByName(old.withColumn("n", -F.col("n")))
        merged = parts.groupBy("month", "measure", "v").agg(F.sum("n").alias("n")).filter("n <> 0")
        snapshots.publish(merged, counts, version=batch)
    snapshots.publish(monthly_reports(snapshots.read_latest(spark, counts)), f"{folder}/{REPORTS}", version=batch)
    return snapshots.read_latest(spark, f"{folder}/{REPORTS}")
