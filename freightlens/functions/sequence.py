"""Gap-free global sequence numbers in a total order.

``row_number()`` over an unpartitioned window sorts the whole table in one
task.  Instead rows are range-partitioned by the *full* composite key, so a hot
value of the leading column still spreads over several partitions.  Each row is
tagged with its partition and the result is written to the checkpoint folder:
the bounds come from a sample, and a recomputed partition must not get others.
A row's number is then the size of all earlier partitions plus its rank in its
own.  The same steps serve every size of table.

The key must be total (end it with a unique column).  Keys sort ascending
with NULL first; pass ``[c.isNull(), c]`` for NULL last and a negated value
for descending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root


def with_sequence(df: DataFrame, keys: list[Column], name: str = "seq", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: position of the row in ascending ``keys`` order, from ``start``, no gaps.

    ``partitions`` defaults to the session's number of shuffle partitions.
    """
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_sq_key", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    ranged = keyed.repartitionByRange(partitions, "_sq_key") if partitions else keyed.repartitionByRange("_sq_key")
    placed = ranged.withColumn("_sq_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_sq_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = placed.groupBy("_sq_part").agg(F.count(F.lit(1)).alias("_sq_size")).select("_sq_part", F.coalesce(F.sum("_sq_size").over(before), F.lit(0)).alias("_sq_offset"))
    rank = F.row_number().over(Window.partitionBy("_sq_part").orderBy("_sq_key"))
    numbered = placed.withColumn("_sq_rank", rank).join(F.broadcast(offsets), "_sq_part")
    return numbered.withColumn(name, F.col("_sq_offset") + F.col("_sq_rank") + F.lit(start - 1)).drop("_sq_part", "_sq_offset", "_sq_rank", "_sq_key")
