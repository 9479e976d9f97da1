"""Reading the tracking feed as a stream of arriving Parquet files.

The feed is a folder where new files land; the stream reads each file once,
tracked by its checkpoint, so a stopped job resumes where it left off.
Messages may repeat (identical rows with the same ``event_id``) and may
arrive late; nothing here uses a watermark, because late messages must be
kept however late they are.  Deduplication state therefore holds one entry
per distinct key, partitioned across the state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freightlens.schemas import DELIVERY_EVENTS

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_schema() -> T.StructType:
    """Declared event schema with every field nullable, as files may carry NULLs."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in DELIVERY_EVENTS.schema.fields])


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Start streams with the RocksDB state store, unless the session names a provider.

    Deduplication without a watermark keeps every key; RocksDB keeps that
    state on local disk with bounded memory instead of on the JVM heap.  A
    stream keeps the settings it starts with, so the session's are put back.
    """
    if spark.conf.get(PROVIDER_CONF, None):
        yield
        return
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER_CONF)


def read_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(feed_schema()).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source_dir)


def append_to(rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Start appending ``rows`` to a Parquet table, each batch committed once.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with disk_state(rows.sparkSession):
        return writer.start()
