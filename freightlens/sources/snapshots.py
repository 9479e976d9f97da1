"""Replacing a table in one step for its readers.

Overwriting a Parquet folder in place deletes the old files before the new
ones land, so a reader can see a partial table.  A snapshot table is instead
a folder of immutable versions ``<table>/data/version=<n>`` plus a small
commit log ``<table>/commits`` (a Parquet table with one row per committed
version).  A version is appended to the log only after its data write has
committed, and readers take the highest logged version, so they switch from
the old table to the new one at that moment and never see a partial write.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _data(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/data/version={int(version)}"


def _log(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/commits"


def _commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit log, or None before the first commit."""
    try:
        return spark.read.schema("version long, committed_at timestamp").parquet(_log(table_dir))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest committed version, or None before the first commit."""
    log = _commits(spark, table_dir)
    return None if log is None else log.agg(F.max("version")).first()[0]


def publish(df: DataFrame, table_dir: str, version: int | None = None, accept: Callable[[DataFrame], bool] | None = None) -> int | None:
    """Write ``df`` as a new version of the snapshot table, commit it, and return its number.

    ``accept`` looks at the rows as written; unless it agrees, the version is never
    committed, readers keep the one before, and the result is None.

    Without ``version`` the number is the current time in milliseconds, and
    above every committed version.  An explicit ``version``, such as a stream's
    batch id, is written only until it is committed: a batch retried after that
    leaves what readers see alone.  Earlier versions stay, so readers that have
    started on one finish.
    """
    spark = df.sparkSession
    if version is None:
        v, mode = max(int(time.time() * 1000), (latest_version(spark, table_dir) or 0) + 1), "error"
    else:
        v, mode = int(version), "overwrite"
        log = _commits(spark, table_dir)
        if log is not None and not log.filter(F.col("version") == v).isEmpty():
            return v
    df.write.mode(mode).parquet(_data(table_dir, v))
    if accept and not accept(spark.read.schema(df.schema).parquet(_data(table_dir, v))):
        return None
    commit = spark.range(1).select(F.lit(v).cast("long").alias("version"), F.current_timestamp().alias("committed_at"))
    commit.coalesce(1).write.mode("append").parquet(_log(table_dir))
    return v


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most recent committed version of a snapshot table."""
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(_data(table_dir, version))
