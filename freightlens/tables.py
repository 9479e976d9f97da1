"""Reading a dataset folder.

A dataset folder holds one Parquet table per name (``<root>/<name>.parquet``).
A table that a load or refresh has replaced lives beside it as a snapshot table
(``<root>/<name>.snapshots``), whose newest committed version is read instead.
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freightlens import schemas
from freightlens.sources import snapshots


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def snapshot_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.snapshots"


def replace_table(df: DataFrame, root: str, name: str, accept: Callable[[DataFrame], bool] | None = None) -> bool:
    """Make ``df`` the table ``name`` of ``root`` in one step: readers see the old rows or the new ones.

    With ``accept``, the old rows stay unless it agrees to the new ones as written.
    Returns whether the table was replaced.
    """
    return snapshots.publish(df, snapshot_path(root, schemas.spec(name).name), accept=accept) is not None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, by its stored name (``customer_orders``) or report name (``orders``)."""
    stored = schemas.spec(name).name
    replaced = snapshot_path(root, stored)
    if snapshots.latest_version(spark, replaced) is not None:
        return snapshots.read_latest(spark, replaced)
    return spark.read.parquet(table_path(root, stored))


@dataclass
class Tables:
    """Lazy handles on the nine tables of one dataset folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    @property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.root, "customer_orders")

    def all(self) -> dict[str, DataFrame]:
        return {t.name: read_table(self.spark, self.root, t.name) for t in schemas.TABLES}
