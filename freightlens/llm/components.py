"""Connected components of a graph too large for one machine.

Links are rewired to point from each node to the smallest node it knows, by
turns over larger and over smaller neighbours, until nothing changes.  Each turn
is a grouped minimum and a join, and the number of turns grows with the logarithm of
a component's size.  In a large component most links come to meet at one node, so the
few nodes with a thousandth of all links or more are joined without moving the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A group is large from one in this many rows, so there are no more large groups than that.
LARGE = 1000


def with_least(rows: DataFrame, key: str, value: str, name: str, total: int) -> DataFrame:
    """``rows`` with the smallest ``value`` of those with the same ``key``; ``total`` is at least half their number.

    No task gets all rows of a large group: its minimum is sent to them instead.
    """
    least = rows.groupBy(key).agg(F.min(value).alias(name), F.count(F.lit(1)).alias("_rows"))
    large = F.col("_rows") * LARGE > total
    told = rows.join(F.broadcast(least.where(large)), key, "left")
    others = told.where(F.col("_rows").isNull()).drop(name, "_rows").join(least.where(~large).drop("_rows"), key)
    return told.where(F.col("_rows").isNotNull()).drop("_rows").unionByName(others)


def _rewired(links: DataFrame, total: int) -> DataFrame:
    """Link the larger neighbours of each node, then the smaller ones, to its smallest."""
    both = links.union(links.select("low", "high").toDF("high", "low"))
    # From here "high" is the node in the middle and "low" any neighbour.
    large = with_least(both, "high", "low", "least", total).where("low > high")
    large = large.select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct()
    small = with_least(large, "high", "low", "least", total)
    return small.select("high", F.col("least").alias("low")).union(small.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the smallest of its component, the ``root``.

    ``links`` has the columns ``a`` and ``b``, in either order; links of a node
    to itself and repeated links do no harm.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        links = _rewired(links, state[0]).checkpoint()
