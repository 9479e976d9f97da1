"""Choosing exactly ``k`` rows by keyed hash, without a global sort.

Rows are ordered by ``(hash(seed, salt, key), key)``; the chosen rows are the
``k`` smallest.  The ``k``-th smallest pair is found with small distributed
jobs, none of which moves a table through one task:

1. count rows per hash bucket (the top ``bits`` bits of the hash): a partial
   aggregate whose result has at most ``2^bits`` rows, over which a running
   sum locates the bucket holding rank ``k`` and the rank inside it;
2. only that bucket's rows (about ``n / 2^bits``, since the hash is uniform
   over distinct keys) are ranked to read off the cut-off pair.

The cut-off is two scalars, so marking or filtering the chosen rows is a
plain predicate against literals inside whole-stage code generation.  The
scalars are computed when the predicate is built.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.draws import key_hash

DEFAULT_BITS = 16


def count_of(df: DataFrame) -> int:
    return int(df.count())


def share_of(n: int, fraction: str) -> int:
    """``floor(n · fraction)`` in exact arithmetic (``fraction`` given as text)."""
    return int(n * Fraction(fraction))


def cutoff(df: DataFrame, key: str, seed: int, salt: str, k: int, bits: int = DEFAULT_BITS) -> tuple | None:
    """The ``k``-th smallest ``(hash, key)`` over the non-null keys of ``df``.

    None when ``k`` reaches or exceeds the number of keys (everything is chosen).
    """
    if k <= 0:
        return None
    keyed = (
        df.select(F.col(key).alias("_key"))
        .filter(F.col("_key").isNotNull())
        .withColumn("_h", key_hash(seed, salt, "_key"))
        .withColumn("_b", F.shiftright("_h", 63 - bits))
    )
    # At most 2^bits rows, so the running sum below may use one partition.
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    running = counts.withColumn(
        "_cum", F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    located = (
        running.filter(F.col("_cum") >= k)
        .agg(F.min_by(F.struct("_b", (F.lit(k) - F.col("_cum") + F.col("_c")).alias("_r")), F.col("_b")).alias("at"))
        .first()["at"]
    )
    if located is None:
        return None
    edge = (
        keyed.filter(F.col("_b") == located["_b"])
        .withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "_key")))
        .filter(F.col("_rn") == located["_r"])
        .select("_h", "_key")
        .first()
    )
    return (edge["_h"], edge["_key"])


def is_chosen(key: str, seed: int, salt: str, k: int, cut: tuple | None) -> Column:
    """Whether the row's ``(hash, key)`` lies within the cut-off from :func:`cutoff`."""
    if k <= 0:
        return F.lit(False)
    if cut is None:
        return F.col(key).isNotNull()
    h = key_hash(seed, salt, key)
    th, tk = F.lit(cut[0]), F.lit(cut[1])
    return F.col(key).isNotNull() & ((h < th) | ((h == th) & (F.col(key) <= tk)))


def choose(df: DataFrame, key: str, seed: int, salt: str, k: int, bits: int = DEFAULT_BITS) -> Column:
    """Predicate for the ``k`` rows of ``df`` with the smallest ``(hash, key)``."""
    return is_chosen(key, seed, salt, k, cutoff(df, key, seed, salt, k, bits))
