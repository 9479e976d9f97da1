"""Exact distribution summaries from frequency tables.

Reports need exact interpolated percentiles (``percentile_cont``: position
``p·(n-1)`` in sorted order, linear between neighbours), means, minima and
maxima of integer measures such as days, cents or order counts.  Rather than
holding every value of a group in one task, the caller first reduces its rows
to a frequency table ``(group..., value, count)`` with an ordinary partial
aggregate; a group then has one row per *distinct* value, bounded by the value
domain rather than by the data, whatever the skew.

The percentile arithmetic is exact: with ``p = a/b`` the interpolated value
times ``b`` is the integer ``v_lo·b + ((a·(n-1)) mod b)·(v_hi - v_lo)``,
which is then rounded half away from zero.  (In doubles ``0.95·3`` is
``2.8499…`` and a p95 of 3.55 would round to 3.5.)
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.numeric import round_ratio


def frequencies(df: DataFrame, keys: list[str], value: Column, name: str = "v") -> DataFrame:
    """``(keys..., v, n)``: how many rows of each group carry each value."""
    return df.groupBy(*keys, value.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def summarize(
    freq: DataFrame,
    keys: list[str],
    percentiles: dict[str, str] | None = None,
    places: int = 1,
    scale: int = 0,
    value: str = "v",
    weight: str = "n",
) -> DataFrame:
    """Per group: ``count``, ``total``, ``min``, ``max`` and each named percentile.

    ``freq`` has columns ``keys``, an integral ``value`` and a ``weight`` count.
    ``percentiles`` maps output names to probabilities given as text
    (``{"median_days": "0.5"}``); results are doubles rounded to ``places``
    after dividing the value by ``10^scale`` (use ``scale=2`` for cents).
    """
    percentiles = percentiles or {}
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f = freq.withColumn("_end", F.sum(weight).over(running)).withColumn("_all", F.sum(weight).over(part))
    f = f.withColumn("_start", F.col("_end") - F.col(weight))

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col(value)))

    aggs = [
        F.sum(weight).alias("count"),
        F.sum(F.col(value).cast("decimal(38,0)") * F.col(weight)).alias("total"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]
    plans = []
    for out, p in percentiles.items():
        frac = Fraction(p)
        a, b = frac.numerator, frac.denominator
        pos = F.col("_all") - 1
        rem = F.pmod(pos * a, F.lit(b))
        lo = ((pos * a - rem).cast("decimal(38,0)") / F.lit(b)).cast("long")
        hi = lo + F.when(rem > 0, 1).otherwise(0)
        aggs += [at_rank(lo).alias(f"_{out}_lo"), at_rank(hi).alias(f"_{out}_hi"), F.max(rem).alias(f"_{out}_rem")]
        plans.append((out, b))
    grouped = f.groupBy(*keys).agg(*aggs)
    for out, b in plans:
        lo_v = F.col(f"_{out}_lo").cast("decimal(38,0)")
        hi_v = F.col(f"_{out}_hi").cast("decimal(38,0)")
        scaled = lo_v * b + F.col(f"_{out}_rem").cast("decimal(38,0)") * (hi_v - lo_v)
        grouped = grouped.withColumn(out, round_ratio(scaled, F.lit(b * 10**scale), places))
        grouped = grouped.drop(f"_{out}_lo", f"_{out}_hi", f"_{out}_rem")
    return grouped
