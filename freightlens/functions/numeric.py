"""Exact rounding of ratios.

Reports round rates and means *half away from zero*.  Doing that on doubles
misrounds ties (1.005 is stored just below 1.005), and Spark's decimal division
rounds to six places first, which double-rounds once denominators exceed about
10^4.  These helpers instead round the exact rational ``num / den`` with
integer arithmetic on ``decimal(38,0)``:

    q = (2·|num|·10^k + den) div (2·den),   result = sign(num) · q / 10^k

They are meant for aggregated values (a handful of rows per group), so the
cost of 38-digit decimals is irrelevant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must be integral (integer types or scale-0 decimals).
    Returns NULL when either is NULL or ``den`` is 0.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    safe_d = F.when(d > 0, d).when(d < 0, -d).otherwise(F.lit(1).cast(WIDE))
    signed_n = F.when(d < 0, -n).otherwise(n)
    scale = F.lit(10**places).cast(WIDE)
    a = F.abs(signed_n) * 2 * scale + safe_d
    b = safe_d * 2
    q = ((a - a % b) / b).cast(WIDE)
    signed_q = F.when(signed_n < 0, -q).otherwise(q)
    value = (signed_q / scale).cast("double")
    return F.when((d != 0) & n.isNotNull(), value)


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``100·part/whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part.cast(WIDE) * 100, whole, places)


def unscaled(value: Column, scale: int) -> Column:
    """Integer count of ``10^-scale`` units in a decimal of that scale (exact)."""
    return (value.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(WIDE)


def mean_decimal(total: Column, count: Column, scale: int, places: int) -> Column:
    """Exact mean of decimals with ``scale`` places, from their sum and count."""
    return round_ratio(unscaled(total, scale), count.cast(WIDE) * F.lit(10**scale), places)


def round_decimal(value: Column, scale: int, places: int) -> Column:
    """Round a decimal of ``scale`` places half away from zero, as double."""
    return round_ratio(unscaled(value, scale), F.lit(10**scale), places)
