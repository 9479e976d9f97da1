"""Reproducible pseudo-random draws from a keyed hash.

A draw is a pure function of ``(seed, salt, key)``: Spark's 64-bit xxHash of
the three, masked to 63 bits.  It does not depend on partitioning, row order or
retries, so a lost executor recomputes exactly the same values, and every
injector or sampler is repeatable from its seed.  Different ``salt`` strings
give independent streams for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK63 = (1 << 63) - 1
TWO_POW_53 = float(1 << 53)


def key_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Non-negative 63-bit hash of ``(seed, salt, keys...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols).bitwiseAND(F.lit(MASK63))


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Uniform double in ``[0, 1)`` with 53 random bits."""
    return F.shiftright(key_hash(seed, salt, *keys), 10).cast("double") / F.lit(TWO_POW_53)


def uniform_int(low: int | Column, high: int | Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Uniform integer in ``[low, high]``, both ends included."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    span = (hi - lo + 1).cast("long")
    return lo.cast("long") + F.pmod(key_hash(seed, salt, *keys), span)


def weighted_choice(choices: dict[str, float], seed: int, salt: str, *keys: Column | str, resolution: int = 10**6) -> Column:
    """One of ``choices`` per row, with probability proportional to its weight.

    Weights are turned into integers at ``resolution`` per unit, so the
    cumulative bounds are exact and a weight of 0 is never drawn.
    """
    units = [(name, int(round(w * resolution))) for name, w in choices.items()]
    total = sum(u for _, u in units)
    if total <= 0:
        raise ValueError("at least one choice needs a positive weight")
    point = F.pmod(key_hash(seed, salt, *keys), F.lit(total))
    expr = None
    bound = 0
    for name, u in units:
        if u <= 0:
            continue
        bound += u
        expr = F.when(point < bound, F.lit(name)) if expr is None else expr.when(point < bound, F.lit(name))
    return expr
