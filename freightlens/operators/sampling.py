"""Sampling, allocation and fault injection for large tables.

Every draw comes from a keyed hash of ``(seed, salt, key)``
(:mod:`freightlens.functions.draws`), so results do not depend on
partitioning or row order and a recomputed task reproduces them.  Operators
that must touch *exactly* ``k`` rows pick the ``k`` smallest hashes through
:mod:`freightlens.functions.choice`, which needs no global sort.  Rates are
given as text (``"0.04"``) and counts are floors computed in exact integer
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.choice import choose, count_of, share_of
from freightlens.functions.dates import format_date
from freightlens.functions.draws import key_hash, uniform, uniform_int, weighted_choice
from freightlens.functions.numeric import WIDE
from freightlens.functions.sequence import with_sequence

# Carrier mix drawn by default (weights need not sum to 1).
DEFAULT_CARRIER_WEIGHTS = {
    "AeroParcel": 25,
    "UniFreight": 25,
    "DeltaLink": 20,
    "NationalMail": 15,
    "LocalExpress": 10,
    "RegionalPost": 5,
}


def _marked(df: DataFrame, hit, mark: str | None) -> DataFrame:
    """Optionally record which rows an injector chose, as boolean column ``mark``."""
    return df.withColumn(mark, F.coalesce(hit, F.lit(False))) if mark else df


def assign_weighted(df: DataFrame, key: str, choices: dict[str, float] | None = None, seed: int = 42, name: str = "assigned", salt: str = "assign_weighted") -> DataFrame:
    """Add ``name``: one of ``choices`` per row, with replacement, in proportion to weight."""
    c = DEFAULT_CARRIER_WEIGHTS if choices is None else choices
    return df.withColumn(name, weighted_choice(c, seed, salt, key))


def draw_from_table(df: DataFrame, key: str, weights: DataFrame, value: str, weight: str, seed: int = 42, name: str = "drawn", salt: str = "draw_from_table", slots: int = 1024) -> DataFrame:
    """Add ``name``: a ``value`` of the table ``weights`` per row, with replacement, in proportion to ``weight``.

    The values divide [0, 1) between them.  That range is cut into ``slots``,
    and a row's draw meets only the values that reach into its slot, so the join
    has a key and Spark can split or broadcast it.  Needs distinct values.
    """
    drawable = weights.filter(F.col(weight) > 0).select(F.col(value).alias(name), F.col(weight).cast("double").alias("_w"))
    total = drawable.agg(F.sum("_w")).first()[0]
    if not total:
        raise ValueError("at least one value needs a positive weight")
    # One task over the weight table: one row per value to draw, such as days or warehouses.
    order = Window.orderBy(name)
    upto = F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) / F.lit(total)
    ends = drawable.select(name, F.when(F.lead(name).over(order).isNull(), F.lit(1.0)).otherwise(upto).alias("_hi"))
    parts = ends.withColumn("_lo", F.coalesce(F.lag("_hi").over(order), F.lit(0.0)))
    reach = F.sequence(F.floor(F.col("_lo") * slots), F.least(F.floor(F.col("_hi") * slots), F.lit(slots - 1).cast("long")))
    draws = df.withColumn("_u", uniform(seed, salt, key)).withColumn("_slot", F.floor(F.col("_u") * slots))
    inside = (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    return draws.join(parts.withColumn("_slot", F.explode(reach)), "_slot").filter(inside).select(*df.columns, name)


def allocate_total(df: DataFrame, key: str, weight: str, total: int, minimum: int = 1, name: str = "allocated") -> DataFrame:
    """Split the integer ``total`` across rows by ``weight`` with a floor of ``minimum`` each.

    Each row gets ``minimum``; the rest ``R`` is split in proportion to
    weight, rounded down, and the leftover units go one each to the rows with
    the largest remainders (ties by ``key``).  Remainders share one
    denominator, so they are compared exactly as integers; the leftover rows
    come from a distributed global sequence, not a sort in one task.
    """
    w = F.coalesce(F.col(weight).cast(WIDE), F.lit(0).cast(WIDE))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("w")).first()
    n, wsum = int(stats["n"]), int(stats["w"] or 0)
    rest = int(total) - n * int(minimum)
    if n and (rest < 0 or (rest > 0 and wsum <= 0)):
        raise ValueError(f"can't split {total} across {n} rows with at least {minimum} each and weights that sum to {wsum}")
    share = F.lit(rest).cast(WIDE) * w
    if wsum > 0:
        rem = share % F.lit(wsum).cast(WIDE)
        base = ((share - rem) / F.lit(wsum).cast(WIDE)).cast(WIDE)
    else:
        rem = base = F.lit(0).cast(WIDE)
    parts = df.withColumn("_base", base).withColumn("_rem", rem)
    leftover = rest - int(parts.agg(F.sum("_base")).first()[0] or 0) if wsum > 0 else 0
    ranked = with_sequence(parts, [-F.col("_rem"), F.col(key)], "_rank")
    extra = F.when(F.col("_rank") <= F.lit(leftover), 1).otherwise(0)
    return ranked.withColumn(name, (F.lit(int(minimum)) + F.col("_base") + extra).cast("long")).drop("_base", "_rem", "_rank")


def explode_counts(df: DataFrame, count: str, name: str = "unit_no") -> DataFrame:
    """Repeat each row ``count`` times with ``name`` = 1..count; counts below 1 give no rows."""
    units = F.when(F.col(count) >= 1, F.sequence(F.lit(1), F.col(count).cast("int")))
    return df.select("*", F.explode(units).alias(name))


def sample_exact(df: DataFrame, key: str, fraction: str, seed: int = 42, salt: str = "sample_exact") -> DataFrame:
    """Exactly ``floor(n·fraction)`` rows of ``df``, without replacement, by keyed hash."""
    k = share_of(count_of(df), fraction)
    return df.filter(choose(df, key, seed, salt, k))


def draw_by_group(df: DataFrame, key: str, group: str, params: dict[str, tuple], seed: int = 42, name: str = "drawn", salt: str = "draw_by_group") -> DataFrame:
    """Add ``name`` drawn per row from a distribution chosen by the row's group.

    ``params`` maps a group value to ``("uniform_int", lo, hi)`` (ends
    included), ``("normal", mean, sd)`` (Box–Muller on two keyed draws) or
    ``("lognormal", mu, sigma, lo, hi)`` (clipped to ``[lo, hi]``).  Other
    groups get NULL.
    """
    u1 = uniform(seed, salt + ":u1", key)
    u2 = uniform(seed, salt + ":u2", key)
    gauss = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
    expr = None
    for g, spec in params.items():
        kind = spec[0]
        if kind == "uniform_int":
            value = uniform_int(int(spec[1]), int(spec[2]), seed, salt, key)
        elif kind == "normal":
            value = F.lit(float(spec[1])) + F.lit(float(spec[2])) * gauss
        elif kind == "lognormal":
            raw = F.exp(F.lit(float(spec[1])) + F.lit(float(spec[2])) * gauss)
            value = F.least(F.greatest(raw, F.lit(float(spec[3]))), F.lit(float(spec[4])))
        else:
            raise ValueError(f"unknown distribution {kind!r}")
        cond = F.col(group) == F.lit(g)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return df.withColumn(name, expr)


def inject_nulls(df: DataFrame, key: str, column: str, rate: str = "0.04", seed: int = 42, exact: bool = True, mark: str | None = None) -> DataFrame:
    """Set ``column`` to NULL on exactly ``floor(n·rate)`` rows (or each row with chance ``rate``)."""
    salt = f"inject_nulls:{column}"
    if exact:
        hit = choose(df, key, seed, salt, share_of(count_of(df), rate))
    else:
        hit = uniform(seed, salt, key) < F.lit(float(rate))
    dtype = df.schema[column].dataType
    return _marked(df, hit, mark).withColumn(column, F.when(hit, F.lit(None).cast(dtype)).otherwise(F.col(column)))


def inject_duplicate_keys(df: DataFrame, key: str, column: str, rate: str = "0.005", seed: int = 42, mark: str | None = None) -> DataFrame:
    """Copy ``column`` from ``floor(n·rate)`` donor rows onto as many distinct other rows.

    The ``2k`` rows with the smallest hashes are numbered by a distributed
    sequence; numbers ``1..k`` donate, ``k+1..2k`` receive the value of donor
    ``number - k``.
    """
    salt = f"inject_duplicate_keys:{column}"
    k = share_of(count_of(df), rate)
    picked = df.filter(choose(df, key, seed, salt, 2 * k)).select(key, column, key_hash(seed, salt, key).alias("_h"))
    numbered = with_sequence(picked, [F.col("_h"), F.col(key)], "_no")
    donors = numbered.filter(F.col("_no") <= k).select((F.col("_no") + k).alias("_no"), F.col(column).alias("_donated"))
    recipients = numbered.filter(F.col("_no") > k).select(F.col(key).alias("_rk"), "_no")
    moves = recipients.join(donors, "_no").select("_rk", "_donated")
    out = _marked(df.join(moves, df[key] == moves["_rk"], "left"), F.col("_rk").isNotNull(), mark)
    return out.withColumn(column, F.when(F.col("_rk").isNotNull(), F.col("_donated")).otherwise(F.col(column))).drop("_rk", "_donated")


def inject_orphans(df: DataFrame, key: str, column: str, parents: DataFrame, parent_key: str, rate: str = "0.09", seed: int = 42, span: int = 4999, mark: str | None = None) -> DataFrame:
    """Point exactly ``floor(n·rate)`` foreign keys at ids 1..``span`` above the parents' maximum."""
    salt = f"inject_orphans:{column}"
    top = parents.agg(F.max(parent_key)).first()[0]
    hit = choose(df, key, seed, salt, share_of(count_of(df), rate))
    orphan = F.lit(top if top is not None else 0) + uniform_int(1, span, seed, salt + ":id", key)
    dtype = df.schema[column].dataType
    return _marked(df, hit, mark).withColumn(column, F.when(hit, orphan.cast(dtype)).otherwise(F.col(column)))


def inject_backdated(df: DataFrame, key: str, column: str, anchor: str, rate: str = "0.05", seed: int = 42, max_days: int = 9, mark: str | None = None) -> DataFrame:
    """Move exactly ``floor(n·rate)`` date texts to 1..``max_days`` days before ``anchor``."""
    salt = f"inject_backdated:{column}"
    hit = choose(df, key, seed, salt, share_of(count_of(df), rate))
    moved = format_date(F.date_sub(F.col(anchor), uniform_int(1, max_days, seed, salt + ":days", key).cast("int")))
    return _marked(df, hit, mark).withColumn(column, F.when(hit, moved).otherwise(F.col(column)))


def inject_negatives(df: DataFrame, key: str, column: str, rate: str = "0.03", seed: int = 42, mark: str | None = None) -> DataFrame:
    """Leave exactly ``floor(n·rate)`` negatives among the known values of ``column``.

    With ``c`` negatives now and target ``k``: if ``c < k``, ``k - c``
    positives become -49..-1; if ``c > k``, ``c - k`` negatives become 1..99.
    Zero and NULL are never touched.
    """
    salt = f"inject_negatives:{column}"
    v = F.col(column)
    counts = df.agg(F.count(v).alias("known"), F.count_if(v < 0).alias("negative")).first()
    k = share_of(int(counts["known"]), rate)
    c = int(counts["negative"])
    make_neg = (v > 0) & choose(df.filter(v > 0), key, seed, salt + ":neg", max(k - c, 0))
    make_pos = (v < 0) & choose(df.filter(v < 0), key, seed, salt + ":pos", max(c - k, 0))
    dtype = df.schema[column].dataType
    new = (
        F.when(make_neg, uniform_int(-49, -1, seed, salt + ":value", key))
        .when(make_pos, uniform_int(1, 99, seed, salt + ":value", key))
        .otherwise(v)
    )
    return _marked(df, make_neg | make_pos, mark).withColumn(column, new.cast(dtype))


def drop_children(children: DataFrame, parent_key: str, rate: str = "0.15", seed: int = 42) -> DataFrame:
    """Remove every row of exactly ``floor(m·rate)`` of the ``m`` distinct parents.

    The parents are chosen by a cut-off over distinct keys; the rows are then
    filtered by that cut-off directly, with no join back.
    """
    salt = f"drop_children:{parent_key}"
    parents = children.select(parent_key).filter(F.col(parent_key).isNotNull()).distinct()
    k = share_of(count_of(parents), rate)
    return children.filter(~F.coalesce(choose(parents, parent_key, seed, salt, k), F.lit(False)))


def perturb_values(df: DataFrame, key: str, column: str, low: str = "0.5", high: str = "1.8", rate: str = "0.10", seed: int = 42, scale: int = 2) -> DataFrame:
    """Multiply exactly ``floor(n·rate)`` known values by a factor uniform on ``[low, high]``.

    The factor has 9 decimals and the product is rounded half away from zero
    to ``scale`` places in exact decimals.  NULL stays NULL.
    """
    salt = f"perturb_values:{column}"
    v = F.col(column)
    known = df.filter(v.isNotNull())
    hit = v.isNotNull() & choose(known, key, seed, salt, share_of(count_of(known), rate))
    span = 10**9
    lo, hi = F.lit(low).cast("decimal(20,9)"), F.lit(high).cast("decimal(20,9)")
    step = uniform_int(0, span, seed, salt + ":factor", key).cast("decimal(20,0)") / F.lit(span)
    factor = (lo + (hi - lo) * step).cast("decimal(20,9)")
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(hit, F.round(v * factor, scale)).otherwise(v).cast(dtype))


def shift_dates(df: DataFrame, key: str, column: str, low: int, high: int, seed: int = 42) -> DataFrame:
    """Shift a date column by a whole number of days uniform on ``[low, high]``."""
    return df.withColumn(column, F.date_add(F.col(column), uniform_int(low, high, seed, f"shift:{column}", key).cast("int")))

