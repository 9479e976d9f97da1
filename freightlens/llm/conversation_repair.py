"""Repairing conversations whose turns don't alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  For each number of turns there is at most one such
order of roles.  The turns are aligned with each of these targets by Wagner and
Fischer's edit distance, and the cheapest edits win.  Each edit has a letter:

* ``K`` keeps a turn, at no cost;
* ``R`` gives it the role that is due, user or assistant, for 3;
* ``D`` deletes it, for 4; a turn without text or one seen before must go;
* ``I`` inserts a user or assistant turn without text, for 3.

A turn whose text breaks off costs 3 more unless it is deleted.  Of equally cheap
lists of edits the first in alphabetical order is taken.

All targets of a kind end alike, so one table of the costs from each turn to the end
serves all of them.  Only cells near its diagonal are computed: each step away from it
costs at least 3, and a band that holds more such steps than the cost found allows
holds every cheapest alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 40

# A character other than ASCII white space, and a text whose last such character ends no sentence.
WORD = "[^\\x20\\x09-\\x0D]"
BREAKS_OFF = "[^\\x20\\x09-\\x0D.!?][\\x20\\x09-\\x0D]*\\z"


class _Costs:
    """Least costs of the turns from each one on, for each number of roles still due, within ``band`` of the diagonal."""

    def __init__(self, roles: str, faults: str, band: int):
        n, self.band = len(roles), band
        due = np.arange(-band, band + 1)
        self.pairs = np.full((n + 1, len(due)), NEVER)
        self.system = np.full((n + 1, len(due)), NEVER)
        self.pairs[n] = np.where(due >= 0, INSERT * due, NEVER)
        steps = INSERT * np.arange(len(due))
        for i in range(n - 1, -1, -1):
            due = np.arange(n - i - band, n - i + band + 1)
            cost = np.append(self.pairs[i + 1, 1:], NEVER) + DELETE
            system = np.append(self.system[i + 1, 1:], NEVER) + DELETE
            if faults[i] not in "bd":
                more = TRUNCATED if faults[i] == "t" else 0
                fits = np.where(due % 2 == 0, roles[i] == "u", roles[i] == "a")
                cost = np.minimum(cost, np.where(due > 0, self.pairs[i + 1] + np.where(fits, 0, REROLE) + more, NEVER))
                if roles[i] == "s":
                    system = np.minimum(system, np.where((due > 2) & (due % 2 == 1), self.pairs[i + 1] + more, NEVER))
            cost = np.where(due >= 0, cost, NEVER)
            self.pairs[i] = np.minimum.accumulate(cost - steps) + steps
            self.system[i] = system

    def at(self, table: np.ndarray, i: int, due: int) -> int:
        column = due - (len(table) - 1 - i) + self.band
        return int(table[i, column]) if 0 <= column < table.shape[1] else NEVER


def _first_edits(costs: _Costs, roles: str, faults: str, due: int, system: bool) -> str:
    """The alphabetically first of the cheapest edits that give ``due`` roles."""
    out, i = [], 0
    while i < len(roles) or due:
        table = costs.system if system else costs.pairs
        left = costs.at(table, i, due)
        if i < len(roles) and left == DELETE + costs.at(table, i + 1, due):
            out.append("D")
            i += 1
            continue
        if not system and due and left == INSERT + costs.at(table, i, due - 1):
            out.append("I")
        else:
            out.append("K" if roles[i] == ("s" if system else "ua"[due % 2]) else "R")
            i, system = i + 1, False
        due -= 1
    return "".join(out)


@lru_cache(100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the edits that make turns sound.

    ``roles`` has the first letter of each turn's role, and ``faults`` ``b`` (blank),
    ``d`` (duplicate), ``t`` (breaks off) or ``-`` for each turn.
    """
    band = 4
    while True:
        costs, n = _Costs(roles, faults, band), len(roles)
        targets = [(costs.at(costs.pairs, 0, m), m, False) for m in range(0, n + band + 1, 2)]
        targets += [(costs.at(costs.system, 0, m), m, True) for m in range(3, n + band + 1, 2)]
        cost = min(targets)[0]
        if cost <= INSERT * band:
            return cost, min(_first_edits(costs, roles, faults, m, system) for c, m, system in targets if c == cost)
        band *= 2


def _repaired(edits: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the result, the number of its source from 1 (0: inserted) and its new role (None: as before)."""
    source, role, turn = [], [], 0
    length = len(edits) - edits.count("D")
    for edit in edits:
        turn += edit != "I"
        if edit != "D":
            source.append(0 if edit == "I" else turn)
            role.append(None if edit == "K" else ("user", "assistant")[(length - len(role)) % 2])
    return source, role


def _align(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for roles, faults in batches:
        found = [cheapest_edits(r, f) for r, f in zip(roles, faults, strict=True)]
        plans = [_repaired(edits) for _, edits in found]
        yield pd.DataFrame({"cost": [c for c, _ in found], "audit": [a for _, a in found], "source": [s for s, _ in plans], "role": [r for _, r in plans]})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its faults, the cheapest edits, and the repaired turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by
    ``turn``, nulls first, then by role and text, so repeated numbers have a fixed
    order.  Null texts are blank, and null roles fit nowhere.  Each turn counts for
    its first fault only: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated``.  ``gaps`` counts missing turn numbers and ``illegal`` neighbours
    whose roles may not follow each other.  ``audit`` has the letters of the edits,
    and ``repaired`` the resulting ``role`` and ``text`` of each turn.

    A conversation is one row, so it must fit into a task's memory.  Python sees two
    letters a turn and no texts.
    """
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)), "b")
        .when(F.col("copy") > 1, "d")
        .when(F.col("text").rlike(BREAKS_OFF), "t")
        .otherwise("-")
    )
    known = F.coalesce(F.regexp_extract("role", "^[sua]", 0), F.lit(""))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault", "letter")))
    # One exchange by conversation serves the search for copies and the grouping.
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")).repartition("conv_id")
    rows = rows.withColumn("copy", copy).withColumn("fault", fault).withColumn("letter", F.when(known == "", "-").otherwise(known))
    span = F.max("turn") - F.min("turn") + 1
    whole = rows.groupBy("conv_id").agg(span.alias("span"), ordered.alias("turns"))
    whole = whole.withColumn("roles", F.array_join("turns.letter", "")).withColumn("faults", F.array_join("turns.fault", ""))
    align = F.pandas_udf(_align, "cost long, audit string, source array<int>, role array<string>")
    whole = whole.withColumn("edits", align("roles", "faults"))

    def count(letter: str):
        return F.length(F.regexp_replace("faults", f"[^{letter}]", "")).cast("long")

    # Looking ahead counts a turn both as the second of a pair and as the first of the next.
    illegal = F.greatest(F.length("roles") - 1 - F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)")), F.lit(0)).cast("long")

    def turn(source, role):
        old = F.get("turns", source - 1)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.when(source == 0, "").otherwise(old["text"]).alias("text"))

    repaired = F.zip_with("edits.source", "edits.role", turn)
    numbers = F.size(F.array_distinct(F.array_compact("turns.turn")))
    gaps = F.coalesce(F.col("span") - numbers, F.lit(0)).alias("gaps")
    return whole.select(
        "conv_id", gaps, count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"), illegal.alias("illegal"), "edits.cost", "edits.audit", repaired.alias("repaired")
    )
