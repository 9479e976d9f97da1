"""Repairs against a search through all edits. The turns are made up for the tests."""

import random
import re

import pytest

from freightlens.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def searched(roles, faults):
    """The cheapest and alphabetically first edits, found by trying all up to a cost."""
    best = (4 * len(roles), "D" * len(roles))

    def go(i, made, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(roles):
            if SOUND.fullmatch(made):
                best = min(best, (cost, edits))
        else:
            go(i + 1, made, cost + 4, edits + "D", 0)
            if faults[i] not in "bd":
                more = 3 if faults[i] == "t" else 0
                go(i + 1, made + roles[i], cost + more, edits + "K", 0)
                for role in "ua":
                    go(i + 1, made + role, cost + 3 + more, edits + "R", 0)
        if inserted < 3:
            for role in "ua":
                go(i, made + role, cost + 3, edits + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return best


def test_edits_match_a_full_search():
    draw = random.Random(3)
    for _ in range(400):
        n = draw.randrange(6)
        roles, faults = "".join(draw.choices("suuaa-", k=n)), "".join(draw.choices("----tbd", k=n))
        assert cr.cheapest_edits(roles, faults) == searched(roles, faults), (roles, faults)


def test_bands_of_any_width_agree():
    draw = random.Random(4)
    roles, faults = "".join(draw.choices("uas", k=300)), "".join(draw.choices("--tbd", k=300))
    cost, edits = cr.cheapest_edits(roles, faults)
    wide = cr._Costs(roles, faults, 600)
    assert cost == min([wide.at(wide.pairs, 0, m) for m in range(0, 600, 2)] + [wide.at(wide.system, 0, m) for m in range(3, 600, 2)])
    assert len(edits) - edits.count("I") == 300


SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 1, "assistant", " \t"), (2, 2, "assistant", "Because it"),
        (3, None, None, None), (3, None, "user", "a."),
        (4, 5, "user", "One."), (4, 6, "user", "Two."),
    ]
    got = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 2, 11, "KDDK"), 3: (0, 1, 0, 0, 1, 7, "DKI"), 4: (0, 0, 0, 0, 1, 3, "KR")}
    assert [tuple(t) for t in got[2].repaired] == [("user", "Why?"), ("assistant", "Because it")]
    assert [tuple(t) for t in got[3].repaired] == [("user", "a."), ("assistant", "")]
    assert [tuple(t) for t in got[4].repaired] == [("user", "One."), ("assistant", "Two.")]


@pytest.mark.parametrize("parts", [1, 7])
def test_the_first_of_equal_turns_stays_however_rows_are_stored(spark, parts):
    turns = [(1, 0, "user", "and then", "")] * 3 + [(1, 0, "assistant", "Yes.", "")]
    row = cr.repair_conversations(spark.createDataFrame(turns, SCHEMA).repartition(parts)).first()
    assert (row.truncated, row.duplicate) == (1, 2)
    assert row.cost == cr.cheapest_edits("auuu", "-tdd")[0]
    assert cr.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
