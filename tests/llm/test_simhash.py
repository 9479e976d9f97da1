"""SimHash groups against fingerprints and components computed directly."""

import random

import numpy as np
import pytest
import xxhash

from freightlens.llm import components as graph
from freightlens.llm import simhash
from freightlens.llm.components import component_roots

SCHEMA = "doc_id long, text string"


def fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_groups_match_direct_comparison(spark):
    rng = random.Random(2)
    words = [f"W{k}ö" for k in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "One two\tthree"), (4, "one two  three")]
    base = " ".join(rng.choices(words, k=700))
    for doc in range(5, 90):
        text = base if doc % 3 else " ".join(rng.choices(words, k=rng.randrange(600)))
        changed = text.split(" ")
        for _ in range(doc % 7):
            changed[rng.randrange(len(changed))] = "new"
        rows.append((doc, " ".join(changed)))
    rows += [rows[10], (None, base), (None, "alone among all texts here")]
    bits = [fingerprint(t) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    label = components(range(len(rows)), near)
    want = []
    for i, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in label if label[j] == label[i] and rows[j][0] is not None]
        want.append((doc, bits[i], min(ids, default=None)))
    for blocks in (None, 7):
        got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), blocks=blocks).collect()
        assert sorted([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got], key=str) == sorted(want, key=str)
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("pairs", [50, 1 << 20])
def test_trie_join_finds_every_link(monkeypatch, pairs):
    monkeypatch.setattr(simhash, "PAIRS", pairs)
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    keys = np.unique(np.array([int(rng.choice(centre)) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 7)).tolist())) for _ in range(400)], np.uint64))
    root = np.zeros(len(keys), np.int64)
    near = [(i, j) for i in range(len(keys)) for j in range(i) if int(keys[i] ^ keys[j]).bit_count() <= 4]
    moved, first = simhash.trie_links(root, keys, 4)
    label = np.arange(len(keys))
    label[moved] = first
    assert label.tolist() == list(components(range(len(keys)), near).values())


@pytest.mark.parametrize("large", [1, 20, 1000])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, large):
    monkeypatch.setattr(graph, "LARGE", large)
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (205, 201), (201, 203), (203, 205)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 140), 100), 203: 201, 205: 201}


def test_no_task_gets_a_whole_star(spark):
    """Half of all rows belong to one group, and joins by shuffle are forced."""
    rows = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) as key", "id as value")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = graph.with_least(rows, "key", "value", "least", 40_000)
        sizes = got.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert got.where("least <> if(key = 0, 0, value)").count() == 0
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(sizes) == 40_000 and max(sizes) < 12_000
