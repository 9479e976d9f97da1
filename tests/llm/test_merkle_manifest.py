"""The manifest against a direct construction of the tree, and proofs of changed documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from freightlens.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The top of a tree and, for each node, what stands beside its path."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = p - p % 3
            beside[i] += nodes[run:p] + nodes[p + 1 : run + 3]
            place[i] = p // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *tree([leaf(r) for r in own])))
    root, above = tree([t[1] for t in trees])
    return sorted((str(r[0]), leaf(r), subroot, root, "".join(b + up)) for (own, subroot, beside), up in zip(trees, above) for r, b in zip(own, beside))


def rows():
    """Sources of 1 to 100 documents, with nulls, repeated ids and a column whose name clashes."""
    sizes = {None: 4, "": 1, "-": 2, "é": 3, "b": 10, "a": 100, "Z": 27}
    out = [(i * 7 % size if i % 9 else None, source, "de" if i % 2 else None, i, f"text {i}\nünd" if i % 5 else None, "x") for source, size in sizes.items() for i in range(size)]
    return out + out[-3:]


@pytest.mark.parametrize("levels", [2, 6])
def test_manifest_matches_a_direct_construction(spark, levels):
    made = mm.build_manifest(spark.createDataFrame(rows(), SCHEMA).repartition(5), levels=levels)
    got = made.select("doc_id", "leaf", "subroot", "root", mm.siblings(F.col("proof"))).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == expected(rows())


def test_only_unchanged_documents_prove(spark):
    documents = spark.createDataFrame(rows(), SCHEMA)
    found = mm.leaf_hash(text=F.replace("text", F.lit("\n"), F.lit("")))
    made = mm.build_manifest(documents, carry={"found": found, "has_break": F.coalesce(F.contains("text", F.lit("\n")), F.lit(False))})
    checked = made.select("has_break", (mm.folded_root(F.col("found"), F.col("proof")) == F.col("root")).alias("proves")).distinct().collect()
    assert {(r.has_break, r.proves) for r in checked} == {(True, False), (False, True)}


def test_one_document_is_its_own_root_and_no_document_has_none(spark):
    one = mm.build_manifest(spark.createDataFrame(rows()[:1], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert mm.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
