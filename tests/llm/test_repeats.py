"""Removal of repeated byte and word windows against a direct search of every window."""

import random

import numpy as np
import pytest

from freightlens.llm import repeats, substring_dedup, suffix_array_dedup

SCHEMA = "doc_id long, text string"


def expected(rows, window, split, join):
    """Per row the units that no smaller doc_id's window covers."""
    first = {}
    units = [(i, split(t or "")) for i, t in rows]
    for doc, parts in units:
        if doc is not None:
            for p in range(len(parts) - window + 1):
                key = tuple(parts[p : p + window])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, parts in units:
        gone = set()
        if doc is not None:
            for p in range(len(parts) - window + 1):
                if first[tuple(parts[p : p + window])] < doc:
                    gone.update(range(p, p + window))
        out.append((doc, len(parts), len(gone), join([x for k, x in enumerate(parts) if k not in gone])))
    return sorted(out, key=str)


def made_up_corpus(seed, size=60):
    """Random words with copies, shared passages, runs of one letter, accents, empty and null texts."""
    rng = random.Random(seed)
    words = ["a", "bb", "the", "été", "zu", "x　y", "aaaaaaaa", "ß"] + [f"w{k}" for k in range(30)]
    passage = " ".join(rng.choices(words, k=40))
    rows = [(0, None), (1, ""), (2, "a" * 300), (3, "b" + "a" * 150), (None, passage), (4, passage), (4, passage), (5, "  \n\t "), (9, passage + " w1 w2"), (9, "w3 " * 40 + passage), (None, passage + " w4")]
    for doc in range(6, size):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 90)))
        kind = rng.random()
        if kind < 0.3:
            text = text[: rng.randrange(len(text))] + passage[rng.randrange(40) :] + "\n" + text
        elif kind < 0.5:
            text = rng.choice(rows)[1] or text
        elif kind < 0.6:
            text = text + " " + text
        rows.append((doc, text))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "groups"), [(1, 1), (2, 7), (3, None)])
def test_removed_bytes_match_direct_search(spark, seed, groups):
    rows = made_up_corpus(seed)
    got = suffix_array_dedup.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), window=30, gram=8, groups=groups)
    want = expected(rows, 30, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    assert sorted([(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got.collect()], key=str) == want
    assert sum(r[2] for r in want) > 1000


@pytest.mark.parametrize(("seed", "groups"), [(4, 1), (5, 7)])
def test_removed_words_match_direct_search(spark, seed, groups):
    rows = made_up_corpus(seed)
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window=8, gram=3, groups=groups)

    def split(text):
        for c in "\t\n\x0b\x0c\r":
            text = text.replace(c, " ")
        return [w.encode() + b" " for w in text.split(" ") if w]

    want = expected(rows, 8, split, b"".join)
    assert sorted([(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got.collect()], key=str) == want
    assert sum(r[2] for r in want) > 300


@pytest.mark.parametrize(("seed", "common"), [(7, 0), (8, 1), (9, 2)])
def test_common_minimizers_lose_no_window(spark, seed, common):
    rows = made_up_corpus(seed)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = repeats.remove_repeats(documents, repeats.byte_units, 30, 8, suffix_array_dedup.earlier_windows, groups=7, common=common)
    want = expected(rows, 30, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    assert sorted([(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got.collect()], key=str) == want


@pytest.mark.parametrize("size", [100, 800])
def test_a_passage_of_all_documents_gives_few_strings(spark, size):
    """The largest group stays as small when the documents, and with them the number of groups, grow."""
    rng = random.Random(size)
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(40))
    rows = [(k, " ".join([f"{rng.randrange(10**12)}" for _ in range(9)] + [passage] + [f"{rng.randrange(10**12)}" for _ in range(9)])) for k in range(size)]

    def index(strings, owner, window):
        if len(strings) > 200:
            raise ValueError(f"{len(strings)} strings in one group")
        return suffix_array_dedup.earlier_windows(strings, owner, window)

    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), repeats.byte_units, 50, 16, index, groups=size // 20, common=2).collect()
    want = expected(rows, 50, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    assert sorted([(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got], key=str) == want


def test_removed_ranges_are_maximal_and_sum_to_the_count(spark):
    rows = made_up_corpus(6)
    for r in suffix_array_dedup.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=30, gram=8).collect():
        assert sum(s.stop - s.start for s in r.removed) == r.n_removed
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))


@pytest.mark.parametrize("texts", [["one two three " * 9, "vier fünf sechs " * 9], ["alone in the world " * 9], ["seven eight " * 20 + str(k) for k in range(4)]])
def test_documents_apart_from_each_other(spark, texts):
    """Partitions without repeats of their own, up to one document in each."""
    rows = [(k, t) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(len(rows), "doc_id")
    got = suffix_array_dedup.remove_repeated_bytes(documents, window=50).collect()
    assert sorted((r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got) == expected(rows, 50, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    got = substring_dedup.remove_repeated_passages(documents, window=12).collect()
    assert sorted((r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got) == expected(rows, 12, lambda t: [w.encode() + b" " for w in t.split()], b"".join)


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA + ", bucket int, home string")
    assert suffix_array_dedup.remove_repeated_bytes(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(3)
    for alphabet in (2, 3, 200):
        text = np.append(rng.integers(1, alphabet + 1, 400), 0).astype(np.uint8)
        order = suffix_array_dedup.suffix_array(text, 401)
        raw = text.tobytes()
        assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
        common = suffix_array_dedup.common_prefixes(text, order, 24)
        for k in range(1, len(order)):
            a, b = raw[order[k - 1] :], raw[order[k] :]
            true = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert common[k] == min(24, true)


def test_prefix_groups_bound_the_subtrees():
    rng = random.Random(8)
    strings = [" ".join(rng.choices("abcd", k=60)).encode() for _ in range(30)]
    words, first = substring_dedup.number_words(strings)
    starts = np.concatenate([np.arange(first[k], first[k + 1] - 12) for k in range(30)])
    groups = list(substring_dedup.prefix_groups(words, starts, 12, 40))
    assert sorted(np.concatenate([at for _, at in groups])) == sorted(starts)
    assert len({shared for shared, _ in groups}) > 1
    for shared, at in groups:
        assert len(at) <= 40
        assert len({tuple(words[p : p + shared]) for p in at}) == 1
    owner = np.arange(30)
    few = substring_dedup.earlier_windows(strings, owner, 6, leaves=5)
    assert all((a == b).all() for a, b in zip(few, substring_dedup.earlier_windows(strings, owner, 6), strict=True))


def test_merge_ranges_joins_overlapping_and_touching():
    doc, start, stop = (np.array(x) for x in ([2, 1, 1, 1, 2], [0, 5, 0, 20, 3], [4, 9, 5, 22, 4]))
    assert [x.tolist() for x in repeats.merge_ranges(doc, start, stop)] == [[1, 1, 2], [0, 20, 0], [9, 22, 4]]
