"""Benchmark items and licence notices found in made-up documents."""

import random

import numpy as np

from freightlens.llm import decontamination, license_scan

SCHEMA = "doc_id long, text string"


def filler(rng, n):
    return " ".join(rng.choices(["the", "of", "and", *[f"term{k}" for k in range(400)]], k=n))


def made_up_items(rng, n):
    return [(100 + i, f"The question {filler(rng, 25)}?\nAnswer {filler(rng, 6)}.") for i in range(n)]


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(1)
    items = made_up_items(rng, 150)
    rows, want = [(0, None), (1, ""), (None, items[0][1])], {(None, 100)}
    for doc in range(2, 120):
        text = filler(rng, rng.randrange(700))
        if doc % 3 == 0:
            item, passage = rng.choice(items)
            place = rng.randrange(len(text) + 1)
            text = text[:place] + " " + passage.upper().replace("\n", " ") + " " + text[place:]
            want.add((doc, item))
        if doc % 3 == 1:  # a question without its answer is not a leak
            text += " " + rng.choice(items)[1].split("\n")[0]
        rows.append((doc, text))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame([*items, (1, None), (2, " ?! ")], "item_id long, text string")
    for shard in (20_000, 40):
        got = decontamination.find_benchmark_items(docs, benchmark, shard=shard).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
        assert all(r.score >= 0.5 and r.question_overlap >= 0.8 and r.answer_overlap >= 0.8 and r.stop > r.start for r in got)
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_scores_do_not_depend_on_the_number_of_shards(spark):
    rng = random.Random(11)
    items = [(i, filler(rng, rng.randrange(5, 60)) + "\n" + filler(rng, 4)) for i in range(60)]
    docs = [(i, " ".join([filler(rng, 150), items[i % 60][1], filler(rng, 150)])) for i in range(40)]
    docs, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = []
    for shard in (60, 7):
        rows = decontamination.find_benchmark_items(docs, benchmark, threshold=0.2, overlap=0, shard=shard).collect()
        found.append({(r.doc_id, r.item_id): (round(r.score, 9), r.start) for r in rows})
    assert len(found[0]) > 40 and found[0] == found[1]


def test_index_returns_what_scoring_every_item_returns():
    rng = random.Random(2)
    items = made_up_items(rng, 300)
    index = decontamination.Index(items, 0.25)
    for _ in range(60):
        words = np.concatenate([index.questions[rng.randrange(300)][: rng.randrange(25)] for _ in range(3)])
        scores = np.zeros(300)
        for w in set(words.tolist()):
            scores[index.postings[w].items] += index.postings[w].weights
        assert sorted(i for i, _ in index.search(words)) == np.flatnonzero(scores >= 0.25).tolist()
        if (scores >= 0.25).any():
            assert index.promising(words, np.array([0]), np.array([len(words)])).tolist() == [0]


def test_notices_are_found_with_small_changes(spark):
    rng = random.Random(3)
    rows = [
        (1, filler(rng, 40) + "\nReleased under the MIT License.\n" + filler(rng, 40)),
        (2, "licensed under the apache license version 2.0"),
        (3, "Licensed under CC BY-NC 4.0. " + filler(rng, 9) + " Licensed under CC BY 4.0."),
        (4, "This work is now licensed under the GNU General Public Licence, version 3."),
        (5, "a licence to the public under the sun"),
        (6, None),
        (7, ""),
        (8, "Released under"),
        (9, "the MIT License"),
    ]
    got = license_scan.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.license) for r in sorted(got, key=lambda r: (r.doc_id, r.start))] == [(1, "MIT"), (2, "Apache-2.0"), (3, "CC-BY-NC-4.0"), (3, "CC-BY-4.0"), (4, "GPL-3.0")]
    by_doc = {r.doc_id: r for r in got}
    assert (by_doc[1].start, by_doc[1].stop, by_doc[1].coverage) == (40, 45, 1.0)
    assert 0.8 <= by_doc[4].coverage < 1
    assert license_scan.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_licenses_are_found_with_their_own_names(spark):
    texts, rng = license_scan.whole_licenses(), random.Random(5)
    names = sorted(texts)
    rows = [(i, f"{filler(rng, 30)}\n{texts[name]}\n{filler(rng, 30)}") for i, name in enumerate(names)]
    got = {r.doc_id: r for r in license_scan.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].license for i in range(len(names))] == names
    assert all(r.coverage == 1 and r.start == 30 for r in got.values())
    assert got[names.index("MIT")].stop - 30 > 150


def test_changed_and_repeated_licenses_keep_their_spans(spark):
    texts = license_scan.whole_licenses()
    body = texts["Apache-2.0"].split("APPENDIX")[0]
    words = texts["MIT"].split()
    changed = " ".join("someone" if i % 40 == 7 else w for i, w in enumerate(words))
    rows = [(1, body), (2, changed + "\nand again\n" + texts["MIT"])]
    got = sorted(license_scan.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.doc_id, r.start))
    assert [(r.doc_id, r.license) for r in got] == [(1, "Apache-2.0"), (2, "MIT"), (2, "MIT")]
    assert 0.8 <= got[0].coverage < 1
    assert 0.9 <= got[1].coverage < 1 == got[2].coverage
    assert got[1].stop <= got[2].start - 2


def test_related_notices_are_told_apart(spark):
    rows = [
        (1, "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
        (2, "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
        (3, "This work is licensed under a Creative Commons Attribution 3.0 Unported License"),
        (4, "Licensed under CC BY-NC-SA 4.0"),
    ]
    got = license_scan.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in got) == [(1, "AGPL", 1.0), (2, "CC-BY-ND-4.0", 1.0), (3, "CC-BY-3.0", 1.0), (4, "CC-BY-NC-SA-4.0", 1.0)]
