"""Language identification, quality rules and line removal on small made-up texts."""

import math
import random
import re

import pytest

from freightlens.llm import language_id, line_dedup, quality_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_sentences(n, seed=1):
    """Random words of two invented languages."""
    rng = random.Random(seed)
    words = {"aa": ["la", "miro", "sona", "tavi", "oru"], "bb": ["krst", "vlk", "šprt", "zmrd", "blf"]}
    return [(i, " ".join(rng.choices(words[lang], k=rng.randrange(3, 60))), lang, "s", 0) for i in range(n) for lang in [rng.choice(["aa", "bb"])]]


def test_language_is_learned_and_predicted_from_text_alone(spark):
    rows = made_up_sentences(300)
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.train(docs.where(~language_id.held_out(docs.doc_id)), per_language=60)
    assert model.languages == ["aa", "bb"]
    test = spark.createDataFrame([(i, t, None, None, None) for i, t, *_ in rows] + [(900, None, "aa", "", 1), (901, " 12 !?", "bb", "", 1), (902, "", "bb", "", 1)], DOCS)
    got = {r.doc_id: r for r in language_id.identify(test, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in rows)
    assert all(got[i].lang_pred == "und" and got[i].lang_score == 0 for i in (900, 901, 902))
    assert all(0.5 <= got[i].lang_score <= 1 for i, *_ in rows)
    none = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(test, none).collect()} == {"und"}


def test_copies_do_not_displace_other_training_texts(spark):
    rows = made_up_sentences(80, seed=2)
    docs = spark.createDataFrame([r for r in rows for _ in range(200)], DOCS)
    model = language_id.train(docs, per_language=30)
    got = language_id.identify(spark.createDataFrame(rows, DOCS), model).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_neighbouring_texts_do_not_change_features():
    texts = ["Éa b", "", "--", "xyz", "a", "ß9ß"]
    together, first = language_id.grams([t.encode() for t in texts])
    for k, t in enumerate(texts):
        alone, _ = language_id.grams([t.encode()])
        assert together[first[k] : first[k + 1]].tolist() == alone.tolist()


def test_temperature_lowers_overconfident_scores():
    import numpy as np

    scores, labels = np.array([[9.0, 0.0]] * 10), np.array([0] * 7 + [1] * 3)
    assert abs(language_id.softmax(scores / language_id.temperature(scores, labels))[0, 0] - 0.7) < 0.03


def counted(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_direct_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a" * 50, "x y\nx y\n \nz | $5 <b>é</b>", "one two three " * 30, "　wide 😀 " * 3]
    texts += [" ".join(rng.choices(["a", "b", "#", "wörd\n"], k=rng.randrange(60))) for _ in range(40)]
    got = quality_rules.text_measures(spark.createDataFrame([(i, t, None, "", 0) for i, t in enumerate(texts)], DOCS)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id]), repr(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (5, 200, 4000) for p in (0.01, 0.1) for k in (0, 1, 3, 17, 300) if k <= n]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    for r in df.withColumn("tail", quality_rules.binomial_tail(df.k, df.n, df.p)).collect():
        logs = [math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(r.p) + (r.n - i) * math.log1p(-r.p) for i in range(r.k + 1)]
        exact = sum(map(math.exp, logs)) if r.k < r.n * r.p else 1.0
        assert r.tail == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_evidence_and_respect_it(spark):
    good = [("en", 0.0, 0.0, 0.0)] * 2000 + [("en", 0.06, 0.0, 0.0)] * 200 + [("xx", 0.0, 0.0, 0.0)] * 20
    got = {r.stratum: r for r in quality_rules.safe_cutoffs(spark.createDataFrame(good, "stratum string, symbol_share double, dup_line_share double, repeat_share double")).collect()}
    assert got["en"].max_symbol_share == 0.08
    assert got["en"].max_repeat_share == 0.02
    assert got["xx"].max_symbol_share is None


def test_ninety_labels_in_each_of_four_languages_are_enough(spark):
    good = [(lang, 0.0, 0.0, 0.0) for lang in ("de", "en", "es", "fr") for _ in range(90)]
    got = quality_rules.safe_cutoffs(spark.createDataFrame(good, "stratum string, symbol_share double, dup_line_share double, repeat_share double")).collect()
    assert sorted(r.stratum for r in got) == ["de", "en", "es", "fr"]
    assert all((r.max_symbol_share, r.max_dup_line_share, r.max_repeat_share) == (0.01, 0.05, 0.02) for r in got)


def test_rules_together_stay_within_the_risk(spark):
    # Each rule alone would lose 4 % at its tightest, all of them 12 %.
    good = [("en", *[0.9 if i % 25 == m else 0.0 for m in range(3)]) for i in range(5000)]
    names = ["symbol_share", "dup_line_share", "repeat_share"]
    (r,) = quality_rules.safe_cutoffs(spark.createDataFrame(good, ["stratum", *names])).collect()
    assert sum(r[f"max_{m}"] is not None for m in names) == 1


def test_judged_rows_cover_all_documents(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = [(i, text + f" {i}", "en", "", 0) for i in range(600)] + [(600, text + " ###" * 40, "en", "", 0), (601, None, None, "", 0), (602, "short", "en", "", 0)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(600)] + [(600, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(docs, DOCS), labels).collect()}
    assert len(got) == 603
    assert [i for i, r in got.items() if not r.kept] == sorted([600, 601, 602], key=list(got).index)
    assert not got[600].base_failed or got[600].n_repeat_words > 0


def test_later_line_windows_go_and_first_ones_stay(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny"),
        (3, "b\nc\nx"),
        (4, "q\nq\nq\nq\nq"),
        (5, "\n\n\n\n"),
        (6, "\n\n\n\n"),
        (7, None),
        (None, "a\nb\nc"),
        (8, "c\na\nb\nc"),
        (9, "a\nb\nc"),
        (9, "a\nb\nc"),
    ]
    docs = spark.createDataFrame([(i, t, "p", "q", "r") for i, t in rows], "doc_id long, text string, at string, covered string, _id string")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert sorted([(r.doc_id, r.text, r.lines_removed) for r in got.collect()], key=str) == sorted(
        [
            (1, "a\nb\nc\nd", 0),
            (2, "x\ny", 4),
            (3, "b\nc\nx", 0),
            (4, "q\nq\nq", 2),
            (5, "\n\n\n\n", 0),
            (6, "\n\n\n\n", 0),
            (7, None, 0),
            (None, "a\nb\nc", 0),
            (8, "c", 3),
            (9, "", 3),
            (9, "", 3),
        ],
        key=str,
    )
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_against_a_direct_search_with_repeated_and_missing_ids(spark):
    """Windows of three lines, the first by id staying; texts under one id are documents of their own."""
    rng = random.Random(12)
    rows = [(rng.choice([None, *range(12)]), "\n".join(rng.choices("abcdef", k=rng.randrange(9)))) for _ in range(60)]
    rows += [(3, "only here\n1\n2\n3"), (3, "also here\n4\n5\n6")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").distinct()
    got = {(r.doc_id, r.was): (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(documents.selectExpr("*", "text as was")).collect()}
    order = {(r.doc_id, r.text): r.h for r in documents.selectExpr("*", "xxhash64(text) as h").collect()}
    seen = set()
    for doc, text in sorted((k for k in order if k[0] is not None), key=lambda k: (k[0], order[k])):
        lines, gone, first = text.split("\n"), set(), {}
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen:
                gone |= {i, i + 1, i + 2}
            elif window in first:
                gone |= set(range(max(i, first[window] + 3), i + 3))
            else:
                first[window] = i
        seen |= set(first)
        assert got[doc, text] == ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)), (doc, text)
    assert all(got[k] == (k[1], 0) for k in order if k[0] is None)
    assert got[3, "only here\n1\n2\n3"][1] == got[3, "also here\n4\n5\n6"][1] == 0
