"""Exact arithmetic helpers against brute force in Python fractions."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightlens.functions.distribution import summarize
from freightlens.functions.numeric import round_ratio

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_away(x: Fraction, places: int) -> float:
    scaled = abs(x) * 10**places
    q = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return float(Fraction(q if x >= 0 else -q, 10**places))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)), min_size=1, max_size=40), st.integers(0, 4))
def test_round_ratio_matches_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), places)).collect()]
    assert got == [half_away(Fraction(n, d), places) for n, d in pairs]


def brute_percentile(values: list[int], p: Fraction) -> Fraction:
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 400)), min_size=1, max_size=300))
def test_summarize_matches_sorted_lists(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    freq = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    probs = {"p50": "0.5", "p95": "0.95", "p99": "0.99", "p10": "0.1"}
    got = {r.g: r for r in summarize(freq, ["g"], probs, places=1).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        r = got[g]
        assert (r["count"], int(r["total"]), r["min"], r["max"]) == (len(values), sum(values), min(values), max(values))
        for name, p in probs.items():
            assert r[name] == half_away(brute_percentile(values, Fraction(p)), 1), (g, name)


@SETTINGS
@given(st.integers(1, 400), st.integers(0, 450), st.integers(1, 6), st.integers(0, 99))
def test_choose_takes_exactly_the_k_smallest_hashes(spark, n, k, bits, seed):
    from freightlens.functions.choice import choose
    from freightlens.functions.draws import key_hash

    df = spark.range(n).select((F.col("id") * 7 + 3).alias("key"))
    chosen = {r.key for r in df.filter(choose(df, "key", seed, "prop", k, bits=bits)).collect()}
    ranked = sorted((r.h, r.key) for r in df.select("key", key_hash(seed, "prop", "key").alias("h")).collect())
    assert chosen == {key for _, key in ranked[:k]}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 30))), min_size=1, max_size=300), st.integers(1, 9))
def test_sequence_matches_python_sort(spark, rows, buckets):
    from freightlens.functions.sequence import with_sequence

    df = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(rows)], "a int, b int, i int")
    keys = [F.col("a"), F.col("b").isNull(), F.col("b"), F.col("i")]
    got = sorted((r.seq, r.i) for r in with_sequence(df, keys, partitions=buckets).collect())
    want = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1] is None, rows[i][1] or 0, i))
    assert [i for _, i in got] == want and [s for s, _ in got] == list(range(1, len(rows) + 1))
