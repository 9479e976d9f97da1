"""Quality rules whose cut-offs come with a guarantee.

A rule rejects a document if a measure of its text, such as the share of
symbols, exceeds a cut-off.  Cut-offs are chosen on labelled documents, for each
stratum (a language) on its own, so that all rules together reject at most a
given share of good documents.  A *setting* is one cut-off, or none, for each
rule.  It counts as safe if it rejects so few good documents that a true share
at the limit would be improbable by the exact binomial distribution.

Most of the allowed error goes to settings in a fixed order that tightens all
rules in turn.  Each rejects whatever the one before does, so the order needs no
correction and few labels suffice.  The rest is shared by all other settings
(Bonferroni), so that a rule which suits a stratum badly doesn't hold up the
others where labels are many.  Strata share the error too, so all guarantees
hold together.  Without enough labels nothing is rejected in a stratum.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3

# For each measure the cut-offs that may be chosen.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3],
    "dup_line_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5],
    "repeat_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25],
}

# Part of the error that the fixed order gets.
ORDER_ERROR = 0.9


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in windows of eight that occur twice or more in the array."""

    def covered(order: Column) -> Column:
        size = F.size(order)
        again = F.filter(
            order,
            lambda x, i: ((i > 0) & (F.get(order, i - 1)["h"] == x["h"])) | ((i < size - 1) & (F.get(order, i + 1)["h"] == x["h"])),
        )
        # Each window adds the words up to the next one, at most its own length.
        return _once(
            F.sort_array(F.transform(again, lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, k: F.coalesce(F.least(F.lit(WINDOW), F.get(at, k + 1) - p), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
            ),
        )

    def in_windows(window: Column) -> Column:
        ordered = F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(window)) == F.size(window), F.lit(0)).otherwise(_once(ordered, covered))

    def hashed(h: Column) -> Column:
        return _once(F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])), in_windows)

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_once(F.transform(words, lambda w: F.xxhash64(w)), hashed))


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum``, counts over each whole text, and the shares that rules use.

    Words are runs of anything but ASCII white space.  A null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
        F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    counts = split.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
    )
    return counts.select(
        "*",
        F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)).alias("symbol_share"),
        F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)).alias("dup_line_share"),
        F.coalesce(F.try_divide("n_repeat_words", "n_words"), F.lit(0.0)).alias("repeat_share"),
    )


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for X binomial with n trials and a chance of p each; 1 where k is not below the mean.

    Terms too small for a double count as 0, which can't matter next to any
    usual error level.
    """
    first = n * F.log1p(-p)
    odds = F.log(p / (1 - p))
    start = F.struct(first.alias("term"), F.exp(first).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(terms, start, add, lambda acc: acc["sum"]))


def tightening_order(sizes: list[int]) -> list[list[int]]:
    """Settings from no rule at all to the tightest: each tightens the rule that is least far by one step."""
    order = [[0] * len(sizes)]
    for _ in range(sum(sizes)):
        setting = order[-1].copy()
        setting[min(range(len(sizes)), key=lambda m: (setting[m] + 1) / sizes[m])] += 1
        order.append(setting)
    return order


def safe_cutoffs(good: DataFrame, risk: float = 0.05, error: float = 0.05, cutoffs: dict[str, list[float]] | None = None) -> DataFrame:
    """``stratum`` and, for each measure, its cut-off in the tightest safe setting, or null for none.

    ``good`` has ``stratum`` and the measures of documents labelled good.  With
    probability 1 - ``error`` no stratum loses more than ``risk`` of its good
    documents to all rules together.
    """
    loosest_first = {m: sorted(values, reverse=True) for m, values in (cutoffs or CUTOFFS).items()}
    sizes = [len(values) for values in loosest_first.values()]
    # For each measure the number of cut-offs that a document passes: a setting with more steps rejects it.
    passed = [F.size(F.array_compact(F.array(*[F.when(F.col(m) <= c, F.lit(c)) for c in values]))).alias(m) for m, values in loosest_first.items()]
    alike = good.select("stratum", *passed).groupBy("stratum", *loosest_first).agg(F.count(F.lit(1)).alias("size"))
    strata = alike.groupBy("stratum").agg(F.sum("size").alias("n"), F.collect_list(F.struct(*loosest_first, "size")).alias("alike"))

    settings = good.sparkSession.range(1).select()
    for m, size in zip(loosest_first, sizes, strict=True):
        settings = settings.select("*", F.explode(F.sequence(F.lit(0), F.lit(size))).alias(f"steps_{m}"))
    steps = [F.col(f"steps_{m}") for m in loosest_first]
    in_order = F.array(*steps).isin([F.array(*map(F.lit, setting)) for setting in tightening_order(sizes)])
    others = prod(size + 1 for size in sizes) - sum(sizes) - 1
    share = F.when(in_order, F.lit(ORDER_ERROR)).otherwise(F.lit((1 - ORDER_ERROR) / max(1, others)))
    settings = settings.select("*", (error * share).alias("error"))

    def lost(total: Column, group: Column) -> Column:
        rejected = F.greatest(*[(s > group[m]).cast("int") for s, m in zip(steps, loosest_first, strict=True)])
        return total + rejected * group["size"]

    # The number of strata is a column, so that one job plans and counts all.
    tests = strata.agg(F.count(F.lit(1)).alias("strata"))
    tested = strata.join(F.broadcast(tests)).join(F.broadcast(settings)).withColumn("lost", F.aggregate("alike", F.lit(0).cast("long"), lost))
    safe = tested.where(binomial_tail(F.col("lost"), F.col("n"), F.lit(risk)) <= F.col("error") / F.col("strata"))
    tightest = safe.groupBy("stratum").agg(F.max(F.struct(sum(steps[1:], steps[0]).alias("steps"), *steps)).alias("best"))
    chosen = [F.get(F.array(*map(F.lit, values)), F.col(f"best.steps_{m}") - 1).alias(f"max_{m}") for m, values in loosest_first.items()]
    return strata.select("stratum").join(tightest, "stratum", "left").select("stratum", *chosen)


def judge(documents: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality`` (1 is good).  The base rule rejects texts of fewer
    than 20 words, or with over 30 % of words in repeated windows; good
    documents that it rejects take no part in choosing the other cut-offs.
    """
    measures = text_measures(documents)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words"))
    # A few numbers a document: cheap to keep, where the texts would have to be read twice.
    measures = measures.withColumn("base_failed", failed).checkpoint()
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    cutoffs = safe_cutoffs(measures.where("not base_failed").join(good, "doc_id", "left_semi"), risk, error)
    judged = measures.join(F.broadcast(cutoffs), "stratum", "left")
    exceeded = [F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False)) for m in CUTOFFS]
    rejected = exceeded[0]
    for e in exceeded[1:]:
        rejected = rejected | e
    return judged.withColumn("kept", ~(F.col("base_failed") | rejected))
