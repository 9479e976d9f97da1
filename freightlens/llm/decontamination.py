"""Finding benchmark items in a training corpus.

The test items form an inverted index with BM25 weights.  Every document is cut
into overlapping passages and each passage is a query: all items that score above
a share of what they score against themselves are retrieved.  Postings are in
blocks with the largest weight of each, so that block-max WAND jumps over items
which can't reach the threshold.  A retrieved item counts as found only if the
passage also holds most of its question's five-word shingles, and its answer.

Most passages share only frequent words with the items.  Before the index is
asked, the passage's rarer words are summed up for small groups of items, with
the most that frequent words could add to any item.  That is an upper bound, so
ruling out passages below the threshold loses no item.

Items are indexed in shards of bounded size, and each shard's index is sent to
all tasks.  Word frequencies and the mean length are those of all items, so scores
don't depend on the shards.  The corpus is neither shuffled nor collected.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta

K1, B = 1.2, 0.75
BLOCK = 64
# Neighbouring items that share one bound before the index is asked.
GROUP = 4
# Items of one index, and the fewest words of a passage.
SHARD = 20_000
PASSAGE = 128
SHINGLE = 5

MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, start long, stop long"

# Letters A-Z become a-z; punctuation and control characters separate words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


def plain_words(texts: list[bytes]) -> ta.Words:
    return ta.split_words([_PLAIN[np.frombuffer(t, np.uint8)].tobytes() for t in texts])


def question_and_answer(text: str) -> tuple[str, str]:
    """The last line of an item is its answer, or the last sentence if there is one line."""
    parts = [p for p in re.split(r"\n+", text) if re.search(r"\w", p)]
    if len(parts) < 2:
        parts = [p for p in re.split(r"(?<=[.!?])\s+", text) if re.search(r"\w", p)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


class Postings(NamedTuple):
    items: list[int]
    weights: list[float]
    most: float
    blocks: list[float]


class Totals(NamedTuple):
    """What scores need to know of all items: their number, mean and most words, and how many hold each word."""

    items: int
    mean: float
    longest: int
    spread: dict[int, int]


class Index:
    """BM25 weights of items, each divided by the item's score against itself.

    ``totals`` describes all items where these are only some of them.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, totals: Totals | None = None):
        self.ids = [i for i, _ in items]
        self.threshold = threshold
        parts = [question_and_answer(text) for _, text in items]
        self.questions = [self._hashes(q) for q, _ in parts]
        self.answers = [self._hashes(a) for _, a in parts]
        terms = [Counter(q.tolist() + a.tolist()) for q, a in zip(self.questions, self.answers, strict=True)]
        sizes = [sum(t.values()) for t in terms]
        every = totals or Totals(len(items), sum(sizes) / max(1, len(sizes)), max(sizes, default=0), Counter(word for t in terms for word in t))
        n_items, mean, self.longest, spread = every
        found: dict[int, list[tuple[int, float]]] = {}
        for i, (t, size) in enumerate(zip(terms, sizes, strict=True)):
            weight = {w: np.log1p((n_items - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for w, n in t.items()}
            whole = sum(weight.values())
            for w, x in weight.items():
                found.setdefault(w, []).append((i, float(x / whole)))
        self.postings = {}
        for word, pairs in found.items():
            weights = [x for _, x in pairs]
            self.postings[word] = Postings([i for i, _ in pairs], weights, max(weights), [max(weights[b : b + BLOCK]) for b in range(0, len(pairs), BLOCK)])
        # Frequent words are left out of the quick bound as long as all of them together stay under half the threshold for every item.
        common, added = set(), np.zeros(len(items))
        for word in sorted(found, key=lambda w: -len(found[w])):
            more = added.copy()
            np.add.at(more, [i for i, _ in found[word]], [x for _, x in found[word]])
            if len(found[word]) < 3 or more.max() > threshold / 2:
                break
            common.add(word)
            added = more
        self.needed = threshold - added.max(initial=0) - 1e-9
        rare = sorted(set(found) - common)
        self.rare = np.array(rare, np.uint64)
        self.most = np.array([self.postings[w].most for w in rare])
        # The most that each rarer word adds to any item of each group of neighbouring items.
        self.groups = -(-len(items) // GROUP)
        parts = [(t, i // GROUP, x) for t, w in enumerate(rare) for i, x in zip(self.postings[w].items, self.postings[w].weights, strict=True)]
        term, group, weight = (np.array(c) for c in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 3
        new = ta.changes(term, group)
        self.group, self.group_most = group[new], np.maximum.reduceat(weight, new) if len(new) else weight
        # What frequent words can't add must come from rarer ones.
        self.group_needed = threshold - 1e-9 - np.maximum.reduceat(added, np.arange(0, len(items), GROUP)) if items else added
        self.group_first = np.searchsorted(term[new], np.arange(len(rare) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.rare >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        return ta.word_hashes(plain_words([text.encode()]))

    def rare_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the index's rarer words, and which ones they are."""
        at = np.flatnonzero(self.maybe[(words >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.rare, words[at]), len(self.rare) - 1)
        hit = self.rare[place] == words[at] if len(self.rare) else np.zeros(len(at), bool)
        return at[hit], place[hit]

    def promising(self, words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Passages ``words[start:stop]`` that may reach the threshold for some item."""
        at, term = self.rare_words(words)
        sums = np.concatenate(([0.0], np.cumsum(self.most[term])))
        low, high = np.searchsorted(at, start), np.searchsorted(at, stop)
        passage = np.flatnonzero(sums[high] - sums[low] >= self.needed)
        if not len(passage) or self.needed <= 0:
            return passage
        # Each of a passage's words once, then its share for each group of items.
        pair = np.unique(np.repeat(np.arange(len(passage)) * len(self.rare), (high - low)[passage]) + term[_spread(low[passage], high[passage])])
        row, term = np.divmod(pair, len(self.rare))
        low, high = self.group_first[term], self.group_first[term + 1]
        place = _spread(low, high)
        cell, where = np.unique(np.repeat(row, high - low) * self.groups + self.group[place], return_inverse=True)
        most = np.bincount(where, self.group_most[place], len(cell))
        return passage[np.unique(cell[most >= self.group_needed[cell % self.groups]] // self.groups)]

    def search(self, words: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for the set of words reaches the threshold, by block-max WAND."""
        lists = [[0, p] for p in map(self.postings.get, set(words.tolist())) if p]
        found = []
        while lists:
            lists.sort(key=lambda x: x[1].items[x[0]])
            total, pivot = 0.0, None
            for k, (at, p) in enumerate(lists):
                total += p.most
                if total >= self.threshold:
                    pivot = p.items[at]
                    break
            if pivot is None:
                break
            while k + 1 < len(lists) and lists[k + 1][1].items[lists[k + 1][0]] == pivot:
                k += 1
            # The blocks that could hold the pivot bound its score, and that of all items up to the nearest end of one.
            total, beyond = 0.0, lists[k + 1][1].items[lists[k + 1][0]] if k + 1 < len(lists) else len(self.ids)
            for at, p in lists[: k + 1]:
                at = bisect_left(p.items, pivot, at)
                if at < len(p.items):
                    total += p.blocks[at // BLOCK]
                    end = (at // BLOCK + 1) * BLOCK
                    if end < len(p.items):
                        beyond = min(beyond, p.items[end])
            if total < self.threshold:
                target = max(beyond, pivot + 1)
            else:
                score = 0.0
                for at, p in lists[: k + 1]:
                    at = bisect_left(p.items, pivot, at)
                    if at < len(p.items) and p.items[at] == pivot:
                        score += p.weights[at]
                if score >= self.threshold:
                    found.append((pivot, score))
                target = pivot + 1
            for entry in lists[: k + 1]:
                entry[0] = bisect_left(entry[1].items, target, entry[0])
            lists = [x for x in lists if x[0] < len(x[1].items)]
        return found


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - ta.offsets(size)[:-1], size)


def _shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(ta.gram_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a text's shingles that a passage holds; a short text is one shingle, an empty one is held."""
    if not len(part):
        return 1.0
    if len(passage) < min(SHINGLE, len(part)):
        return 0.0
    own = _shingles(part)
    return float(np.isin(own, ta.gram_hashes(passage, min(SHINGLE, len(part)))).mean())


def _matches(index: Index, overlap: float):
    size = max(PASSAGE, 2 * index.longest)
    step = size - index.longest

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in MATCHES.split(", ")]
        for batch in batches:
            ids, texts, best = batch.column("doc_id").to_pylist(), ta.utf8(batch.column("text")), {}
            for i, j in ta.runs(texts):
                words = plain_words(texts[i:j])
                value = ta.word_hashes(words)
                counts = np.maximum(1, -(-(np.diff(words.first) - index.longest) // step))
                before = ta.offsets(counts)
                document = np.repeat(np.arange(j - i), counts)
                start = words.first[document] + step * (np.arange(before[-1]) - before[document])
                stop = np.minimum(start + size, words.first[document + 1])
                for k in index.promising(value, start, stop).tolist():
                    a, b, row = int(start[k]), int(stop[k]), i + int(document[k])
                    for item, score in index.search(value[a:b]):
                        question, answer = (_overlap(x[item], value[a:b]) for x in (index.questions, index.answers))
                        if min(question, answer) >= overlap:
                            first = int(words.first[document[k]])
                            # Sums in another order differ in their last digits, which must not choose the passage.
                            new = (round(score, 12), question, answer, a - first, b - first)
                            best[row, item] = max(best.get((row, item), new), new)
            rows = [(ids[row], index.ids[item], *values) for (row, item), values in best.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.float64() if 2 <= c <= 4 else pa.int64()) for c in range(len(names))], names)

    return matches


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and distinct word hashes of each item."""
    for batch in batches:
        value = [Index._hashes(text) for text in batch.column("text").to_pylist()]
        words = [np.unique(v).view(np.int64) for v in value]
        yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array([len(v) for v in value], pa.int64()), pa.array(words, pa.list_(pa.int64()))], ["shard", "size", "words"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8, shard: int = SHARD) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``benchmark`` has ``item_id`` and ``text``.  ``score`` is the best passage's
    share of the item's own score, the overlaps are shares of question and answer
    shingles, ``start`` and ``stop`` the passage in words.  Case and punctuation
    don't count.  Null texts and items without words match nothing; a repeated
    document or item gives repeated rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.col("text").rlike("[\\p{L}\\p{N}]"))
    chosen = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shards = max(1, -(-items.count() // shard))
    # Equal items may be many, so they are dealt out by a number of their own.
    dealt = items.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards))).checkpoint()
    words = dealt.select("shard", "text").mapInArrow(_item_words, "shard long, size long, words array<long>").checkpoint()
    count, mean, longest = words.agg(F.count(F.lit(1)), F.avg("size"), F.max("size")).first()
    if not count:
        return chosen.sparkSession.createDataFrame([], MATCHES)
    each = words.select("shard", F.explode("words").alias("word"))
    spread = each.groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found = []
    for k in range(shards):
        rows = dealt.where(F.col("shard") == k).collect()
        if rows:
            own = spread.join(each.where(F.col("shard") == k).select("word").distinct(), "word").collect()
            totals = Totals(count, mean, longest, {r.word % (1 << 64): r.n for r in own})
            index = Index([(r.item_id, r.text) for r in rows], threshold, totals)
            found.append(chosen.mapInArrow(_matches(index, overlap), MATCHES))
    return reduce(DataFrame.unionAll, found)
