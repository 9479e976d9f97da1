"""Language identification by sparse logistic regression on character n-grams.

A text is lower-cased, everything but letters becomes single spaces, and its 1-,
2- and 3-grams of characters are hashed into a fixed number of features.  A
feature's value is its share of the text's n-grams times its inverse document
frequency.  One weight per feature and language is learned with the
follow-the-regularised-leader rule under an elastic net, which leaves most
weights at zero; a temperature fitted on rows kept out of training turns the
scores into probabilities.

Document frequencies come from all training rows.  The weights are learned on
the driver from a bounded sample of them: at most about ``per_language`` rows
of each language.  Prediction reads whole texts, and because it is linear it
needs no feature vector: the weights of all n-grams of a text are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta

FEATURES = 1 << 16
UNDETERMINED = "und"
# Shares are small; this brings feature values near 1.
SCALE = 100.0


class Model(NamedTuple):
    """``weights`` has a row for each language and a column for each feature, frequencies and temperature applied."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all n-grams of the texts, three for each character, and offsets by text; texts without letters have none."""
    lower = [t.decode("utf-8", "replace").lower() for t in texts]
    code = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[code]
    after = np.zeros(len(code), bool)
    after[1:] = letter[:-1]
    kept = letter | after
    first = np.concatenate(([0], np.cumsum(kept)))[ta.offsets([len(t) + 1 for t in lower])]
    code = np.where(letter, code, 32)[kept].astype(np.uint32)
    if not len(code):
        return np.zeros(0, np.uint16), first
    one = code * np.uint32(0x9E3779B1)
    before = np.concatenate((np.full(2, 32, np.uint32), code))
    two = (one ^ before[1:-1]) * np.uint32(0x85EBCA77)
    three = (two ^ before[:-2]) * np.uint32(0xC2B2AE3D)
    # A text begins after a space, which the text before has left; nothing else of that one may count.
    starts = first[:-1][np.diff(first) > 0]
    three[starts] = (two[starts] ^ np.uint32(32)) * np.uint32(0xC2B2AE3D)
    return np.stack([one, two, three], axis=1).ravel() >> np.uint32(16), 3 * first


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        texts = ta.utf8(batch.column("text"))
        for i, j in ta.runs(texts):
            feature, first = grams(texts[i:j])
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                seen = np.zeros(FEATURES, bool)
                seen[feature[a:b]] = True
                total += seen
                rows += b > a
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(total[found], rows))], ["feature", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, features, shares = ta.utf8(batch.column("text")), [], []
        for i, j in ta.runs(texts):
            feature, first = grams(texts[i:j])
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                found, count = np.unique(feature[a:b], return_counts=True)
                features.append(found.astype("<u2").tobytes())
                shares.append((count / max(1, b - a)).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(features, pa.binary()), pa.array(shares, pa.binary())], ["lang", "features", "shares"])


def follow_regularised_leader(rows, classes: int, epochs: int = 3, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.05, l2: float = 0.5) -> np.ndarray:
    """Weights (feature, class) after ``epochs`` passes over ``rows`` of (class, features, values)."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(epochs):
        for label, feature, value in rows:
            w = weights(z[feature], n[feature])
            gradient = softmax(value @ w)
            gradient[label] -= 1
            gradient = np.outer(value, gradient)
            grown = n[feature] + gradient**2
            z[feature] += gradient - (np.sqrt(grown) - np.sqrt(n[feature])) / rate * w
            n[feature] = grown
    return weights(z, n)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which the labels are most likely."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(np.log(0.05), np.log(20), 120))
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(labelled: DataFrame, per_language: int = 1000) -> Model:
    """Learn from the rows of ``labelled`` (``text``, ``lang``) with both columns set.

    Weights come from about ``per_language`` different texts of each language.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, FEATURES)), np.zeros(0))
    counts = labelled.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(FEATURES + 1)
    frequency[counts.feature] = counts.n
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    # Texts are chosen by their hash, the same each time, and copies count once.
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    limit = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1_000_000, 1_000_000 * per_language // n + 1))]), F.col("lang"))
    sample = labelled.where(draw < limit).distinct().mapInArrow(_vectors, "lang string, features binary, shares binary").toPandas()
    rows = []
    for lang, features, shares in sample.sort_values(["features", "lang"]).itertuples(index=False):
        feature = np.frombuffer(features, "<u2").astype(np.int64)
        value = np.frombuffer(shares, "<f4") * idf[feature] * SCALE
        rows.append((languages.index(lang), np.append(feature, FEATURES), np.append(value, 1.0)))
    rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
    kept_out = len(rows) // 5
    weights = follow_regularised_leader(rows[kept_out:], len(languages))
    scores = np.array([value @ weights[feature] for _, feature, value in rows[:kept_out]]).reshape(kept_out, -1)
    heat = temperature(scores, np.array([label for label, _, _ in rows[:kept_out]], np.int64))
    return Model(languages, np.ascontiguousarray((weights[:-1] * idf[:, None] * SCALE / heat).T, np.float32), weights[-1] / heat)


def _predict(model: Model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            texts, best, score = ta.utf8(batch.column("text")), [], []
            for i, j in ta.runs(texts):
                feature, first = grams(texts[i:j])
                size = np.diff(first)
                some = size > 0
                sums = np.zeros((j - i, len(model.languages)))
                if some.any():
                    for k, w in enumerate(model.weights):
                        sums[some, k] = np.add.reduceat(w[feature], first[:-1][some], dtype=np.float64)
                if model.languages:
                    chance = softmax(sums / np.maximum(size, 1)[:, None] + model.bias)
                    best.append(np.where(some, chance.argmax(axis=1), -1))
                    score.append(np.where(some, chance.max(axis=1), 0.0))
                else:
                    best.append(np.full(j - i, -1))
                    score.append(np.zeros(j - i))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], ["row", "lang_pred", "lang_score"]
                )

    return predict


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """All columns of ``documents``, with ``lang_pred`` and ``lang_score`` (0 to 1) added or replaced.

    The text alone decides.  A null text, or one without a letter, is ``und``
    with score 0, as is every text if the model has learned no language.
    """
    wrapped = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col("text").cast("string"))
    kind = wrapped.schema["row"].dataType.simpleString()
    out = wrapped.mapInArrow(_predict(model), f"row {kind}, lang_pred string, lang_score double")
    return out.select(*[F.col(f"row.`{c}`") for c in documents.columns if c not in ("lang_pred", "lang_score")], "lang_pred", "lang_score")


def held_out(key: Column, parts: int = 5) -> Column:
    """A fixed fifth of the rows, by a checksum of the key's text, that training must not see."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts == 0
