"""Finding licence notices and whole licences in documents.

Each notice is reduced to winnowed fingerprints: of every few consecutive
hashes of three-word grams the smallest is kept.  An inverted index leads from
a fingerprint to its templates and positions.  Grams of a document that are in
the index vote for a template and a place; there, the words around are aligned
with the notice in a narrow band, so that a few changed, missing or added
words do no harm.  The alignment gives the share of the notice that is
matched and the span it covers.

Whole licences are found by longer grams, which other texts don't share.  Those
that occur in the same order as in the licence are chained, and the words
between, before and after them are compared, so that share and span are those of
the whole licence.  Notices inside it are not reported again.

The index is small and fixed, and documents are read once, each in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta
from freightlens.llm.decontamination import plain_words

GRAM = 3
WINDOW = 3
# Words that an alignment may drift from the place where it was found.
BAND = 4
# Words of the grams by which whole licences are found.
LONG_GRAM = 8

# Notices by which works name their licence, as their publishers word them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3"],
    "GPL": ["it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _version, _kind in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
    for _short, _long in CREATIVE_COMMONS.items():
        # Before version 4.0 the name was NoDerivs.
        _name = _long if _version == "4.0" else _long.replace("NoDerivatives", "NoDerivs")
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}",
            f"This work is licensed under a Creative Commons {_name} {_version} {_kind} License",
        ]

AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.

"""

MATCHES = "doc_id long, license string, coverage double, start long, stop long"


@cache
def whole_licenses() -> dict[str, str]:
    """Texts of whole licences by name.

    Licences that differ from a stored one in a few passages are made from it.
    They are close enough to tell them apart, not to be quoted.
    """
    texts = {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    gpl, section = texts["GPL-3.0"], "13. Use with the GNU Affero General Public License."
    before, after = gpl.split(section)
    texts["AGPL-3.0"] = before.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL") + AFFERO_SECTION + after.replace("GNU General", "GNU Affero General")
    alike = texts["CC-BY-SA-4.0"]
    # Passages that only the share-alike licences have.
    own = [("  c. BY-SA Compatible", "  d. "), ("  g. License Elements", "  h. "), ("  b. ShareAlike.", "Section 4")]
    plain = alike
    for start, stop in own:
        at = plain.index(start)
        plain = plain[:at] + plain[plain.index(stop, at) :]
    for short, name in CREATIVE_COMMONS.items():
        if short != "BY-SA":
            texts[f"CC-{short}-4.0"] = (alike if short.endswith("SA") else plain).replace("Attribution-ShareAlike", name)
    return texts


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` consecutive ones."""
    window = min(window, len(hashes))
    smallest = ta.windowed_min(hashes, window)
    return np.unique([i + int(np.argmax(hashes[i : i + window] == m)) for i, m in enumerate(smallest)])


def align(template: list[int], words: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The most words in common, in order, where word i of the template lies near word i + ``shift``; first and last + 1 of them."""
    # Per template word the best (matched, -length, first, last) that ends at each offset of the band.
    width = 2 * band + 1
    none = (0, 0, -1, -1)
    before = [none] * width
    for i, word in enumerate(template):
        now = []
        for k in range(width):
            at = i + shift + k - band
            best = before[k + 1] if k + 1 < width else none
            if k and now[k - 1] > best:
                best = now[k - 1]
            if 0 <= at < len(words) and words[at] == word:
                n, _, first, _ = before[k]
                first = at if first < 0 else first
                best = max(best, (n + 1, first - at, first, at + 1))
            elif before[k] > best:
                best = before[k]
            now.append(best)
        before = now
    matched, _, first, last = max(before)
    return matched, first, last


def in_common(template: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The most words in common, in order, and the fewest first ``words`` that hold as many."""
    if len(template) == len(words) and (template == words).all():
        return len(words), len(words)
    most = np.zeros(len(words) + 1, np.int64)
    for word in template:
        most[1:] = np.maximum(most[1:], most[:-1] + (words == word))
        np.maximum.accumulate(most, out=most)
    return int(most[-1]), int(np.argmax(most == most[-1]))


def chains(place: np.ndarray, at: np.ndarray, reach: int) -> Iterator[list[int]]:
    """Grams in the same order in licence and document, best chain first; each gram is in one of them.

    ``at`` ascends.  A chain gains by the words it covers and loses by words that
    only one side has, so two copies of a licence make two chains.
    """
    score, before = np.full(len(at), float(LONG_GRAM)), np.full(len(at), -1)
    low = np.searchsorted(at, at - reach)
    for i in range(1, len(at)):
        j = slice(low[i], i)
        ahead, apart = place[i] - place[j], at[i] - at[j]
        total = np.where(ahead > 0, score[j] + np.minimum(np.minimum(ahead, apart), 2 * LONG_GRAM) - 0.1 * np.abs(ahead - apart), 0)
        if len(total) and total.max() > LONG_GRAM:
            # The nearest of equals, so that no gram between is left out.
            before[i] = i - 1 - int(np.argmax(total[::-1]))
            score[i] = total.max()
    used = np.zeros(len(at), bool)
    for end in np.argsort(-score, kind="stable").tolist():
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = int(before[end])
        if chain:
            yield chain[::-1]


class Licenses:
    """Whole licences, found by grams that occur once in them."""

    def __init__(self, texts: dict[str, str]):
        self.names = list(texts)
        self.words = [ta.word_hashes(plain_words([t.encode()])) for t in texts.values()]
        grams, owner, place = [], [], []
        for t, words in enumerate(self.words):
            if len(words) < LONG_GRAM:
                raise ValueError(f"a licence needs at least {LONG_GRAM} words")
            value = ta.gram_hashes(words, LONG_GRAM)
            _, first, times = np.unique(value, return_index=True, return_counts=True)
            at = np.intersect1d(winnow(value, LONG_GRAM), first[times == 1])
            grams.append(value[at])
            owner.append(np.full(len(at), t))
            place.append(at)
        if grams:
            order = np.argsort(np.concatenate(grams), kind="stable")
            self.grams, self.owner, self.place = (np.concatenate(c)[order] for c in (grams, owner, place))
        else:
            self.grams, self.owner, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.grams >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, words: np.ndarray) -> np.ndarray:
        if len(words) < LONG_GRAM:
            return np.zeros(0, np.int64)
        grams = ta.gram_hashes(words, LONG_GRAM)
        at = np.flatnonzero(self.maybe[(grams >> np.uint64(44)).astype(np.int64)])
        return at[np.isin(grams[at], self.grams)]

    def scan(self, words: np.ndarray, hits: np.ndarray, coverage: float) -> list[tuple[int, float, int, int, str]]:
        """Licences in one document: matched words, their share, first and last + 1 word, and name."""
        grams = np.array([ta.gram_hashes(words[h : h + LONG_GRAM], LONG_GRAM)[0] for h in hits.tolist()], np.uint64)
        low, high = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        entry = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])
        at, owner, place, found = np.repeat(hits, high - low), self.owner[entry], self.place[entry], []
        for t in np.unique(owner).tolist():
            template, mine = self.words[t], owner == t
            need = coverage * len(template)
            if len(words) < need:
                continue
            spans: list[tuple[int, int]] = []
            for chain in chains(place[mine], at[mine], 2 * len(template)):
                p, a = place[mine][chain].tolist(), at[mine][chain].tolist()
                if any(first <= a[0] and a[-1] < last for first, last in spans):
                    continue
                start, stop = max(0, a[0] - p[0] - BAND), a[-1] + len(template) - p[-1] + BAND
                if np.isin(template, words[start:stop]).sum() < need:
                    continue
                head, back = in_common(template[: p[0]][::-1], words[start : a[0]][::-1])
                tail, ahead = in_common(template[p[-1] :], words[a[-1] : stop])
                between = sum(in_common(template[i:j], words[k:m])[0] for (i, j), (k, m) in zip(pairwise(p), pairwise(a), strict=True))
                matched = head + between + tail
                if matched >= need:
                    spans.append((a[0] - back, a[-1] + ahead))
                    found.append((matched, matched / len(template), *spans[-1], self.names[t]))
        return found


def best_matches(found: list[tuple[int, float, int, int, str]]) -> list[tuple[str, float, int, int]]:
    """Where several fit the same words, the one with the most matched words."""
    kept: list[tuple[str, float, int, int]] = []
    for _, share, first, last, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[4])):
        if all(last <= a or first >= b for _, _, a, b in kept):
            kept.append((name, share, first, last))
    return sorted(kept, key=lambda x: x[2])


class Templates:
    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.words = [ta.word_hashes(plain_words([t.encode()])) for texts in notices.values() for t in texts]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.words):
            if len(words) < GRAM:
                raise ValueError(f"a notice needs at least {GRAM} words")
            grams = ta.gram_hashes(words, GRAM)
            for at in winnow(grams).tolist():
                self.index[int(grams[at])].append((t, at))
        self.known = np.array(sorted(self.index), np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.known >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, grams: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.maybe[(grams >> np.uint64(44)).astype(np.int64)])
        return at[np.isin(grams[at], self.known)]

    def scan(self, words: np.ndarray, grams: np.ndarray, hits: list[int], coverage: float) -> list[tuple[int, float, int, int, str]]:
        """Notices in one document: matched words, their share, first and last + 1 word, and name."""
        tried, found = set(), []
        for at in hits:
            for t, place in self.index[int(grams[at])]:
                shift = at - place
                if any((t, shift + d) in tried for d in range(-BAND // 2, BAND // 2 + 1)):
                    continue
                tried.add((t, shift))
                template = self.words[t]
                low = max(0, shift - BAND)
                near = words[low : shift + len(template) + BAND].tolist()
                matched, first, last = align(template.tolist(), near, shift - low)
                if matched >= coverage * len(template):
                    found.append((matched, matched / len(template), low + first, low + last, self.names[t]))
        return found


def _scan(templates: Templates, licenses: Licenses, coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, rows = batch.column("doc_id").to_pylist(), ta.utf8(batch.column("text")), []
            for i, j in ta.runs(texts):
                words = plain_words(texts[i:j])
                value = ta.word_hashes(words)
                if len(value) < GRAM:
                    continue
                grams = ta.gram_hashes(value, GRAM)
                short, long = templates.hits(grams), licenses.hits(value)
                for d in np.unique(np.searchsorted(words.first, np.concatenate([short, long]), "right") - 1).tolist():
                    first, last = int(words.first[d]), int(words.first[d + 1])
                    notices, texts_at = (h[np.searchsorted(h, first) : np.searchsorted(h, last - size, "right")] - first for h, size in ((short, GRAM), (long, LONG_GRAM)))
                    found = templates.scan(value[first:last], grams[first:last], notices.tolist(), coverage)
                    if len(texts_at):
                        found += licenses.scan(value[first:last], texts_at, coverage)
                    rows += [(ids[i + d], *match) for match in best_matches(found)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "license", "coverage", "start", "stop"])

    return scan


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = 0.8, texts: dict[str, str] | None = None) -> DataFrame:
    """One row for each notice or whole licence found: its ``license``, the ``coverage`` of its words, and the words it spans.

    ``notices`` maps a licence's name to the notices that stand for it, ``texts``
    to its whole text.  Case and punctuation don't count.  Null texts hold none;
    repeated rows repeat their results.
    """
    chosen = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    licenses = Licenses(whole_licenses() if texts is None else texts)
    return chosen.mapInArrow(_scan(Templates(notices or NOTICES), licenses, coverage), MATCHES)
