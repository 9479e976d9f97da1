"""Removing word sequences that repeat across documents, found in suffix trees.

:mod:`freightlens.llm.repeats` brings strings that may hold equal windows
together.  Their suffixes are split by prefix: all suffixes that begin with one
word, then, where those are too many, with two words, and so on, until each
prefix has few enough suffixes for a subtree in memory.  Rare neighbouring
prefixes share a subtree.  A subtree is kept as its sorted leaves and the
number of words that neighbouring leaves have in common.  An internal node is
a range of leaves whose common lengths reach its depth, so the nodes at least
one window deep are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightlens.llm import repeats
from freightlens.llm import text_arrays as ta

GRAM = 16
# Leaves of one subtree.
LEAVES = 1 << 16


def prefix_groups(words: np.ndarray, at: np.ndarray, depth: int, leaves: int) -> Iterator[tuple[int, np.ndarray]]:
    """Suffix positions split by prefixes of variable length; with each group, the words that all in it share.

    Only a prefix of ``depth`` words, whose suffixes are equal as far as they
    are compared, may have more than ``leaves``.
    """
    waiting = [(0, at)]
    while waiting:
        shared, at = waiting.pop()
        if len(at) <= leaves or shared >= depth:
            yield shared, at
            continue
        word = words[at + shared]
        order = np.argsort(word, kind="stable")
        at, new = at[order], ta.changes(word[order])
        bounds = [*new.tolist(), len(at)]
        start = 0
        for i in range(1, len(bounds)):
            last = i == len(bounds) - 1
            if last or bounds[i + 1] - bounds[start] > leaves:
                waiting.append((shared + (start == i - 1), at[bounds[start] : bounds[i]]))
                start = i


def subtree(words: np.ndarray, at: np.ndarray, shared: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in order, and how many words each has in common with the one before, up to ``depth``."""
    common = np.full(len(at), depth)
    common[:1] = 0
    head = np.zeros(len(at), bool)
    head[:1] = True
    for done in range(shared, depth):
        tied = np.flatnonzero(~head | np.append(~head[1:], False)[: len(head)])
        if not len(tied):
            break
        word = words[at[tied] + done]
        order = np.lexsort((word, np.cumsum(head)[tied]))
        at[tied], word = at[tied][order], word[order]
        new = tied[1:][(word[1:] != word[:-1]) & ~head[tied[1:]]]
        common[new] = done
        head[new] = True
    return at, common


def deep_nodes(common: np.ndarray, depth: int) -> np.ndarray:
    """First leaf of each topmost node at least ``depth`` deep; a leaf in no such node stands for itself."""
    return np.flatnonzero(common < depth)


def number_words(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, equal for equal words, with -1 after each string; and where strings start."""
    words = ta.split_words(strings)
    ends = pa.py_buffer(words.start.astype(np.int32))
    column = pa.Array.from_buffers(pa.binary(), len(words.start) - 1, [None, ends, pa.py_buffer(words.text)])
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], -1, np.int32)
    string = np.repeat(np.arange(len(strings)), np.diff(words.first))
    out[np.arange(len(column)) + string] = column.dictionary_encode().indices.to_numpy()
    return out, first


def earlier_windows(strings: list[bytes], owner: np.ndarray, window: int, leaves: int = LEAVES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each string covered by a window that a string of a smaller owner holds too."""
    words, first = number_words(strings)
    starts, number = ta.starts_within(first, window + 1)
    holder = np.zeros(len(words), np.int64)
    holder[starts] = owner[number]
    found = []
    for shared, at in prefix_groups(words, starts, window, leaves):
        at, common = subtree(words, at, shared, window)
        node = deep_nodes(common, window)
        if len(node):
            least = np.minimum.reduceat(holder[at], node)
            found.append(at[np.repeat(least, np.diff(np.append(node, len(at)))) < holder[at]])
    at = np.concatenate(found) if found else np.zeros(0, np.int64)
    which = np.searchsorted(first, at, "right") - 1
    return repeats.merge_ranges(which, at - first[which], at - first[which] + window)


def remove_repeated_passages(documents: DataFrame, window: int = 50, gram: int = GRAM, groups: int | None = None) -> DataFrame:
    """Documents without words that a ``window``-word sequence of an earlier document covers.

    ``documents`` needs ``doc_id`` and ``text``; a null text is empty.  Words are
    runs of anything but ASCII white space and are compared unchanged.  Returns
    what :func:`freightlens.llm.repeats.remove_repeats` returns, in words;
    ``kept`` has each word that is left followed by one space.
    """
    return repeats.remove_repeats(documents, repeats.word_units, window, min(gram, window), earlier_windows, groups)
