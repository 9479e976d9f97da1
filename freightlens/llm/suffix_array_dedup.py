"""Removing byte strings that repeat across documents, found in suffix arrays.

:mod:`freightlens.llm.repeats` brings strings that may hold equal windows
together in groups of bounded size.  Each group gets a suffix array by
two-stage sorting: only suffixes smaller than their successor (the suffix one
byte later) are sorted directly.  The others follow from one scan over the
buckets of first bytes, because a suffix ranks among those with its first byte
as its successor ranks overall.  Neighbours in the array whose common prefix is
at least one window long start the same window.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from freightlens.llm import repeats
from freightlens.llm import text_arrays as ta

# Units of the shorter gram whose smallest hash names a window.
GRAM = 16


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number; beyond the end come zeros."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray(len(text), ">u8", padded, strides=(1,))


def _keys(eights: np.ndarray, at: np.ndarray) -> np.ndarray:
    return eights[np.minimum(at, len(eights) - 1)].astype(np.uint64)


def sort_directly(eights: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions ``at`` in order of their first ``depth`` bytes, eight bytes at a time."""
    key = _keys(eights, at)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    head = np.append(True, key[1:] != key[:-1])[: len(at)]
    for done in range(8, depth, 8):
        tied = np.flatnonzero(~head | np.append(~head[1:], False)[: len(head)])
        if not len(tied):
            break
        group = np.cumsum(head)[tied]
        key = _keys(eights, at[tied] + done)
        order = np.lexsort((key, group))
        at[tied], key = at[tied][order], key[order]
        head[tied[1:]] |= key[1:] != key[:-1]
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in order of the ``depth`` bytes that start there.

    The text must end in a byte smaller than any other.  Equal strings of
    ``depth`` bytes come in any order.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # The first later byte that differs from a byte tells whether its suffix is smaller than the successor.
    differs = np.where(text[1:] != text[:-1], np.arange(n - 1), n - 1)
    differs = np.minimum.accumulate(differs[::-1])[::-1]
    following = np.append(text, np.uint8(255))[np.append(differs, n - 1) + 1]
    smaller = text < following
    direct = sort_directly(_eights(text), np.flatnonzero(smaller), depth)
    bounds = ta.offsets(np.bincount(text[direct], minlength=256))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        # First what follows from smaller buckets, then what follows from those in turn: runs of the same byte.
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        induced[byte] = []
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        bucket = np.concatenate(bucket)
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        new = ta.changes(first)
        for a, b in pairwise([*new.tolist(), len(first)]):
            induced[first[a]].append(before[a:b])
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix of ``order`` has in common with the one before it, counted up to ``most``; 0 for the first."""
    eights, out = _eights(text), np.zeros(len(order), np.int64)
    left = np.arange(1, len(order))
    for done in range(0, most, 8):
        gap = _keys(eights, order[left] + done) ^ _keys(eights, order[left - 1] + done)
        equal = gap == 0
        ended, gap = left[~equal], gap[~equal]
        out[ended] = done + sum((gap >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, 8))
        left = left[equal]
    out[left] = most
    return np.minimum(out, most)


def earlier_windows(strings: list[bytes], owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each string covered by a window that a string of a smaller owner holds too."""
    # Bytes move up by one, so that 0 can end each string; no UTF-8 text has the byte 255.
    text = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8) + np.uint8(1)
    first = ta.offsets([len(s) + 1 for s in strings])
    order = suffix_array(text, window)
    number = np.repeat(np.arange(len(strings)), np.diff(first))
    order = order[order + window < first[number[order] + 1]]
    if not len(order):
        return order, order, order
    new = np.flatnonzero(common_prefixes(text, order, window) < window)
    holder = owner[number[order]]
    least = np.repeat(np.minimum.reduceat(holder, new), np.diff(np.append(new, len(order))))
    at = order[least < holder]
    which = number[at]
    return repeats.merge_ranges(which, at - first[which], at - first[which] + window)


def remove_repeated_bytes(documents: DataFrame, window: int = 50, gram: int = GRAM, groups: int | None = None) -> DataFrame:
    """Documents without bytes that a ``window``-byte string of an earlier document covers.

    ``documents`` needs ``doc_id`` and ``text``; a null text is empty.  Returns
    what :func:`freightlens.llm.repeats.remove_repeats` returns, in bytes.
    ``kept`` is binary, because a repeat can begin or end inside a character.
    """
    return repeats.remove_repeats(documents, repeats.byte_units, window, min(gram, window), earlier_windows, groups)
