"""Batches of texts as flat numpy arrays.

Operators that look at every byte or word of a corpus work on runs of a few
hundred kilobytes of concatenated text at a time: one numpy call then serves
many documents, and the intermediate arrays stay in the processor's cache.  A
document is never split, so a very long one makes a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18

# ASCII space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of several texts: ``text`` has each word followed by one space.

    Word ``i`` is ``text[start[i] : start[i + 1] - 1]``; text ``d`` has the
    words from ``first[d]`` up to ``first[d + 1]``.
    """

    text: np.ndarray
    start: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def runs(texts: list[bytes], size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes together."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def offsets(lengths) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def split_words(texts: list[bytes]) -> Words:
    """Words are runs of anything but ASCII white space."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = SPACE[raw]
    before = np.ones(len(raw), bool)
    before[1:] = space[:-1]
    end = space & ~before
    kept = ~space | end
    text, last = raw[kept], end[kept]
    text[last] = 0x20
    start = np.concatenate(([0], np.flatnonzero(last) + 1))
    first = np.searchsorted(np.flatnonzero(end), offsets([len(t) + 1 for t in texts]))
    return Words(text, start, first)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_hashes` reads the hash of any range of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return mixed((sums[stop] - sums[start]) * _power(_INVERSE, len(sums))[start])


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values; they depend on nothing around them."""
    sums = prefix_sums(values)
    return mixed((sums[length:] - sums[:-length]) * _power(_INVERSE, len(values) - length + 1))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(prefix_sums(byte_values(words.text)), words.start[:-1], words.start[1:])


def windowed_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def starts_within(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``length`` consecutive items lie in one document, and that document's number."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    before = offsets(counts)
    document = np.repeat(np.arange(len(counts)), counts)
    return np.arange(before[-1]) + (first[:-1] - before[:-1])[document], document


def changes(*columns: np.ndarray) -> np.ndarray:
    """Start positions of the runs of rows that are equal in all columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Row ``i`` holds the bytes of ``data[bounds[i] : bounds[i + 1]]``."""
    ends = np.ascontiguousarray(bounds * data.itemsize, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def joined(column: pa.ChunkedArray | pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The arrays packed by :func:`binary_rows` end to end, and the length of each."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), dtype), np.array([len(p) // np.dtype(dtype).itemsize for p in parts], np.int64)
