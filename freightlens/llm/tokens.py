"""Encoding whole texts with a tokenizer file, one distinct piece at a time.

A tokenizer first splits a text where no token can cross.  Texts are cut at a
subset of these places (beside white space), each distinct piece of a batch is
encoded once, and its ids are copied to all its places.  The ids are those of
``Tokenizer.encode(text, add_special_tokens=False)``; strings of special
tokens in a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from freightlens.llm import text_arrays as ta

# Distinct pieces remembered by a Python worker, and text encoded at a time.
REMEMBERED = 600_000
RUN_BYTES = 4 << 20

# First bytes of characters that may be white space outside ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


# Pieces that mean the same beside others: one word of characters that can't be white space, with or without a space before.
_PLAIN = re.compile(rb" ?[!-}\x80-\xbf\xc3-\xdf\xe4-\xf4]+ ?")
# Plain pieces encoded in one call, which costs half as much as a call for each.
TOGETHER = 200


class Encoder:
    """``spaces`` tells whether the tokenizer keeps white space (as part of its tokens) or drops it."""

    def __init__(self, path: str, spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaces = spaces
        # A text between plain pieces that becomes one id, which no plain piece can have.
        self.mark = "\n" if spaces else "~ "
        (self.mark_id,) = self._ids(self.tokenizer, [self.mark])
        # Normalising costs more than merging.  Where it only lower-cases ASCII letters, ASCII pieces go without.
        self.bare, normalizer, letters = None, self.tokenizer.normalizer, bytes(range(0x21, 0x7F)).decode()
        if normalizer and normalizer.normalize_str(letters) == letters.lower():
            self.bare = Tokenizer.from_file(path)
            self.bare.encode_special_tokens = True
            self.bare.normalizer = normalizers.Sequence([])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> np.ndarray:
        return np.array(list(chain.from_iterable([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])), np.int32)

    def _encode_plain(self, tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(tokenizer, ["".join([p + self.mark for p in pieces[i : i + TOGETHER]]) for i in range(0, len(pieces), TOGETHER)])
        mark = ids == self.mark_id
        return ids[~mark], np.diff(np.flatnonzero(mark), prepend=-1) - 1

    def _encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and how many each has; ``pieces`` is reordered to match."""
        ascii_, plain, others = [], [], []
        for p in pieces:
            (others if not _PLAIN.fullmatch(p) else ascii_ if p.isascii() and self.bare else plain).append(p)
        pieces[:] = ascii_ + plain + others
        found = [self._encode_plain(self.bare or self.tokenizer, [p.decode().lower() for p in ascii_]), self._encode_plain(self.tokenizer, [p.decode("utf-8", "replace") for p in plain])]
        rest = [self._ids(self.tokenizer, [p.decode("utf-8", "replace")]) for p in others]
        found.append((np.concatenate([np.zeros(0, np.int32), *rest]), np.array([len(r) for r in rest], np.int64)))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The number of each distinct piece in the table of known ones, which grows by the new ones."""
        if len(self.known) + len(pieces) > REMEMBERED:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        if new:
            ids, sizes = self._encode_new(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offset of each text's first."""
        if self.spaces:
            data, start, first = _pieces_with_space(texts)
        else:
            data, start, first = ta.split_words(texts)
        if len(start) < 2:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        column = pa.Array.from_buffers(pa.binary(), len(start) - 1, [None, pa.py_buffer(start.astype(np.int32)), pa.py_buffer(data)])
        column = column.dictionary_encode()
        piece = self._numbers(column.dictionary.to_pylist())[column.indices.to_numpy()]
        size = (self.first[1:] - self.first[:-1])[piece]
        place = ta.offsets(size)
        ids = self.ids[np.arange(place[-1]) + np.repeat(self.first[piece] - place[:-1], size)]
        return ids, place[first]


def _pieces_with_space(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts before each single space between characters that are surely none, and between texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = ta.offsets([len(t) for t in texts])
    if not len(data):
        return data, np.zeros(1, np.int64), bounds
    solid = (data > 0x20) & (data < 0x7F)
    opens = solid | ((data >= 0xC3) & ~_WIDE_SPACE[data])
    closes = solid.copy()
    closes[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & closes[:-2] & opens[2:]
    cut[bounds] = True
    start = np.flatnonzero(cut)
    return data, start, np.searchsorted(start, bounds)


@cache
def encoder(path: str, spaces: bool) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path, spaces)


def encode_documents(encoder_: Encoder, texts: list[bytes], end_id: int):
    """Yields for each run of texts: its range, all ids with ``end_id`` after each text, and offsets."""
    for i, j in ta.runs(texts, RUN_BYTES):
        ids, first = encoder_.encode(texts[i:j])
        out = np.full(len(ids) + j - i, end_id, np.int32)
        out[np.arange(len(ids)) + np.repeat(np.arange(j - i), np.diff(first))] = ids
        yield i, j, out, first + np.arange(j - i + 1)
