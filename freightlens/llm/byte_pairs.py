"""Byte-level BPE encoding and decoding with a local rank file.

A rank file has one token a line: its bytes in base64 and its rank, which is also
its id.  Texts are encoded by ``tiktoken`` without special tokens, so their strings
are ordinary text, and ids are decoded to the exact bytes, which need not be valid
UTF-8 when a sequence was cut.

The split pattern is matched by a backtracking engine whose stack a very long text
can exhaust.  Long texts are therefore cut first where a match must end: between a
character and the white space after it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta

# The public split pattern of the 50k byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that Unicode calls white space, which is what the pattern's \s means.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Characters after which a text is cut, and bytes of text whose ids are sent on together.
PART = 1 << 16
RUN_BYTES = 4 << 20


@cache
def encodings(path: str, pattern: str = SPLIT) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file, and one that takes a whole text as a single match."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    return tuple(tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for name, p in (("split", pattern), ("whole", r"(?s).+")))


def parts(text: str, size: int = PART) -> Iterator[tuple[str, bool]]:
    """Consecutive parts of a text that are encoded apart, and whether a part is a single match.

    White space before a character is one match up to its last character, which
    belongs to what follows.  Runs of ``size`` and more are taken out that way.
    """
    start = 0
    for run in re.finditer(f"[{SPACE}]{{{size},}}", text):
        yield from ((p, False) for p in _cut(text[start : run.start()], size))
        start = run.end() - (run.end() < len(text))
        yield text[run.start() : start], True
    yield from ((p, False) for p in _cut(text[start:], size))


def _cut(text: str, size: int) -> Iterator[str]:
    boundary, start = re.compile(f"(?<=[^{SPACE}])[{SPACE}]"), 0
    while len(text) - start > size and (found := boundary.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode_text(text: str, path: str, size: int = PART) -> np.ndarray:
    """Ids of one text."""
    split, whole = encodings(path)
    if len(text) <= size:
        return split.encode_to_numpy(text, disallowed_special=())
    return np.concatenate([(whole if single else split).encode_to_numpy(part, disallowed_special=()) for part, single in parts(text, size)])


def encode(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``documents``.

    ``path`` names the rank file on every machine.  A null or empty text has no
    ids.  Rows keep their ``doc_id`` as it is, whether null or repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ta.utf8(batch.column("text"))
            for i, j in ta.runs(texts, RUN_BYTES):
                ids = [encode_text(t.decode(), path) for t in texts[i:j]]
                values = pa.array(np.concatenate(ids).astype(np.int32))
                bounds = pa.array(ta.offsets([len(x) for x in ids]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], pa.ListArray.from_arrays(bounds, values)], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` (binary), the bytes that the ids stand for; null ids stand for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, _ = encodings(path)
        for batch in batches:
            texts = [split.decode_bytes(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id long, ids array<int>, text binary")
