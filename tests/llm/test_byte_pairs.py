"""Encoding in parts gives the library's own ids, and decoding gives the text back."""

import os

import pytest
import tiktoken

from freightlens.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    "It's 12 o'clock; we'll go  now.\n\n  Then\tstop! ",
    " " * 50 + "x" + " " * 9 + "'s",
    "\n" * 40 + "end\x1c\x1d word　   wide\xa0 ",
    "abc" * 40 + " d'rés 𝒳𝒴 漢字漢字",
    "<|endoftext|> is text",
    " ",
    "",
]


@pytest.mark.parametrize("size", [2, 5, 17])
def test_parts_are_encoded_like_the_whole(size):
    split, _ = byte_pairs.encodings(PATH)
    for text in [*TEXTS, "".join(TEXTS), "".join(reversed(TEXTS)) * 3]:
        assert "".join(p for p, _ in byte_pairs.parts(text, size)) == text
        assert byte_pairs.encode_text(text, PATH, size).tolist() == split.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark):
    long = "word " * 200_000 + "\n" * 1_200_000 + "end"
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, None), (1, "again"), (1, "again"), (99, long)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    got = byte_pairs.decode(byte_pairs.encode(documents, PATH), PATH).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, bytes(r.text).decode()) for r in got), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert byte_pairs.encode(documents.limit(0), PATH).count() == 0


def test_cut_sequences_decode_to_raw_bytes(spark):
    assert isinstance(byte_pairs.encodings(PATH)[0], tiktoken.Encoding)
    ids = byte_pairs.encode_text("漢", PATH).tolist()
    assert len(ids) > 1
    cut = spark.createDataFrame([(1, ids[:1]), (2, None)], "doc_id long, ids array<int>")
    got = {r.doc_id: bytes(r.text) for r in byte_pairs.decode(cut, PATH).collect()}
    assert "漢".encode().startswith(got[1]) and got[1] and got[2] == b""
