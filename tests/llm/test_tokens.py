"""Token encoding, sequence packing and token files against the tokenizers library itself."""

import os
import random

import numpy as np
import pytest

from freightlens.llm import packing, token_files, tokens

SCHEMA = "doc_id long, text string"
ODD = ["", " ", "a", " a", "a ", "a  b", "a\nb \n c", "x y z", "　x y", "it's HERE'S  the-end.", "é è ß", "é ́e", "<|endoftext|> x", "12 345,6", "日本語 テキスト", "\t\ttab", "a  b", "ΑΣ ΣΑΣ σ"]


def tokenizer(name):
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    out.encode_special_tokens = True
    return out


def made_up_texts(n=150):
    rng = random.Random(5)
    return ODD + ["".join(rng.choices([" ", " ", "\n", "the", "Wörter", "x", "9", ",", "'s", " ", "ñandú"], k=rng.randrange(80))) for _ in range(n)]


@pytest.mark.parametrize(("name", "spaces"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_encode_like_whole_texts(name, spaces):
    texts = made_up_texts()
    ids, first = tokens.Encoder(f"{os.environ['TOKENIZER_DIR']}/{name}", spaces).encode([t.encode() for t in texts])
    for k, e in enumerate(tokenizer(name).encode_batch(texts, add_special_tokens=False)):
        assert ids[first[k] : first[k + 1]].tolist() == e.ids, repr(texts[k])


def test_packing_keeps_every_token_once_in_full_sequences(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [*made_up_texts(), "long text " * 900, None, None]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), path, capacity=64, piece=16).collect()
    reference = tokenizer("word_bpe_49k.json")
    for doc, text in rows:
        pieces = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert sum(sequences.values()) > 0.93 * 64 * len(sequences)


def test_differencing_balances_windows():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 500, 600)
    window = packing.balanced_windows(sizes, 40)
    sums = np.bincount(window, sizes, 40)
    assert sums.sum() == sizes.sum()
    assert sums.max() - sums.min() < 20
    assert packing.pack_sizes(np.array([3, 3, 3]), 5).tolist() in ([0, 1, 2], [2, 1, 0], [0, 2, 1], [1, 0, 2], [1, 2, 0], [2, 0, 1])


def test_token_files_round_trip(spark, scratch):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [*made_up_texts(), "long text " * 900, None]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    files = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch, path, length=32)
    read = token_files.read_documents(files)
    got = sorted(read.collect(), key=lambda r: r.doc_id)
    assert files.count() == 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch, path, length=32)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spread = token_files.read_documents(many)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, read.collect()))
    assert many.count() > 2 and spread.rdd.mapPartitions(lambda rows: [any(True for _ in rows)]).sum() > 2
    reference, start = tokenizer("byte_bpe_50k.json"), 0
    assert len(got) == len(texts)
    for r, text in zip(got, texts, strict=True):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    for f in files.collect():
        sequence, mask = token_files.read_sequences(f.path)
        assert sequence.shape == mask.shape
        assert sequence.shape[1] == 32
        assert mask.sum() == f.n_tokens
    mixed = [(None, "first"), (3, "x"), (3, "y"), (None, "second"), (1, None)]
    listed = token_files.write_token_files(spark.createDataFrame(mixed, SCHEMA).repartition(5), scratch, path)
    again = sorted(token_files.read_documents(listed).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in again] == [None, None, 1, 3, 3]
    assert [r.start for r in again] == [sum(x.n_tokens for x in again[:k]) for k in range(5)]
    none = token_files.write_token_files(spark.createDataFrame([], SCHEMA), scratch, path)
    assert token_files.read_documents(none).count() == 0
