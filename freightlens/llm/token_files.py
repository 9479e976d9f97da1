"""Token ids of a corpus in Arrow files that are read in place.

The ids of all documents, in ascending ``doc_id`` order and each document ended
by one id, form one stream.  Every file holds a stretch of it as record batches
of two fixed-size-list columns: ``tokens`` and ``mask``, which is false where
the last sequence of the file is filled up.  All sequences have one length, so
a memory-mapped file gives sequence ``i`` at a known address without decoding.

A small index beside each file lists its documents and their sizes.
Files are written under a name of their own attempt, and only files named in
the returned listing count: a task that runs twice leaves an unused file, never
a wrong one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta
from freightlens.llm import tokens

SEQUENCE = 2048
# Sequences of one record batch.
BATCH = 512

FILES = "path string, first_doc long, first_text long, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^s3[an]://", "s3://", path)  # the scheme's name in Spark
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write(folder: str, tokenizer: str, end_id: int, length: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer, True)
        where, base = _open(folder)
        kind = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        schema = pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        name = f"part-{uuid.uuid4().hex}.arrow"
        docs, sizes, first_text = [], [], None
        rest = np.zeros(0, kind.to_pandas_dtype())
        writer = sink = None

        def put(ids: np.ndarray, real: int) -> None:
            for a in range(0, len(ids), BATCH * length):
                part = ids[a : a + BATCH * length]
                mask = np.arange(a, a + len(part)) < real
                writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (part, mask)], schema=schema))

        for batch in batches:
            if writer is None and len(batch):
                where.create_dir(base, recursive=True)
                sink = where.open_output_stream(f"{base}/{name}")
                writer = ipc.new_file(sink, schema)
                first_text = batch.column("hash")[0].as_py()
            docs.append(batch.column("doc_id"))
            for _, _, ids, first in tokens.encode_documents(encoder, ta.utf8(batch.column("text")), end_id):
                sizes.append(np.diff(first))
                rest = np.concatenate([rest, ids.astype(rest.dtype)])
                full = len(rest) // length * length
                put(rest[:full], full)
                rest = rest[full:]
        if writer is None:
            return
        put(np.concatenate([rest, np.zeros(-len(rest) % length, rest.dtype)]), len(rest))
        writer.close()
        sink.close()
        docs, sizes = pa.concat_arrays(docs), np.concatenate(sizes)
        with where.open_output_stream(f"{base}/{name}.documents") as out, ipc.new_file(out, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])) as index:
            index.write_batch(pa.record_batch([docs, pa.array(sizes)], names=["doc_id", "n_tokens"]))
        row = {"path": f"{folder}/{name}", "first_doc": docs[0].as_py(), "first_text": first_text, "n_docs": len(docs), "n_tokens": int(sizes.sum())}
        yield pa.RecordBatch.from_pylist([row], pa.schema([(n, pa.string() if n == "path" else pa.int64()) for n in row]))

    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = SEQUENCE) -> DataFrame:
    """Write the token stream under ``folder`` and return the listing of its files.

    ``folder`` must be seen by all executors: on a shared mount, or a URI that
    ``pyarrow.fs`` opens.  The listing has ``path``, ``first_doc`` and
    ``first_text`` (id and text hash of its first document), ``n_docs``,
    ``n_tokens`` and ``start`` (tokens of all files before).  Null texts are empty.
    Rows with a null ``doc_id`` come before all others, and rows with equal ids
    follow each other by a hash of their texts.
    """
    chosen = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hashed = chosen.withColumn("hash", F.xxhash64("text"))
    ordered = hashed.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
    files = ordered.mapInArrow(_write(folder, tokenizer, end_id, length), FILES).checkpoint()
    before = Window.orderBy("first_doc", "first_text", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_sequences(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and mask of one local file as arrays with a row for each sequence; tokens are mapped, not copied, within a batch."""
    with pa.memory_map(path) as source:
        reader = ipc.open_file(source)
        batches = [reader.get_batch(i) for i in range(reader.num_record_batches)]
    parts = [[b.column(c).flatten().to_numpy(zero_copy_only=c == 0).reshape(len(b), -1) for b in batches if len(b)] for c in (0, 1)]
    return tuple(p[0] if len(p) == 1 else np.concatenate(p) for p in parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
            where, name = _open(path)
            with where.open_input_file(f"{name}.documents") as source:
                index = ipc.open_file(source).read_all()
            sizes = index.column("n_tokens").to_numpy()
            first = ta.offsets(sizes)
            with where.open_input_file(name) as source:
                reader = ipc.open_file(source)
                done, held, start = 0, np.zeros(0, np.uint32), 0
                for i in range(reader.num_record_batches):
                    part = reader.get_batch(i)
                    ids = part.column("tokens").flatten().to_numpy()[part.column("mask").flatten().to_numpy(zero_copy_only=False)]
                    held = np.concatenate([held, ids.astype("<u4")])
                    upto = int(np.searchsorted(first, start + len(held), "right")) - 1
                    if upto > done:
                        bounds = first[done : upto + 1] - start
                        yield pa.RecordBatch.from_arrays(
                            [index.column("doc_id").combine_chunks().slice(done, upto - done), pa.array(first[done:upto] + before), pa.array(sizes[done:upto]), ta.binary_rows(held, bounds)],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )
                        held, start, done = held[bounds[-1] :], int(first[upto]), upto


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of the files in a listing: ``doc_id``, ``start`` in the whole stream, ``n_tokens`` and ``ids``."""
    # The listing is small, so Spark would give all files to one task.
    return files.select("path", "start").repartitionByRange(max(1, files.count()), "start", "path").mapInArrow(_read, DOCUMENTS)
