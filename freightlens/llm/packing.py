"""Packing documents of tokens into training sequences of one length.

A document longer than a sequence fills whole sequences.  What is left of it is
cut into pieces small enough to balance well and packed with pieces of other
documents.  That is a number partitioning
problem, solved by Karmarkar-Karp differencing: each remainder begins as a
partial partition of ``k`` windows with one of them filled.  The two partial
partitions with the largest imbalance are merged again and again, the fullest
windows of one with the emptiest of the other, until one partition with nearly
equal windows is left.  ``k`` starts at the fewest windows that could hold all
tokens and rises whenever a window exceeds the capacity.

Each task packs the documents it reads, a bounded number of pieces at a
time, so nothing is shuffled and memory doesn't depend on the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta
from freightlens.llm import tokens

# Pieces partitioned together.
TOGETHER = 900

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced_windows(sizes: np.ndarray, k: int) -> np.ndarray:
    """The window, 0 to ``k`` - 1, of each item, by multiway differencing."""
    following = np.full(len(sizes), -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(k, np.int64)
        head = np.full(k, -1)
        sums[-1], head[-1] = size, i
        heap.append((-size, i, sums, head, head))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, number, sums, head, tail = heapq.heappop(heap)
        _, _, other, first, last = heapq.heappop(heap)
        # Ascending windows of one meet descending windows of the other; items of a window form a chain.
        sums, first, last = sums + other[::-1], first[::-1], last[::-1]
        both = (tail >= 0) & (first >= 0)
        following[tail[both]] = first[both]
        head, tail = np.where(head >= 0, head, first), np.where(last >= 0, last, tail)
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), number, sums, head[order], tail[order]))
    window = np.zeros(len(sizes), np.int64)
    at, numbers = heap[0][3] if heap else np.zeros(0, np.int64), np.arange(k)
    while (live := at >= 0).any():
        at, numbers = at[live], numbers[live]
        window[at] = numbers
        at = following[at]
    return window


def pack_sizes(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, with as few windows as balancing needs to keep each within ``capacity``."""
    k = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced_windows(sizes, k)
        most = int(np.bincount(window, sizes, k).max(initial=0))
        if most <= capacity:
            return window
        k += 1


def _pack(path: str, end_id: int, capacity: int, piece: int):
    names = [f.split()[0] for f in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(path, False)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def placed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

        def windows(items: list[tuple]) -> list[tuple]:
            nonlocal sequence
            sizes = np.array([x[2] for x in items])
            window = pack_sizes(sizes, capacity)
            order = np.argsort(window, kind="stable")
            window = window[order]
            new = ta.changes(window)
            before = ta.offsets(sizes[order])[:-1]
            rank = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(window))))
            out = [(*items[i][:4], sequence + r, o, items[i][4]) for i, r, o in zip(order.tolist(), rank.tolist(), (before - before[new][rank]).tolist(), strict=True)]
            sequence += len(new)
            return out

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), ta.utf8(batch.column("text"))
            for i, j, stream, first in tokens.encode_documents(encoder, texts, end_id):
                data, rows = stream.astype("<u4", copy=False).tobytes(), []
                for doc, a, b in zip(ids[i:j], first[:-1].tolist(), first[1:].tolist(), strict=True):
                    at = a
                    while at < b:
                        size = capacity if b - at >= capacity else min(piece, b - at)
                        item = (doc, at - a, size, b - a, data[4 * at : 4 * (at + size)])
                        at += size
                        if size == capacity:
                            rows.append((*item[:4], sequence, 0, item[4]))
                            sequence += 1
                        else:
                            waiting.append(item)
                while len(waiting) >= TOGETHER:
                    rows += windows(waiting[:TOGETHER])
                    waiting = waiting[TOGETHER:]
                if rows:
                    yield placed(rows)
        if waiting:
            yield placed(windows(waiting))

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, piece: int = 512) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that drops white space.  Each
    text (a null is empty) is encoded whole and ended by ``end_id``.  ``start``
    counts the document's tokens before the piece, ``offset`` the sequence's.
    ``ids`` holds the tokens as little-endian 32-bit numbers.  Rows with a null
    or repeated ``doc_id`` are packed like any other, each as its own document.
    """
    chosen = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(_pack(tokenizer, end_id, capacity, min(piece, capacity)), PIECES)
