"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is 1 if it is set in over half the hashes of the
document's word shingles, so texts that share most shingles differ in few bits.
Distinct fingerprints within a maximum distance are found by a self-join of
binary tries: pairs of nodes are followed downwards together, their differing
bits add up, and a pair is given up once they exceed the distance.

To spread the join, a fingerprint's bits are cut into blocks, more than the
distance.  Two fingerprints within the distance agree in all but ``distance``
of the blocks, so a trie for each choice of agreeing blocks, rooted at their
bits, misses no pair.  The number of blocks rises with the number of
fingerprints, which keeps the tries small.  Each group of tries passes on only
enough links to connect what it found, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta
from freightlens.llm.components import component_roots, with_least

BITS = 64
# Fingerprints expected below one root, fingerprints joined by one task call, and node pairs followed at a time.
ROOT_SIZE = 4096
GROUP_SIZE = 100_000
PAIRS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each range of hashes the bits set in over half of them; ranges without hashes give 0."""
    # Eight bits at a time are counted in the eight bytes of one number, for at most 255 hashes.
    counts = np.diff(first)
    parts = -(-counts // 255)
    before = ta.offsets(parts)
    owner = np.repeat(np.arange(len(counts)), parts)
    out = np.zeros((len(counts), 8, 8), np.int64)
    if len(owner):
        start = first[:-1][owner] + 255 * (np.arange(len(owner)) - before[:-1][owner])
        filled = np.flatnonzero(parts)
        for bit in range(8):
            ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
            sums = np.add.reduceat(ones, start).view(np.uint8).reshape(-1, 8)
            out[filled, :, bit] = np.add.reduceat(sums.astype(np.int64), before[:-1][filled], axis=0)
    over = 2 * out.reshape(-1, BITS) > counts[:, None]
    return np.packbits(over, axis=1, bitorder="little").view(np.uint64).ravel()


def _fingerprints(shingle: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = ta.utf8(batch.column("text")), []
            for i, j in ta.runs(texts):
                words = ta.split_words(texts[i:j])
                raw = _LOWER[words.text].tobytes()
                counts = np.diff(words.first)
                # Fewer words than a shingle make one of what there is.
                sizes = np.minimum(counts, shingle)
                first = ta.offsets(np.where(counts > 0, counts - sizes + 1, 0))
                owner = np.repeat(np.arange(j - i), np.diff(first))
                start = np.arange(first[-1]) + (words.first[:-1] - first[:-1])[owner]
                ends = words.start[start + sizes[owner]] - 1
                shingles = (raw[a:b] for a, b in zip(words.start[start].tolist(), ends.tolist(), strict=True))
                found.append(majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(start)), first))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "fingerprint"])

    return fingerprints


def fingerprint_documents(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each row; texts without words, and nulls, have 0."""
    chosen = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long")


def trie_links(root: np.ndarray, key: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all keys of one root within ``distance`` bits, directly or by others.

    Rows must be sorted by root and key, without repeats.  A trie node is a
    range of rows that agree in their first bits.  Returns for each row that
    isn't its component's first the row and that first one.
    """
    n = len(key)
    label = np.arange(n)

    def connect(a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label[:] = label[label]

    new = np.append(ta.changes(root), n)
    low, high = new[:-1], new[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    waiting = [(0, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, gap = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(key[x] ^ key[y]) <= distance
            connect(x[near], y[near])
            a, a_end, b, b_end, gap = pairs[:, ~single]
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        a_mid, b_mid = (_middle(key, x, x_end, bit) for x, x_end in ((a, a_end), (b, b_end)))
        same = a == b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, gap]),
                np.stack([a_mid, a_end, b_mid, b_end, gap]),
                np.stack([a, a_mid, b_mid, b_end, gap + 1]),
                np.stack([a_mid, a_end, b, b_mid, gap + 1])[:, ~same],
            ],
            axis=1,
        )
        a, a_end, b, b_end, gap = children
        children = children[:, (a < a_end) & (b < b_end) & (gap <= distance) & ((a != b) | (a_end - a > 1))]
        if children.shape[1]:
            waiting.append((depth + 1, children))
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _middle(key: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the bit becomes 1 in each range of sorted keys that agree in all bits before it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (key[np.minimum(middle, len(key) - 1)] & bit) > 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _link(distance: int):
    def link(table: pa.Table) -> pa.Table:
        choice, root, node = (table.column(c).to_numpy() for c in ("choice", "root", "fingerprint"))
        key = node.view(np.uint64)
        order = np.lexsort((key, root, choice))
        new = np.zeros(len(order), np.int64)
        new[ta.changes(choice[order], root[order])] = 1
        a, b = trie_links(np.cumsum(new), key[order], distance)
        return pa.table({"a": node[order][a], "b": node[order][b]})

    return link


def _agreeing_masks(blocks: int, distance: int) -> list[int]:
    """The bits of every choice of blocks that two fingerprints within the distance may agree in."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4, blocks: int | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Two fingerprints are linked if they differ in at most ``distance`` bits; a
    component's id is the smallest ``doc_id`` reachable over links.  Letters A-Z
    are lower-cased; words are runs of anything but ASCII white space.  Rows
    with a null ``doc_id`` take part, but can't give a component its id: it is
    null where no other row is in reach.
    """
    prints = fingerprint_documents(documents, shingle).checkpoint()
    # One row for each distinct fingerprint, so copies cost nothing more.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    n = distinct.count()
    if blocks is None:
        blocks = distance + 1
        while blocks < distance + 4 and n >> (BITS * (blocks - distance) // blocks) > ROOT_SIZE:
            blocks += 1
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(_agreeing_masks(blocks, distance))])
    groups = math.ceil(n * math.comb(blocks, distance) / GROUP_SIZE) * 4 + 1
    links = (
        distinct.select("fingerprint", F.explode(masks).alias("m"))
        .select("fingerprint", "m.choice", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("root"))
        .groupBy(F.pmod(F.xxhash64("choice", "root"), F.lit(groups)).alias("part"))
        .applyInArrow(_link(distance), "a long, b long")
    )
    roots = component_roots(links)
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = with_least(rooted, "root", "least", "component_id", n).select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
