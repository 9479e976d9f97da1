"""Finding and removing passages that also start in an earlier document.

A *window* is a fixed number of consecutive units (bytes or words) of one
document.  A unit is removed when a window that covers it also starts in a
document with a smaller ``doc_id``.  All windows of a corpus are far more data
than the corpus, so the work is narrowed without losing any of them:

1. Every window has a *minimizer*, the smallest hash among the shorter grams
   inside it.  Equal windows have equal minimizers, and neighbouring windows
   mostly share one.  Minimizers are exchanged by value; those found in one
   document only are dropped, and their windows with them.
2. Documents that share a passage differ beside it, so windows across its edges
   would give its minimizers a string of their own from each document.  For
   minimizers that are common, hashes of whole windows are therefore exchanged
   too.  Windows found in one document only are dropped, and those that are much
   rarer than their minimizer go to a group of their own hash.
3. Each run of other windows with one minimizer is cut out as a short string and
   sent, compressed, to the group of that minimizer.  So equal windows always meet.
4. Each group is indexed in memory by the caller's index (a suffix array or
   suffix trees), which says which windows an earlier document has too.
5. The ranges found return to their documents and are merged there.

Documents are handled in groups of about the same volume, so that the number of
groups grows with the corpus and their memory does not.  A group sends each hash,
and each distinct string, once, however many of its documents have it.

Rows with a null ``doc_id`` have no place in the order: they keep their text and
take nothing from others.  Rows with the same ``doc_id`` don't repeat each other;
each loses what a smaller ``doc_id`` has.  In the order of their texts they share
one numbering of units, so that a range finds its row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm import text_arrays as ta

# Text that one group of documents, and one group of candidate strings, comes from.
GROUP_BYTES = 2 << 20
# Hashes take less room than texts, so those of this many groups of documents make up one group of hashes.
HASHES_OF = 4
# A minimizer is common if 2**COMMON groups of documents have it, and a window is much rarer if 2**COMMON times fewer have it.
COMMON = 6
# Hashes are exchanged as so many bytes.  Two that are equal by chance only cost a string sent in vain.
HASH_BYTES = 6
HASH_BITS = np.uint64((1 << 8 * HASH_BYTES) - 1)
NO_ID = np.iinfo(np.int64).min

# (strings, smallest doc_id of each, window) -> string number, first and last + 1 unit of ranges that an earlier document covers.
Index = Callable[[list[bytes], np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

RESULT = "doc_id long, n_units long, n_removed long, removed array<struct<start:long,stop:long>>, kept binary"


class Text(NamedTuple):
    """Units of several texts: unit ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    values: np.ndarray


def byte_units(texts: list[bytes]) -> Text:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Text(data, np.arange(len(data) + 1), ta.offsets([len(t) for t in texts]), ta.byte_values(data))


def word_units(texts: list[bytes]) -> Text:
    words = ta.split_words(texts)
    return Text(words.text, words.start, words.first, ta.word_hashes(words))


def minimizer_runs(text: Text, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same minimizer: first window, number of windows, minimizer, document."""
    if len(text.values) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    smallest = ta.windowed_min(ta.gram_hashes(text.values, gram), window - gram + 1)
    start, document = ta.starts_within(text.first, window)
    smallest = smallest[start]
    new = ta.changes(smallest, document)
    return start[new], np.diff(np.append(new, len(start))), ta.mixed(smallest[new]) & HASH_BITS, document[new]


def merge_ranges(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges sorted by document, with those that overlap or touch made one."""
    if not len(doc):
        return doc, start, stop
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    rank = np.zeros(len(doc), np.int64)
    rank[1:] = np.cumsum(doc[1:] != doc[:-1])
    lift = rank * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + lift)
    new = np.flatnonzero(np.append(True, (start + lift)[1:] > reach[:-1]) | np.append(True, doc[1:] != doc[:-1]))
    return doc[new], start[new], (reach - lift)[np.append(new[1:], len(doc)) - 1]


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy()


def _home(doc: np.ndarray, groups: int) -> np.ndarray:
    return doc % groups


def _home_column(groups: int) -> Column:
    return F.pmod("doc_id", F.lit(groups)).cast("int")


def _rows_before(ids: np.ndarray, units: np.ndarray, same: int | None, before: int) -> tuple[np.ndarray, int]:
    """Units of earlier rows with the same id; ``before`` is the total of those that ended with the id ``same``."""
    total = ta.offsets(units)
    new = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    base = np.repeat(total[new], np.diff(np.append(new, len(ids))))
    earlier = total[:-1] - base
    if ids[0] == same:
        earlier[: new[1] if len(new) > 1 else None] += before
    return earlier, int(earlier[-1] + units[-1])


def _packed(key: np.ndarray, *columns: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """One row for each distinct key, holding its values of every column; rows must be sorted by key."""
    new = ta.changes(key)
    bounds = np.append(new, len(key))
    return pa.array(key[new], pa.int32()), [ta.binary_rows(c, bounds) for c in columns]


def _window_hashes(text: Text, window: int) -> np.ndarray:
    return ta.gram_hashes(text.values, window) & HASH_BITS


def _short(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).view(f"V{HASH_BYTES}").ravel()


def _read_hashes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column end to end, and how many each row has."""
    short, sizes = ta.joined(column, f"V{HASH_BYTES}")
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :HASH_BYTES] = short.view(np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel().astype(np.uint64), sizes


def _by_key(key: np.ndarray, flag: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """A row for each key and flag, with its part of every column; all must be sorted by both."""
    new = ta.changes(key, flag)
    bounds = np.append(new, len(key))
    return [pa.array(key[new], pa.int32()), pa.array(flag[new], pa.bool_()), *[ta.binary_rows(c, bounds) for c in columns]]


class Told(NamedTuple):
    """Hashes in ascending order that a group of documents shares with others, and the binary logarithm of how many groups have each."""

    hashes: np.ndarray
    level: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Told:
        hashes, _ = _read_hashes(table.column("hashes"))
        order = np.argsort(hashes)
        return cls(hashes[order], ta.joined(table.column("levels"), np.int8)[0][order])

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """-1 for hashes that aren't shared."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.level[at], -1)


def _each_window(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of runs, and the number of the run that each belongs to."""
    run = np.repeat(np.arange(len(count)), count)
    return np.arange(len(run)) + (start - ta.offsets(count)[:-1])[run], run


HASHES = "bucket int, several boolean, hashes binary, home int"
SHARED = "home int, common boolean, hashes binary, levels binary"


def _distinct(home: int, buckets: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Each hash of one group of documents once, and whether several of them have it."""
    value, doc = (np.concatenate(c) for c in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *found, strict=True))
    order = np.argsort(value, kind="stable")
    value, doc = value[order], doc[order]
    new = ta.changes(value)
    several = np.minimum.reduceat(doc, new) != np.maximum.reduceat(doc, new) if len(new) else np.zeros(0, bool)
    value = value[new]
    bucket = (value % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((several, bucket))
    columns = _by_key(bucket[order], several[order], _short(value[order]))
    return pa.Table.from_arrays([*columns, pa.array([home] * len(columns[0]), pa.int32())], ["bucket", "several", "hashes", "home"])


def _send_minimizers(units, window: int, gram: int, buckets: int):
    def send(documents: pa.Table) -> pa.Table:
        ids, texts = _ids(documents.column("doc_id")), ta.utf8(documents.column("text"))
        found = []
        for i, j in ta.runs(texts):
            _, _, value, document = minimizer_runs(units(texts[i:j]), window, gram)
            found.append((value, ids[i:j][document]))
        return _distinct(documents.column("home")[0].as_py(), buckets, found)

    return send


def _send_windows(units, window: int, gram: int, buckets: int):
    def send(documents: pa.Table, common: pa.Table) -> pa.Table:
        if not len(documents) or not len(common):
            return _distinct(0, buckets, [])
        ids, texts = _ids(documents.column("doc_id")), ta.utf8(documents.column("text"))
        told = Told.read(common)
        found = []
        for i, j in ta.runs(texts):
            text = units(texts[i:j])
            start, count, value, document = minimizer_runs(text, window, gram)
            hit = told.levels(value) >= 0
            if hit.any():
                at, run = _each_window(start[hit], count[hit])
                found.append((_window_hashes(text, window)[at], ids[i:j][document[hit]][run]))
        return _distinct(documents.column("home")[0].as_py(), buckets, found)

    return send


def _keep_shared(common: int):
    """Tells each group of documents which of its hashes another document has too."""

    def keep(table: pa.Table) -> pa.Table:
        value, sizes = _read_hashes(table.column("hashes"))
        home, several = (np.repeat(table.column(c).to_numpy(), sizes) for c in ("home", "several"))
        order = np.argsort(value, kind="stable")
        value, home, several = value[order], home[order], several[order]
        new = ta.changes(value)
        holders = np.diff(np.append(new, len(value)))
        shared = np.repeat((holders > 1) | np.logical_or.reduceat(several, new), holders)
        level = np.repeat(np.log2(holders).astype(np.int8), holders)
        value, home, level = value[shared], home[shared], level[shared]
        order = np.lexsort((level, level >= common, home))
        value, home, level = value[order], home[order], level[order]
        return pa.Table.from_arrays(_by_key(home, level >= common, _short(value), level), ["home", "common", "hashes", "levels"])

    return keep


def _small(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges as they are exchanged: a text has fewer than 2^31 bytes, so its positions fit into 32 bits."""
    return doc, start.astype(np.int32), (stop - start).astype(np.int32)


def _ranges(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc = ta.joined(table.column("docs"), np.int64)[0]
    start, length = (ta.joined(table.column(c), np.int32)[0].astype(np.int64) for c in ("starts", "lengths"))
    return doc, start, start + length


REGIONS = "bucket int, home int, known boolean, docs binary, starts binary, lengths binary, sizes binary, strings binary"


def _shared_runs(text: Text, window: int, start: np.ndarray, count: np.ndarray, value: np.ndarray, minimizers: Told, windows: Told, common: int) -> tuple[np.ndarray, ...]:
    """What is left of runs of windows: number of the run, first window, how many follow each other, and the hash they meet by."""
    level = minimizers.levels(value)
    run = np.flatnonzero((level >= 0) & (level < common))
    first, size, meet = start[run], count[run], value[run]
    often = np.flatnonzero(level >= common)
    if len(often):
        at, of = _each_window(start[often], count[often])
        of, hashes = often[of], _window_hashes(text, window)[at]
        held = windows.levels(hashes)
        rarer = held <= level[of] - common
        at, of, hashes, rarer = (x[held >= 0] for x in (at, of, hashes, rarer))
        meet_by = np.where(rarer, hashes, value[of])
        new = ta.changes(of, at - np.arange(len(at)), meet_by)
        run, first, meet = np.append(run, of[new]), np.append(first, at[new]), np.append(meet, meet_by[new])
        size = np.append(size, np.diff(np.append(new, len(at))))
    order = np.argsort(first, kind="stable")
    return run[order], first[order], size[order], meet[order]


def _cut_regions(units, window: int, gram: int, groups: int, common: int):
    names = [f.strip().split()[0] for f in REGIONS.split(",")]

    def rows(bucket, home, known, docs, starts, lengths, sizes, strings) -> pa.Table:
        n = len(bucket)
        return pa.Table.from_arrays([bucket, pa.array([home] * n, pa.int32()), pa.array([known] * n, pa.bool_()), docs, starts, lengths, sizes, strings], names)

    def cut(documents: pa.Table, shared: pa.Table) -> pa.Table:
        empty = pa.array([], pa.binary())
        if not len(shared) or not len(documents):
            return rows(pa.array([], pa.int32()), 0, False, empty, empty, empty, empty, empty)
        home = documents.column("home")[0].as_py()
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, texts = _ids(documents.column("doc_id")), ta.utf8(documents.column("text"))
        whole = shared.column("whole")
        minimizers, windows = Told.read(shared.filter(pc.invert(whole))), Told.read(shared.filter(whole))
        holder: dict[bytes, int] = {}
        found, strings = [], []
        same, before = None, 0
        for i, j in ta.runs(texts):
            text = units(texts[i:j])
            earlier, before = _rows_before(ids[i:j], np.diff(text.first), same, before)
            same = ids[j - 1]
            start, count, value, document = minimizer_runs(text, window, gram)
            run, start, count, value = _shared_runs(text, window, start, count, value, minimizers, windows, common)
            document, stop = document[run], start + count + window - 1
            raw, doc = text.data.tobytes(), ids[i:j][document]
            own = [raw[a:b] for a, b in zip(text.bounds[start].tolist(), text.bounds[stop].tolist(), strict=True)]
            earliest = np.array([holder.setdefault(s, d) for s, d in zip(own, doc.tolist(), strict=True)], np.int64)
            shift = text.first[document] - earlier[document]
            found.append(((value % np.uint64(groups)).astype(np.int64), doc, start - shift, stop - shift, earliest < doc))
            strings += own
        bucket, doc, start, stop, later = (np.concatenate(c) for c in zip(*found, strict=True))
        # A string that an earlier document of this task holds whole is settled here.
        settled = merge_ranges(doc[later], start[later], stop[later])
        known = []
        if len(settled[0]):
            bounds = np.array([0, len(settled[0])])
            none = ta.binary_rows(np.zeros(0, np.uint8), np.zeros(2, np.int64))
            known = [rows(pa.array([home], pa.int32()), home, True, *[ta.binary_rows(c, bounds) for c in _small(*settled)], none, none)]
        open_ = np.flatnonzero(~later)
        open_ = open_[np.argsort(bucket[open_], kind="stable")]
        size = np.array([len(strings[k]) for k in open_.tolist()], np.int32)
        keys, packed = _packed(bucket[open_], *_small(doc[open_], start[open_], stop[open_]), size)
        text = np.frombuffer(b"".join([strings[k] for k in open_.tolist()]), np.uint8)
        ends = ta.offsets(size)[ta.offsets(ta.joined(packed[3], np.int32)[1])].tolist()
        squeezed = [pa.compress(text[a:b], codec="zstd", asbytes=True) for a, b in pairwise(ends)]
        return pa.concat_tables([rows(keys, home, False, *packed, pa.array(squeezed, pa.binary())), *known])

    return cut


RANGES = "home int, docs binary, starts binary, lengths binary"


def _settle(index: Index, window: int, groups: int):
    def settle(table: pa.Table) -> pa.Table:
        known = table.column("known").to_numpy()
        doc, start, stop = _ranges(table)
        known = np.repeat(known, ta.joined(table.column("docs"), np.int64)[1])
        out = [(doc[known], start[known], stop[known])]
        doc, start, stop = doc[~known], start[~known], stop[~known]
        if len(doc):
            size, count = ta.joined(table.column("sizes"), np.int32)
            ends = ta.offsets(size)
            volume = np.diff(ends[ta.offsets(count)]).tolist()
            squeezed = table.column("strings").to_pylist()
            text = b"".join(pa.decompress(s, n, codec="zstd", asbytes=True) for s, n in zip(squeezed, volume, strict=True) if n)
            ends = ends.tolist()
            number: dict[bytes, int] = {}
            string = np.array([number.setdefault(text[a:b], len(number)) for a, b in pairwise(ends)], np.int64)
            owner = np.full(len(number), np.iinfo(np.int64).max)
            np.minimum.at(owner, string, doc)
            later = doc > owner[string]
            out.append((doc[later], start[later], stop[later]))
            which, low, high = index(list(number), owner, window)
            # Give each range of a string to all its places in the document that owns it.
            order = np.argsort(which, kind="stable")
            which, low, high = which[order], low[order], high[order]
            place = np.flatnonzero(~later)
            left, right = np.searchsorted(which, string[place], "left"), np.searchsorted(which, string[place], "right")
            times = right - left
            hit = np.arange(times.sum()) + np.repeat(left - ta.offsets(times)[:-1], times)
            place = np.repeat(place, times)
            out.append((doc[place], start[place] + low[hit], start[place] + high[hit]))
        doc, start, stop = merge_ranges(*(np.concatenate(c) for c in zip(*out, strict=True)))
        home = _home(doc, groups)
        order = np.argsort(home, kind="stable")
        keys, packed = _packed(home[order], *_small(doc[order], start[order], stop[order]))
        return pa.Table.from_arrays([keys, *packed], ["home", "docs", "starts", "lengths"])

    return settle


def _remove(units):
    def remove(documents: pa.Table, ranges: pa.Table) -> pa.Table:
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, texts = _ids(documents.column("doc_id")), ta.utf8(documents.column("text"))
        doc, start, stop = merge_ranges(*_ranges(ranges))
        low, high = np.searchsorted(doc, ids, "left").tolist(), np.searchsorted(doc, ids, "right").tolist()
        start, stop = start.tolist(), stop.tolist()
        totals, kept, removed, spans = [], [], [], []
        same, before = None, 0
        for i, j in ta.runs(texts):
            text = units(texts[i:j])
            raw, size = text.data.tobytes(), np.diff(text.first)
            earlier, before = _rows_before(ids[i:j], size, same, before)
            same = ids[j - 1]
            totals.append(size)
            for d, first, n, shift in zip(range(i, j), text.first.tolist(), size.tolist(), earlier.tolist(), strict=False):
                # A range can reach over rows with the same id; each has its own part of it.
                own = [(max(start[r] - shift, 0), min(stop[r] - shift, n)) for r in range(low[d], high[d])]
                own = [(a, b) for a, b in own if a < b]
                at, parts = first, []
                for a, b in own:
                    parts.append(raw[text.bounds[at] : text.bounds[first + a]])
                    at = first + b
                parts.append(raw[text.bounds[at] : text.bounds[first + n]])
                kept.append(b"".join(parts))
                removed.append(sum(b - a for a, b in own))
                spans.append([{"start": a, "stop": b} for a, b in own])
        return pa.Table.from_arrays(
            [
                documents.column("doc_id"),
                pa.array(np.concatenate(totals) if totals else np.zeros(0, np.int64)),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                pa.array(kept, pa.binary()),
            ],
            ["doc_id", "n_units", "n_removed", "removed", "kept"],
        )

    return remove


def _untouched(units):
    """Rows without an id, each with its whole text."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.table([pa.array([], pa.binary())] * 3, ["docs", "starts", "lengths"])
        for batch in batches:
            yield from _remove(units)(pa.Table.from_batches([batch]), none).to_batches()

    return keep


def remove_repeats(documents: DataFrame, units: Callable[[list[bytes]], Text], window: int, gram: int, index: Index, groups: int | None = None, common: int = COMMON) -> DataFrame:
    """Every document without the units that windows of earlier documents cover.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``removed`` (maximal ranges,
    in units) and ``kept`` (what is left, in document order).  The documents'
    exchange is planned once and read by every step, and nothing is cached: a lost
    executor costs the recomputation of its own tasks.
    """
    if not 1 <= gram <= window:
        raise ValueError("the gram must fit into the window")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if groups is None:
        total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        groups = 2 * (total // (2 * GROUP_BYTES)) + 1
    buckets = groups // HASHES_OF + 1
    placed = documents.where(F.col("doc_id").isNotNull())
    by_home = placed.withColumn("home", _home_column(groups)).groupBy("home")
    minimizers = by_home.applyInArrow(_send_minimizers(units, window, gram, buckets), HASHES).groupBy("bucket").applyInArrow(_keep_shared(common), SHARED)
    windows = (
        by_home.cogroup(minimizers.where("common").groupBy("home"))
        .applyInArrow(_send_windows(units, window, gram, buckets), HASHES)
        .groupBy("bucket")
        .applyInArrow(_keep_shared(0), SHARED)
    )
    shared = minimizers.withColumn("whole", F.lit(False)).union(windows.withColumn("whole", F.lit(True)))
    regions = by_home.cogroup(shared.groupBy("home")).applyInArrow(_cut_regions(units, window, gram, groups, common), REGIONS)
    ranges = regions.groupBy("bucket").applyInArrow(_settle(index, window, groups), RANGES)
    cleaned = by_home.cogroup(ranges.groupBy("home")).applyInArrow(_remove(units), RESULT)
    return cleaned.union(documents.where(F.col("doc_id").isNull()).mapInArrow(_untouched(units), RESULT))
