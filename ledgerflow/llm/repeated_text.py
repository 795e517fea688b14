"""Find and remove passages that an earlier document already holds.

A passage repeats when a string of ``MATCH`` bytes starts in a document with a smaller id.  Texts are cut
into short strings around content-chosen anchors, so that equal passages always meet in one bucket, lined
up by anchor.  There the strings' Burrows-Wheeler order is built column by column: each round puts one
symbol in front of every string, reorders the collection by a stable partition, and updates the common
prefixes of neighbours from those of the round before.  Neighbours that share ``MATCH`` symbols repeat.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_columns import unused_name
from ledgerflow.llm.byte_arrays import byte_slices, pack, unpack
from ledgerflow.llm.scratch import Scratch

MATCH = 50
# Anchors are the grams of so many bytes with the smallest hash among those of a MATCH-byte window.
GRAM = 12
STARTS = MATCH - GRAM + 1  # places of the anchor in a window
WIDTH = STARTS - 1 + MATCH  # columns of strings lined up by anchor
# Bytes of text per bucket, per chunk of a task's work, and of strings that a task gathers before it ships them.
BUCKET_BYTES = 3_000_000
CHUNK_BYTES = 1_000_000
SHIP_BYTES = 64_000_000

_LAST_ID = 2**63 - 1
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_ROW_BYTES = -(-WIDTH // 8) * 8


def _mixed(x: np.ndarray, by: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[by]
    return x ^ (x >> np.uint64(29))


def anchored_strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut pieces of text into strings of neighbouring windows with the same anchor.

    Gives the anchor's hash, first byte, number of windows and first column of every string.
    """
    n = len(data) - GRAM + 1
    if n < STARTS:
        return (np.array([], dtype=np.uint64), *(np.array([], dtype=np.int64) for _ in range(3)))
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    grams = _mixed(words[:n] * _MIX[1] + _mixed(words[GRAM - 8 : n + GRAM - 8] * _MIX[2]))
    # Hash in the upper 40 bits, place in the lower 24: the smallest is the leftmost smallest hash.
    low = np.uint64(2**24 - 1)
    keys = (grams & ~low) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= STARTS:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < STARTS:
        keys = np.minimum(keys[: span - STARTS], keys[STARTS - span :])
    starts = len(keys)  # windows of the whole chunk; those across two pieces don't count
    inside = np.ones(starts + 1, dtype=bool)
    inside[starts] = False
    over = (ends[:, None] - np.arange(1, MATCH)).ravel()
    inside[over[(over >= 0) & (over < starts)]] = False
    change = np.r_[True, keys[1:] != keys[:-1], True]
    before = np.r_[False, inside[:-1]]
    first = np.flatnonzero(inside[:-1] & (change[:-1] | ~before[:-1]))
    last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    chosen = keys[first]
    column = first - (chosen & low).astype(np.int64) + STARTS - 1
    return chosen >> np.uint64(24), first, last - first + 1, column


def lined_up(text: np.ndarray, windows: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Strings as rows of bytes, each from its first column on; other places are 0."""
    sizes = windows.astype(np.int64) + MATCH - 1
    rows = np.zeros(len(sizes) * _ROW_BYTES, dtype=np.uint8)
    shift = np.arange(len(sizes)) * _ROW_BYTES + column - np.r_[0, np.cumsum(sizes)[:-1]]
    rows[np.repeat(shift, sizes) + np.arange(len(text))] = text
    return rows.reshape(-1, _ROW_BYTES)


def _content_hash(rows: np.ndarray, windows: np.ndarray, column: np.ndarray) -> np.ndarray:
    found = _mixed(windows.astype(np.uint64) * np.uint64(256) + column.astype(np.uint64))
    for part in rows.view(np.uint64).T:
        found = _mixed(found + _mixed(part, 1), 2)
    return found


def _smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of values[start..end] for every pair, from minima of power-of-two stretches."""
    level = np.frexp((end - start + 1).astype(np.float64))[1] - 1
    table = [values]
    for i in range(int(level.max(initial=0))):
        below = table[-1]
        above = below.copy()
        above[: len(below) - 2**i] = np.minimum(below[: len(below) - 2**i], below[2**i :])
        table.append(above)
    flat, n = np.concatenate(table), len(values)
    return np.minimum(flat[level * n + start], flat[level * n + end - (1 << level) + 1])


def first_holders(rows: np.ndarray, windows: np.ndarray, column: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Smallest document that holds the window at each column of each string (window column, string).

    Builds the collection's Burrows-Wheeler order from the last column to the first.
    """
    n = len(rows)
    symbols = np.ascontiguousarray(rows[:, :WIDTH].T)
    order, common = np.arange(n), np.zeros(n, dtype=np.uint8)
    holders = np.full((STARTS, n), _LAST_ID)
    for at in range(WIDTH - 1, -1, -1):
        front = symbols[at][order]
        moved = np.argsort(front, kind="stable")
        order, front = order[moved], front[moved]
        same = np.flatnonzero(front[1:] == front[:-1]) + 1
        longer = np.zeros(n, dtype=np.uint8)
        longer[same] = np.minimum(_smallest(common, moved[same - 1] + 1, moved[same]) + 1, MATCH)
        common = longer
        if at < STARTS:
            there = (column[order] <= at) & (at < column[order] + windows[order])
            groups = np.flatnonzero(common < MATCH)
            least = np.minimum.reduceat(np.where(there, documents[order], _LAST_ID), groups)
            holders[at][order] = np.repeat(least, np.diff(np.r_[groups, n]))
    return holders


class Bucket:
    """Strings of one bucket: the different ones in memory, their places in a sequential temporary file."""

    def __init__(self) -> None:
        self.places = tempfile.TemporaryFile()
        self.sizes: list[int] = []
        self.strings: list[tuple[np.ndarray, ...]] = []

    def add(self, block: bytes) -> None:
        """Take in a shipped block."""
        ids, checks, anchors, row, start, windows, column, text = unpack(block)
        rows = lined_up(text, windows, column)
        content = _content_hash(rows, windows, column)
        order = np.lexsort((ids[row], content))
        first = order[np.r_[True, content[order][1:] != content[order][:-1]]]
        self.strings.append((content[first], anchors[first], rows[first], windows[first], column[first], ids[row[first]]))
        data = pack(ids[row], checks[row], content, start, windows)
        self.places.write(data)
        self.sizes.append(len(data))

    def covered(self) -> Iterator[pd.DataFrame]:
        """Byte ranges that an earlier document holds, packed by document."""
        content, anchors, rows, windows, column, documents = (np.concatenate(part) for part in zip(*self.strings))
        self.strings = []
        order = np.lexsort((documents, content))
        order = order[np.r_[True, content[order][1:] != content[order][:-1]]]
        content, anchors, rows = content[order], anchors[order], rows[order]
        windows, column, documents = windows[order].astype(int), column[order].astype(int), documents[order]
        # Only strings that share their anchor with a different one need the order of the collection.
        _, group, size = np.unique(anchors, return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(size[group] > 1)
        position = np.full(len(content), -1)
        position[mixed] = np.arange(len(mixed))
        if len(mixed):
            holders = first_holders(rows[mixed], windows[mixed], column[mixed], documents[mixed])
        self.places.seek(0)
        for size in self.sizes:
            ids, checks, found, start, count = unpack(self.places.read(size))
            string = np.searchsorted(content, found)
            at = position[string]
            whole = np.flatnonzero((at < 0) & (documents[string] < ids))
            parts = np.flatnonzero(at >= 0)
            owner, begin, end = [whole], [start[whole]], [start[whole] + count[whole] + MATCH - 1]
            for some in np.array_split(parts, len(parts) // 200_000 + 1):
                if len(some):
                    earlier = np.zeros((STARTS + 2, len(some)), dtype=np.int8)
                    earlier[1:-1] = holders[:, at[some]] < ids[some]
                    # Windows outside a string have no holder, so every run lies inside it.
                    inside = np.arange(STARTS)[:, None] - column[string[some]]
                    earlier[1:-1] &= (inside >= 0) & (inside < count[some])
                    edges = np.diff(earlier, axis=0).T
                    who, opens = np.nonzero(edges == 1)
                    _, closes = np.nonzero(edges == -1)
                    base = start[some[who]] - column[string[some[who]]]
                    owner.append(some[who])
                    begin.append(base + opens)
                    end.append(base + closes + MATCH - 1)
            owner, begin, end = map(np.concatenate, (owner, begin, end))
            yield _by_document(ids[owner], checks[owner], begin, end)
        self.places.close()


def _by_document(ids: np.ndarray, checks: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    order = np.lexsort((begin, checks, ids))
    ids, checks, ranges = ids[order], checks[order], np.column_stack([begin, end])[order]
    cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1])) + 1
    firsts = np.r_[0, cuts] if len(ids) else np.array([], dtype=int)
    spans = [ranges[a:b].astype("<i8").tobytes() for a, b in zip(firsts, np.r_[cuts, len(ids)])]
    return pd.DataFrame({"id": ids[firsts], "check": checks[firsts], "ranges": pd.Series(spans, dtype=object)})


def _ship(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Strings of the texts (id, check, text), in packed blocks per bucket."""
    for batch in batches:
        ids, checks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        held, size = [], 0
        for data, ends, rows, starts in byte_slices(batch.column(2), CHUNK_BYTES, MATCH - 1):
            anchors, first, windows, column = anchored_strings(data, ends)
            piece = np.searchsorted(ends, first, side="right")
            start = first - np.r_[0, ends][piece] + starts[piece]
            bucket = (_mixed(anchors, 2) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((anchors, bucket))
            sizes = windows[order] + MATCH - 1
            text = data[np.repeat(first[order] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())]
            held.append((bucket[order], anchors[order], rows[piece[order]], start[order], windows[order], column[order], text))
            size += len(text)
            if size >= SHIP_BYTES:
                yield _blocks(held, ids, checks)
                held, size = [], 0
        if held:
            yield _blocks(held, ids, checks)


def _blocks(held: list[tuple[np.ndarray, ...]], ids: np.ndarray, checks: np.ndarray) -> pa.RecordBatch:
    parts: dict[int, list[list[np.ndarray]]] = {}
    for bucket, anchors, row, start, windows, column, text in held:
        cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)] if len(bucket) else [0]
        places = np.r_[0, np.cumsum(windows + MATCH - 1)]
        for a, b in zip(cuts, cuts[1:]):
            arrays = [x[a:b] for x in (anchors, row, start, windows, column)]
            parts.setdefault(int(bucket[a]), []).append([*arrays, text[places[a] : places[b]]])
    blocks = []
    for chunks in parts.values():
        anchors, row, start, windows, column, text = (np.concatenate(x) for x in zip(*chunks))
        used, row = np.unique(row, return_inverse=True)
        small = windows.astype(np.uint8), column.astype(np.uint8)
        blocks.append(pack(ids[used], checks[used], anchors, row.astype(np.uint32), start, *small, text))
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array(blocks, pa.binary())], ["bucket", "block"])


def _match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Covered ranges of every bucket; blocks of a bucket follow each other."""
    bucket, key = None, None
    for frame in frames:
        for number, block in zip(frame["bucket"], frame["block"]):
            if number != key:
                if bucket:
                    yield from bucket.covered()
                bucket, key = Bucket(), number
            bucket.add(block)
    if bucket:
        yield from bucket.covered()


def find_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``repeats``: the byte ranges of each text that an earlier document holds.

    A byte is in a range when a string of 50 bytes that covers it also starts in a document with a smaller
    doc_id.  Ranges (start, end exclusive) are in order and apart.  A null text is empty; a null id counts
    as larger than all others; rows of equal id never repeat each other.  An existing column ``repeats``
    is replaced.
    """
    documents = documents.drop("repeats")
    scratch = Scratch(documents.sparkSession, "repeats")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    row, check = unused_name(documents, "row_id"), unused_name(documents, "text_check")
    keyed = documents.withColumns({row: F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long"), check: F.xxhash64("text")})
    strings = keyed.select(row, check, "text").mapInArrow(lambda b: _ship(b, buckets), "bucket bigint, block binary")
    found = strings.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        _match, "id bigint, check bigint, ranges binary"
    )
    found = scratch.save(found).groupBy(F.col("id").alias(row), F.col("check").alias(check)).agg(
        F.collect_list("ranges").alias("parts")
    )

    @F.pandas_udf("array<struct<start:bigint,end:bigint>>")
    def union(parts: pd.Series) -> pd.Series:
        return pd.Series([_union(some) for some in parts], dtype=object)

    found = found.select(row, check, union("parts").alias("repeats"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return keyed.join(found, [row, check], "left").select(*documents.columns, F.coalesce("repeats", none).alias("repeats"))


def _union(parts) -> list[dict]:
    """Ranges of several packed lists as disjoint ranges in order."""
    ranges = np.concatenate([np.frombuffer(part, dtype="<i8").reshape(-1, 2) for part in parts])
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    first = np.flatnonzero(np.r_[True, ranges[1:, 0] > reach[:-1]])
    last = np.r_[first[1:] - 1, len(ranges) - 1]
    return [{"start": int(a), "end": int(b)} for a, b in zip(ranges[first, 0], reach[last])]


def remaining_bytes(text, repeats):
    """UTF-8 bytes of a text column outside its repeated ranges, as a binary column."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([_cut(*pair) for pair in zip(texts, ranges)], dtype=object)

    return F.when(F.size(repeats) > 0, cut(text, repeats)).otherwise(F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")))


def _cut(text: str | None, ranges) -> bytes:
    data, kept, at = (text or "").encode(), [], 0
    for r in ranges:
        kept.append(data[at : r["start"]])
        at = r["end"]
    return b"".join([*kept, data[at:]])
