"""Find and remove passages of words that stand earlier in the corpus.

A passage repeats when ``WINDOW`` consecutive words also start earlier: in a document with a smaller id, or
further up in the same one.  The corpus is its own reference, so it is divided into shards that need no other:
texts are cut into short strings around content-chosen anchors, and equal windows always share their anchor.
Only strings whose anchor stands elsewhere too are taken from the texts.  Each shard is a suffix automaton of the strings met so far under one anchor.  Later strings stream through it
in corpus order, and their matching statistics tell which windows stood earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_columns import text_slices
from ledgerflow.llm.automaton import SuffixAutomaton
from ledgerflow.llm.byte_arrays import byte_slices
from ledgerflow.llm.scratch import Scratch

WINDOW = 20
# An anchor is the run of so many words with the smallest hash in a window.
GRAM = 5
PLACES = WINDOW - GRAM + 1  # places of the anchor in a window
# Bytes of text whose words a task holds at once; a longer text is held alone.
SLICE_BYTES = 16_000_000
# Windows that a task cuts into strings at once.
CHUNK_WINDOWS = 100_000

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LAST_ID = 2**63 - 1
_PLACE = ["anchor", "id", "copy", "range", "known"]
_PLACES = "anchor bigint, id bigint, copy bigint, range bigint, known boolean"
_STRINGS = "anchor bigint, id bigint, copy bigint, start bigint, string binary"
_RANDOM = np.random.default_rng(20)
_BYTE = np.where(_SPACE, np.uint64(0), _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
_FACTOR = _RANDOM.integers(1, 2**63, GRAM + 1, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTOR[GRAM]
    return x ^ (x >> np.uint64(29))


def words_in(column: pa.Array) -> tuple[np.ndarray, ...]:
    """All words of a string column: row and hash of every word."""
    found = [(np.array([], dtype=np.int64), np.array([], dtype=np.uint64))]
    for data, ends, rows, _ in byte_slices(column, 1_000_000, breaks=_SPACE):
        word = ~_SPACE[data]
        # A word also starts where a piece does, and ends with it.
        apart = np.zeros(len(data) + 1, dtype=bool)
        apart[0] = apart[ends] = True
        first = np.flatnonzero(word & (apart[:-1] | ~np.r_[False, word[:-1]]))
        if not len(first):
            continue
        place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.r_[first, len(data)]))
        power = np.cumprod(np.full(int(place.max()) + 1, _FACTOR[0]))
        hashes = _mixed(np.add.reduceat(_BYTE[data[first[0] :]] * power[place], first - first[0]))
        found.append((rows[np.searchsorted(ends, first, side="right")], hashes))
    return tuple(np.concatenate(part) for part in zip(*found))


def anchored_strings(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings of neighbouring windows with the same anchor: its hash, first word and end of every string."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.array([], dtype=np.uint64), np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    grams = np.zeros(n + PLACES - 1, dtype=np.uint64)
    for at in range(GRAM):
        grams = grams * _FACTOR[1] + hashes[at : at + len(grams)]
    # Hash in the upper 40 bits, place in the lower 24: the smallest is the leftmost smallest hash.
    low = np.uint64(2**24 - 1)
    keys = (_mixed(grams) & ~low) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= PLACES:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < PLACES:
        keys = np.minimum(keys[: span - PLACES], keys[PLACES - span :])
    inside = rows[:n] == rows[WINDOW - 1 :]  # windows across two texts don't count
    change = np.r_[True, keys[1:] != keys[:-1], True]
    first = np.flatnonzero(inside & (change[:-1] | ~np.r_[False, inside[:-1]]))
    last = np.flatnonzero(inside & (change[1:] | ~np.r_[inside[1:], False]))
    return keys[first] >> np.uint64(24), first, last + WINDOW


def _content(first: np.ndarray, stop: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of the words of every string."""
    power = np.cumprod(np.full(len(hashes) + 1, _FACTOR[2]))
    inverse = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(_FACTOR[2]), -1, 2**64))))
    total = np.r_[np.uint64(0), np.cumsum(hashes * power[:-1])]
    return _mixed((total[stop] - total[first]) * inverse[first] + (stop - first).astype(np.uint64))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and word range of the strings of the texts (id, copy, text).

    Of equal strings in one slice only the first goes on to its shard; the others are known to repeat.  So
    however often a passage is copied, few of its copies are shuffled.
    """
    for batch in (part for whole in batches for part in text_slices(whole, 2, SLICE_BYTES)):
        ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        rows, hashes = words_in(batch.column(2))
        none = np.array([], dtype=np.uint64)
        strings = [(none, none.astype(np.int64), none.astype(np.int64), none)]
        for at in range(0, len(rows) - WINDOW + 1, CHUNK_WINDOWS):
            chunk = slice(at, at + CHUNK_WINDOWS + WINDOW - 1)
            anchors, first, stop = anchored_strings(rows[chunk], hashes[chunk])
            strings.append((anchors, first + at, stop + at, _content(first, stop, hashes[chunk])))
        anchors, first, stop, content = (np.concatenate(part) for part in zip(*strings))
        row = rows[first]
        start, size = first - np.searchsorted(rows, row), stop - first
        ids, copies = ids[row], copies[row]
        order = np.lexsort((start, copies, ids, content, anchors))
        equal = (anchors[order][1:] == anchors[order][:-1]) & (content[order][1:] == content[order][:-1])
        new = np.r_[True, ~equal][: len(order)]
        leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        # The same row stored twice is one document, so its strings don't repeat each other.
        itself = (ids[order] == ids[leader]) & (copies[order] == copies[leader]) & (start[order] == start[leader])
        for some, known in ((np.sort(order[new]), False), (np.sort(order[~itself]), True)):
            begin, end = start[some], start[some] + size[some]
            key = anchors[some].astype(np.int64)
            if known:  # neighbours that touch become one range, dealt by document
                same = (ids[some][1:] == ids[some][:-1]) & (copies[some][1:] == copies[some][:-1])
                apart = np.r_[True, ~same | (begin[1:] > end[:-1]) | (begin[1:] < begin[:-1])][: len(some)]
                end = end[np.r_[apart[1:], True][: len(some)]]
                some, begin = some[apart], begin[apart]
                key = _mixed(ids[some].astype(np.uint64)).astype(np.int64)
            columns = [key, ids[some], copies[some], begin << 32 | end, np.full(len(some), known)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], _PLACE)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places sorted by anchor without those that are alone under theirs; the ends of a batch always stay."""
    for batch in batches:
        anchors = batch.column(0).to_numpy()
        same = anchors[1:] == anchors[:-1]
        stays = np.r_[True, same] | np.r_[same, True] if len(anchors) else same
        yield batch.filter(pa.compute.or_(pa.array(stays), batch.column(4)))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every string of the texts (id, copy, text, anchors, ranges), joined by one space."""
    for batch in batches:
        for at in range(len(batch)):
            text, anchors, ranges = (batch.column(i)[at] for i in (2, 3, 4))
            words, ranges = text.as_py().encode().split(), ranges.values.to_numpy()
            starts = ranges >> 32
            strings = [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), (ranges & 0xFFFFFFFF).tolist())]
            owner = [pa.repeat(batch.column(i)[at], len(ranges)) for i in (0, 1)]
            columns = [anchors.values, *owner, pa.array(starts), pa.array(strings, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "id", "copy", "start", "string"])


class Shard:
    """The strings met so far under one anchor, in corpus order."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.waiting: list[list[bytes]] = []  # strings that the automaton lacks until another one comes
        self.automaton: SuffixAutomaton | None = None

    def repeats(self, string: bytes) -> list[tuple[int, int]]:
        """Word ranges of the string whose windows stood in an earlier one; then adds the string."""
        words = string.split()
        if string in self.seen:
            return [(0, len(words))]
        found: list[tuple[int, int]] = []
        if self.seen:
            self.automaton = self.automaton or SuffixAutomaton()
            for earlier in self.waiting:
                self.automaton.add(earlier)
            self.waiting = []
            for at, _, _ in self.automaton.walk(words, WINDOW):
                if found and at - WINDOW < found[-1][1]:
                    found[-1] = found[-1][0], at + 1
                else:
                    found.append((at + 1 - WINDOW, at + 1))
        self.seen.add(string)
        self.waiting.append(words)
        return found


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated word ranges (id, copy, range) of strings sorted by anchor and place in the corpus."""
    shard, key, place = Shard(), None, None
    for batch in batches:
        anchors, ids, copies, starts = (batch.column(i).to_numpy() for i in range(4))
        same = anchors[1:] == anchors[:-1]
        # A string that stands alone under its anchor repeats nothing; the last one may go on in the next batch.
        shared = np.flatnonzero(np.r_[len(anchors) > 0 and anchors[0] == key, same] | np.r_[same, True][: len(anchors)])
        owners, ranges = [], []
        for row, string in zip(shared.tolist(), batch.column(4).take(pa.array(shared))):
            if anchors[row] != key:
                shard, key, place = Shard(), anchors[row], None
            here = ids[row], copies[row], starts[row]
            if here == place:  # the same row stored twice
                continue
            place = here
            for start, end in shard.repeats(string.as_py()):
                owners.append(row)
                ranges.append((int(here[2]) + start) << 32 | int(here[2]) + end)
        columns = [pa.array(ids[owners]), pa.array(copies[owners]), pa.array(ranges, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "range"])


def find_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with ``repeats``: the word ranges of each text that stand earlier in the corpus.

    A word is in a range when a window of 20 words that covers it also starts in a document with a smaller
    doc_id, or earlier in the same document.  Ranges (start, end exclusive) are in order and apart.  A null
    text has no words; a null id counts as larger than all others.  Rows with equal id and text are one
    document; those with equal id and different texts are documents of their own.  An existing column
    ``repeats`` is replaced.
    """
    documents = documents.drop("repeats")
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    place = [F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long").alias("id"), F.xxhash64("text").alias("copy")]
    texts = documents.select(*place, "text")
    places = texts.mapInArrow(_places, _PLACES).repartition("anchor").sortWithinPartitions("anchor")
    places = scratch.save(places.mapInArrow(_shared, _PLACES))
    of_text = places.where("NOT known").groupBy("id", "copy")
    of_text = of_text.agg(F.collect_list("anchor").alias("anchors"), F.collect_list("range").alias("ranges"))
    strings = texts.join(of_text, ["id", "copy"]).select("id", "copy", "text", "anchors", "ranges").mapInArrow(_strings, _STRINGS)
    in_order = strings.repartition("anchor").sortWithinPartitions("anchor", "id", "copy", "start")
    found = scratch.save(in_order.mapInArrow(_match, "id bigint, copy bigint, range bigint"))
    found = found.unionByName(places.where("known").select("id", "copy", "range"))
    found = found.groupBy("id", "copy").agg(F.collect_list("range").alias("ranges"))

    @F.pandas_udf("array<struct<start:bigint,end:bigint>>")
    def union(ranges: pd.Series) -> pd.Series:
        return pd.Series([_union(some) for some in ranges], dtype=object)

    found = found.select(F.struct("id", "copy").alias("place"), union("ranges").alias("repeats"))
    texts = documents.select(F.struct(*documents.columns).alias("document"), F.struct(*place).alias("place"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return texts.join(found, "place", "left").select("document.*", F.coalesce("repeats", none).alias("repeats"))


def _union(ranges: np.ndarray) -> list[dict]:
    """Packed ranges as disjoint ranges in order."""
    ranges = np.sort(np.asarray(ranges, dtype=np.int64))
    start, reach = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    last = np.r_[first[1:] - 1, len(ranges) - 1]
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[first], reach[last])]


def remaining_words(text: Column, repeats: Column) -> Column:
    """A struct of a text's number of words, and the words outside its repeated ranges joined by one space."""

    @F.pandas_udf("struct<n_words:bigint,kept:string>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for value, some in zip(texts, ranges):
            words, kept, at = (value or "").encode().split(), [], 0
            for r in some:
                kept += words[at : r["start"]]
                at = r["end"]
            rows.append((len(words), b" ".join(kept + words[at:]).decode()))
        return pd.DataFrame(rows, columns=["n_words", "kept"])

    return cut(text, repeats)
