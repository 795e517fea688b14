"""Exact near-duplicate groups of documents by the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Sets of similar size share a band; in it, similar sets differ in
at most k shingles.  The shingle domain is divided into parts of three pieces each, so many that one part of
two similar sets differs in at most one piece.  Every pair of pieces of a part gives a signature, hence two
similar sets share at least one.  Candidates are compared exactly, and links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ledgerflow.llm.arrow_columns import text_slices
from ledgerflow.llm.byte_arrays import byte_slices, pack, unpack
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.scratch import Scratch

SHINGLE = 5
# Two sets are similar from this share of common shingles, in per cent.
SIMILAR = 80
CHUNK_BYTES = 1_000_000
# Bytes of text whose shingles and signatures a task holds at once; a longer text is held alone.
SLICE_BYTES = 6_000_000
BUCKET_BYTES = 8_000_000
# Sets of a large group that are compared at once with as many others.
BLOCK_SETS = 1000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")), np.arange(256) + 32, np.arange(256))
_BASE, _INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 2**64)


def _mixed(x: np.ndarray, by: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[by]
    return x ^ (x >> np.uint64(29))


_BYTE_HASH = _mixed(_mixed(_LOWER.astype(np.uint64) + np.uint64(1)), 1)


class _Powers:
    """Powers of the base and of its inverse, modulo 2**64, as far as they are needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            ones = np.ones(n, dtype=np.uint64)
            ones[1:] = np.uint64(_BASE)
            self.up = np.multiply.accumulate(ones)
            ones[1:] = np.uint64(_INVERSE)
            self.down = np.multiply.accumulate(ones)
        return self.up, self.down


def word_hashes(column: pa.Array, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word of a string column: runs without white space, A-Z lower-cased."""
    rows, hashes = [np.array([], dtype=np.int64)], [np.array([], dtype=np.uint64)]
    for data, ends, row, _ in byte_slices(column, CHUNK_BYTES, breaks=_SPACE):
        space = _SPACE[data]
        begins = np.r_[True, space[:-1]]
        begins[ends[:-1]] = True
        first = np.flatnonzero(~space & begins)
        stops = np.r_[space[1:], True]
        stops[ends - 1] = True
        last = np.flatnonzero(~space & stops) + 1
        up, down = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_HASH[data] * up[: len(data)], out=total[1:])
        word = (total[last] - total[first]) * down[first]
        hashes.append(_mixed(word + (last - first).astype(np.uint64)))
        rows.append(row[np.searchsorted(ends, first, side="right")])
    return np.concatenate(rows), np.concatenate(hashes)


def shingle_sets(column: pa.Array, powers: _Powers, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row, sorted, and where each row's shingles end.

    A shingle is ``size`` consecutive words; a text of fewer, but some, words is one shingle.
    """
    row, word = word_hashes(column, powers)
    counts = np.bincount(row, minlength=len(column))
    ends = np.cumsum(counts)
    found = np.zeros(len(word), dtype=np.uint64)
    for i in range(size):
        found[: len(word) - i] = _mixed(found[: len(word) - i] + word[i:], 1)
    left = ends[row] - np.arange(len(word))
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for start, end in zip((ends - counts)[short], ends[short]):
        found[start] = hash((int(end - start), *map(int, word[start:end]))) & (2**64 - 1)
        keep[start] = True
    found, row = found[keep], row[keep]
    ends = np.cumsum(np.bincount(row, minlength=len(column)))
    for start, end in zip(np.r_[0, ends[:-1]], ends):
        found[start:end].sort()
    fresh = np.r_[True, (found[1:] != found[:-1]) | (row[1:] != row[:-1])] if len(found) else np.array([], dtype=bool)
    return found[fresh], np.cumsum(np.bincount(row[fresh], minlength=len(column)))


def _bands() -> np.ndarray:
    """Largest set size of each band; similar sets lie in one band or in neighbouring ones."""
    sizes = [1]
    while sizes[-1] < 2**40:
        sizes.append(-(-sizes[-1] * 100 // SIMILAR))
    return np.array(sizes)


BANDS = _bands()
# Most shingles that two similar sets of a band (and the one below) differ in.
DIFFER = 2 * BANDS * (100 - SIMILAR) // (100 + SIMILAR)
# One part in so many is spare, so that sets with few empty pieces need no signatures for those.
SPARE = 16
PARTS = DIFFER // 2 + 2 + DIFFER // (2 * SPARE)


def signatures(shingles: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and signature for every pair of pieces in every part, for a set's band and the one above.

    Two pieces without shingles give no signature, unless a set has more such parts than are spare.
    """
    counts = np.diff(np.r_[0, ends])
    band = np.searchsorted(BANDS, counts)
    row = np.repeat(np.arange(len(counts)), counts)
    rows, found = [], []
    mixed, high = _mixed(shingles, 2), shingles >> np.uint64(32)
    for own in (band, band + 1):
        used = (counts > 0) & (DIFFER[own] > 0)
        parts = np.where(used, PARTS[own], 0)
        first = np.r_[0, np.cumsum(parts)]
        some = used[row]
        if not some.any():
            continue
        # Pieces are ranges of the hash, so a set's sorted shingles reach them in order.
        cell = 3 * first[row[some]] + (high[some] * (3 * parts[row[some]]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        cells = np.zeros(3 * first[-1], dtype=np.uint64)
        cells[cell[starts]] = np.add.reduceat(mixed[some], starts) | np.uint64(1)
        cells = cells.reshape(-1, 3)
        owner = np.repeat(np.arange(len(counts)), parts)
        part = np.arange(len(owner)) - first[owner]
        label = _mixed(own[owner].astype(np.uint64) * np.uint64(2**40) + part.astype(np.uint64) * np.uint64(4))
        pairs = [(0, 1), (0, 2), (1, 2)]
        empty = np.stack([(cells[:, a] | cells[:, b]) == 0 for a, b in pairs])
        spare = PARTS[own] - DIFFER[own] // 2 - 1
        sparse = np.bincount(owner, weights=empty.any(axis=0), minlength=len(counts)) > spare
        for i, (a, b) in enumerate(pairs):
            given = ~empty[i] | sparse[owner]
            both = _mixed(cells[given, a], 1) + _mixed(cells[given, b], 2)
            rows.append(owner[given])
            found.append(_mixed(both + label[given] + np.uint64(i)))
    if not rows:
        return np.array([], dtype=np.int64), np.array([], dtype=np.uint64)
    return np.concatenate(rows), np.concatenate(found)


def _digests(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    total = np.r_[np.zeros(1, dtype=np.uint64), np.cumsum(_mixed(_mixed(shingles, 2), 1))]
    sums = total[ends] - total[np.r_[0, ends[:-1]]]
    return _mixed(sums + np.diff(np.r_[0, ends]).astype(np.uint64)).view(np.int64)


def _ship(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Signatures of the texts' sets, in packed blocks per bucket."""
    powers = _Powers()
    for batch in (part for whole in batches for part in text_slices(whole, 0, SLICE_BYTES)):
        shingles, ends = shingle_sets(batch.column(0), powers)
        names, first = np.unique(_digests(shingles, ends), return_index=True)
        place = np.full(len(ends), -1)
        place[first] = np.arange(len(names))
        row, found = signatures(shingles, ends)
        row, found = place[row[place[row] >= 0]], found[place[row] >= 0]
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        found = found >> np.uint64(16)
        order = np.lexsort((found, bucket))
        bucket, row, found = bucket[order], row[order].astype(np.uint32), found[order]
        cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)] if len(bucket) else [0]
        blocks = []
        for a, b in zip(cuts, cuts[1:]):
            used, at = np.unique(row[a:b], return_inverse=True)
            blocks.append(pack(names[used], at.astype(np.uint32), found[a:b]))
        numbers = pa.array([int(bucket[a]) for a in cuts[:-1]], pa.int64())
        yield pa.RecordBatch.from_arrays([numbers, pa.array(blocks, pa.binary())], ["bucket", "block"])


def _meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of sets that share a signature."""

    def groups(blocks: list[bytes]) -> pd.DataFrame:
        parts = [unpack(block) for block in blocks]
        name = np.concatenate([names[at] for names, at, _ in parts])
        found = np.concatenate([signature for _, _, signature in parts])
        order = np.lexsort((name, found))
        name, found = name[order], found[order]
        fresh = np.r_[True, (found[1:] != found[:-1]) | (name[1:] != name[:-1])]
        name, found = name[fresh], found[fresh]
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        sizes = np.diff(np.r_[starts, len(found)])
        shared = np.repeat(sizes, sizes) > 1
        name, starts, sizes = name[shared], np.r_[0, np.cumsum(sizes[sizes > 1])], sizes[sizes > 1]
        if not len(sizes):
            return pd.DataFrame({"members": pd.Series([], dtype=object)})
        # Groups with the same members need to be seen once.
        total = np.add.reduceat(_mixed(_mixed(name.view(np.uint64)), 1), starts[:-1])
        _, once = np.unique(total, return_index=True)
        return pd.DataFrame({"members": [name[starts[i] : starts[i + 1]].astype("<i8").tolist() for i in once]})

    blocks, key = [], None
    for frame in frames:
        for number, block in zip(frame["bucket"], frame["block"]):
            if number != key and blocks:
                yield groups(blocks)
                blocks = []
            key = number
            blocks.append(block)
    if blocks:
        yield groups(blocks)


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of some ranges; saturates at 255."""
    size = len(shingles)
    cells = 1 << max(5, min(9, (2 * size).bit_length()), min(10, (size // 8).bit_length()))
    counts = np.bincount((shingles >> np.uint64(54)).astype(np.int64) * cells >> 10, minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length, the shortest one's."""
    width = min(map(len, sketches))
    return np.stack([np.frombuffer(x, dtype=np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32) for x in sketches])


def _near(difference: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of this total size can be similar when they differ in so many shingles at least."""
    return difference * (100 + SIMILAR) <= sizes * (100 - SIMILAR)


def _named_sets(batches: Iterator[pa.RecordBatch], packed: bool) -> Iterator[pa.RecordBatch]:
    """Per document (row key, text): name and size of its set, and its shingles or their sketch."""
    powers = _Powers()
    for batch in (part for whole in batches for part in text_slices(whole, 1, SLICE_BYTES)):
        shingles, ends = shingle_sets(batch.column(1), powers)
        sizes = np.diff(np.r_[0, ends])
        content = [shingles[b - n : b] for n, b in zip(sizes, ends)]
        content = pa.array([x.tobytes() if packed else _sketch(x) for x in content], pa.binary())
        columns = [batch.column(0), pa.array(_digests(shingles, ends)), pa.array(sizes), content]
        yield pa.RecordBatch.from_arrays(columns, ["key", "name", "n_shingles", "content"])


@F.pandas_udf(BooleanType())
def alike(one: pd.Series, other: pd.Series, sizes: pd.Series) -> pd.Series:
    """Whether two sets of this total size can be similar by their sketches."""
    rows = (_folded([a, b]) for a, b in zip(one, other))
    difference = np.array([np.abs(a - b).sum() for a, b in rows], dtype=np.int64)
    return pd.Series(_near(difference, sizes.to_numpy()), dtype=bool)


@F.pandas_udf(BooleanType())
def similar(one: pd.Series, other: pd.Series) -> pd.Series:
    """Whether two packed shingle sets have the common share that links documents."""

    def linked(a: bytes, b: bytes) -> bool:
        both = np.concatenate([np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= SIMILAR * (len(both) - common)

    return pd.Series([linked(a, b) for a, b in zip(one, other)], dtype=bool)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    one, other = (sets.select(F.col("name").alias(c), F.col("content").alias(f"{c}_set")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").where(similar("a_set", "b_set")).select("a", "b")


_MEMBERS = "array<struct<name:bigint,part:bigint,n:bigint,sketch:binary>>"


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a group's sets that lie in different parts and can be similar by their sketches.

    ``members`` has group, name, part, n and sketch.  Groups are compared in cells of two blocks each, so
    that a task holds a bounded number of sets.
    """
    block = F.pmod(F.xxhash64("name"), "blocks")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    cells = (
        members.join(sizes, "group")
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.struct(F.least("own", "other"), F.greatest("own", "other")))
        .groupBy("group", "cell")
        .agg(F.collect_list(F.struct("name", "part", "n", "sketch")).cast(_MEMBERS).alias("sets"))
        .where(F.size("sets") > 1)
        .select("sets")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), dtype=np.int64)]
            column = batch.column(0)
            flat = column.flatten()
            name, part, n, sketch = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            ends = np.r_[0, np.cumsum(column.value_lengths().to_numpy())]
            for a, b in zip(ends, ends[1:]):
                rows, size = _folded(sketch[a:b].tolist()), n[a:b]
                for i in range(b - a):
                    near = _near(np.abs(rows - rows[i]).sum(axis=1), size + size[i]) & (part[a:b] != part[a + i])
                    other = name[a:b][near]
                    found.append(np.column_stack([np.minimum(other, name[a + i]), np.maximum(other, name[a + i])]))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return cells.mapInArrow(compare, "a bigint, b bigint").distinct()


def _spokes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each group's hub with its other members, as far as their sketches allow similarity.

    The hub is the group's set that lies in the most groups.  As this order holds for all groups, those of
    one cluster of near copies have few different hubs, and the pairs grow with the number of sets.
    """
    hubs = members.join(sets.select("name", "degree"), "name").groupBy("group")
    hubs = hubs.agg(F.max(F.struct("degree", "name"))["name"].alias("hub"))
    pairs = members.join(hubs, "group").where("name <> hub")
    pairs = pairs.select(F.least("name", "hub").alias("a"), F.greatest("name", "hub").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(*(F.col(c).alias(f"{end}_{c}" if c != "name" else end) for c in ("name", "n", "sketch"))), end)
    return pairs.where(alike("a_sketch", "b_sketch", F.col("a_n") + F.col("b_n"))).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with n_shingles and component_id, the smallest doc_id of the document's group.

    Two documents link when at least 80 % of the 5-word shingles of either are common to both; groups are
    what links reach.  Words are runs without white space, A-Z lower-cased; a text of fewer words is one
    shingle.  Null texts and texts without words have no shingles and link with nothing.  Rows without
    doc_id stand for themselves, with a null component_id.  Existing columns of these names are replaced.
    """
    documents = documents.drop("n_shingles", "component_id")
    scratch = Scratch(documents.sparkSession, "jaccard")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    texts = documents.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("string"))
    blocks = texts.select("text").mapInArrow(lambda batches: _ship(batches, buckets), "bucket bigint, block binary")
    groups = blocks.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_meet, "members array<bigint>")
    groups = scratch.save(groups.withColumn("group", F.xxhash64("members")).dropDuplicates(["group"]))

    kinds = "key bigint, name bigint, n_shingles bigint, content binary"
    named = scratch.save(texts.mapInArrow(lambda batches: _named_sets(batches, False), kinds))
    members = groups.select("group", F.explode("members").alias("name"))
    wanted = members.groupBy("name").agg(F.count("*").alias("degree"))
    first = named.where("n_shingles > 0").groupBy("name").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("content").alias("sketch")
    )
    first = scratch.save(first.join(wanted, "name"))

    # First each set is compared with its groups' hubs, which joins most of what is similar.
    spokes = scratch.save(_spokes(members, first))
    chosen = texts.join(first.select("key"), "key", "left_semi")
    sets = chosen.mapInArrow(lambda batches: _named_sets(batches, True), kinds)
    sets = scratch.save(sets.select("name", "content").dropDuplicates(["name"]))
    links = scratch.save(_links(spokes, sets))
    joined = connected_components(links, scratch)
    # Then all candidates that are still apart are compared.
    apart = members.join(first.select("name", "n", "sketch"), "name").join(joined.withColumnRenamed("node", "name"), "name", "left")
    apart = apart.withColumn("part", F.coalesce("component", "name"))
    mixed = apart.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"))
    mixed = mixed.where("low < high AND sets > 2").select("group")
    rest = _candidates(apart.join(mixed, "group", "left_semi"))
    rest = scratch.save(rest.join(spokes, ["a", "b"], "left_anti"))
    more = scratch.save(_links(rest, sets))
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more), scratch)

    joined = joined.withColumnRenamed("node", "name")
    grouped = named.where("n_shingles > 0").groupBy("name").agg(F.min("key").alias("key")).join(joined, "name", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "name"))
    smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    grouped = grouped.join(smallest, "component").select("name", "component_id")
    result = named.where("key IS NOT NULL").join(grouped, "name", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    result = result.select("key", "n_shingles", component.alias("component_id")).dropDuplicates(["key"])
    return documents.join(result.withColumnRenamed("key", "doc_id"), "doc_id", "left")
