"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Each positive allows negatives between a lower and an upper share of its own score.  The upper limits of an
anchor's positives cut its scores into disjoint slots.  One pass over the rows keeps the best few of every
slot, first within each task and then over all.  A positive's negatives are the best of its own slot and all
slots below, so every row is scored once however many windows overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import Scratch

# Anchors that one pass over the rows serves; their vectors and results so far fit in every task.
ANCHORS = 20_000
# Anchors and rows whose scores are computed at once.
TILE = 1024
_LOWEST = np.iinfo(np.int64).min
_BEST = "anchor_id bigint, slot int, vec_id bigint, score bigint"


class Best:
    """The ``k`` best rows of every group so far: highest score first, then smallest id."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.least = np.full(groups, _LOWEST)  # a row must reach this score to count
        self.rows = tuple(np.array([], dtype=np.int64) for _ in range(3))

    def add(self, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        groups, ids, scores = (np.concatenate(pair) for pair in zip(self.rows, (groups, ids, scores)))
        order = np.lexsort((ids, -scores, groups))
        groups, ids, scores = groups[order], ids[order], scores[order]
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.array([], dtype=int)
        rank = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
        full = rank == self.k - 1
        self.least[groups[full]] = scores[full]
        self.rows = tuple(part[rank < self.k] for part in (groups, ids, scores))


class Anchors:
    """Anchors of one pass: ids, labels, vectors of equal length, and upper and lower limits per slot."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.ids, self.labels, self.vectors, self.upper, self.lower = ids, labels, vectors, upper, lower

    def parts(self, size: int) -> Iterator[Anchors]:
        for at in range(0, len(self.ids), size):
            yield Anchors(*(x[at : at + size] for x in (self.ids, self.labels, self.vectors, self.upper, self.lower)))

    def offer(self, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        """Score rows against the anchors and offer each pair to the slot of its score."""
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        # Products below 2**53 are exact in doubles, which multiply much faster.
        kind = np.int64 if largest >= 2**53 else np.float64
        scores = (self.vectors.astype(kind) @ vectors.T.astype(kind)).astype(np.int64)
        slot = np.zeros(scores.shape, dtype=np.int64) - 1
        for limit in self.upper.T:
            slot += scores <= limit[:, None]
        wanted = ((self.labels[:, None] == labels) == same_label) & (self.ids[:, None] != ids) & (slot >= 0)
        a, b = np.nonzero(wanted)
        slot, scores = slot[a, b], scores[a, b]
        group = a * self.upper.shape[1] + slot
        reached = (scores >= self.lower[a, slot]) & (scores >= best.least[group])
        best.add(group[reached], ids[b[reached]], scores[reached])


def _best_rows(rows: DataFrame, anchors: dict[int, tuple], same_label: bool, k: int) -> DataFrame:
    """The k best rows of every anchor and slot, combined within each task and then over all tasks.

    ``anchors`` gives the arrays of ``Anchors`` for every length of vectors.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {length: list(Anchors(*a).parts(TILE)) for length, a in shared.value.items()}
        best = {length: [Best(a.upper.size, k) for a in some] for length, some in parts.items()}
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(sizes):
                some = np.flatnonzero(sizes == length)
                vectors = batch.column(2).take(pa.array(some)).flatten().to_numpy(zero_copy_only=False)
                vectors = vectors.reshape(len(some), -1)
                for at in range(0, len(some), TILE):
                    tile = slice(at, at + TILE)
                    for part, found in zip(parts.get(int(length), []), best.get(int(length), [])):
                        part.offer(found, ids[some[tile]], labels[some[tile]], vectors[tile], same_label)
        for length, some in parts.items():
            for part, found in zip(some, best[length]):
                group, ids, scores = found.rows
                anchor, slot = np.divmod(group, part.upper.shape[1])
                columns = [part.ids[anchor], slot.astype(np.int32), ids, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, _BEST)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _limits(ids: np.ndarray, positives: pd.DataFrame, n: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper and lower score limits of every anchor's positives, by rank; without a window nothing fits."""
    upper, lower = np.full((len(ids), n), _LOWEST), np.full((len(ids), n), np.iinfo(np.int64).max)
    order = np.argsort(ids)
    at = order[np.searchsorted(ids[order], positives["anchor_id"].to_numpy())]
    score, rank = positives["positive_score"].to_numpy(), positives["positive_rank"].to_numpy() - 1
    # A negative score has no window: its lower limit lies above its upper one.
    some = score >= 0
    upper[at[some], rank[some]] = score[some] * high // 100
    lower[at[some], rank[some]] = -(-score[some] * low // 100)
    return upper, lower


def integer_vectors(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """vec_id, label, floor(scale * x) of every component, and whether the row is an anchor.

    Rows that lack an id, a label or any component are dropped.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    vector = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite
    return embeddings.where(known).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    k: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    anchors_per_pass: int = ANCHORS,
) -> DataFrame:
    """Hard negatives for every row of ``embeddings`` (vec_id, label, embedding) that ``is_anchor`` selects.

    Scores are inner products of floor(scale * x).  An anchor's positives are its ``positives`` best other
    rows of the same label.  Each positive gets the ``k`` best rows of other labels whose score lies between
    ``low`` and ``high`` percent of its own; higher scores come first, then smaller ids.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without id, label or vector, and those with a null or non-finite component, take no part.  Only
    vectors of equal length are compared.  A repeated row counts as often as it is stored, but rows with the
    anchor's own id never match it, and a repeated anchor asks once.  Extra columns are ignored.
    """
    scratch = Scratch(embeddings.sparkSession, "hard-negatives")
    rows = scratch.save(integer_vectors(embeddings, is_anchor, scale))
    asked = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = scratch.save(asked.select("vec_id", "row.label", "row.vector"))
    passes = max(1, -(-asked.count() // anchors_per_pass))
    mined = None
    for number in range(passes):
        # One pass's anchors have a bounded number; every task needs them all.
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toPandas()
        one_slot = np.full((len(some), 1), np.iinfo(np.int64).max), np.full((len(some), 1), _LOWEST)
        ids, labels, sizes = some["vec_id"].to_numpy(np.int64), some["label"].to_numpy(np.int64), some["vector"].map(len)

        def by_length(upper: np.ndarray, lower: np.ndarray) -> dict[int, tuple]:
            anchors = {}
            for length, group in some.groupby(sizes):
                at, vectors = group.index.to_numpy(), np.array(group["vector"].tolist(), dtype=np.int64)
                anchors[int(length)] = ids[at], labels[at], vectors.reshape(len(at), -1), upper[at], lower[at]
            return anchors

        near = _best_rows(rows, by_length(*one_slot), True, positives).select(
            "anchor_id", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        near = scratch.save(near)
        limits = _limits(ids, near.select("anchor_id", "positive_rank", "positive_score").toPandas(), positives, low, high)
        slots = _best_rows(rows, by_length(*limits), False, k)
        result = scratch.save(_merge_slots(near, slots, k, low))
        mined = result if mined is None else mined.unionByName(result)
    return mined


def _merge_slots(positives: DataFrame, slots: DataFrame, k: int, low: int) -> DataFrame:
    """Each positive's k best negatives from its own slot and those below, down to its lower limit."""
    entry = F.struct((-F.col("score")).alias("below"), "vec_id", "slot")
    held = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("held"))  # at most k a slot
    fits = F.filter(
        "held",
        lambda n: (n["slot"] >= F.col("positive_rank") - 1) & (-n["below"] * 100 >= F.col("positive_score") * low),
    )
    return (
        positives.join(held, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(fits, 1, k)).alias("at", "n"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).cast("int").alias("rank"),
            F.col("n.vec_id").alias("negative_id"),
            "positive_score",
            (-F.col("n.below")).alias("negative_score"),
        )
    )
