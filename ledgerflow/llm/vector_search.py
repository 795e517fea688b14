"""Exact top-k inner-product search over blocks of vectors.

Vectors are stored in blocks of neighbouring ids with the smallest and largest value of every component.
For a query these give a bound on any score in the block.  The blocks with the highest bounds are scored
first; later only blocks whose bound reaches the k-th best score so far are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import Scratch

BLOCK_ROWS = 2048
QUERY_ROWS = 256
# Blocks scored for each query before the others are pruned.
FIRST_BLOCKS = 1
SCALE = 1024

_BLOCK = "block bigint, ids binary, vectors binary, low binary, high binary"
_TOP = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """id and floor(scale * x) of every component; drops rows with a null or non-finite component."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")))
    return embeddings.where(x.isNotNull() & finite & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))


def to_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors in blocks of at most ``rows`` neighbouring ids, with the range of every component.

    Only vectors of one length meet in a block.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(ids: list, vectors: list) -> tuple:
            table = np.array(vectors, dtype=np.int64).reshape(len(vectors), -1)
            parts = np.array(ids, dtype=np.int64), table, table.min(axis=0), table.max(axis=0)
            return 0, *(part.tobytes() for part in parts)

        columns, ids, vectors = ["block", "ids", "vectors", "low", "high"], [], []
        for frame in frames:
            out = []
            for key, vector in zip(frame["vec_id"], frame["vector"]):
                if ids and (len(ids) == rows or len(vector) != len(vectors[0])):
                    out.append(block(ids, vectors))
                    ids, vectors = [], []
                ids.append(key)
                vectors.append(vector)
            yield pd.DataFrame(out, columns=columns)
        if ids:
            yield pd.DataFrame([block(ids, vectors)], columns=columns)

    order = [F.size("vector"), F.col("vec_id")]
    blocks = vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, _BLOCK)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _table(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.int64).reshape(rows, -1)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of each query: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    starts = np.flatnonzero(np.r_[True, queries[1:] != queries[:-1]]) if len(queries) else np.array([], dtype=int)
    rank = np.arange(len(queries)) - np.repeat(starts, np.diff(np.r_[starts, len(queries)]))
    keep = rank < k
    return pd.DataFrame({"query_id": queries[keep], "vec_id": ids[keep], "score": scores[keep]})


def _score(pairs: DataFrame, k: int) -> DataFrame:
    """The k best candidates within each (query block, vector block) pair, for the queries it names."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                asked, ids = np.frombuffer(row.asked, dtype=np.int64), np.frombuffer(row.ids, dtype=np.int64)
                queries = _table(row.q_vectors, len(asked))
                vectors = _table(row.vectors, len(ids))
                # Products below 2**53 are exact in doubles, which multiply much faster.
                small = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
                scores = queries @ vectors.T if small >= 2**53 else (queries.astype(float) @ vectors.T.astype(float))
                scores = scores.astype(np.int64)
                # A query's own rows, however often it is repeated, must take none of the k places.
                scores[asked[:, None] == ids] = np.iinfo(np.int64).min
                if len(ids) > k:  # ties with the k-th stay
                    least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                    q, v = np.nonzero(scores >= least[:, None])
                else:
                    q, v = (part.ravel() for part in np.indices(scores.shape))
                other = asked[q] != ids[v]
                q, v = q[other], v[other]
                yield _best(asked[q], ids[v], scores[q, v], k)

    return pairs.select("asked", "q_vectors", "ids", "vectors").mapInPandas(run, _TOP)


def _rank(scores: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query, merged from partial results."""
    entry = F.struct((-F.col("score")).alias("below"), F.col("vec_id"))
    best = scores.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.below")).alias("score"),
    )


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """For every row that ``is_query`` selects, the k other rows with the highest integer inner product.

    ``embeddings`` has vec_id and embedding.  Components become floor(scale * x).  Rows with a null id, a
    null vector or a null or non-finite component take no part, and only vectors of equal length are
    compared.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and a query
    with fewer than k candidates gets them all.
    """
    scratch = Scratch(embeddings.sparkSession, "top-k")
    vectors = whole_vectors(embeddings, scale)
    blocks = scratch.save(to_blocks(vectors, BLOCK_ROWS))
    queries = scratch.save(to_blocks(vectors.where(is_query).dropDuplicates(["vec_id"]), QUERY_ROWS))
    queries = queries.select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_all"))
    bounds = blocks.select("block", "low", "high")

    def choose(least: bool):
        """Queries that each block is scored for: by highest bound, or by the score to reach."""

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for row in frame.itertuples(index=False):
                    ids = np.frombuffer(row.q_ids, dtype=np.int64)
                    table, low, high = _table(row.q_all, len(ids)), _table(row.low, 1)[0], _table(row.high, 1)[0]
                    if table.shape[1] != len(low):
                        continue
                    bound = np.maximum(table * low, table * high).sum(axis=1)
                    if least:
                        done = np.frombuffer(row.first, dtype=np.int64) == row.block
                        chosen = (bound >= np.frombuffer(row.least, dtype=np.int64)) & ~done
                        if chosen.any():
                            rows.append((row.block, ids[chosen].tobytes(), table[chosen].tobytes()))
                    else:
                        rows.append((row.q_block, row.block, bound.tobytes()))
                columns = ["block", "asked", "q_vectors"] if least else ["q_block", "block", "bound"]
                yield pd.DataFrame(rows, columns=columns)

        return run

    # Every block of queries meets the bounds of every block of vectors, never the vectors themselves.
    bound = queries.crossJoin(bounds).mapInPandas(choose(False), "q_block bigint, block bigint, bound binary")
    first = scratch.save(_first_blocks(queries, bound))
    asked = first.select(F.explode("chosen").alias("c")).select("c.*")
    begun = scratch.save(_score(asked.join(blocks, "block"), k))
    least = begun.groupBy("query_id").agg(F.array_sort(F.collect_list(-F.col("score"))).alias("s"))
    least = least.select("query_id", (-F.get("s", F.lit(k - 1))).alias("least"))
    reach = first.select("q_block", "q_ids", "q_all", F.posexplode("ids").alias("at", "query_id"), "first")
    reach = reach.join(least, "query_id", "left").groupBy("q_block").agg(
        F.first("q_ids").alias("q_ids"),
        F.first("q_all").alias("q_all"),
        F.first("first").alias("first"),
        F.array_sort(F.collect_list(F.struct("at", "least"))).alias("reach"),
    )
    reach = scratch.save(_with_least(reach))
    rest = reach.crossJoin(bounds).mapInPandas(choose(True), "block bigint, asked binary, q_vectors binary")
    return _rank(begun.unionByName(_score(rest.join(blocks, "block"), k)), k)


def _first_blocks(queries: DataFrame, bound: DataFrame) -> DataFrame:
    """Per block of queries: each query's block of highest bound, and the queries by such block."""
    gathered = bound.groupBy("q_block").applyInPandas(_highest, "q_block bigint, first binary")

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                ids, first = (np.frombuffer(part, dtype=np.int64) for part in (row.q_ids, row.first))
                table = _table(row.q_all, len(ids))
                chosen = [
                    {"block": int(b), "asked": ids[first == b].tobytes(), "q_vectors": table[first == b].tobytes()}
                    for b in np.unique(first)
                ]
                out.append((row.q_block, row.q_ids, row.q_all, row.first, ids.tolist(), chosen))
            yield pd.DataFrame(out, columns=["q_block", "q_ids", "q_all", "first", "ids", "chosen"])

    return queries.join(gathered, "q_block").mapInPandas(
        split,
        "q_block bigint, q_ids binary, q_all binary, first binary, ids array<bigint>, "
        "chosen array<struct<block:bigint,asked:binary,q_vectors:binary>>",
    )


def _highest(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("block")
    bound = np.array([np.frombuffer(b, dtype=np.int64) for b in frame["bound"]])
    first = frame["block"].to_numpy()[bound.argmax(axis=0)]
    return pd.DataFrame({"q_block": [frame["q_block"].iloc[0]], "first": [first.astype(np.int64).tobytes()]})


def _with_least(reach: DataFrame) -> DataFrame:
    """Pack the scores to reach, in query order; a query with fewer than k scores takes every block."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest = np.iinfo(np.int64).min
        for frame in frames:
            least = [
                np.array([lowest if r["least"] is None else r["least"] for r in rows], dtype=np.int64).tobytes()
                for rows in frame["reach"]
            ]
            yield frame.drop(columns="reach").assign(least=least)

    return reach.mapInPandas(run, "q_block bigint, q_ids binary, q_all binary, first binary, least binary")
