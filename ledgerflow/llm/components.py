"""Connected components of a graph, with DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of every node of ``edges`` (a, b): node, component (its smallest node).

    Each round, every node moves to its neighbour, or itself, that comes first in a random order; edges
    follow, and those inside one node disappear.  On average a fixed share of the nodes goes, so the
    rounds grow with the logarithm of the longest path, whatever the graph's shape.  Edges with a null end
    and loops are ignored; without edges the result is empty.
    """

    def label(name: str):
        return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("node")).alias(name)

    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(label("a"), label("b"))
    edges = scratch.save(edges.distinct())
    moves = []
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("x"), F.col("b").alias("y"))
        both = both.unionByName(edges.select(F.col("b").alias("x"), F.col("a").alias("y")))
        move = scratch.save(both.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("to")))
        moves.append(move)
        moved = edges
        for end in ("a", "b"):
            moved = moved.join(move.select(F.col("x").alias(end), F.col("to").alias(f"{end}_to")), end)
        moved = moved.where("a_to <> b_to").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        following = scratch.save(moved.distinct())
        scratch.drop(edges)
        edges = following
    if not moves:
        return edges.select(F.col("a.node").alias("node"), F.col("b.node").alias("component"))

    def follow(nodes: DataFrame, move: DataFrame) -> DataFrame:
        move = move.select(F.col("x").alias("to"), F.col("to").alias("next"))
        return nodes.join(move, "to", "left").select("node", F.coalesce("next", "to").alias("to"))

    nodes = reduce(follow, moves[1:], moves[0].select(F.col("x.node").alias("node"), "to"))
    nodes = scratch.save(nodes)
    smallest = nodes.groupBy("to").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "to").select("node", "component")
