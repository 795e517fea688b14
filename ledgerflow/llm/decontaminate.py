"""Find and remove benchmark passages in training documents.

The benchmark items, as word sequences, form a generalised suffix automaton.  Documents are streamed
through it; wherever the longest match reaches a full window, the window's words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_columns import unused_name, with_struct
from ledgerflow.llm.automaton import SuffixAutomaton, lower_ascii, words_of
from ledgerflow.llm.scratch import Scratch

WINDOW_WORDS = 10
# Characters of benchmark text whose automaton one task holds; a larger benchmark takes more passes.
BLOCK_CHARS = 2_000_000
HITS = "struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<string>>"

_WORD_SPAN = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


class ItemMatcher:
    """All windows of a set of items: runs of ``window`` words, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str, list[str]]], window: int = WINDOW_WORDS):
        self.window = window
        self.automaton = SuffixAutomaton()
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            self.automaton.add(words)
        states, link, length = len(self.automaton.link), self.automaton.link, self.automaton.length
        self.owner = list(range(states))  # the state that holds the last `window` words of a run
        self.whole: list[list[tuple[int, str]]] = [[] for _ in range(states)]
        for state in sorted(range(1, states), key=length.__getitem__):
            if length[link[state]] >= window:
                self.owner[state] = self.owner[link[state]]
        self.items: dict[int, set[str]] = {}
        for item, words in items:
            for at, state, matched in self.automaton.walk(words):
                if matched >= window:
                    self.items.setdefault(self.owner[state], set()).add(item)
                elif at == len(words) - 1 and len(words) < window:
                    self.whole[state].append((len(words), item))
        for state in sorted(range(1, states), key=length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[link[state]]
        self.shortest = min([window, *(len(words) for _, words in items)])

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges (end exclusive, merged, in order) and the items that hit them."""
        ranges: list[tuple[int, int]] = []
        found: set[str] = set()
        for at, state, matched in self.automaton.walk(words, self.shortest):
            if matched >= self.window:
                ranges.append((at + 1 - self.window, at + 1))
                found |= self.items[self.owner[state]]
            for size, item in self.whole[state]:
                if size <= matched:
                    ranges.append((at + 1 - size, at + 1))
                    found.add(item)
        return merged(ranges), found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of ranges as disjoint ranges in order; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, list[str]]]]:
    """The items as (id, words), in blocks whose text has a bounded size on average."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
        yield [(row.item_id, words_of(row.text)) for row in part.toLocalIterator()]


def find_benchmark_hits(
    documents: DataFrame,
    items: DataFrame,
    into: str = "benchmark",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` with a struct column of what each text shares with the benchmark ``items``.

    ``into`` gets n_words, hits (word ranges, end exclusive, disjoint, in order) and items (sorted ids
    of the items that hit).  A null or empty text has no words and no hits; items without id or words
    match nothing; equal items are all reported.  An existing column named ``into`` is replaced.
    """
    session, out = documents.sparkSession, documents.drop(into)
    scratch, written = Scratch(session, "benchmark"), None
    for number, block in enumerate(item_blocks(items, block_chars)):
        if number:
            # Written between blocks, so that a task never holds the automata of several.
            before, written = written, scratch.save(out)
            out = written
            shared.unpersist()
            if before is not None:
                scratch.drop(before)
        shared = session.sparkContext.broadcast(block)

        def prepare(shared=shared):
            matcher = ItemMatcher(shared.value, window)
            return lambda texts: [_found(matcher, words_of(text)) for text in texts]

        name = unused_name(out, into)
        out = with_struct(out, name, HITS, "text", prepare)
        if number:
            out = out.withColumn(into, _joined(F.col(into), F.col(name))).drop(name)
    return out


def _found(matcher: ItemMatcher, words: list[str]) -> dict:
    hits, items = matcher.scan(words)
    hits = [{"start": start, "end": end} for start, end in hits]
    return {"n_words": len(words), "hits": hits, "items": sorted(items)}


def _joined(one: Column, other: Column) -> Column:
    """What two blocks of items found in the same text."""
    ranges = F.array_sort(F.concat(one["hits"], other["hits"]))
    start = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def put(done: Column, r: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        touches = (F.size(done) > 0) & (r["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(
            F.concat(done, F.array(r))
        )

    return F.struct(
        one["n_words"].alias("n_words"),
        F.aggregate(ranges, start, put).alias("hits"),
        F.array_sort(F.array_union(one["items"], other["items"])).alias("items"),
    )


def remove_benchmark_passages(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, drop_coverage: float = 0.5
) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them.

    A document goes when at least ``drop_coverage`` of its words are hit.  In the others a cut passage
    leaves one space, and ``n_chars``, where it exists, is counted anew.  Documents without hits, with
    null or with empty text stay as they are.  The columns stay those of ``documents``.
    """
    name = unused_name(documents, "benchmark_passages")
    found = find_benchmark_hits(documents, items, name, window)
    hits = F.col(name)["hits"]
    covered = F.aggregate(hits, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    found = found.where((F.size(hits) == 0) | (covered < F.lit(drop_coverage) * F.col(name)["n_words"]))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([cut_words(*pair) for pair in zip(texts, ranges)], dtype=object)

    out = found.withColumn("text", F.when(F.size(hits) > 0, cut("text", hits)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        n_chars = F.when(F.size(hits) > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def cut_words(text: str, ranges) -> str:
    """The text without the given word ranges."""
    if text is None or not len(ranges):
        return text
    spans = [match.span() for match in _WORD_SPAN.finditer(lower_ascii(text))]
    kept, at = [], 0
    for r in ranges:
        kept.append(text[at : spans[r["start"]][0]].rstrip())
        at = spans[r["end"] - 1][1]
    return " ".join(part for part in [*kept, text[at:].lstrip()] if part)
