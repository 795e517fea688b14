"""Rebuild conversations from event logs and format them for training.

A conversation arrives as events: pieces of streamed text, edits and regenerated answers.  Events are
folded into final messages, and each message is rendered with markers that its text cannot imitate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: conv_id, message, role, text.

    ``events`` has conv_id, message (its place in the conversation), seq, kind, role and text.  By seq,
    ``delta`` appends to the message's text, ``edit`` replaces the text, and ``regenerate`` starts it
    anew; what came before either is dropped.  Ties in seq are ordered by text, a null text is empty,
    the role is the last one given, and rows of other kinds are ignored.  A null message number comes
    first in its conversation.
    """
    kept = events.where(F.col("kind").isin("delta", "edit", "regenerate"))
    piece = F.struct(
        F.col("seq"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        (F.col("kind") != "delta").alias("anew"),
        F.col("role"),
    )
    pieces = F.array_sort(F.collect_list(piece))
    begins = F.transform("pieces", lambda p, i: F.when(p["anew"], i + 1).otherwise(F.lit(1)))
    valid = F.expr("slice(pieces, _first, size(pieces))")
    return (
        kept.groupBy("conv_id", "message")
        .agg(pieces.alias("pieces"))
        .withColumn("_first", F.array_max(begins))
        .select(
            "conv_id",
            "message",
            F.get(F.reverse(F.filter("pieces", lambda p: p["role"].isNotNull())), F.lit(0))["role"].alias("role"),
            F.array_join(F.transform(valid, lambda p: p["text"]), "").alias("text"),
        )
    )


def escape(text: Column) -> Column:
    """Make every marker in a text harmless, reversibly: one backslash more between < and |."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def render(messages: DataFrame) -> DataFrame:
    """``messages`` with ``formatted``: turn marker, role, text marker, text, end marker.

    A conversation's training text is the concatenation of its messages by number.  A null role or text
    is empty.  Roles and texts are escaped, so that ``read_back`` returns them exactly.
    """
    role, text = (escape(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    return messages.withColumn("formatted", F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END)))


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every message in formatted text."""
    for part in formatted.split(END)[:-1]:
        role, _, text = part.removeprefix(TURN).partition(TEXT)
        yield unescape(role), unescape(text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    if "<\\" not in text:
        return text
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def conversation_digests(
    rendered: DataFrame, learned_role: str = "assistant", order: Sequence[str] = ("message", "role", "text")
) -> DataFrame:
    """Per conversation, what its formatted text holds when it is read back.

    Gives n_turns, a digest of all roles and texts, length and digest of the text that the loss is taken
    on, and formatted_chars.  Messages stream through in order, so a conversation of any length takes
    constant memory.  ``order`` names the columns that order a conversation's messages.
    """
    kind = rendered.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, key = None, None

        def row():
            n, turns, chars, loss, size = state
            return key, n, turns.hexdigest(), chars, loss.hexdigest(), size

        for frame in frames:
            rows = []
            for conv, formatted in zip(frame["conv_id"].tolist(), frame["formatted"]):
                if state is None or conv != key:
                    if state is not None:
                        rows.append(row())
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_back(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    if role == learned_role:
                        state[2] += len(text)
                        state[3].update(text.encode())
                state[4] += len(formatted)
            yield pd.DataFrame(rows, columns=columns)
        if state is not None:
            yield pd.DataFrame([row()], columns=columns)

    ordered = (
        rendered.where("conv_id IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *order)
        .select("conv_id", "formatted")
    )
    return ordered.mapInPandas(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
