"""Conversation repair on made-up conversations, against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from ledgerflow.llm.conversation_repair import audit_repairs, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, source string"
SOUND, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def faults_of(rows: list[tuple]) -> list[str]:
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, edits and digest of the best repair, found by trying edits in order of cost."""
    faults, heap, spent = faults_of(rows), [(0, "", 0, "", ())], {}
    best = None
    while heap:
        cost, edits, at, roles, kept = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        if spent.setdefault((at, roles[-1:]), cost) < cost:
            continue
        if at == len(rows) and SOUND.match(roles) and (best is None or edits < best[1]):
            best = cost, edits, kept
        ways = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles, kept))
            if faults[at] in ("", "truncated"):
                _, role, text = rows[at]
                extra = faults[at] == "truncated"
                ways += [(extra, "K", 1, role, text), *((2 + extra, "R", 1, new, text) for new in ("user", "assistant"))]
        for more, edit, step, role, text in ways:
            if BEGUN.match(roles + role[:1]):
                heapq.heappush(heap, (cost + more, edits + edit, at + step, roles + role[:1], kept + (f"{role}:{text}",)))
    return best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(11)
    conversations = {
        n: [(turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "No", " ", "a?", "b!", "c."]))
            for turn in sorted(rng.sample(range(12), rng.randint(1, 7)))]
        for n in range(120)
    }
    rows = [(n, *row, "made up") for n, some in conversations.items() for row in some]
    rng.shuffle(rows)
    found = audit_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"]) for r in found} == {
        n: cheapest(some) for n, some in conversations.items()
    }
    for r in found:
        faults, turns = faults_of(conversations[r["conv_id"]]), [turn for turn, *_ in conversations[r["conv_id"]]]
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == turns[-1] - turns[0] + 1 - len(turns)


def test_nulls_repeats_and_one_long_conversation(spark):
    # Made-up messages: no id, no role, no text, no turn, and one conversation that spans several batches.
    rows = [(None, 1, "user", "Hi.", ""), (None, 2, None, "Hello.", ""), (2**60, None, "user", None, ""), (2**60, 3, "assistant", "Yes.", "")]
    rows += [(1, n, "user" if n % 2 else "assistant", f"{n}.", "") for n in range(1, 25_001)] + [(1, 1, "user", "1.", "")]
    found = {r["conv_id"]: r for r in audit_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[None]["audit"], found[None]["cost"]) == ("KR", 2)
    assert (found[2**60]["audit"], found[2**60]["blank"], found[2**60]["illegal"], found[2**60]["gaps"]) == ("DIK", 1, 0, 0)
    assert found[1]["audit"] == "KD" + "K" * 24_999 and found[1]["duplicate"] == 1 and found[1]["illegal"] == 1


@pytest.mark.parametrize("rows", [[], [(7, 0, "system", "Be kind.", "")]])
def test_nothing_to_keep(spark, rows):
    found = audit_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r["conv_id"], r["audit"]) for r in found] == [(7, "D") for _ in rows]
