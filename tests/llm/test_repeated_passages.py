"""Removal of repeated passages on made-up texts, against a search over all windows."""

from __future__ import annotations

import random

from ledgerflow.llm.repeated_passages import WINDOW, find_repeated_passages, remaining_words

SCHEMA = "doc_id long, text string, id string, place string"


def kept_words(texts: list[str | None]) -> list[tuple[int, str]]:
    """Words and what stays of every text, in the order of the corpus."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            if window in seen:
                covered[at : at + WINDOW] = [True] * WINDOW
            seen.add(window)
        out.append((len(words), b" ".join(w for w, c in zip(words, covered) if not c).decode()))
    return out


def found_in(spark, rows: list[tuple]) -> dict[int | None, tuple[int, str]]:
    documents = spark.createDataFrame(rows, SCHEMA)
    found = find_repeated_passages(documents)
    assert found.columns == [*documents.columns, "repeats"]
    rest = found.select("doc_id", remaining_words(found["text"], found["repeats"]).alias("r")).collect()
    return {r["doc_id"]: (r["r"]["n_words"], r["r"]["kept"]) for r in rest}


def test_words_of_earlier_windows_go(spark):
    rng = random.Random(12)

    def prose(n: int) -> str:
        return "".join(rng.choice(["été", "a", "bb", "ccc", "d.", "\xa0e", "F"]) + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n))

    shared = [prose(n) for n in (19, 20, 21, 60, 400)]
    texts = [prose(rng.randint(0, 50)) + rng.choice(shared) + prose(rng.randint(0, 30)) for _ in range(150)]
    texts += [None, "", " \n ", "ha " * 50, "ha " * 19, shared[-1] * 3, "x" * 70_000 + " " + shared[3], prose(120_000) + shared[4]]
    texts += [shared[4].replace("\n", "  "), texts[3], texts[3]]
    rows = [(n, text, "clash", "clash") for n, text in enumerate(texts)]
    expected = dict(enumerate(kept_words(texts)))
    rng.shuffle(rows)
    assert found_in(spark, rows) == expected


def test_rows_without_id_come_last_and_stored_twice_count_once(spark):
    text = " ".join(map(str, range(30)))
    found = found_in(spark, [(None, "0 " + text, "", ""), (5, text, "", ""), (5, text, "", "")])
    assert found == {5: (30, text), None: (31, "0")}


def test_empty_table(spark):
    assert found_in(spark, []) == {}
