"""Hard-negative mining on made-up vectors, against all pairs."""

from __future__ import annotations

import random

import pytest
from ledgerflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def mined(rows: list[tuple], n: int, k: int) -> list[tuple]:
    """All hard negatives, by scoring every pair."""
    whole = [(i, label, [int(4 * x // 1) for x in v]) for i, label, v, _ in rows]
    out = []
    for i, label, v in whole:
        if i % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for below, j, _ in [s for s in scores if s[2] == label][:n]:
            fits = [(b, m) for b, m, other in scores if other != label and -30 * below <= -100 * b <= -90 * below]
            out += [(i, j, rank + 1, m, -below, -b) for rank, (b, m) in enumerate(fits[:k])]
    return sorted(out)


@pytest.mark.parametrize("anchors_per_pass", [7, 1000])
def test_windows_share_their_slots(spark, anchors_per_pass):
    rng = random.Random(13)
    rows = [(i, rng.randint(0, 3), [rng.randint(-8, 12) / 4 for _ in range(3)], "clash") for i in range(300)]
    unfit = [(1000, None, [1.0] * 3, ""), (1010, 1, None, ""), (1020, 1, [1.0, None, 1.0], ""), (1030, 1, [float("inf")] * 3, ""),
             (None, 1, [1.0] * 3, ""), (1040, 1, [9.0], "")]
    table = spark.createDataFrame(rows + unfit, SCHEMA)
    found = mine_hard_negatives(table, table["vec_id"] % 10 == 0, positives=4, k=5, scale=4, anchors_per_pass=anchors_per_pass)
    assert sorted(map(tuple, found.collect())) == mined(rows, 4, 5)


def test_repeated_rows_count_as_stored_and_an_anchor_asks_once(spark):
    rows = [(0, 1, [4.0], "")] * 3 + [(1, 1, [4.0], "")] + [(2, 2, [3.0], "")] * 2 + [(3, 2, [3.9], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, table["vec_id"] == 0, scale=1).collect()
    # 3.9 becomes 3 as well, so that all three tie and follow by id.
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 16, 12), (0, 1, 2, 2, 16, 12), (0, 1, 3, 3, 16, 12)]


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(table, table["vec_id"] % 10 == 0).collect() == []
