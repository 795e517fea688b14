"""Properties on generated inputs: resolution ignores order and repeats; capture round-trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow import schemas
from ledgerflow.operators import versions

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

events = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 3), st.booleans(), st.sampled_from(["funded", "fundraising", ""])),
    min_size=1, max_size=25,
)


def build_log(evts):
    rows = []
    for seq, (key, version, deleted, status) in enumerate(evts):
        posted = EPOCH if deleted else T0
        rows.append((key, "" if deleted else f"n{key}", "" if deleted else status, 0.0 if deleted else float(seq),
                     0.0 if deleted else 100.0, "", "", "", "", posted, posted, "d" if deleted else "u",
                     int(deleted), 1_000 + version, seq))
    return rows


def brute_force_current(rows):
    best = {}
    for r in rows:
        if r[0] not in best or (r[13], r[14]) > (best[r[0]][13], best[r[0]][14]):
            best[r[0]] = r
    return sorted((r[0], r[2], r[3]) for r in best.values() if r[12] == 0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evts=events, data=st.data())
def test_resolution_ignores_order_and_repeats(spark, evts, data):
    rows = build_log(evts)
    shuffled = data.draw(st.permutations(rows + rows[: len(rows) // 2]))
    log = spark.createDataFrame(shuffled, schemas.CHANGE_LOG)
    got = sorted((r["id"], r["status"], r["funded_amount"]) for r in versions.current_loans(log).collect())
    assert got == brute_force_current(rows)
    compacted = versions.compact_change_log(log)
    assert sorted(map(tuple, versions.current_loans(compacted).collect())) == sorted(
        map(tuple, versions.current_loans(log).collect()))


snapshots = st.dictionaries(st.integers(0, 6), st.sampled_from(["a", "b", None]), max_size=6)
