"""Streams over several landed files, stopped and restarted, equal their batch queries."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from ledgerflow.plans.storage import TableStore
from ledgerflow.streaming import state as live_state
from ledgerflow.streaming.offsets import StoredOffsets

STATIC = ["change_log", "alert_rules", "source_loans"]


def land(src: str, dst: str, table: str, order: str, parts: int, upto: int | None = None) -> None:
    """Write a table as `parts` files in `order`; only the first `upto` files land now."""
    data = pq.read_table(f"{src}/{table}.parquet")
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    os.makedirs(f"{dst}/{table}.parquet", exist_ok=True)
    step = -(-data.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = f"{dst}/{table}.parquet/part-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(data.slice(i * step, step), path)
            # Arrival order is modification time; make it follow the time order.
            os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


@pytest.fixture()
def landing(tmp_path, odd):
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    for t in STATIC:
        os.symlink(f"{odd}/{t}.parquet", f"{dst}/{t}.parquet")
    return dst


def _events(spark, rows):
    """Made-up loans: (id, arrival version, funded amount, deleted)."""
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    columns = ("id bigint, _version bigint, funded_amount double, is_deleted int, seq bigint, name string, status string, "
               "loan_amount double, activity string, sector string, country string, town string, posted_date timestamp, "
               "source_updated_at timestamp, _op string")
    full = [(i, v, f, d, v, "n", "funded", 100.0, "a", "Food", "Kenya", "t", at, at, "u") for i, v, f, d in rows]
    return live_state.log_events(spark.createDataFrame(full, columns))


def test_live_state_writes_only_what_a_batch_changed(spark, tmp_path):
    live = live_state.LiveLoanState(TableStore(spark, str(tmp_path)), buckets=4, fold_after=3)
    live.initialize(_events(spark, [(i, 10, 1.0, 0) for i in range(200)]))
    # One newer row, one older than the stored one, one delete and one new loan.
    live.apply(_events(spark, [(1, 20, 5.0, 0), (2, 5, 9.0, 0), (3, 20, 0.0, 1), (900, 20, 7.0, 0)]), 0)
    written = spark.read.parquet(f"{tmp_path}/loan_state_changes")
    assert sorted(row["id"] for row in written.collect()) == [1, 3, 900]
    assert live_state.kpis_from_totals(live.totals()).first()["total_funded"] == 198 * 1.0 + 5.0 + 7.0
    live.apply(_events(spark, [(3, 15, 4.0, 0)]), 1)  # older than the delete: the loan stays deleted
    live.apply(_events(spark, [(1, 30, 6.0, 0)]), 1)  # a batch id already applied
    state = {row["id"]: row for row in live_state.live_rows(live.state()).collect()}
    assert len(state) == 200 and 3 not in state and state[1]["funded_amount"] == 5.0


def test_live_state_stays_the_same_when_changes_are_folded(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    live = live_state.LiveLoanState(store, buckets=4, fold_after=2)
    live.initialize(_events(spark, [(i, 10, 1.0, 0) for i in range(20)]))
    live.apply(_events(spark, [(1, 20, 5.0, 0)]), 0)
    live.apply(_events(spark, [(2, 20, 6.0, 0), (1, 21, 0.0, 1)]), 1)
    assert store.read("loan_state_changes", part_col="batch").count() == 0
    live.apply(_events(spark, [(4, 30, 7.0, 0)]), 2)
    funded = {row["id"]: row["funded_amount"] for row in live_state.live_rows(live.state()).collect()}
    assert funded == {i: 1.0 for i in range(20) if i != 1} | {2: 6.0, 4: 7.0}
    assert live_state.kpis_from_totals(live.totals()).first()["total_funded"] == sum(funded.values())


def test_a_batch_looks_up_offsets_of_its_own_partitions_only(spark, tmp_path):
    def keys(partition: int, offsets: range):
        return spark.createDataFrame([("loans", partition, o) for o in offsets], "topic string, partition_id int, msg_offset bigint")

    stored = StoredOffsets(spark, str(tmp_path / "offsets"), block_offsets=100)
    assert stored.near(keys(0, range(3))).count() == 0
    stored.add(keys(0, range(0, 1000)), 0)
    stored.add(keys(1, range(0, 50)), 1)
    assert stored.near(keys(1, range(40, 60))).count() == 50
    near = stored.near(keys(0, range(250, 260)))
    assert near.count() == 100 and len({os.path.dirname(f) for f in near.inputFiles()}) == 1
