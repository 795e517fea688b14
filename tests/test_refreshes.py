"""Refreshes that continue from each other, against a plain replay of their rules (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import jobs
from ledgerflow.plans.refreshes import RefreshHistory, summary
from ledgerflow.plans.storage import TableStore

DAY = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def loan(loan_id, funded, amount=100, status="fundraising", **more):
    return {"id": loan_id, "name": "n", "status": status, "funded_amount": funded, "loan_amount": amount, **more}


def tables(spark, runs: dict[int, list[list[dict] | None]]):
    """Two stored loans, their log (one row stored twice) and one page per list of loans; None never answers."""
    loans = [(i, "n", "fundraising", 10, 100, "a", "s", "c", "t", DAY, DAY, DAY) for i in (1, 2)]
    log = [(i, "n", "fundraising", 10.0, 100.0, "a", "s", "c", "t", DAY, DAY, "r", 0, 1000, i) for i in (1, 2, 2)]
    pages = [
        (run * 100 + page, run, page, 100, "funded", 1, DAY, 200 if rows is not None else 500, json.dumps({"loans": rows}))
        for run, some in runs.items()
        for page, rows in enumerate([*some, []], 1)
    ]
    frames = (spark.createDataFrame(rows, schema) for rows, schema in
              ((loans, schemas.SOURCE_LOANS.replace("decimal(15,2)", "int")), (log, schemas.CHANGE_LOG), (pages, schemas.LOAN_API_PAGES)))
    source, change_log, api = frames
    return source.withColumns({c: F.col(c).cast("decimal(15,2)") for c in schemas.AMOUNT_FIELDS}), change_log, api


def test_each_refresh_starts_where_the_last_one_ended(spark, tmp_path):
    source, log, pages = tables(spark, {
        1: [[loan(1, 20), loan(7, 5)], [loan(7, 6, status="funded")]],
        2: [[loan(1, 99)], None],  # the second page never answers, so the run fails
        3: [[loan(7, 50), loan(8, 1, amount=-5), loan(None, 1)]],  # a negative amount fails a check
        5: [[loan(8, 2)]],
    })
    store = TableStore(spark, str(tmp_path))
    history = RefreshHistory(store, source, log)

    def run_all():
        for run in (1, 2, 3, 5):
            history.refresh(run, pages.where(F.col("run_id") == run), jobs.AS_OF)
        return [tuple(r) for r in summary(history).orderBy("run_id").collect()]

    expected = [
        (1, 1, 1, 4, 3, 36.0, 0, True),   # loans 1 and 7 now hold 20 and 6, loan 2 its 10
        (2, 0, 0, 4, 3, 36.0, 0, False),
        (3, 1, 1, 6, 4, 81.0, 1, False),
        (5, 0, 1, 7, 4, 82.0, 1, False),
    ]
    assert run_all() == expected
    commits = len(store._catalog_rows())
    assert run_all() == expected and len(store._catalog_rows()) == commits  # repeating changes nothing
    # Readers keep the marts of the last refresh that passed.
    assert store.read("sector_mart").agg(F.sum("total_funded_volume")).first()[0] == 36.0
    events = history.change_log().where("_op <> 'r'").orderBy("seq").collect()
    assert [(r["id"], r["_op"], r["funded_amount"]) for r in events] == [(1, "u", 20.0), (7, "c", 6.0), (7, "u", 50.0), (8, "c", 1.0), (8, "u", 2.0)]
    rejected = store.read("refresh_quarantine", part_col="run").collect()
    assert [(r["run_id"], r["position"], r["reject_reason"]) for r in rejected] == [(3, 2, "null_id")]


def test_a_stopped_refresh_leaves_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    source, log, pages = tables(spark, {1: [[loan(1, 20)]]})
    store = TableStore(spark, str(tmp_path))
    history = RefreshHistory(store, source, log)
    with monkeypatch.context() as broken:
        broken.setattr(store, "publish", lambda *staged: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            history.refresh(1, pages, jobs.AS_OF)
    assert history.last_run() is None and history.change_log().count() == 3
    history.refresh(1, pages, jobs.AS_OF)
    assert history.last_run()["updated"] == 1 and history.change_log().count() == 4


def test_a_second_refresh_keeps_the_events_of_the_first(spark, sf01, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = jobs.end_to_end_refresh(spark, sf01, store=store).collect()
    assert sorted(jobs.end_to_end_refresh(spark, sf01, store=store).collect()) == sorted(first)
    touched = jobs.keyed_upsert(spark, sf01).count()
    assert store.read("end_to_end_events", part_col="run").count() == touched > 0
