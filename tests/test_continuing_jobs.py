"""Jobs that take in new rows on top of stored tables: fetches, repairs, marts and streams (made-up rows)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import drift, models
from ledgerflow.plans import jobs
from ledgerflow.plans.feature_updates import FeatureMart
from ledgerflow.plans.storage import TableStore
from ledgerflow.streaming.state import live_rows, log_events, merge_events, stream_events
from tests.conftest import assert_same_rows
from tests.test_refreshes import DAY, tables


def files_below(path: str) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_feature_mart_rewrites_only_the_months_of_changed_loans(spark, tmp_path):
    def row(loan_id, month, funded, version, deleted=0):
        posted = dt.datetime(2025, month, 9, tzinfo=dt.timezone.utc)
        return (loan_id, "n", "funded", funded, 100.0, "a", "Food", "Kenya", "t", posted, DAY, "u", deleted, version, loan_id)

    log = spark.createDataFrame([row(i, 1 + i % 6, 10.0, 1000) for i in range(1, 31)], schemas.CHANGE_LOG)
    # Loan 6 moves from January to March, 7 goes, 8 changes within March, 9 loses to its stored version.
    changes = [row(6, 3, 10.0, 2000), (7, "", "", 0.0, 0.0, "", "", "", "", dt.datetime(1970, 1, 1), DAY, "d", 1, 2000, 0), row(8, 3, 50.0, 2000), row(9, 5, 99.0, 500)]
    changes = spark.createDataFrame(changes, schemas.CHANGE_LOG).withColumns(
        {"broker_ts": F.timestamp_seconds("_version"), "partition_id": F.lit(0), "msg_offset": F.col("id")}
    )
    store = TableStore(spark, str(tmp_path))
    mart = FeatureMart(store, log, jobs.AS_OF)
    mart.build()
    before = files_below(store.path(mart.name))
    assert mart.apply(stream_events(changes)) == [202501, 202502, 202503]
    added = files_below(store.path(mart.name)) - before
    assert before <= files_below(store.path(mart.name)) and {f.split("posted_yyyymm=")[1][:6] for f in added} == {"202501", "202502", "202503"}
    fresh = live_rows(merge_events(log_events(log), stream_events(changes)))
    expected = models.loan_feature_mart(models.enrich_loans(models.stage_loans(fresh)), jobs.AS_OF).collect()
    assert_same_rows(mart.rows().collect(), expected)
    assert len(expected) == 29 and mart.apply(stream_events(changes)) == []


def test_incremental_mart_equals_a_full_rebuild(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    state = jobs.merge_changes_into_state(spark, odd, store).where("is_deleted = 0")
    expected = models.loan_feature_mart(models.enrich_loans(models.stage_loans(state)), jobs.AS_OF).collect()
    assert_same_rows(jobs.incremental_feature_mart(spark, odd, store=store).collect(), expected)


def test_drift_names_every_type_and_verdict(spark):
    documents = ['{"id": 1, "name": "x", "new": [1], "flag": true, "a b": {}}', '{"id": "1", "name": null, "new": 2.5}', '{"flag": null}']
    objects = spark.createDataFrame([(d,) for d in documents], "text string").select(F.try_parse_json("text").alias("object"))
    found = drift.schema_drift(objects, "s", {"id": "number", "name": "string", "town": "string"}).collect()
    assert {tuple(r)[1:] for r in found} == {
        ("id", "number", 1, "ok"), ("id", "string", 1, "wrong_type"), ("id", "missing", 1, "missing"),
        ("name", "string", 1, "ok"), ("name", "null", 1, "ok"), ("name", "missing", 1, "missing"), ("town", "missing", 3, "missing"),
        ("new", "array", 1, "unread"), ("new", "number", 1, "unread"), ("flag", "boolean", 1, "unread"), ("flag", "null", 1, "unread"),
        ("a b", "object", 1, "unread"),
    }
