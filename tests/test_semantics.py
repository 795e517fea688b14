"""Edge cases of the pipeline's semantics on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import iso_weekday, micros_to_second, round_half_even
from ledgerflow.operators import  messages, models, monitor, versions

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def log_rows(spark, rows):
    """Change-log rows from (id, status, funded, loan, posted, _op, is_deleted, _version, seq)."""
    full = [
        (i, f"name{i}", st, f, l, "act", "Retail", "Kenya", "town", p, p, op, d, v, s)
        for i, st, f, l, p, op, d, v, s in rows
    ]
    return spark.createDataFrame(full, schemas.CHANGE_LOG)


EPOCH = ts(1970, 1, 1)


def test_same_second_versions_resolve_by_seq(spark):
    log = log_rows(spark, [
        (1, "fundraising", 10.0, 100.0, ts(2026, 5, 1), "c", 0, 1000, 5),
        (1, "funded", 100.0, 100.0, ts(2026, 5, 1), "u", 0, 1000, 6),
    ])
    [row] = versions.current_loans(log).collect()
    assert row["status"] == "funded"


def test_key_only_delete_in_another_partition_hides_loan(spark):
    log = log_rows(spark, [
        (1, "funded", 100.0, 100.0, ts(2026, 8, 10), "c", 0, 1000, 1),
        (1, "", 0.0, 0.0, EPOCH, "d", 1, 1001, 2),
        (2, "funded", 50.0, 50.0, ts(2026, 8, 10), "c", 0, 1000, 3),
        (2, "", 0.0, 0.0, EPOCH, "d", 1, 1001, 4),
        (2, "fundraising", 10.0, 50.0, ts(2026, 8, 10), "c", 0, 1002, 5),
    ])
    live = {r["id"]: r for r in versions.current_loans(log).collect()}
    assert set(live) == {2} and live[2]["status"] == "fundraising"
    stats = {r["posted_yyyymm"]: r for r in
             log.groupBy(F.expr("year(posted_date) * 100 + month(posted_date)").alias("posted_yyyymm")).count().collect()}
    assert 197001 in stats


def test_exact_repeats_and_compaction_preserve_resolution(spark):
    log = log_rows(spark, [
        (1, "funded", 100.0, 100.0, ts(2026, 5, 1), "c", 0, 1000, 1),
        (1, "funded", 100.0, 100.0, ts(2026, 5, 1), "c", 0, 1000, 1),
        (1, "", 0.0, 0.0, EPOCH, "d", 1, 1001, 2),
        (3, "funded", 7.0, 7.0, ts(2026, 5, 2), "c", 0, 1000, 3),
    ])
    compacted = versions.compact_change_log(log)
    assert compacted.count() == 2
    assert sorted(versions.current_loans(compacted).collect()) == sorted(versions.current_loans(log).collect())
    [latest] = versions.latest_by_key(log).filter("id = 1").collect()
    assert latest["versions"] == 2 and latest["is_deleted"] == 1


def test_funding_tiers_labels_and_zero_loans(spark):
    current = spark.createDataFrame(
        [(i, "n", "funded", f, l, "a", "Agriculture", "Rwanda", "t", ts(2026, 8, 10, 23, 59), ts(2026, 8, 10))
         for i, f, l in [(1, 1000.0, 1000.0), (2, 900.0, 1000.0), (3, 899.0, 1000.0), (4, 1100.0, 1000.0), (5, 0.0, 0.0)]],
        "id bigint, name string, status string, funded_amount double, loan_amount double, activity string, "
        "sector string, country string, town string, posted_date timestamp, source_updated_at timestamp",
    )
    enriched = models.enrich_loans(models.stage_loans(current))
    tiers = {r["loan_id"]: (r["funding_tier"], r["funding_percentage"]) for r in enriched.collect()}
    assert tiers == {
        1: ("Fully Funded", 100.0), 2: ("Almost Funded", 90.0), 3: ("Needs Funding", 89.9),
        4: ("Needs Funding", 110.0), 5: ("Fully Funded", None),
    }
    features = {r["loan_id"]: r for r in models.loan_feature_mart(enriched, ts(2026, 8, 11, 0, 1)).collect()}
    assert [features[i]["target_is_fully_funded"] for i in range(1, 6)] == [1, 0, 0, 1, 1]
    assert features[1]["posted_day_of_week"] == 1 and features[1]["days_since_posted"] == 1
    assert features[5]["funding_ratio"] is None
    zero_only = models.sector_mart(enriched.filter("loan_id = 5")).first()
    assert zero_only["funding_rate_percentage"] is None


def test_rounding_and_time_helpers(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.125), 2).alias("a"),
        round_half_even(F.lit(1.015), 2).alias("b"),
        micros_to_second(F.lit(1786453340999999)).alias("c"),
        iso_weekday(F.lit(ts(2026, 8, 10, 23, 59))).alias("d"),
    ).first()
    assert (row["a"], row["b"], row["d"]) == (0.12, 1.01, 1)
    assert row["c"].replace(tzinfo=None) == dt.datetime(2026, 8, 11, 13, 2, 20)


def polls(spark, rows):
    return spark.createDataFrame(rows, schemas.MONITOR_POLLS)


def status(connector, tasks):
    doc = {"connector": {"state": connector}} if connector else {}
    if tasks is not None:
        doc["tasks"] = [{"id": i, **({"state": s} if s else {})} for i, s in enumerate(tasks)]
    return json.dumps(doc)


def test_drift_lag_and_connector_health(spark):
    noon = ts(2026, 6, 1, 12)
    rows = [
        ("p", noon, 1000, 1000, None, True, status("RUNNING", ["RUNNING"])),
        ("p", noon + dt.timedelta(seconds=15), 1000, 950, ts(2026, 6, 1, 11, 58, 45), True, status("PAUSED", ["RUNNING"])),
        ("p", noon + dt.timedelta(seconds=30), 950, 1000, noon + dt.timedelta(seconds=35), True, status("RUNNING", ["FAILED"])),
        ("p", noon + dt.timedelta(seconds=45), None, 1000, None, False, status("RUNNING", [])),
        ("p", noon + dt.timedelta(seconds=60), 1, 1, None, True, status("RUNNING", ["FAILED", "RUNNING", "FAILED"])),
        ("p", noon + dt.timedelta(seconds=75), 1, 1, None, True, "{}"),
        ("p", noon + dt.timedelta(seconds=90), 1, 1, None, True, status("RUNNING", [None])),
    ]
    df = polls(spark, rows)
    got = [(r["drift"], r["lag_seconds"]) for r in monitor.poll_drift_and_lag(df).orderBy("polled_at").collect()]
    assert got[:4] == [(0, None), (50, 90.0), (-50, 0.0), (None, None)]
    health = [(r["connector_up"], r["failed_tasks"]) for r in monitor.connector_health(df).orderBy("polled_at").collect()]
    assert health == [(1, 0), (0, 0), (0, 1), (0, 0), (0, 2), (0, 0), (0, 0)]


def test_failed_probe_holds_gauges_and_counts_errors(spark):
    t0 = ts(2026, 6, 1, 0)
    ok = status("RUNNING", ["RUNNING"])
    df = polls(spark, [
        ("p", t0, 100, 98, t0, True, ok),
        ("p", t0 + dt.timedelta(seconds=15), None, 99, t0, True, ok),
    ])
    out = {(r["metric"], r["probe"]): r["value"] for r in
           monitor.monitor_metrics(df).filter(F.col("polled_at") == t0 + dt.timedelta(seconds=15)).collect()}
    assert out[("cdc_source_rows", "")] == 100.0
    assert out[("cdc_row_drift", "")] == 2.0
    assert out[("monitor_errors_total", "source_db")] == 1.0
    assert out[("monitor_last_success_seconds", "")] == t0.timestamp()


def test_messages_decode_defaults_and_quarantine(spark):
    t = ts(2026, 6, 1)
    value = json.dumps({"id": 5, "name": "n", "status": "funded", "funded_amount": 1, "loan_amount": 2,
                        "town": None, "posted_date": None, "updated_at": 1786453340999999, "__op": "c",
                        "__deleted": "false"})
    rows = [
        ("cdc.lending.loans", 0, 1, t, '{"id":5}', value),
        ("cdc.lending.loans", 0, 1, t, '{"id":5}', value),
        ("cdc.lending.loans", 0, 2, t, '{"id":6}', None),
        ("cdc.lending.loans", 0, 3, t, '{"id":7}', "{bad"),
        ("cdc.lending.loans", 0, 4, t, '{"id":8}', '{"id": "8"}'),
    ]
    msgs = spark.createDataFrame(rows, schemas.CHANGE_MESSAGES)
    [row] = messages.normalize_changes(msgs).collect()
    assert row["town"] == "" and row["posted_date"].replace(tzinfo=None) == dt.datetime(1970, 1, 1)
    assert row["source_updated_at"].replace(tzinfo=None) == dt.datetime(2026, 8, 11, 13, 2, 20)
    bad = {r["msg_offset"]: r["reason"] for r in messages.quarantine_bad_messages(msgs).collect()}
    assert bad == {3: "unparseable", 4: "missing_id"}


def samples(spark, metric, labels, points):
    return spark.createDataFrame([(metric, labels, t, v) for t, v in points], schemas.METRIC_SAMPLES)
