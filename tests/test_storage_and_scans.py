"""Versioned publishing guarantees, and chunked ordered scans against plain windows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.sequences import (
    FIRST_AFTER,
    LAST_NON_NULL,
    MAX_BEFORE,
    NEXT,
    PREV,
    RUNNING_SUM,
    Scan,
    keyed_scan,
)
from ledgerflow.plans import jobs
from ledgerflow.plans.storage import TableStore


def files_digest(root: str, skip: str) -> dict[str, str]:
    out = {}
    for d, _, names in os.walk(root):
        if skip in d:
            continue
        for n in names:
            p = os.path.join(d, n)
            out[p] = hashlib.sha1(open(p, "rb").read()).hexdigest()
    return out


def test_unpublished_write_is_invisible_and_publish_switches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish(store.stage("t", spark.range(3)))
    store.stage("t", spark.range(10))  # written but never committed, as after a failure
    assert store.read("t").count() == 3
    store.publish(store.stage("t", spark.range(5)))
    assert store.read("t").count() == 5


def test_month_backfill_leaves_other_partitions_untouched(spark, sf01, tmp_path):
    store = TableStore(spark, str(tmp_path))
    full = jobs.loan_feature_mart(spark, sf01, store=store)
    before = files_digest(store.path("loan_feature_mart"), "posted_yyyymm=202604")
    month = jobs.feature_mart_month_backfill(spark, sf01, 202604, store=store)
    after = files_digest(store.path("loan_feature_mart"), "posted_yyyymm=202604")
    assert before == after
    assert month.count() == full.filter("year(posted_date) * 100 + month(posted_date) = 202604").count()
    assert store.read("loan_feature_mart", part_col="posted_yyyymm").count() == full.count()


def test_refresh_publishes_only_when_checks_pass(spark, sf01, tmp_path):
    store = TableStore(spark, str(tmp_path))
    mart = jobs.refresh_marts(spark, sf01, store=store)
    assert store.exists("sector_mart") and store.read("sector_mart").count() == mart.count()
    before = store.current_versions("sector_mart")
    log = jobs._log(spark, sf01)
    bad = log.union(log.limit(1).withColumn("id", F.lit(None).cast("bigint")))
    outcome = jobs.run_refresh(spark, bad, store=store, fail_on_check=False)
    failed = {(r["relation"], r["check_name"]) for r in outcome.failed_checks}
    assert not outcome.published and ("change_log", "not_null") in failed
    assert store.current_versions("sector_mart") == before
    with pytest.raises(Exception):
        jobs.run_refresh(spark, bad, store=store)


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_scan_equals_single_window(spark, seed):
    rnd = random.Random(seed)
    # Made-up series: one hot key with many rows, a few quiet keys, some NULL values and repeated rows.
    rows = []
    for i in range(400):
        key = 0 if rnd.random() < 0.5 else rnd.randint(1, 6)
        t = rnd.randint(0, 50_000)
        v = None if rnd.random() < 0.2 else rnd.randint(-5, 5)
        rows.append((key, t, i, v))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "k int, t bigint, seq int, v int")
    scans = [
        Scan("p", PREV, F.col("v")), Scan("n", NEXT, F.col("v")), Scan("l", LAST_NON_NULL, F.col("v")),
        Scan("s", RUNNING_SUM, F.col("v")), Scan("m", MAX_BEFORE, F.col("v")), Scan("f", FIRST_AFTER, F.col("v")),
    ]
    chunked = keyed_scan(df, ["k"], ["t", "seq"], scans, chunk=F.floor(F.col("t") / 3000), dedupe_on="seq")
    plain = keyed_scan(df, ["k"], ["t", "seq"], scans, dedupe_on="seq")
    cols = ["k", "t", "seq", "v", "p", "n", "l", "s", "m", "f"]
    assert sorted(chunked.select(*cols).collect()) == sorted(plain.select(*cols).collect())
    w = Window.partitionBy("k").orderBy("t", "seq")
    distinct = df.dropDuplicates(["k", "seq"])
    expected = distinct.select(
        "k", "t", "seq", "v", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("l"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("f"),
    )
    assert sorted(plain.select(*cols).collect()) == sorted(expected.collect())
