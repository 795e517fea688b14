"""Late broker records, tables without rows, exact means and trailing text after JSON."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import exact_mean, is_json_object
from ledgerflow.plans.storage import TableStore
from ledgerflow.session import storage_root


def _records(partition: int, first: int, hour: int) -> list[tuple]:
    """Made-up broker records of new loans."""
    at = dt.datetime(2026, 6, 1, hour, tzinfo=dt.timezone.utc)
    value = '{"id": %d, "name": "n", "__op": "c", "__deleted": "false", "posted_date": 1780000000000000}'
    return [("loans", partition, first + i, at, "{}", value % (first + i)) for i in range(20)]


def test_tables_and_partitions_without_rows_can_be_read(spark):
    store = TableStore(spark, f"{storage_root(spark)}/empty-{uuid.uuid4().hex}")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    store.publish(store.stage("t", rows.where("id > 9"), part_col="part", sort_by=["id"]))
    assert store.read("t", part_col="part").count() == 0
    store.publish(store.stage("t", rows, part_col="part", sort_by=["id"]))
    store.publish(store.stage_partition("t", rows.where("id > 9"), "part", "a"))
    assert [r["id"] for r in store.read("t", part_col="part").collect()] == [2]


def test_only_a_missing_catalog_counts_as_an_empty_store(spark, tmp_path):
    (tmp_path / "_catalog").mkdir()
    (tmp_path / "_catalog" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception):
        TableStore(spark, str(tmp_path)).exists("t")


@pytest.mark.parametrize("total, count, mean", [("100.01", 20000, 0.01), ("0.03", 2, 0.02), ("0.01", 2, 0.0), ("-0.03", 2, -0.02), (None, 0, None)])
def test_exact_mean_rounds_once(spark, total, count, mean):
    row = spark.range(1).select(exact_mean(F.lit(total).cast("decimal(30,2)"), F.lit(count)).alias("m")).first()
    assert row["m"] == mean


def test_text_after_a_json_object_is_not_an_object(spark):
    texts = ['{"id": 6}', ' {"id": {"a": [1]}} ', '{"id": 6} xyz', '{"id": 10}}', '{"id": 1}]', '{"a": 1}, {"b": 2}', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t").alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, True] + [False] * 7
