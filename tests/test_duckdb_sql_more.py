"""History, reconciliation, broker, envelope and monitor queries against equivalent DuckDB SQL."""

from __future__ import annotations

import pytest

from ledgerflow.operators import envelopes, messages, monitor
from ledgerflow.plans import jobs
from tests.conftest import assert_same_rows, duck_for


MONITOR_CASES = [
    ("connector_health", jobs.connector_health, monitor.CONNECTOR_HEALTH_SQL, 2),
    ("monitor_metrics", jobs.monitor_metrics, monitor.MONITOR_METRICS_SQL, 4),
    ("connector_downtime_intervals", jobs.connector_downtime_intervals, monitor.DOWNTIME_SQL, 2),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,query,sql,key_len", MONITOR_CASES, ids=[c[0] for c in MONITOR_CASES])
def test_monitor_query_matches_duckdb_sql(spark, request, folder_name, name, query, sql, key_len):
    folder = request.getfixturevalue(folder_name)
    actual = query(spark, folder).collect()
    expected = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected, key_len)


DECODE_CASES = [
    ("quarantine_bad_messages", jobs.quarantine_bad_messages, messages.QUARANTINE_SQL, 3),
    ("normalize_changes", jobs.normalize_changes, messages.NORMALIZED_CHANGES_SQL, 3),
    ("envelopes_to_log_rows", jobs.envelopes_to_log_rows, envelopes.LOG_ROWS_FROM_ENVELOPES_SQL, None),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,query,sql,key_len", DECODE_CASES, ids=[c[0] for c in DECODE_CASES])
def test_decoding_matches_duckdb_sql(spark, request, folder_name, name, query, sql, key_len):
    folder = request.getfixturevalue(folder_name)
    actual = query(spark, folder).collect()
    expected = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected, key_len)
