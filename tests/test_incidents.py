"""Incidents and probe-failure states: against DuckDB SQL, and on small polls made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators import incidents
from ledgerflow.plans import jobs
from ledgerflow.plans.storage import TableStore
from tests.conftest import assert_same_rows, duck_for

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
RULES = (
    "rule string, metric string, transform string, range_seconds int, comparator string, threshold double, "
    "hold_seconds int, severity string, on_no_data string, on_error string"
)
POLLS = (
    "pipeline string, polled_at timestamp, source_count bigint, target_count bigint, max_updated_at timestamp, "
    "lag_probe_ok boolean, status_json string"
)
RUNNING = '{"connector": {"state": "RUNNING"}, "tasks": [{"id": 0, "state": "RUNNING"}]}'


def minute(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_incidents_match_duckdb_sql_and_are_stored(spark, request, folder_name, tmp_path):
    folder = request.getfixturevalue(folder_name)
    store = TableStore(spark, str(tmp_path))
    found = jobs.monitor_incidents(spark, folder, store=store).collect()
    assert found
    assert_same_rows(found, duck_for(folder).execute(incidents.INCIDENTS_SQL).fetchall(), 4)
    assert store.read("monitor_metrics").count() == jobs.monitor_metrics(spark, folder).count()


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_probe_failure_states_match_duckdb_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    states = jobs.alert_states_on_probe_failure(spark, folder).collect()
    assert "error" in {row.state for row in states}
    assert_same_rows(states, duck_for(folder).execute(incidents.PROBE_FAILURE_STATES_SQL).fetchall(), 3)
