"""Training rows of past days, funding times and stuck changes: against DuckDB SQL and by small made-up cases."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators import outcomes, stuck_changes
from ledgerflow.plans import jobs
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("explain_drift", jobs.explain_drift, stuck_changes.STUCK_CHANGES_SQL, 1),
    ("funding_time_curve", jobs.funding_time_curve, outcomes.FUNDING_TIME_SQL, 2),
    ("point_in_time_training_set", jobs.point_in_time_training_set, outcomes.TRAINING_SET_SQL, 2),
]
LOG = (
    "id bigint, _version bigint, seq bigint, _op string, is_deleted int, funded_amount double, loan_amount double, "
    "name string, status string, activity string, sector string, country string, town string, posted_date timestamp, "
    "source_updated_at timestamp"
)
POSTED = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def made_up_log(spark, rows):
    """Rows of (id, day of May 2026 with its fraction, operation, funded amount of 100)."""
    start = int(dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc).timestamp())
    full = [
        (i, start + int(day * 86400), n, op, int(op == "d"), float(funded), 100.0, "n", "s", "a", "Food", "Kenya", "t", POSTED, POSTED)
        for n, (i, day, op, funded) in enumerate(rows)
    ]
    return spark.createDataFrame(full, LOG)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,query,sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_sql(spark, request, folder_name, name, query, sql, key_len):
    folder = request.getfixturevalue(folder_name)
    actual = query(spark, folder).collect()
    assert actual
    assert_same_rows(actual, duck_for(folder).execute(sql).fetchall(), key_len)


def test_training_rows_know_nothing_of_the_future(spark):
    log = made_up_log(spark, [
        (1, 2, "c", 10), (1, 6, "u", 100),  # funded within the week
        (2, 2, "c", 20), (2, 12, "u", 100),  # funded only after it
        (3, 2, "c", 30), (3, 8, "d", 0),  # gone by the end of the week
        (4, 5, "c", 40),  # arrived after the day
    ])
    rows = outcomes.point_in_time_training_set(log, days=("2026-05-04",)).orderBy("loan_id").collect()
    assert [(r.loan_id, r.funded_amount, r.days_since_posted, r.funded_in_week) for r in rows] == [(1, 10.0, 3, 1), (2, 20.0, 3, 0)]


def test_open_and_deleted_loans_leave_the_funding_curve_unfunded(spark):
    log = made_up_log(spark, [
        (1, 1, "c", 0), (1, 2.5, "u", 100),  # funded on day 1
        (2, 1, "c", 0), (2, 2.9, "d", 0), (2, 3, "c", 100),  # deleted on day 1; what follows does not count
        (3, 1, "c", 0), (3, 4, "u", 100),  # funded on day 3
        (4, 1, "c", 0),  # open to the end of the log, on day 5
        (5, 1, "r", 0), (5, 6, "u", 100),  # never seen created
    ])
    rows = outcomes.funding_time_curve(log.unionByName(log)).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.funded) for r in rows] == [(1, 4, 1), (3, 2, 1), (5, 1, 0)]
    assert [r.funded_share for r in rows] == pytest.approx([0.25, 0.625, 0.625])
