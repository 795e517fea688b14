"""Approximate aggregates stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import bisect

import pytest

from ledgerflow.operators import models, versions
from ledgerflow.plans import jobs
from tests.conftest import duck_for


def rank_ok(sorted_values: list[float], value: float, q: float) -> bool:
    """Some rank (1-based) of `value` among the sorted values lies within max(1, 0.01 n) of q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target, slack = q * n, max(1.0, 0.01 * n)
    return not (hi < target - slack or lo > target + slack)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_distinct_loans_by_country(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r["country"]: r["approx_loans"] for r in jobs.approx_distinct_loans_by_country(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(
        "SELECT country, count(DISTINCT id) FROM change_log WHERE is_deleted = 0 GROUP BY country").fetchall())
    assert set(got) == set(exact)
    for country, n in exact.items():
        if n < 100:
            assert got[country] == n
        else:
            assert abs(got[country] - n) <= 0.03 * n


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_loan_amount_quantiles(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = jobs.loan_amount_quantiles_by_sector(spark, folder).collect()
    current = duck_for(folder).execute(versions.CURRENT_LOANS_SQL).df()
    for r in rows:
        values = sorted(current.loc[current.sector == r["sector"], "loan_amount"].tolist())
        assert r["loans"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert rank_ok(values, r[col], q), (r["sector"], col)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_lag_percentiles(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    lags = duck_for(folder).execute(
        "SELECT pipeline, greatest(0.0, (epoch_us(polled_at) - epoch_us(max_updated_at)) / 1e6) AS lag "
        "FROM monitor_polls WHERE lag_probe_ok AND max_updated_at IS NOT NULL").df()
    for r in jobs.lag_percentiles(spark, folder).collect():
        values = sorted(lags.loc[lags.pipeline == r["pipeline"], "lag"].tolist())
        assert r["n"] == len(values) and r["max_lag"] == values[-1]
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert rank_ok(values, r[col], q), (r["pipeline"], col)


def test_classifier_quality_and_repeatability(spark, sf01, tmp_path):
    from ledgerflow.plans.storage import TableStore

    store = TableStore(spark, str(tmp_path))
    first = {r["loan_id"]: (r["predicted"], r["probability"]) for r in
             jobs.fully_funded_classifier(spark, sf01, store=store).collect()}
    again = {r["loan_id"]: (r["predicted"], r["probability"]) for r in
             jobs.fully_funded_classifier(spark, sf01, store=store).collect()}
    assert first == again
    labels = {r["loan_id"]: r["target_is_fully_funded"] for r in
              models.loan_feature_mart(jobs.enrich_loans(spark, sf01), jobs.AS_OF).collect()}
    assert all(0.0 <= p <= 1.0 and pred == int(p >= 0.5) for pred, p in first.values())
    correct = sum(first[i][0] == labels[i] for i in first)
    assert first and correct / len(first) >= 0.95


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_replication_latency_by_day(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    latencies = duck_for(folder).execute(
        "SELECT CAST(to_timestamp(_version) AS DATE) AS d, CAST(_version - epoch(source_updated_at) AS DOUBLE) AS lat "
        "FROM (SELECT DISTINCT seq, _version, source_updated_at FROM change_log "
        "      WHERE is_deleted = 0 AND epoch(source_updated_at) > 0)").df()
    latencies["d"] = latencies.d.map(lambda d: d.date() if hasattr(d, "date") else d)
    rows = jobs.replication_latency_by_day(spark, folder).collect()
    assert len(rows) == latencies.d.nunique()
    for r in rows:
        values = sorted(latencies.loc[latencies.d == r["arrival_date"], "lat"].tolist())
        assert r["changes"] == len(values) and r["max_latency_seconds"] == values[-1]
        assert r["late_changes"] == sum(v > 3600 for v in values)
        for q, col in [(0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")]:
            assert rank_ok(values, r[col], q), (r["arrival_date"], col)
