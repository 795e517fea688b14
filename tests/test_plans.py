"""Physical plans: shuffles, pruning, pushdown and no Python in the core path."""

from __future__ import annotations

import re

from ledgerflow.operators import models
from ledgerflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolution_is_one_shuffle_with_map_side_top_one(spark, sf01):
    p = plan(jobs.current_loans(spark, sf01))
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p and "Partial" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_sector_mart_prunes_columns_and_shuffles_twice(spark, sf01):
    p = plan(models.sector_mart(jobs.enrich_loans(spark, sf01)))
    assert p.count("Exchange hashpartitioning") == 2
    read_schema = p[p.index("ReadSchema"):]
    assert "name:" not in read_schema.split("\n")[0] and "town:" not in read_schema.split("\n")[0]
    assert not any(n in p for n in PYTHON_NODES)


def test_time_travel_filter_reaches_the_scan(spark, sf01):
    p = plan(jobs.current_loans_as_of(spark, sf01))
    assert "PushedFilters: [IsNotNull(_version), LessThanOrEqual(_version," in p


def test_core_reports_run_without_python(spark, sf01):
    for df in [jobs.monitor_metrics(spark, sf01), jobs.loan_history(spark, sf01), jobs.counter_rate(spark, sf01),
               jobs.evaluate_alert_rules(spark, sf01), jobs.quality_report(spark, sf01)]:
        p = plan(df)
        assert not any(n in p for n in PYTHON_NODES)


def test_audits_count_distinct_values_without_replicating_rows(spark, sf01):
    for df in [jobs.log_partition_stats(spark, sf01), jobs.change_volume_by_day(spark, sf01),
               jobs.latest_by_key(spark, sf01), jobs.most_changed_loans(spark, sf01), jobs.offset_gaps(spark, sf01)]:
        assert "Expand" not in plan(df)


def test_alert_rules_go_to_the_samples(spark, sf01):
    # Dealt out by metric alone, all samples of a metric would meet in one task.
    assert not re.search(r"hashpartitioning\(metric#\d+, \d+", plan(jobs.sustained_alerts(spark, sf01)))
