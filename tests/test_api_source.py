"""The parallel paged API source with an injected transport (pages are made up for the test)."""

from __future__ import annotations

import json


def two_loans(url, params, timeout):
    if params["page"] == 1:
        return 200, json.dumps({"loans": [
            {"id": 101, "name": "A", "status": "funded", "funded_amount": 500, "loan_amount": 500},
            {"id": 102, "name": "B", "status": "funded", "funded_amount": 800, "loan_amount": 1000},
        ]})
    return 200, json.dumps({"loans": []})


def always_down(url, params, timeout):
    raise TimeoutError("made-up outage")


def test_views_answer_dashboard_sql(spark, sf01):
    from ledgerflow.plans import jobs
    from ledgerflow.plans.views import publish_views

    publish_views(spark, jobs.change_log(spark, sf01))
    top = spark.sql(
        "SELECT sector, SUM(funded_amount) AS total FROM enrich_loans GROUP BY sector ORDER BY total DESC LIMIT 8"
    ).collect()
    assert [r["sector"] for r in top] == [r["sector"] for r in jobs.top_sectors(spark, sf01).collect()]
