"""Each query against equivalent DuckDB SQL, on the sample tables and on the odd tables."""

from __future__ import annotations

import pytest

from ledgerflow.operators import models, versions
from ledgerflow.plans import jobs
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("current_loans", jobs.current_loans, versions.CURRENT_LOANS_SQL, 1),
    ("latest_by_key", jobs.latest_by_key, versions.LATEST_BY_KEY_SQL, 1),
    ("current_loans_as_of", jobs.current_loans_as_of, versions.CURRENT_LOANS_AS_OF_SQL, 1),
    ("stage_loans", jobs.stage_loans, models.STAGED_LOANS_SQL, 1),
    ("enrich_loans", jobs.enrich_loans, models.ENRICHED_LOANS_SQL, 1),
    ("sector_mart", lambda s, f: models.sector_mart(jobs.enrich_loans(s, f)), models.SECTOR_MART_SQL, 2),
    ("portfolio_kpis", jobs.portfolio_kpis, models.PORTFOLIO_KPIS_SQL, None),
    ("top_sectors", jobs.top_sectors, models.TOP_SECTORS_SQL, 1),
    ("top_countries", jobs.top_countries, models.TOP_COUNTRIES_SQL, 1),
    ("funding_tier_by_posted_month", jobs.funding_tier_by_posted_month, models.FUNDING_TIER_BY_POSTED_MONTH_SQL, 2),
    ("loan_feature_mart", lambda s, f: models.loan_feature_mart(jobs.enrich_loans(s, f), jobs.AS_OF),
     models.LOAN_FEATURES_SQL, 1),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,query,sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_sql(spark, request, folder_name, name, query, sql, key_len):
    folder = request.getfixturevalue(folder_name)
    actual = query(spark, folder).collect()
    expected = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected, key_len)
