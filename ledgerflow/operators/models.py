"""Loan models over the current state: staging, enrichment, marts and KPIs.

Money is summed as decimals and returned as doubles, so totals do not depend
on the order in which partitions are combined.  Per-row arithmetic stays in
doubles, in the order the definitions give (divide, scale, then round).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import (
    exact_mean,
    exact_sum,
    exact_sum_double,
    iso_weekday,
    log10_plus_one,
    round_half_even,
    safe_divide,
    ts_literal,
    yyyymm,
)

# Statuses the operational system may hold.
ACCEPTED_STATUSES = ["funded", "fundraising", "in_repayment", "defaulted", "refunded", "expired"]
# Funding tiers the enriched view assigns.
FUNDING_TIERS = ["Fully Funded", "Almost Funded", "Needs Funding"]
# One-hot vocabularies of the feature mart (exact, case-sensitive matches).
SECTOR_FLAGS = {
    "is_sector_agriculture": "Agriculture",
    "is_sector_retail": "Retail",
    "is_sector_services": "Services",
    "is_sector_food": "Food",
}
COUNTRY_FLAGS = {"is_country_rwanda": "Rwanda", "is_country_kenya": "Kenya"}

STAGE_COLUMNS = [
    "loan_id", "entrepreneur_name", "loan_status", "funded_amount", "loan_amount", "amount_remaining",
    "activity", "sector", "country", "town", "posted_date",
]
ENRICHED_COLUMNS = [
    "loan_id", "entrepreneur_name", "loan_status", "funded_amount", "loan_amount", "amount_remaining",
    "funding_tier", "funding_percentage", "activity", "sector", "country", "town", "posted_date",
]
FEATURE_COLUMNS = [
    "loan_id", "loan_amount", "funded_amount", "amount_remaining", "funding_percentage", "funding_ratio",
    "log_loan_amount", "log_funded_amount", "sector", *SECTOR_FLAGS, "country", *COUNTRY_FLAGS,
    "posted_date", "posted_month", "posted_day_of_week", "days_since_posted", "target_is_fully_funded",
]
SECTOR_MART_COLUMNS = [
    "country", "sector", "total_loans", "total_loan_volume", "total_funded_volume", "total_funding_gap",
    "funding_rate_percentage",
]


def stage_loans(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging view: business names and the amount still needed (negative when overfunded).

    This view and those built on it pass on the further columns named in ``keep``.
    """
    return current.select(
        F.col("id").alias("loan_id"),
        F.col("name").alias("entrepreneur_name"),
        F.col("status").alias("loan_status"),
        "funded_amount",
        "loan_amount",
        (F.col("loan_amount") - F.col("funded_amount")).alias("amount_remaining"),
        "activity",
        "sector",
        "country",
        "town",
        "posted_date",
        *keep,
    )


def funding_tier(remaining: Column, loan: Column) -> Column:
    """Fully funded at zero remaining; almost funded within 10% of the loan; else needs funding.

    Overfunded loans have a negative remainder and therefore need funding.
    """
    return (
        F.when(remaining == 0, F.lit("Fully Funded"))
        .when((remaining > 0) & (remaining <= loan * F.lit(0.1)), F.lit("Almost Funded"))
        .otherwise(F.lit("Needs Funding"))
    )


def funding_percentage(funded: Column, loan: Column) -> Column:
    """Funded over requested, times 100, to 2 places; NULL for a zero loan."""
    return round_half_even(safe_divide(funded, loan) * F.lit(100.0), 2)


def enrich_loans(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return staged.select(
        *STAGE_COLUMNS[:6],
        funding_tier(F.col("amount_remaining"), F.col("loan_amount")).alias("funding_tier"),
        funding_percentage(F.col("funded_amount"), F.col("loan_amount")).alias("funding_percentage"),
        *STAGE_COLUMNS[6:],
        *keep,
    )


def sector_mart(enriched: DataFrame) -> DataFrame:
    """Totals and funding rate per (country, sector); strings group exactly.

    Loans are unique after key resolution, so ``count`` equals a distinct
    count without the extra shuffle an exact distinct aggregate costs.
    """
    grouped = enriched.groupBy("country", "sector").agg(
        F.count(F.lit(1)).alias("total_loans"),
        exact_sum("loan_amount").alias("_loan"),
        exact_sum("funded_amount").alias("_funded"),
        exact_sum("amount_remaining").alias("_gap"),
    )
    loan, funded = F.col("_loan").cast("double"), F.col("_funded").cast("double")
    return grouped.select(
        "country",
        "sector",
        F.col("total_loans").cast("bigint").alias("total_loans"),
        loan.alias("total_loan_volume"),
        funded.alias("total_funded_volume"),
        F.col("_gap").cast("double").alias("total_funding_gap"),
        round_half_even(safe_divide(funded, loan) * F.lit(100.0), 2).alias("funding_rate_percentage"),
    )


def loan_feature_mart(enriched: DataFrame, as_of: str | _dt.datetime | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-loan ML features, as of one time or each row's own, and the fully-funded label.

    The label is defined by the funded and requested amounts, which are also
    features; that leakage is part of the published definition.
    """
    funded, loan = F.col("funded_amount"), F.col("loan_amount")
    flags = [
        F.when(F.col("sector") == F.lit(v), 1).otherwise(0).alias(n) for n, v in SECTOR_FLAGS.items()
    ]
    countries = [
        F.when(F.col("country") == F.lit(v), 1).otherwise(0).alias(n) for n, v in COUNTRY_FLAGS.items()
    ]
    return enriched.select(
        "loan_id",
        "loan_amount",
        "funded_amount",
        "amount_remaining",
        "funding_percentage",
        round_half_even(safe_divide(funded, loan), 4).alias("funding_ratio"),
        round_half_even(log10_plus_one(loan), 4).alias("log_loan_amount"),
        round_half_even(log10_plus_one(funded), 4).alias("log_funded_amount"),
        "sector",
        *flags,
        "country",
        *countries,
        "posted_date",
        F.month("posted_date").alias("posted_month"),
        iso_weekday("posted_date").alias("posted_day_of_week"),
        F.datediff(F.to_date(as_of if isinstance(as_of, Column) else ts_literal(as_of)), F.to_date("posted_date")).alias("days_since_posted"),
        F.when(funded >= loan, 1).otherwise(0).alias("target_is_fully_funded"),
        *keep,
    )


def portfolio_kpis(enriched: DataFrame) -> DataFrame:
    """Total funded, mean of the rounded funding percentages, and number of loans."""
    pct = F.col("funding_percentage").cast("decimal(20,2)")
    return enriched.agg(
        exact_sum_double("funded_amount", empty_as_zero=True).alias("total_funded"),
        exact_mean(F.sum(pct), F.count(pct)).alias("avg_funding_rate"),
        F.count_distinct("loan_id").alias("total_entrepreneurs"),
    )


def _top_by_funded(enriched: DataFrame, dim: str, n: int) -> DataFrame:
    totals = enriched.groupBy(dim).agg(exact_sum_double("funded_amount").alias("total_funded"))
    top = totals.orderBy(F.desc("total_funded"), F.asc(dim)).limit(n)
    # The window sees at most n rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("total_funded"), F.asc(dim)))
    return top.select(rank.cast("int").alias("rank"), dim, "total_funded")


def top_sectors(enriched: DataFrame, n: int = 8) -> DataFrame:
    return _top_by_funded(enriched, "sector", n)


def top_countries(enriched: DataFrame, n: int = 8) -> DataFrame:
    """Top countries by funded total and each one's share of those shown."""
    top = _top_by_funded(enriched, "country", n)
    shown = F.sum("total_funded").over(Window.partitionBy())
    return top.select("rank", "country", "total_funded", safe_divide(F.col("total_funded"), shown).alias("share"))


def funding_tier_by_posted_month(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy(yyyymm("posted_date").alias("posted_yyyymm"), "funding_tier")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            exact_sum_double("funded_amount").alias("total_funded"),
            exact_sum_double("loan_amount").alias("total_requested"),
        )
    )


def loan_amount_quantiles_by_sector(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of requested amounts per sector.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across partitions, so a busy sector costs no more than a quiet one.
    """
    q = F.percentile_approx("loan_amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = current.groupBy("sector").agg(F.count(F.lit(1)).alias("loans"), q.alias("q"))
    return agg.select(
        "sector",
        "loans",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p90"),
    )


def approx_distinct_loans_by_country(log: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct loans per country ever recorded (non-delete rows).

    A HyperLogLog sketch per country answers large groups; groups whose
    estimate is small are recounted exactly, which is cheap because they are
    small, so small counts carry no sketch error.
    """
    rows = log.filter(F.col("is_deleted") == 0).select("country", "id")
    sketch = rows.groupBy("country").agg(F.approx_count_distinct("id", rsd).alias("approx"))
    small = sketch.filter(F.col("approx") < exact_below).select("country")
    exact = (
        rows.join(small, on="country", how="left_semi")
        .groupBy("country")
        .agg(F.count_distinct("id").alias("exact"))
    )
    return sketch.join(exact, on="country", how="left").select(
        "country", F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("approx_loans")
    )


# Equivalent DuckDB SQL over the stored change log, used to test the models above.
_CURRENT_FROM_LOG_CTE = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, seq DESC) AS rn
    FROM change_log
), cur AS (
    SELECT * FROM ranked WHERE rn = 1 AND is_deleted = 0
)"""

# Staging and enrichment over a relation `cur` of current live loans.
ENRICH_FROM_CURRENT_CTE = """
, staged AS (
    SELECT id AS loan_id, name AS entrepreneur_name, status AS loan_status, funded_amount, loan_amount,
           loan_amount - funded_amount AS amount_remaining, activity, sector, country, town, posted_date
    FROM cur
), enriched AS (
    SELECT loan_id, entrepreneur_name, loan_status, funded_amount, loan_amount, amount_remaining,
           CASE WHEN amount_remaining = 0 THEN 'Fully Funded'
                WHEN amount_remaining > 0 AND amount_remaining <= loan_amount * 0.1 THEN 'Almost Funded'
                ELSE 'Needs Funding' END AS funding_tier,
           round_even(funded_amount / NULLIF(loan_amount, 0) * 100 * 100, 0) / 100 AS funding_percentage,
           activity, sector, country, town, posted_date
    FROM staged
)
"""
_ENRICHED_CTE = _CURRENT_FROM_LOG_CTE + ENRICH_FROM_CURRENT_CTE

STAGED_LOANS_SQL = _ENRICHED_CTE + "SELECT * FROM staged"

ENRICHED_LOANS_SQL = _ENRICHED_CTE + "SELECT * FROM enriched"

SECTOR_MART_SELECT = """
SELECT country, sector,
       CAST(count(DISTINCT loan_id) AS BIGINT) AS total_loans,
       CAST(sum(CAST(loan_amount AS DECIMAL(28,9))) AS DOUBLE) AS total_loan_volume,
       CAST(sum(CAST(funded_amount AS DECIMAL(28,9))) AS DOUBLE) AS total_funded_volume,
       CAST(sum(CAST(amount_remaining AS DECIMAL(28,9))) AS DOUBLE) AS total_funding_gap,
       round_even(CAST(sum(CAST(funded_amount AS DECIMAL(28,9))) AS DOUBLE)
                  / NULLIF(CAST(sum(CAST(loan_amount AS DECIMAL(28,9))) AS DOUBLE), 0) * 100 * 100, 0) / 100
           AS funding_rate_percentage
FROM enriched GROUP BY country, sector
"""
SECTOR_MART_SQL = _ENRICHED_CTE + SECTOR_MART_SELECT

PORTFOLIO_KPIS_SELECT = """
SELECT coalesce(CAST(sum(CAST(funded_amount AS DECIMAL(28,9))) AS DOUBLE), 0.0) AS total_funded,
       CAST(round_even(avg(CAST(funding_percentage AS DECIMAL(20,2))), 2) AS DOUBLE) AS avg_funding_rate,
       CAST(count(DISTINCT loan_id) AS BIGINT) AS total_entrepreneurs
FROM enriched
"""
PORTFOLIO_KPIS_SQL = _ENRICHED_CTE + PORTFOLIO_KPIS_SELECT

TOP_SECTORS_SQL = _ENRICHED_CTE + """
, totals AS (
    SELECT sector, CAST(sum(CAST(funded_amount AS DECIMAL(28,9))) AS DOUBLE) AS total_funded
    FROM enriched GROUP BY sector
)
SELECT CAST(row_number() OVER (ORDER BY total_funded DESC, sector ASC) AS INTEGER) AS rank, sector, total_funded
FROM totals ORDER BY total_funded DESC, sector ASC LIMIT 8
"""

TOP_COUNTRIES_SQL = _ENRICHED_CTE + """
, totals AS (
    SELECT country, CAST(sum(CAST(funded_amount AS DECIMAL(28,9))) AS DOUBLE) AS total_funded
    FROM enriched GROUP BY country
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY total_funded DESC, country ASC) AS INTEGER) AS rank, country, total_funded
    FROM totals ORDER BY total_funded DESC, country ASC LIMIT 8
)
SELECT rank, country, total_funded, total_funded / NULLIF(sum(total_funded) OVER (), 0) AS share FROM top
"""

FUNDING_TIER_BY_POSTED_MONTH_SQL = _ENRICHED_CTE + """
SELECT CAST(year(posted_date) * 100 + month(posted_date) AS INTEGER) AS posted_yyyymm, funding_tier,
       CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(CAST(funded_amount AS DECIMAL(28,9))) AS DOUBLE) AS total_funded,
       CAST(sum(CAST(loan_amount AS DECIMAL(28,9))) AS DOUBLE) AS total_requested
FROM enriched GROUP BY 1, 2
"""

LOAN_FEATURES_SQL = _ENRICHED_CTE + """
SELECT loan_id, loan_amount, funded_amount, amount_remaining, funding_percentage,
       round_even(funded_amount / NULLIF(loan_amount, 0) * 10000, 0) / 10000 AS funding_ratio,
       CASE WHEN loan_amount + 1 > 0 THEN round_even(log10(loan_amount + 1) * 10000, 0) / 10000 END AS log_loan_amount,
       CASE WHEN funded_amount + 1 > 0 THEN round_even(log10(funded_amount + 1) * 10000, 0) / 10000 END
           AS log_funded_amount,
       sector,
       CASE WHEN sector = 'Agriculture' THEN 1 ELSE 0 END AS is_sector_agriculture,
       CASE WHEN sector = 'Retail' THEN 1 ELSE 0 END AS is_sector_retail,
       CASE WHEN sector = 'Services' THEN 1 ELSE 0 END AS is_sector_services,
       CASE WHEN sector = 'Food' THEN 1 ELSE 0 END AS is_sector_food,
       country,
       CASE WHEN country = 'Rwanda' THEN 1 ELSE 0 END AS is_country_rwanda,
       CASE WHEN country = 'Kenya' THEN 1 ELSE 0 END AS is_country_kenya,
       posted_date,
       CAST(month(posted_date) AS INTEGER) AS posted_month,
       CAST(isodow(posted_date) AS INTEGER) AS posted_day_of_week,
       CAST(date_diff('day', CAST(posted_date AS DATE), DATE '2026-06-01') AS INTEGER) AS days_since_posted,
       CASE WHEN funded_amount >= loan_amount THEN 1 ELSE 0 END AS target_is_fully_funded
FROM enriched
"""

FEATURE_MONTH_SQL = "SELECT * FROM (" + LOAN_FEATURES_SQL + """) f
WHERE year(posted_date) * 100 + month(posted_date) = 202604
"""
