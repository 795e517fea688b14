"""What became of loans: training rows without knowledge of the future, and how long funding takes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import models
from ledgerflow.operators.versions import CURRENT_LOANS_SQL
from ledgerflow.schemas import LOAN_STATE_COLUMNS

DAY_SECONDS = 86_400
OBSERVED_DAYS = ("2026-05-04", "2026-05-11", "2026-05-18", "2026-05-25")
OUTCOME_DAYS = 7


def _midnight(day: str) -> int:
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())


def point_in_time_training_set(log: DataFrame, days: tuple[str, ...] = OBSERVED_DAYS,
                               outcome_days: int = OUTCOME_DAYS) -> DataFrame:
    """Each open loan's features as known on past days, and whether it was fully funded some days later.

    A change counts from its arrival.  Loans that are gone when the outcome is read give no row.  One
    aggregation of the log finds, per loan and day, the row that was current then and the one at the outcome.
    """
    later = outcome_days * DAY_SECONDS
    known = F.array(*[F.lit(_midnight(day)).cast("bigint") for day in days])
    version = F.col("_version")
    state = [c for c in LOAN_STATE_COLUMNS if c != "id"]
    seen = log.select(
        "id", *state, "is_deleted", "_version", "seq",
        F.explode(F.filter(known, lambda at: version <= at + F.lit(later))).alias("at"),
    )
    resolved = seen.groupBy("id", "at").agg(
        F.max(F.when(version <= F.col("at"), F.struct("_version", "seq", "is_deleted", *state))).alias("then"),
        F.max(F.struct("_version", "seq", "is_deleted", "funded_amount", "loan_amount")).alias("outcome"),
    )
    open_loans = resolved.where(
        "then.is_deleted = 0 AND then.funded_amount < then.loan_amount AND outcome.is_deleted = 0"
    ).select(
        "id", *[F.col(f"then.{c}") for c in state],
        F.timestamp_seconds("at").alias("observed_at"),
        F.when(F.col("outcome.funded_amount") >= F.col("outcome.loan_amount"), 1).otherwise(0).alias("funded_in_week"),
    )
    keep = ("observed_at", "funded_in_week")
    enriched = models.enrich_loans(models.stage_loans(open_loans, keep), keep)
    features = models.loan_feature_mart(enriched, F.col("observed_at"), keep).drop("target_is_fully_funded")
    return features.select("observed_at", *[c for c in features.columns if c not in keep], "funded_in_week")


def funding_time_curve(log: DataFrame) -> DataFrame:
    """Per sector, the share of new loans funded by each day since creation (Kaplan-Meier).

    A loan counts until it is funded, deleted, or the log ends.  Loans that the log did not see created are
    left out.  Each loan is reduced to its first moments before the shuffle, and each sector to one row per day.
    """
    at = F.struct("_version", "seq")
    funded = (F.col("is_deleted") == 0) & (F.col("funded_amount") >= F.col("loan_amount"))
    loans = log.groupBy("id").agg(
        F.min(F.struct("_version", "seq", "_op", "sector")).alias("first"),
        F.min(F.when(funded, at)).alias("funded"),
        F.min(F.when(F.col("is_deleted") == 1, at)).alias("gone"),
    ).where("first._op = 'c'")
    log_end = log.agg(F.max("_version")).scalar()
    is_funded = F.col("funded").isNotNull() & (F.col("gone").isNull() | (F.col("funded") < F.col("gone")))
    end = F.when(is_funded, F.col("funded._version")).otherwise(F.coalesce(F.col("gone._version"), log_end))
    per_day = (
        loans.select(
            F.col("first.sector").alias("sector"),
            F.floor((end - F.col("first._version")) / F.lit(DAY_SECONDS)).cast("int").alias("day"),
            is_funded.cast("bigint").alias("funded"),
        )
        .groupBy("sector", "day")
        .agg(F.count(F.lit(1)).alias("ended"), F.sum("funded").alias("funded"))
    )
    by_day = Window.partitionBy("sector").orderBy("day")
    at_risk = F.sum("ended").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    still_open = F.product(F.lit(1.0) - F.col("funded") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("at_risk", at_risk).select(
        "sector", "day", "at_risk", "funded", (F.lit(1.0) - still_open).alias("funded_share")
    )


def _training_day_sql(day: str) -> str:
    """Equivalent DuckDB SQL for one observation day: the feature mart then, joined with the loans a week later."""

    def up_to(sql: str, second: int) -> str:
        return sql.replace("FROM change_log", f"FROM (SELECT * FROM change_log WHERE _version <= {second})")

    features = up_to(models.LOAN_FEATURES_SQL, _midnight(day)).replace("DATE '2026-06-01'", f"DATE '{day}'")
    later = up_to(CURRENT_LOANS_SQL, _midnight(day) + OUTCOME_DAYS * DAY_SECONDS)
    return f"""
SELECT TIMESTAMPTZ '{day} 00:00:00+00' AS observed_at, f.* EXCLUDE (target_is_fully_funded),
       CASE WHEN l.funded_amount >= l.loan_amount THEN 1 ELSE 0 END AS funded_in_week
FROM ({features}) f JOIN ({later}) l ON l.id = f.loan_id WHERE f.funded_amount < f.loan_amount
"""


TRAINING_SET_SQL = " UNION ALL ".join(_training_day_sql(day) for day in OBSERVED_DAYS)

FUNDING_TIME_SQL = """
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version, seq) AS n FROM (SELECT DISTINCT * FROM change_log)
), loans AS (
    SELECT id, any_value(sector) FILTER (n = 1) AS sector, min(_version) AS born,
           min(n) FILTER (is_deleted = 0 AND funded_amount >= loan_amount) AS funded_n,
           min(_version) FILTER (is_deleted = 0 AND funded_amount >= loan_amount) AS funded_at,
           min(n) FILTER (is_deleted = 1) AS gone_n, min(_version) FILTER (is_deleted = 1) AS gone_at
    FROM v GROUP BY id HAVING any_value(_op) FILTER (n = 1) = 'c'
), ended AS (
    SELECT sector, coalesce(funded_n < coalesce(gone_n, 1e18), false) AS funded,
           CASE WHEN funded_n < coalesce(gone_n, 1e18) THEN funded_at
                ELSE coalesce(gone_at, (SELECT max(_version) FROM change_log)) END - born AS seconds
    FROM loans
), days AS (
    SELECT sector, CAST(seconds // 86400 AS INTEGER) AS day, count(*) AS n, count(*) FILTER (funded) AS funded
    FROM ended GROUP BY ALL
), risk AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY sector ORDER BY day DESC) AS BIGINT) AS at_risk FROM days
)
SELECT sector, day, at_risk, funded, 1 - product(1 - funded / at_risk) OVER (PARTITION BY sector ORDER BY day) AS funded_share
FROM risk
"""
