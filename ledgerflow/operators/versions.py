"""Key resolution over the change log.

The change log holds many versions per loan.  A version wins when it has the
highest arrival version (``_version``, epoch seconds) and, among those, the
highest arrival sequence (``seq``).  Deletes are filtered *after* resolution,
so a key-only delete hides every earlier version of its loan, whichever month
partition those live in, and a create after a delete makes the loan live again.

Resolution keeps the first row per id in descending (``_version``, ``seq``)
order.  Spark applies that limit in each map partition before the shuffle,
so a busy loan sends one row per partition instead of all its versions, and
exact repeated rows need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import CHANGE_LOG_COLUMNS, LOAN_STATE_COLUMNS

ORDER = ["_version", "seq"]


def winning_versions(log: DataFrame, key: str = "id", order: list[str] = ORDER) -> DataFrame:
    """One row per key: the complete winning row, delete markers included.

    ``row_number() == 1`` over the key plans as a ``WindowGroupLimit`` on both
    sides of one shuffle: each map partition keeps only its best row per key
    before shuffling, so a busy key sends one row per partition, and columns
    the caller never reads are pruned down to the Parquet scan.
    """
    best_first = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    ranked = log.withColumn("__rank", F.row_number().over(best_first))
    return ranked.filter(F.col("__rank") == 1).drop("__rank")


def current_loans(log: DataFrame) -> DataFrame:
    """The current live row per loan: resolve versions first, then drop deletes."""
    return (
        winning_versions(log.select(*CHANGE_LOG_COLUMNS))
        .filter(F.col("is_deleted") == 0)
        .select(*LOAN_STATE_COLUMNS)
    )


def latest_by_key(log: DataFrame) -> DataFrame:
    """Each loan's winning version with its flags and its number of distinct versions.

    Copies are folded per (loan, sequence) first, so the count of versions is
    a plain count and the winner a plain maximum in the second step.
    """
    per_version = log.groupBy("id", "seq").agg(F.max(F.struct("_version", "_op", "is_deleted")).alias("v"))
    resolved = per_version.groupBy("id").agg(
        F.max(F.struct(F.col("v._version").alias("_version"), "seq", F.col("v._op").alias("_op"),
                       F.col("v.is_deleted").alias("is_deleted"))).alias("w"),
        F.count(F.lit(1)).alias("versions"),
    )
    return resolved.select(
        "id",
        F.col("w._op").alias("_op"),
        F.col("w.is_deleted").alias("is_deleted"),
        F.col("w._version").alias("_version"),
        F.col("w.seq").alias("seq"),
        "versions",
    )


def log_as_of(log: DataFrame, as_of_version: int) -> DataFrame:
    """The log as it stood at an arrival version; the filter reaches the Parquet scan."""
    return log.filter(F.col("_version") <= F.lit(as_of_version))


def current_loans_as_of(log: DataFrame, as_of_version: int) -> DataFrame:
    """Time travel: live loans as of an arrival version."""
    return current_loans(log_as_of(log, as_of_version))


def compact_change_log(log: DataFrame) -> DataFrame:
    """Only each loan's winning version, delete markers kept, so resolution is unchanged."""
    return winning_versions(log.select(*CHANGE_LOG_COLUMNS))


# Equivalent DuckDB SQL over the stored table, used to test the operators above.
CURRENT_LOANS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, seq DESC) AS rn
    FROM change_log
)
SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town,
       posted_date, source_updated_at
FROM ranked WHERE rn = 1 AND is_deleted = 0
"""

LATEST_BY_KEY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, seq DESC) AS rn,
           count(DISTINCT seq) OVER (PARTITION BY id) AS versions
    FROM change_log
)
SELECT id, _op, is_deleted, _version, seq, versions FROM ranked WHERE rn = 1
"""

CURRENT_LOANS_AS_OF_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, seq DESC) AS rn
    FROM change_log WHERE _version <= 1779840000
)
SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town,
       posted_date, source_updated_at
FROM ranked WHERE rn = 1 AND is_deleted = 0
"""

COMPACTED_LOG_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, seq DESC) AS rn
    FROM change_log
)
SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town,
       posted_date, source_updated_at, _op, is_deleted, _version, seq
FROM ranked WHERE rn = 1
"""
