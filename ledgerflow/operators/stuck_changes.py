"""Where a missing change is: the stage between the operational table and the change log that holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.messages import MERGED_STATE_CTE
from ledgerflow.operators.reconcile import ROW_RECONCILIATION_SQL


def explain_drift(issues: DataFrame, events: DataFrame, undecodable: DataFrame) -> DataFrame:
    """The stage at which the change of each loan in ``issues`` got stuck.

    ``issues`` are the rows of ``row_level_reconciliation``, ``events`` all stored and waiting versions with
    their event order ``ord``, ``undecodable`` the loan ids named by bad messages.  A version fits when it says
    what the operational table says.  ``landing``: the newest version fits, so the log has yet to take it.
    ``ordering``: another one fits but lost.  ``decoding``: a bad message names the loan.  ``capture``: nothing
    of the change ever left the source.
    """
    deleted = F.col("is_deleted") == 1
    same = (
        (F.col("status") == F.coalesce("source_status", F.lit("")))
        & (F.col("funded_amount") == F.coalesce("source_funded_amount", F.lit(0.0)))
        & (F.col("loan_amount") == F.coalesce("source_loan_amount", F.lit(0.0)))
    )
    fits = F.when(F.col("issue") == "missing_in_source", deleted).otherwise(~deleted & same)
    source = issues.select("id", "issue", "source_status", "source_funded_amount", "source_loan_amount")
    # One row per loan leaves each task, however many versions the loan has.
    found = (
        events.select("id", "ord", "is_deleted", "status", "funded_amount", "loan_amount")
        .join(source, "id")
        .select("id", "ord", fits.alias("fits"))
        .groupBy("id")
        .agg(F.max_by("fits", "ord").alias("newest_fits"), F.bool_or("fits").alias("any_fits"))
    )
    named = undecodable.select("id").distinct().withColumn("named", F.lit(True))
    stage = (
        F.when(F.col("newest_fits"), "landing")
        .when(F.col("any_fits"), "ordering")
        .when(F.col("named"), "decoding")
        .otherwise("capture")
    )
    return source.select("id", "issue").join(found, "id", "left").join(named, "id", "left").select(
        "id", "issue", stage.alias("stage")
    )


STUCK_CHANGES_SQL = MERGED_STATE_CTE + f"""
, issues AS ({ROW_RECONCILIATION_SQL}), fitting AS (
    SELECT i.id, e.rn,
           CASE WHEN issue = 'missing_in_source' THEN e.is_deleted = 1
                ELSE e.is_deleted = 0 AND e.status = coalesce(source_status, '')
                     AND e.funded_amount = coalesce(source_funded_amount, 0)
                     AND e.loan_amount = coalesce(source_loan_amount, 0) END AS fits
    FROM issues i JOIN ranked e ON e.id = i.id
), bad AS (
    SELECT CAST(json_extract_string(m.msg_key, '$.id') AS BIGINT) AS id
    FROM change_messages m JOIN t USING (topic, partition_id, msg_offset)
    WHERE (NOT t.is_obj OR t.id_type IS NULL OR t.id_type NOT IN ('BIGINT', 'UBIGINT')) AND json_valid(m.msg_key)
)
SELECT id, issue,
       CASE WHEN id IN (SELECT id FROM fitting WHERE fits AND rn = 1) THEN 'landing'
            WHEN id IN (SELECT id FROM fitting WHERE fits) THEN 'ordering'
            WHEN id IN (SELECT id FROM bad WHERE id IS NOT NULL) THEN 'decoding' ELSE 'capture' END AS stage
FROM issues
"""
