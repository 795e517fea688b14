"""Connector envelopes: table selection, unwrapping, JSON encoding, log rows.

An envelope carries the row image ``before`` and ``after`` a change.  The
unwrapped record is the new image; a delete becomes a key-only record flagged
``__deleted = 'true'``.  Encoding writes schemaless JSON key and value
messages with a tombstone (NULL value) after each delete, so a compacted
topic can drop the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import micros_to_second, or_epoch
from ledgerflow.schemas import CHANGE_LOG_COLUMNS, ROW_IMAGE_FIELDS, TEXT_FIELDS

# Tables whose changes are captured, as (schema, table), and the topic prefix.
CAPTURED_TABLES = [("lending", "loans")]
TOPIC_PREFIX = "cdc"

UNWRAPPED_COLUMNS = ["lsn", *ROW_IMAGE_FIELDS, "__op", "__deleted", "__ts_ms"]


def captured_events(envelopes: DataFrame, tables: list[tuple[str, str]] = CAPTURED_TABLES) -> DataFrame:
    """Envelopes of the captured tables only."""
    match = F.lit(False)
    for schema, table in tables:
        match = match | ((F.col("source.schema") == F.lit(schema)) & (F.col("source.table") == F.lit(table)))
    return envelopes.filter(match)


def select_captured_tables(
    envelopes: DataFrame, tables: list[tuple[str, str]] = CAPTURED_TABLES, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Events of the listed tables only, each routed to ``prefix.schema.table``."""
    topic = F.concat_ws(".", F.lit(prefix), F.col("source.schema"), F.col("source.table"))
    return captured_events(envelopes, tables).select("lsn", "op", "ts_ms", topic.alias("topic"))


def unwrap_change_envelope(envelopes: DataFrame) -> DataFrame:
    """The new row image per event; deletes take the key-only ``before`` image."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return envelopes.select(
        "lsn",
        *[image[c].alias(c) for c in ROW_IMAGE_FIELDS],
        F.col("op").alias("__op"),
        F.when(F.col("op") == "d", "true").otherwise("false").alias("__deleted"),
        F.col("ts_ms").alias("__ts_ms"),
    )


def encode_change_json(unwrapped: DataFrame) -> DataFrame:
    """JSON key and value messages per event, plus a tombstone after each delete.

    NULL fields are written as JSON null, amounts as numbers and times as
    integer microseconds.
    """
    key = F.to_json(F.struct("id"))
    value = F.to_json(F.struct(*ROW_IMAGE_FIELDS, "__op", "__deleted"), {"ignoreNullFields": "false"})
    message = F.struct(F.lit(False).alias("tombstone"), value.alias("msg_value"))
    tombstone = F.struct(F.lit(True).alias("tombstone"), F.lit(None).cast("string").alias("msg_value"))
    messages = F.when(F.col("__op") == "d", F.array(message, tombstone)).otherwise(F.array(message))
    return unwrapped.select("lsn", key.alias("msg_key"), F.explode(messages).alias("m")).select(
        "lsn", "m.tombstone", "msg_key", "m.msg_value"
    )


def envelopes_to_log_rows(envelopes: DataFrame, tables: list[tuple[str, str]] = CAPTURED_TABLES) -> DataFrame:
    """Captured envelopes as typed change-log rows, one per log position.

    Copies delivered twice at the same ``lsn`` give one row, from the copy
    with the smallest ``ts_ms``.
    """
    unwrapped = unwrap_change_envelope(captured_events(envelopes, tables))
    rows = unwrapped.select(
        "id",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_FIELDS[:2]],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("funded_amount", "loan_amount")],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_FIELDS[2:]],
        or_epoch(micros_to_second("posted_date")).alias("posted_date"),
        or_epoch(micros_to_second("updated_at")).alias("source_updated_at"),
        F.col("__op").alias("_op"),
        F.when(F.col("__op") == "d", 1).otherwise(0).alias("is_deleted"),
        F.floor(F.col("__ts_ms") / F.lit(1000)).cast("bigint").alias("_version"),
        F.col("lsn").alias("seq"),
        "__ts_ms",
    )
    data = [c for c in rows.columns if c not in ("seq", "__ts_ms")]
    first = rows.groupBy("seq").agg(F.min(F.struct("__ts_ms", *data)).alias("r"))
    return first.select(*[F.col(f"r.{c}").alias(c) for c in data], "seq").select(*CHANGE_LOG_COLUMNS)


# Equivalent DuckDB SQL over the stored envelopes, used to test the operators above.
CAPTURED_EVENTS_SQL = """
SELECT lsn, op, ts_ms, 'cdc.' || source.schema || '.' || source."table" AS topic
FROM change_envelopes WHERE source.schema = 'lending' AND source."table" = 'loans'
"""

UNWRAPPED_EVENTS_SQL = """
WITH i AS (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img FROM change_envelopes)
SELECT lsn, img.id, img.name, img.status, img.funded_amount, img.loan_amount, img.activity, img.sector,
       img.country, img.town, img.posted_date, img.ingested_at, img.updated_at, op AS __op,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted, ts_ms AS __ts_ms
FROM i
"""

LOG_ROWS_FROM_ENVELOPES_SQL = """
WITH i AS (
    SELECT *, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img,
           row_number() OVER (PARTITION BY lsn ORDER BY ts_ms) AS rn
    FROM change_envelopes WHERE source.schema || '.' || source."table" = 'lending.loans'
)
SELECT img.id AS id, coalesce(img.name, '') AS name, coalesce(img.status, '') AS status,
       coalesce(img.funded_amount, 0.0) AS funded_amount, coalesce(img.loan_amount, 0.0) AS loan_amount,
       coalesce(img.activity, '') AS activity, coalesce(img.sector, '') AS sector,
       coalesce(img.country, '') AS country, coalesce(img.town, '') AS town,
       coalesce(date_trunc('second', make_timestamptz(img.posted_date)), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS posted_date,
       coalesce(date_trunc('second', make_timestamptz(img.updated_at)), TIMESTAMPTZ '1970-01-01 00:00:00+00')
           AS source_updated_at,
       op AS _op, CASE WHEN op = 'd' THEN 1 ELSE 0 END AS is_deleted, CAST(floor(ts_ms / 1000) AS BIGINT) AS _version,
       lsn AS seq
FROM i WHERE rn = 1
"""
