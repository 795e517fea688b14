"""Broker change messages: decode, normalise into log rows, quarantine, audit.

A record is named by ``(topic, partition_id, msg_offset)``; repeated copies
of a record are one record.  A NULL value is a tombstone (it follows a
delete) and carries no row.  A value that is not a JSON object, or whose
``id`` is not an integer, goes to quarantine instead of becoming loan 0.
The same functions serve batch reads and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import is_json_object, micros_to_second, or_epoch
from ledgerflow.operators.models import ENRICH_FROM_CURRENT_CTE, PORTFOLIO_KPIS_SELECT, SECTOR_MART_SELECT

RECORD_KEY = ["topic", "partition_id", "msg_offset"]
WIRE_TEXT = ["name", "status", "activity", "sector", "country", "town", "__op", "__deleted"]
WIRE_COLUMNS = [
    "topic", "partition_id", "msg_offset", "id", "name", "status", "funded_amount", "loan_amount", "activity",
    "sector", "country", "town", "posted_date", "updated_at", "__op", "__deleted",
]
NORMALIZED_COLUMNS = [
    "topic", "partition_id", "msg_offset", "id", "name", "status", "funded_amount", "loan_amount", "activity",
    "sector", "country", "town", "posted_date", "source_updated_at", "_op", "is_deleted", "_version",
]
QUARANTINE_COLUMNS = ["topic", "partition_id", "msg_offset", "broker_ts", "reason", "msg_value"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record; copies at the same offset are identical."""
    return messages.dropDuplicates(RECORD_KEY)


def _parsed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_v", F.from_json("msg_value", schemas.WIRE_VALUE))


def _bad_reason() -> Column:
    v = F.col("msg_value")
    is_obj = is_json_object(v)
    return F.when(v.isNull(), F.lit(None)).when(~is_obj, "unparseable").when(F.col("_v.id").isNull(), "missing_id")


def decode_records(messages: DataFrame) -> DataFrame:
    """Typed wire records of the good messages, with the record identity and broker time.

    Text NULL or missing becomes '', amounts 0; times stay epoch microseconds.
    """
    good = _parsed(messages).filter(F.col("_v.id").isNotNull() & is_json_object("msg_value"))
    text = {c: F.coalesce(F.col(f"_v.{c}"), F.lit("")).alias(c) for c in WIRE_TEXT}
    amount = {c: F.coalesce(F.col(f"_v.{c}").try_cast("double"), F.lit(0.0)).alias(c) for c in schemas.AMOUNT_FIELDS}
    micros = {c: F.col(f"_v.{c}").try_cast("bigint").alias(c) for c in ("posted_date", "updated_at")}
    cols = {**text, **amount, **micros, "id": F.col("_v.id").alias("id")}
    return good.select(*RECORD_KEY, "broker_ts", *[cols[c] for c in WIRE_COLUMNS[3:]])


def decode_change_json(messages: DataFrame) -> DataFrame:
    return decode_records(distinct_records(messages)).select(*WIRE_COLUMNS)


def normalize_records(decoded: DataFrame) -> DataFrame:
    """Wire records as change-log rows: whole-second times, delete flag, arrival version."""
    return decoded.select(
        *RECORD_KEY,
        "id", "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town",
        or_epoch(micros_to_second("posted_date")).alias("posted_date"),
        or_epoch(micros_to_second("updated_at")).alias("source_updated_at"),
        F.col("__op").alias("_op"),
        F.when(F.col("__deleted") == "true", 1).otherwise(0).alias("is_deleted"),
        F.floor(F.unix_micros("broker_ts") / F.lit(1_000_000)).cast("bigint").alias("_version"),
        "broker_ts",
    )


def normalize_changes(messages: DataFrame) -> DataFrame:
    return normalize_records(decode_records(distinct_records(messages))).select(*NORMALIZED_COLUMNS)


def quarantine_records(messages: DataFrame) -> DataFrame:
    """Messages that cannot become log rows, with the reason; tombstones are not bad."""
    return (
        _parsed(messages)
        .select(*RECORD_KEY, "broker_ts", _bad_reason().alias("reason"), "msg_value")
        .filter(F.col("reason").isNotNull())
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    return quarantine_records(distinct_records(messages)).select(*QUARANTINE_COLUMNS)


def undecodable_ids(messages: DataFrame) -> DataFrame:
    """The loan ids that the keys of bad messages name, for messages whose value tells nothing."""
    bad = _parsed(messages).where(_bad_reason().isNotNull() & is_json_object("msg_key"))
    return bad.select(F.from_json("msg_key", "id bigint")["id"].alias("id")).where("id IS NOT NULL").distinct()


def republished_messages(messages: DataFrame) -> DataFrame:
    """Payloads held at more than one offset, as after a connector restart."""
    return (
        distinct_records(messages.filter(F.col("msg_value").isNotNull()))
        .groupBy("topic", "msg_key", "msg_value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("broker_ts").alias("first_offset_ts"),
            F.max("broker_ts").alias("last_offset_ts"),
        )
        .filter(F.col("records") > 1)
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct records and offsets missing inside the range."""
    offsets = messages.select("topic", "partition_id", "msg_offset").distinct()
    per_part = offsets.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_part.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records")
    )


# Equivalent DuckDB SQL over the stored broker records, used to test the operators above.
OFFSET_GAPS_SQL = """
SELECT topic, partition_id, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       CAST(count(DISTINCT msg_offset) AS BIGINT) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM change_messages GROUP BY topic, partition_id
"""

REPUBLISHED_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, msg_offset, broker_ts, msg_key, msg_value
           FROM change_messages WHERE msg_value IS NOT NULL)
SELECT topic, msg_key, msg_value, CAST(count(*) AS BIGINT) AS records, min(broker_ts) AS first_offset_ts,
       max(broker_ts) AS last_offset_ts
FROM r GROUP BY topic, msg_key, msg_value HAVING count(*) > 1
"""

_RECORDS_CTE = """
WITH r AS (
    SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, broker_ts, msg_value,
           json_type(CASE WHEN json_valid(msg_value) THEN msg_value ELSE '0' END) = 'OBJECT' AS is_obj
    FROM change_messages WHERE msg_value IS NOT NULL
), t AS (
    SELECT *, json_type(CASE WHEN is_obj THEN msg_value ELSE '{}' END, '$.id') AS id_type FROM r
)
"""

QUARANTINE_SQL = _RECORDS_CTE + """
SELECT topic, partition_id, msg_offset, broker_ts,
       CASE WHEN NOT is_obj THEN 'unparseable' ELSE 'missing_id' END AS reason, msg_value
FROM t WHERE NOT is_obj OR id_type IS NULL OR id_type NOT IN ('BIGINT', 'UBIGINT')
"""

NORMALIZED_RECORDS_CTE = _RECORDS_CTE + """
, g AS (SELECT * FROM t WHERE is_obj AND id_type IN ('BIGINT', 'UBIGINT'))
, norm AS (
    SELECT topic, partition_id, msg_offset, broker_ts, CAST(json_extract_string(msg_value, '$.id') AS BIGINT) AS id,
           coalesce(json_extract_string(msg_value, '$.name'), '') AS name,
           coalesce(json_extract_string(msg_value, '$.status'), '') AS status,
           coalesce(TRY_CAST(json_extract_string(msg_value, '$.funded_amount') AS DOUBLE), 0.0) AS funded_amount,
           coalesce(TRY_CAST(json_extract_string(msg_value, '$.loan_amount') AS DOUBLE), 0.0) AS loan_amount,
           coalesce(json_extract_string(msg_value, '$.activity'), '') AS activity,
           coalesce(json_extract_string(msg_value, '$.sector'), '') AS sector,
           coalesce(json_extract_string(msg_value, '$.country'), '') AS country,
           coalesce(json_extract_string(msg_value, '$.town'), '') AS town,
           coalesce(date_trunc('second', make_timestamptz(TRY_CAST(json_extract_string(msg_value, '$.posted_date') AS BIGINT))),
                    TIMESTAMPTZ '1970-01-01 00:00:00+00') AS posted_date,
           coalesce(date_trunc('second', make_timestamptz(TRY_CAST(json_extract_string(msg_value, '$.updated_at') AS BIGINT))),
                    TIMESTAMPTZ '1970-01-01 00:00:00+00') AS source_updated_at,
           coalesce(json_extract_string(msg_value, '$.__op'), '') AS _op,
           CASE WHEN json_extract_string(msg_value, '$.__deleted') = 'true' THEN 1 ELSE 0 END AS is_deleted,
           CAST(floor(epoch_us(broker_ts) / 1000000) AS BIGINT) AS _version
    FROM g
)
"""

NORMALIZED_CHANGES_SQL = NORMALIZED_RECORDS_CTE + """
SELECT topic, partition_id, msg_offset, id, name, status, funded_amount, loan_amount, activity, sector, country, town,
       posted_date, source_updated_at, _op, is_deleted, _version
FROM norm
"""

# Stored log plus broker records, last event per loan: _version, then log before broker, then seq or
# broker position.
MERGED_STATE_CTE = NORMALIZED_RECORDS_CTE + """
, ev AS (
    SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date,
           source_updated_at, _op, is_deleted, _version, 0 AS origin, seq, 0 AS bus, 0 AS pid, 0 AS off
    FROM change_log
    UNION ALL
    SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date,
           source_updated_at, _op, is_deleted, _version, 1, 0, epoch_us(broker_ts), partition_id, msg_offset
    FROM norm
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, origin DESC, seq DESC, bus DESC, pid DESC,
                                 off DESC) AS rn
    FROM ev
), merged AS (SELECT * FROM ranked WHERE rn = 1), cur AS (SELECT * FROM merged WHERE is_deleted = 0)
"""

MERGED_STATE_SQL = MERGED_STATE_CTE + """
SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date, source_updated_at,
       _op, is_deleted, _version
FROM merged
"""

LIVE_STATE_SQL = MERGED_STATE_CTE + """
SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date, source_updated_at
FROM cur
"""


LIVE_SECTOR_MART_SQL = MERGED_STATE_CTE + ENRICH_FROM_CURRENT_CTE + SECTOR_MART_SELECT

LIVE_KPIS_SQL = MERGED_STATE_CTE + ENRICH_FROM_CURRENT_CTE + PORTFOLIO_KPIS_SELECT

DECODED_RECORDS_SQL = NORMALIZED_RECORDS_CTE + """
SELECT topic, partition_id, msg_offset, CAST(json_extract_string(msg_value, '$.id') AS BIGINT) AS id,
       coalesce(json_extract_string(msg_value, '$.name'), '') AS name,
       coalesce(json_extract_string(msg_value, '$.status'), '') AS status,
       coalesce(TRY_CAST(json_extract_string(msg_value, '$.funded_amount') AS DOUBLE), 0.0) AS funded_amount,
       coalesce(TRY_CAST(json_extract_string(msg_value, '$.loan_amount') AS DOUBLE), 0.0) AS loan_amount,
       coalesce(json_extract_string(msg_value, '$.activity'), '') AS activity,
       coalesce(json_extract_string(msg_value, '$.sector'), '') AS sector,
       coalesce(json_extract_string(msg_value, '$.country'), '') AS country,
       coalesce(json_extract_string(msg_value, '$.town'), '') AS town,
       TRY_CAST(json_extract_string(msg_value, '$.posted_date') AS BIGINT) AS posted_date,
       TRY_CAST(json_extract_string(msg_value, '$.updated_at') AS BIGINT) AS updated_at,
       coalesce(json_extract_string(msg_value, '$.__op'), '') AS __op,
       coalesce(json_extract_string(msg_value, '$.__deleted'), '') AS __deleted
FROM g
"""
