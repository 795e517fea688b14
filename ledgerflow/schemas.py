"""Declared schemas of every input and of the JSON documents inside them.

Schemas are never inferred: a new or renamed field upstream must not change
what a job reads silently.
"""

from __future__ import annotations

LOAN_FIELDS = ["name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town"]
TEXT_FIELDS = ["name", "status", "activity", "sector", "country", "town"]
AMOUNT_FIELDS = ["funded_amount", "loan_amount"]

CHANGE_LOG = (
    "id bigint, name string, status string, funded_amount double, loan_amount double, "
    "activity string, sector string, country string, town string, posted_date timestamp, "
    "source_updated_at timestamp, _op string, is_deleted int, _version bigint, seq bigint"
)
CHANGE_LOG_COLUMNS = [
    "id", "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town",
    "posted_date", "source_updated_at", "_op", "is_deleted", "_version", "seq",
]
LOAN_STATE_COLUMNS = CHANGE_LOG_COLUMNS[:11]

CHANGE_MESSAGES = (
    "topic string, partition_id int, msg_offset bigint, broker_ts timestamp, msg_key string, msg_value string"
)

_ROW_IMAGE = (
    "struct<id: bigint, name: string, status: string, funded_amount: double, loan_amount: double, "
    "activity: string, sector: string, country: string, town: string, posted_date: bigint, "
    "ingested_at: bigint, updated_at: bigint>"
)
CHANGE_ENVELOPES = (
    "lsn bigint, op string, ts_ms bigint, "
    "source struct<connector: string, db: string, schema: string, table: string, tx_id: bigint, snapshot: string>, "
    f"before {_ROW_IMAGE}, after {_ROW_IMAGE}"
)
ROW_IMAGE_FIELDS = [
    "id", "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town",
    "posted_date", "ingested_at", "updated_at",
]

SOURCE_LOANS = (
    "id bigint, name string, status string, funded_amount decimal(15,2), loan_amount decimal(15,2), "
    "activity string, sector string, country string, town string, posted_date timestamp, "
    "ingested_at timestamp, updated_at timestamp"
)
SOURCE_COLUMNS = [
    "id", "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town",
    "posted_date", "ingested_at", "updated_at",
]

LOAN_API_PAGES = (
    "fetch_id bigint, run_id bigint, page int, per_page int, status_filter string, attempt int, "
    "requested_at timestamp, http_status int, body string"
)

MONITOR_POLLS = (
    "pipeline string, polled_at timestamp, source_count bigint, target_count bigint, "
    "max_updated_at timestamp, lag_probe_ok boolean, status_json string"
)

METRIC_SAMPLES = "metric string, labels string, ts timestamp, value double"

ALERT_RULES = (
    "rule string, title string, metric string, transform string, range_seconds int, comparator string, "
    "threshold double, hold_seconds int, severity string, on_no_data string, on_error string"
)

# JSON documents.  Every leaf is read as text first so that one odd field
# cannot null a whole record; typing happens afterwards with try_cast.
API_PAGE_BODY = "struct<loans: array<string>>"
API_LOAN_TEXT = (
    "struct<id: string, name: string, status: string, funded_amount: string, loan_amount: string, "
    "activity: string, sector: string, location: string, posted_date: string>"
)
API_LOAN_ID = "struct<id: bigint>"
API_LOAN_LOCATION = "struct<location: struct<country: string, town: string>>"

WIRE_VALUE = (
    "struct<id: bigint, name: string, status: string, funded_amount: string, loan_amount: string, "
    "activity: string, sector: string, country: string, town: string, posted_date: string, "
    "ingested_at: string, updated_at: string, __op: string, __deleted: string>"
)

CONNECTOR_STATUS = "struct<connector: struct<state: string>, tasks: array<struct<state: string>>>"

TABLES = {
    "change_log": CHANGE_LOG,
    "change_messages": CHANGE_MESSAGES,
    "change_envelopes": CHANGE_ENVELOPES,
    "source_loans": SOURCE_LOANS,
    "loan_api_pages": LOAN_API_PAGES,
    "monitor_polls": MONITOR_POLLS,
    "metric_samples": METRIC_SAMPLES,
    "alert_rules": ALERT_RULES,
}
