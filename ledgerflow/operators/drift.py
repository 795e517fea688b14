"""Schema drift: which JSON fields and types arrive, against what the jobs read.

Documents are parsed as VARIANT values, so a field's type is found per document at run time and new fields
need no schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import is_json_object

MISSING = "missing"
# Fields that the ingest and the message decoding read, with the JSON type that each expects.
_NUMBERS, _TEXTS = ["id", "funded_amount", "loan_amount"], ["name", "status", "activity", "sector"]
API_FIELDS = {**dict.fromkeys(_NUMBERS, "number"), **dict.fromkeys([*_TEXTS, "posted_date"], "string"), "location": "object"}
BROKER_FIELDS = {
    **dict.fromkeys([*_NUMBERS, "posted_date", "updated_at"], "number"),
    **dict.fromkeys([*_TEXTS, "country", "town", "__op", "__deleted"], "string"),
}


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def api_loans(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """Every loan object of the ``kept`` pages (fetch_id) as a VARIANT ``object``."""
    body = F.try_parse_json("body")
    bodies = pages.join(kept.select("fetch_id"), "fetch_id", "left_semi")
    loans = bodies.select(F.explode(F.try_variant_get(body, "$.loans", "array<variant>")).alias("object"))
    return loans.where(json_type(F.col("object")) == "object")


def broker_objects(messages: DataFrame) -> DataFrame:
    """Every message value that is a JSON object as a VARIANT ``object``."""
    return messages.where(is_json_object("msg_value")).select(F.try_parse_json("msg_value").alias("object"))


def schema_drift(objects: DataFrame, source: str, read: dict[str, str]) -> DataFrame:
    """Per top-level field and JSON type, how many of the ``objects`` show it, and a verdict.

    ``read`` maps the fields that are read to their expected type.  A field is 'ok' with that type or null and
    'wrong_type' with another one; objects that lack it count as 'missing'.  Other fields are 'unread'.
    """
    spark = objects.sparkSession
    fields = spark.sql("SELECT f.key AS field, f.value AS value FROM {objects}, LATERAL variant_explode(object) AS f", objects=objects)
    found = fields.groupBy("field", json_type(F.col("value")).alias("json_type")).agg(F.count("*").alias("objects"))
    expected = spark.createDataFrame(list(read.items()), "field string, expected string")
    present = found.groupBy("field").agg(F.sum("objects").alias("present"))
    total = objects.agg(F.count("*").alias("total"))
    lacking = (
        expected.join(present, "field", "left")
        .join(F.broadcast(total))  # one row
        .select("field", F.lit(MISSING).alias("json_type"), (F.col("total") - F.coalesce("present", F.lit(0))).alias("objects"))
        .where("objects > 0")
    )
    verdict = (
        F.when(F.col("expected").isNull(), "unread")
        .when(F.col("json_type") == MISSING, MISSING)
        .when(F.col("json_type").isin("null") | (F.col("json_type") == F.col("expected")), "ok")
        .otherwise("wrong_type")
    )
    return found.unionByName(lacking).join(F.broadcast(expected), "field", "left").select(
        F.lit(source).alias("source"), "field", "json_type", "objects", verdict.alias("verdict")
    )
