"""Batch and streaming scans of the stored tables.

A table is the Parquet data set ``<folder>/<name>.parquet``, either one file
or a directory of files.  Reads always use the declared schema, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_location(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream: each new file is new input.

    A single-file table is addressed through a one-file glob, since a file
    stream lists a directory or a pattern.
    """
    location = table_location(folder, name)
    if os.path.isfile(location):
        location = location[:-1] + "[" + location[-1] + "]"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def kafka_change_messages(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Broker change records from Kafka in the landed ``change_messages`` layout.

    Needs the Spark Kafka connector on the classpath; the landed-file stream
    (``stream_table(..., "change_messages")``) has the same columns.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    reader = reader.option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
