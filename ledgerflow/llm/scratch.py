"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage of a long job: after the loss of an executor, later steps read the
table again and never repeat the work before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import table_path

# Removes a query's shuffle files as soon as its result is written.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run, in a folder of its own below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = table_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
        self._saved: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{len(self._saved)}"
        before = self.spark.conf.get(_CLEAN_SHUFFLES, None)
        self.spark.conf.set(_CLEAN_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_CLEAN_SHUFFLES)
            else:
                self.spark.conf.set(_CLEAN_SHUFFLES, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._saved[id(table)] = path
        self._keep = getattr(self, "_keep", []) + [table]
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that this object wrote and that no later step reads."""
        path = self._saved[id(table)]
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)
