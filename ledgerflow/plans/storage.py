"""Versioned tables on plain Parquet: atomic publish without a table format.

Spark cannot safely overwrite a path it is reading, and a failed overwrite
leaves a half-written table.  Every write here goes to a new version folder
that no reader knows about; a *commit* then appends one small file to the
store's catalog naming the versions that are now current.  Readers resolve
the catalog first, so they switch to a new version at once, and a write that
fails before its commit leaves the previous version readable.

Layout below the store root::

    <table>/v=<version>/part-*.parquet                    unpartitioned
    <table>/<part_col>=<value>/v=<version>/part-*.parquet partitioned
    <table>/_empty/v=<version>/part-*.parquet             schema of a partitioned version without rows
    _catalog/part-*.parquet                               commits

A partitioned table may replace a single partition (a backfill); the other
partitions keep their files untouched.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import storage_root

CATALOG_SCHEMA = "table string, commit_id string, full boolean, part_value string, version string"


def new_version() -> str:
    """A version id that sorts by creation time and is unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def existing_paths(spark: SparkSession, patterns: list[str]) -> list[str]:
    """The patterns that match a file or folder in their own file system."""
    found = []
    for pattern in patterns:
        path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
        if len(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []):
            found.append(pattern)
    return found


@dataclass
class Staged:
    """Data written under a new version, not yet visible to readers."""

    table: str
    version: str
    part_col: str | None = None
    part_values: list[str] | None = None  # partitions written; None means all of them
    full: bool = True


class TableStore:
    """A folder of versioned tables with an append-only commit catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{storage_root(spark)}/tables").rstrip("/")
        self._catalog: list[tuple] | None = None

    def refresh(self) -> None:
        """Forget the cached catalog, to see commits made by other writers since."""
        self._catalog = None

    def _catalog_rows(self) -> list[tuple]:
        """All commits, read once per store and extended by this store's own publishes.

        The catalog is metadata: a handful of rows per publish.
        """
        if self._catalog is None:
            try:
                catalog = self.spark.read.schema(CATALOG_SCHEMA).parquet(f"{self.root}/_catalog")
                self._catalog = [tuple(r) for r in catalog.collect()]
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._catalog = []
        return self._catalog

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- writing -----------------------------------------------------------------

    def stage(self, table: str, df: DataFrame, part_col: str | None = None,
              sort_by: list[str] | None = None, single_file: bool = False) -> Staged:
        """Write ``df`` as a new, unpublished version of ``table``.

        Partitioned tables are range-partitioned on (partition column, sort
        keys) first, so a busy partition is written by several tasks and each
        file is sorted, which keeps Parquet min/max statistics selective.
        """
        version = new_version()
        sort_by = sort_by or []
        if part_col:
            out = df.repartitionByRange(F.col(part_col), *[F.col(c) for c in sort_by])
            out = out.sortWithinPartitions(part_col, *sort_by).withColumn("v", F.lit(version))
            self._write_partitions(table, out, part_col, version)
        else:
            # Each file is sorted, which keeps Parquet min/max statistics selective, without the
            # sampling pass and extra shuffle of a global sort.
            out = df.repartition(1) if single_file else df
            if sort_by:
                out = out.sortWithinPartitions(*sort_by)
            out.write.mode("error").parquet(f"{self.path(table)}/v={version}")
        return Staged(table, version, part_col)

    def stage_partition(self, table: str, df: DataFrame, part_col: str, part_value: str,
                        sort_by: list[str] | None = None) -> Staged:
        """Write a replacement for one partition of ``table``."""
        version = new_version()
        sort_by = sort_by or []
        out = df.filter(F.col(part_col) == F.lit(part_value)).repartitionByRange(*[F.col(c) for c in sort_by or [part_col]])
        out = out.sortWithinPartitions(*sort_by) if sort_by else out
        self._write_partitions(table, out.withColumn("v", F.lit(version)), part_col, version)
        return Staged(table, version, part_col, part_values=[str(part_value)], full=False)

    def stage_partitions(self, table: str, df: DataFrame, part_col: str, part_values: list[str],
                         sort_by: list[str] | None = None, cluster: bool = False) -> Staged:
        """Write replacements for several partitions of ``table``; ``df`` holds only their rows.

        With ``cluster`` each partition value is written by one task (for
        evenly sized partitions such as hash buckets); otherwise rows are
        written where they are, which suits a batch's output with a single
        partition value.
        """
        version = new_version()
        sort_by = sort_by or []
        out = df.repartition(F.col(part_col)) if cluster else df
        out = out.sortWithinPartitions(part_col, *sort_by).withColumn("v", F.lit(version))
        self._write_partitions(table, out, part_col, version)
        return Staged(table, version, part_col, part_values=list(part_values), full=False)

    def _write_partitions(self, table: str, df: DataFrame, part_col: str, version: str) -> None:
        """Write a partitioned version; one without rows leaves its schema, so that readers find the table."""
        df.write.mode("append").partitionBy(part_col, "v").parquet(self.path(table))
        if not existing_paths(self.spark, [f"{self.path(table)}/{part_col}=*/v={version}"]):
            df.limit(0).write.parquet(f"{self.path(table)}/_empty/v={version}")

    def read_staged(self, staged: Staged) -> DataFrame:
        """All rows of one version, whether published or not."""
        if staged.part_col is None:
            return self.spark.read.parquet(f"{self.path(staged.table)}/v={staged.version}")
        return self._read_partitions(staged.table, [f"{self.path(staged.table)}/{staged.part_col}=*/v={staged.version}"])

    def _read_partitions(self, table: str, patterns: list[str]) -> DataFrame:
        paths = existing_paths(self.spark, patterns)
        if not paths:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.path(table)}/_empty")
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)

    def publish(self, *staged: Staged) -> str:
        """Make staged versions current together, in one catalog file."""
        commit = new_version()
        rows = []
        for s in staged:
            if s.part_values is None:
                rows.append((s.table, commit, s.full, None, s.version))
            else:
                rows.extend((s.table, commit, s.full, p, s.version) for p in s.part_values)
        self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_catalog"
        )
        self._catalog_rows().extend(rows)
        return commit

    # -- reading -----------------------------------------------------------------

    def _commits(self, table: str) -> list[dict]:
        names = ["table", "commit_id", "full", "part_value", "version"]
        rows = [dict(zip(names, r)) for r in self._catalog_rows() if r[0] == table]
        return sorted(rows, key=lambda r: r["commit_id"])

    def current_versions(self, table: str) -> dict[str | None, str]:
        """Partition value (or None) to the version that is current for it."""
        current: dict[str | None, str] = {}
        last_commit = None
        for row in self._commits(table):
            if row["full"] and row["commit_id"] != last_commit:
                current = {}
            last_commit = row["commit_id"]
            current[row["part_value"]] = row["version"]
        return current

    def exists(self, table: str) -> bool:
        return bool(self.current_versions(table))

    def read(self, table: str, part_col: str | None = None) -> DataFrame:
        """The current version of ``table``.

        A partitioned table is the partitions of its last full version, with
        any partition replaced since taken from its own newer version.
        """
        current = self.current_versions(table)
        if not current:
            raise FileNotFoundError(f"table {table!r} has no published version in {self.root}")
        full = current.get(None)
        if part_col is None:
            return self.spark.read.parquet(f"{self.path(table)}/v={full}")
        replaced = {p: v for p, v in current.items() if p is not None}
        paths = [f"{self.path(table)}/{part_col}=*/v={full}"] if full else []
        paths += [f"{self.path(table)}/{part_col}={p}/v={v}" for p, v in replaced.items()]
        df = self._read_partitions(table, paths)
        if full and replaced:
            stale = F.col(part_col).cast("string").isin(list(replaced)) & (F.col("v") == F.lit(full))
            df = df.filter(~stale)
        return df.drop("v")
