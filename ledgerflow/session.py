"""Session settings and shared storage for jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Folder the jobs of one deployment write under; defaults to a folder below spark.checkpoint.dir.
STORAGE_ROOT_KEY = "ledgerflow.storageRoot"
# Version of the stored layout; a layout change gets a new folder instead of reading old state.
LAYOUT_VERSION = "4"
_LOCAL_ROOT_KEY = "ledgerflow.localStorageRoot"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator relies on.

    All times are UTC; timestamps without a zone are read as UTC wall time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, checkpoints and models.

    ``ledgerflow.storageRoot`` names it explicitly; otherwise it lies under
    ``spark.checkpoint.dir``, which a cluster points at shared storage.  Only a
    local-mode session with neither setting gets a fresh folder of its own.
    """
    root = spark.conf.get(STORAGE_ROOT_KEY, None)
    if not root:
        base = checkpoint_dir(spark)
        if base:
            root = f"{base.rstrip('/')}/ledgerflow"
    if not root:
        root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their tables under it"
            )
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set(_LOCAL_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))
    return f"{root.rstrip('/')}/layout-{LAYOUT_VERSION}"


def input_scope(folder: str) -> str:
    """A short, stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(str(folder).encode()).hexdigest()[:12]


def table_path(spark: SparkSession, *parts: str) -> str:
    """A path below the storage root."""
    return "/".join([storage_root(spark), *parts])
