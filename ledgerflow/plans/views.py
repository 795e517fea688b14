"""Named views over the change log, for SQL users and dashboards.

The staging and enriched layers are cheap projections, so they stay views:
every query against them is planned together with the resolution of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import models, versions


def publish_views(spark: SparkSession, log: DataFrame, prefix: str = "") -> list[str]:
    """Register ``current_loans``, ``stage_loans`` and ``enrich_loans`` as temporary views."""
    current = versions.current_loans(log)
    staged = models.stage_loans(current)
    views = {"current_loans": current, "stage_loans": staged, "enrich_loans": models.enrich_loans(staged)}
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return [f"{prefix}{n}" for n in views]
