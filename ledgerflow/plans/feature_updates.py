"""Keep the stored feature mart up to date by rewriting only the posting months that changes touch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import yyyymm
from ledgerflow.operators import models, versions
from ledgerflow.plans.storage import TableStore
from ledgerflow.streaming.state import live_rows, log_events, merge_events

MONTH = "posted_yyyymm"


class FeatureMart:
    """A feature mart over a change log, and the changes that it took in since.

    Winning changes are appended, never merged into stored ones; a loan's state is the newest of the log's
    rows and these.  Days since posting count up to ``as_of``, so each day has a mart of its own.
    """

    def __init__(self, store: TableStore, log: DataFrame, as_of: str):
        self.store, self.log, self.as_of = store, log, as_of
        self.name = f"feature_mart_{as_of[:10].replace('-', '')}"
        self.changes_name = f"{self.name}_changes"

    def _features(self, live: DataFrame) -> DataFrame:
        features = models.loan_feature_mart(models.enrich_loans(models.stage_loans(live)), self.as_of)
        return features.withColumn(MONTH, yyyymm("posted_date"))

    def build(self) -> None:
        """Build the whole mart from the log."""
        mart = self._features(versions.current_loans(self.log))
        self.store.publish(self.store.stage(self.name, mart, part_col=MONTH, sort_by=["loan_id"]))

    def rows(self) -> DataFrame:
        """The current mart."""
        return self.store.read(self.name, part_col=MONTH).select(*models.FEATURE_COLUMNS)

    def _events(self) -> DataFrame:
        events = log_events(self.log)
        if self.store.exists(self.changes_name):
            events = events.unionByName(self.store.read(self.changes_name, part_col="batch").select(*events.columns))
        return events

    def apply(self, events: DataFrame) -> list[int]:
        """Take in change events and return the months rewritten; events that lose or are known change nothing.

        A changed loan leaves the month it stood in and enters that of its new posting date, if it is live.
        """
        if not self.store.exists(self.name):
            self.build()
        batch = merge_events(events)
        known = merge_events(self._events().join(batch.select("id"), "id", "left_semi"))
        won = batch.join(known.select("id", F.col("ord").alias("known")), "id", "left").where("known IS NULL OR ord > known")
        number = uuid.uuid4().hex
        staged = self.store.stage_partitions(self.changes_name, won.drop("known").withColumn("batch", F.lit(number)), "batch", [number])
        changed = self.store.read_staged(staged)
        stored = self.store.read(self.name, part_col=MONTH)
        ids, new = changed.select(F.col("id").alias("loan_id")), self._features(live_rows(changed))
        left = stored.select("loan_id", MONTH).join(ids, "loan_id", "left_semi")
        # One value per posting month.
        months = sorted(r[0] for r in left.select(MONTH).unionByName(new.select(MONTH)).distinct().collect())
        if months:
            kept = stored.where(F.col(MONTH).isin(months)).join(ids, "loan_id", "left_anti")
            rows = kept.unionByName(new.select(*kept.columns)).repartitionByRange(MONTH, "loan_id")
            replaced = self.store.stage_partitions(self.name, rows, MONTH, [str(m) for m in months], ["loan_id"])
            self.store.publish(staged, replaced)
        elif not changed.isEmpty():  # such as deletes of loans that were not live
            self.store.publish(staged)
        return months
