"""Keyed loan state kept current from change events, with retractable aggregates.

Every event carries an *event order*: arrival version first, then stored log
events before broker events, then the log's ``seq`` or the broker position
``(broker_ts, partition_id, msg_offset)``.  The state holds, per loan, the
event greatest in that order, delete markers included, so an older event
replayed later cannot revive a deleted loan.  Merging is ``max`` per key,
which makes it idempotent: applying a batch twice, or a record twice, changes
nothing.

The state is a base table in buckets of the key hash, plus the changes since it was written.  A
micro-batch appends only the rows that it changed and commits them together with the batch id; a batch id
already committed is skipped.  Readers take the greatest event per loan from both.  After a number of
batches the changes are folded into a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import exact_mean, round_half_even, safe_divide
from ledgerflow.operators import models
from ledgerflow.plans.storage import TableStore
from ledgerflow.schemas import LOAN_STATE_COLUMNS

STATE_DATA = [
    "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town", "posted_date",
    "source_updated_at", "_op", "is_deleted", "_version",
]
STATE_COLUMNS = ["id", *STATE_DATA]
# Buckets of a new state: the session's shuffle partitions, unless given.
# The count is stored with the state and reused when the state is reopened.


def _order(origin: int, seq, broker_us, partition_id, msg_offset):
    return F.struct(
        F.col("_version").alias("_version"),
        F.lit(origin).alias("origin"),
        seq.cast("bigint").alias("seq"),
        broker_us.cast("bigint").alias("broker_us"),
        partition_id.cast("int").alias("partition_id"),
        msg_offset.cast("bigint").alias("msg_offset"),
    )


def log_events(log: DataFrame) -> DataFrame:
    """Stored change-log rows as events."""
    zero = F.lit(0)
    return log.select("id", _order(0, F.col("seq"), zero, zero, zero).alias("ord"), *STATE_DATA)


def stream_events(normalized: DataFrame) -> DataFrame:
    """Normalised broker records (with ``broker_ts``) as events."""
    return normalized.select(
        "id",
        _order(1, F.lit(0), F.unix_micros("broker_ts"), F.col("partition_id"), F.col("msg_offset")).alias("ord"),
        *STATE_DATA,
    )


def merge_events(*events: DataFrame) -> DataFrame:
    """Per key, the event greatest in event order; the result is itself a valid event set.

    The first row per key in descending event order plans as a map-side
    top-1 before the shuffle, so a busy key costs one row per partition.
    """
    union = events[0]
    for e in events[1:]:
        union = union.unionByName(e)
    best_first = Window.partitionBy("id").orderBy(F.desc("ord"))
    ranked = union.withColumn("__rank", F.row_number().over(best_first))
    return ranked.filter(F.col("__rank") == 1).select("id", "ord", *STATE_DATA)


def state_rows(state: DataFrame) -> DataFrame:
    return state.select(*STATE_COLUMNS)


def live_rows(state: DataFrame) -> DataFrame:
    return state.filter(F.col("is_deleted") == 0).select(*LOAN_STATE_COLUMNS)


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


# -- retractable aggregates -----------------------------------------------------------------

MART_KEYS = ["country", "sector"]


def _contributions(live: DataFrame, sign: int) -> DataFrame:
    """What live loans add to the sector mart and the KPIs (negated to retract)."""
    enriched = models.enrich_loans(models.stage_loans(live))
    s = F.lit(sign)
    pct = F.col("funding_percentage").cast("decimal(20,2)")
    return enriched.select(
        "country",
        "sector",
        s.cast("bigint").alias("loans"),
        (F.col("loan_amount").cast("decimal(28,9)") * s).alias("loan_sum"),
        (F.col("funded_amount").cast("decimal(28,9)") * s).alias("funded_sum"),
        (F.col("amount_remaining").cast("decimal(28,9)") * s).alias("gap_sum"),
        F.coalesce(pct * s, F.lit(0).cast("decimal(20,2)")).alias("pct_sum"),
        F.when(pct.isNotNull(), s).otherwise(F.lit(0)).cast("bigint").alias("pct_n"),
    )


def group_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*MART_KEYS).agg(
        F.sum("loans").alias("loans"),
        F.sum("loan_sum").cast("decimal(38,9)").alias("loan_sum"),
        F.sum("funded_sum").cast("decimal(38,9)").alias("funded_sum"),
        F.sum("gap_sum").cast("decimal(38,9)").alias("gap_sum"),
        F.sum("pct_sum").cast("decimal(38,2)").alias("pct_sum"),
        F.sum("pct_n").alias("pct_n"),
    )


def mart_from_totals(totals: DataFrame) -> DataFrame:
    """The sector mart from stored group totals; emptied groups disappear."""
    loan, funded = F.col("loan_sum").cast("double"), F.col("funded_sum").cast("double")
    return totals.filter(F.col("loans") > 0).select(
        "country",
        "sector",
        F.col("loans").cast("bigint").alias("total_loans"),
        loan.alias("total_loan_volume"),
        funded.alias("total_funded_volume"),
        F.col("gap_sum").cast("double").alias("total_funding_gap"),
        round_half_even(safe_divide(funded, loan) * F.lit(100.0), 2).alias("funding_rate_percentage"),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    agg = totals.agg(
        F.sum("funded_sum").alias("funded"), F.sum("pct_sum").alias("pct"), F.sum("pct_n").alias("pct_n"),
        F.sum("loans").alias("loans"),
    )
    return agg.select(
        F.coalesce(F.col("funded").cast("double"), F.lit(0.0)).alias("total_funded"),
        exact_mean(F.col("pct"), F.col("pct_n")).alias("avg_funding_rate"),
        F.coalesce(F.col("loans"), F.lit(0)).cast("bigint").alias("total_entrepreneurs"),
    )


# Micro-batches whose changes pile up before they are folded into the base.
FOLD_AFTER_BATCHES = 50


class LiveLoanState:
    """Versioned loan state with group totals, advanced one micro-batch at a time."""

    def __init__(self, store: TableStore, name: str = "loan_state", buckets: int | None = None,
                 fold_after: int = FOLD_AFTER_BATCHES):
        self.store, self.name, self.fold_after = store, name, fold_after
        self.changes_name = f"{name}_changes"
        self.totals_name = f"{name}_totals"
        self.batches_name = f"{name}_batches"
        if self.store.exists(self.batches_name):
            buckets = self._progress()["buckets"]
        self.buckets = int(buckets or store.spark.conf.get("spark.sql.shuffle.partitions"))

    @property
    def spark(self):
        return self.store.spark

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """The base, and the changes since it was written."""
        base = self.store.read(self.name, part_col="bucket")
        changes = self.store.read(self.changes_name, part_col="batch") if self._progress()["unfolded"] else None
        return base, changes

    def state(self) -> DataFrame:
        base, changes = self._parts()
        base = base.drop("bucket")
        return base if changes is None else merge_events(base, changes.drop("batch"))

    def totals(self) -> DataFrame:
        return self.store.read(self.totals_name)

    def _progress(self):
        return self.store.read(self.batches_name).first()  # one row

    def last_batch(self) -> int:
        return self._progress()["batch_id"] if self.store.exists(self.batches_name) else -1

    def _stage_progress(self, batch_id: int, unfolded: int):
        marker = self.spark.createDataFrame(
            [(batch_id, self.buckets, unfolded)], "batch_id bigint, buckets int, unfolded int"
        )
        return self.store.stage(self.batches_name, marker, single_file=True)

    def _stage_base(self, state: DataFrame):
        state = state.withColumn("bucket", bucket_of("id", self.buckets))
        return self.store.stage_partitions(
            self.name, state, "bucket", [str(b) for b in range(self.buckets)], ["id"], cluster=True
        )

    def initialize(self, events: DataFrame) -> None:
        """Build the state from a full set of events (for example the stored change log)."""
        base = self._stage_base(merge_events(events))
        totals = group_totals(_contributions(live_rows(self.store.read_staged(base)), 1))
        staged_totals = self.store.stage(self.totals_name, totals, single_file=True)
        self.store.publish(base, staged_totals, self._stage_progress(-1, 0))

    def _before(self, newest: DataFrame) -> DataFrame:
        """The stored rows of the loans in ``newest``."""
        base, changes = self._parts()
        ids = newest.select("id")
        touched = [row[0] for row in newest.select(bucket_of("id", self.buckets)).distinct().collect()]  # at most `buckets`
        stored = base.where(F.col("bucket").isin(touched)).drop("bucket").join(ids, "id", "left_semi")
        return stored if changes is None else merge_events(stored, changes.drop("batch").join(ids, "id", "left_semi"))

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of events; a batch id already applied is skipped."""
        if batch_id <= self.last_batch():
            return
        unfolded = self._progress()["unfolded"]
        newest = merge_events(events).persist()
        before = self._before(newest).select("id", F.struct("ord", *STATE_DATA).alias("old"))
        changed = newest.join(before, "id", "left").where("old IS NULL OR ord > old.ord").persist()
        try:
            if changed.isEmpty():
                self.store.publish(self._stage_progress(batch_id, unfolded))
                return
            after = changed.select(*newest.columns)
            replaced = changed.where("old IS NOT NULL").select("id", "old.*")
            delta = group_totals(_contributions(live_rows(after), 1).unionByName(_contributions(live_rows(replaced), -1)))
            totals = self.store.stage(self.totals_name, group_totals(self.totals().unionByName(delta)), single_file=True)
            changes = self.store.stage_partitions(
                self.changes_name, after.withColumn("batch", F.lit(batch_id)), "batch", [str(batch_id)], ["id"]
            )
            self.store.publish(changes, totals, self._stage_progress(batch_id, unfolded + 1))
        finally:
            changed.unpersist()
            newest.unpersist()
        if unfolded + 1 >= self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Write the changes into a new base; the state stays the same."""
        base, _ = self._parts()
        none = base.limit(0).drop("bucket").withColumn("batch", F.lit(0))
        self.store.publish(
            self._stage_base(self.state()),
            self.store.stage(self.changes_name, none, part_col="batch", sort_by=["id"]),
            self._stage_progress(self.last_batch(), 0),
        )
