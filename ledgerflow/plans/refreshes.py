"""Refreshes: build both marts from current loans, check them, and carry tables from run to run.

``RefreshHistory`` holds what a chain of refreshes leaves behind: the loan table, the events it appended to
the change log, the current loans, rejected loans and one record per run.  A refresh reads these, stages its
own versions and makes them current in one commit together with its record.  A run that stopped before that
commit left nothing, and one that has a record is skipped, so repeating either is harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import exact_sum_double, yyyymm
from ledgerflow.operators import ingest, models, quality, reconcile, versions
from ledgerflow.plans.storage import Staged, TableStore
from ledgerflow.schemas import CHANGE_LOG_COLUMNS, LOAN_STATE_COLUMNS, SOURCE_COLUMNS
from ledgerflow.session import prepare

AS_OF = "2026-06-01T02:00:00+00:00"
RUNS = (
    "run_id bigint, inserted bigint, updated bigint, log_rows bigint, last_seq bigint, live_loans bigint, "
    "total_funded double, failed_checks array<string>, published boolean, mart_version string"
)
_FAILED_CHECKS = "staged_version string, relation string, column_name string, check_name string, failures bigint"


@dataclass
class RefreshOutcome:
    """What a refresh staged, what the checks found, and whether it published."""

    sector_mart: DataFrame
    feature_mart: DataFrame
    report: list
    published: bool

    @property
    def failed_checks(self) -> list:
        return [r for r in self.report if not r["passed"]]


@dataclass
class BuiltMarts:
    """Both marts as staged versions, and the checks' findings on exactly these."""

    sector: Staged
    features: Staged
    sector_mart: DataFrame
    feature_mart: DataFrame
    report: list

    @property
    def failed_checks(self) -> list[str]:
        return [f"{r['relation']}.{r['column_name']} {r['check_name']}" for r in self.report if not r["passed"]]


def at_once(*steps: Callable) -> list:
    """Results of steps that do not need each other; their Spark jobs share the cluster instead of waiting in line."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


def build_marts(store: TableStore, log: DataFrame, current: DataFrame, as_of: str) -> BuiltMarts:
    """Stage both marts from the ``current`` loans and run the fifteen checks on them and on ``log``."""
    spark = store.spark
    staged_models = models.stage_loans(current)
    enriched = models.enrich_loans(staged_models)
    inputs = {"change_log": log, "stage_loans": staged_models, "enrich_loans": enriched}
    feature_rows = models.loan_feature_mart(enriched, as_of).withColumn("posted_yyyymm", yyyymm("posted_date"))
    sector, features, report = at_once(
        lambda: store.stage("sector_mart", models.sector_mart(enriched), sort_by=["country", "sector"], single_file=True),
        lambda: store.stage("loan_feature_mart", feature_rows, part_col="posted_yyyymm", sort_by=["loan_id"]),
        lambda: _checked(inputs),
    )
    staged_sector = spark.read.parquet(f"{store.path('sector_mart')}/v={sector.version}")
    staged_features = store.read_staged(features).drop("v", "posted_yyyymm")
    report += _checked({"sector_mart": staged_sector, "loan_feature_mart": staged_features})
    return BuiltMarts(sector, features, staged_sector, staged_features, report)


def _checked(relations: dict[str, DataFrame]) -> list:
    """The report on these relations: one row per check, so bounded by the number of checks."""
    return quality.quality_report(relations, [c for c in quality.CHECKS if c.relation in relations]).collect()


def run_refresh(spark: SparkSession, log: DataFrame, as_of: str = AS_OF, store: TableStore | None = None,
                fail_on_check: bool = True) -> RefreshOutcome:
    """Resolve current state once, rebuild both marts, check them, publish both or neither.

    The current state is written once and both marts read it.  Marts are
    staged as unpublished versions; the fifteen checks run on exactly what
    was staged, and only when all pass does one commit make both current.
    When a check fails the previous marts stay in place, the failed run is
    added to the ``refresh_runs`` table, and ``QualityCheckFailed`` is
    raised unless ``fail_on_check`` is false.
    """
    spark = prepare(spark)
    store = store or TableStore(spark)
    state_stage = store.stage("current_loans", versions.current_loans(log))
    store.publish(state_stage)
    built = build_marts(store, log, spark.read.parquet(f"{store.path('current_loans')}/v={state_stage.version}"), as_of)
    failed = [r for r in built.report if not r["passed"]]
    if not failed:
        store.publish(built.sector, built.features)
    else:
        runs = spark.createDataFrame(
            [(built.sector.version, r["relation"], r["column_name"], r["check_name"], r["failures"]) for r in failed],
            _FAILED_CHECKS,
        )
        if store.exists("refresh_runs"):
            runs = store.read("refresh_runs").unionByName(runs)
        store.publish(store.stage("refresh_runs", runs, single_file=True))
        if fail_on_check:
            raise quality.QualityCheckFailed(f"refresh stopped before publishing: {', '.join(built.failed_checks)}")
    return RefreshOutcome(built.sector_mart, built.feature_mart, built.report, not failed)


class RefreshHistory:
    """The tables that each refresh of a chain takes over from the one before.

    ``loans`` and ``log`` are the operational table and the change log before the first refresh.  They are
    only read; what refreshes add lies in the store, in tables that start with ``name``.
    """

    def __init__(self, store: TableStore, loans: DataFrame, log: DataFrame, name: str = "refresh"):
        self.store, self.spark, self.name = store, store.spark, name
        self._loans, self._log = loans.select(*SOURCE_COLUMNS), log.select(*CHANGE_LOG_COLUMNS)

    def runs(self) -> DataFrame:
        """One row per finished refresh."""
        if not self.store.exists(f"{self.name}_runs"):
            return self.spark.createDataFrame([], RUNS)
        return self.store.read(f"{self.name}_runs")

    def loans(self) -> DataFrame:
        """The loan table that the last refresh left."""
        table = f"{self.name}_loans"
        return self.store.read(table).select(*SOURCE_COLUMNS) if self.store.exists(table) else self._loans

    def change_log(self) -> DataFrame:
        """The first log with the events of all refreshes."""
        table = f"{self.name}_events"
        if not self.store.exists(table):
            return self._log
        return self._log.unionByName(self.store.read(table, part_col="run").select(*CHANGE_LOG_COLUMNS))

    def current_loans(self) -> DataFrame:
        """The live row per loan, kept up to date by every refresh."""
        table = f"{self.name}_current"
        return self.store.read(table) if self.store.exists(table) else versions.current_loans(self._log)

    def last_run(self) -> dict | None:
        """The record of the newest refresh."""
        last = self.runs().orderBy(F.desc("run_id")).first()
        return last.asDict() if last else None

    def refresh(self, run_id: int, pages: DataFrame, as_of: str) -> None:
        """Ingest the fetched ``pages`` and refresh the marts; a run that has a record changes nothing.

        Valid loans are upserted, rejected ones quarantined, and every touched loan appends its new row to the
        log.  Both marts are published together when all checks pass; failing checks hold back only them.  A
        failed fetch leaves nothing but its record.
        """
        before = self.last_run()
        if before and run_id <= before["run_id"]:
            return
        health = ingest.api_fetch_health(pages).agg(F.count_if(~F.col("run_failed")).alias("good")).first()
        conformed = self.store.stage(f"{self.name}_batch", ingest.conform_source_rows(ingest.flatten_api_records(pages)))
        self._apply(run_id, bool(health["good"]), self.store.read_staged(conformed), before, as_of)

    def refresh_each(self, pages: DataFrame, as_of: str) -> None:
        """One refresh per fetch run in ``pages``, in order; runs that have a record are left out.

        The pages of all runs are parsed in one pass.  Then each refresh takes its own run's loans and starts
        from the tables that the one before stored.
        """
        last = self.last_run()
        if last:
            pages = pages.where(F.col("run_id") > last["run_id"])
        # One small row per refresh that follows.
        runs = ingest.api_fetch_health(pages).select("run_id", "run_failed").orderBy("run_id").collect()
        if not runs:
            return
        loans = ingest.conform_source_rows(ingest.flatten_api_records(pages)).withColumn("run", F.col("run_id"))
        parsed = self.store.stage_partitions(f"{self.name}_batch", loans.hint("rebalance", F.col("run")), "run", [], ["page", "position"])
        batches = self.store.read_staged(parsed)
        for row in runs:
            batch = batches.where(F.col("run") == row["run_id"]).drop("run", "v")
            last = self._apply(row["run_id"], not row["run_failed"], batch, last, as_of)

    def _apply(self, run_id: int, fetched: bool, batch: DataFrame, before: dict | None, as_of: str) -> dict:
        """Refresh with the conformed loans of a run, after the refresh with the record ``before``; the new record."""
        store, spark = self.store, self.spark
        if before is None:
            seqs = self._log.agg(F.count_distinct("seq").alias("n"), F.max("seq").alias("last")).first()
            before = {"log_rows": seqs["n"], "last_seq": seqs["last"] or 0}
        applied = ingest.keyed_upsert(self.loans(), batch.where("reject_reason IS NULL"), as_of)
        loans = store.stage(f"{self.name}_loans", applied, sort_by=["id"])
        touched = spark.read.parquet(f"{store.path(loans.table)}/v={loans.version}").where("action IS NOT NULL")
        op = F.when(F.col("action") == "insert", "c").otherwise("u")
        events = reconcile.captured_events_to_log(touched.withColumn("op", op), as_of, before["last_seq"])
        kept = self.current_loans().join(touched.select("id"), "id", "left_anti")
        live = kept.unionByName(events.select(*LOAN_STATE_COLUMNS))
        events = events.withColumn("run", F.lit(run_id))
        rejected = batch.where("reject_reason IS NOT NULL").select("run_id", "page", "position", "id", "reject_reason")
        rejected = rejected.withColumn("run", F.lit(run_id))
        inserts = F.count_if(F.col("action") == "insert")
        appended, current, quarantine, added = at_once(
            lambda: store.stage_partitions(f"{self.name}_events", events, "run", [str(run_id)], ["id"]),
            lambda: store.stage(f"{self.name}_current", live),
            lambda: store.stage_partitions(f"{self.name}_quarantine", rejected, "run", [str(run_id)], ["page", "position"]),
            lambda: touched.agg(inserts.alias("c"), F.count("*").alias("n"), F.max("id").alias("last")).first(),
        )
        new = store.read_staged(appended).select(*CHANGE_LOG_COLUMNS)
        state = spark.read.parquet(f"{store.path(current.table)}/v={current.version}")

        funded = exact_sum_double("funded_amount", empty_as_zero=True)
        built, totals = at_once(
            lambda: build_marts(store, self.change_log().unionByName(new), state, as_of),
            lambda: state.agg(F.count("*").alias("n"), funded.alias("total")).first(),
        )
        published = fetched and not built.failed_checks
        record = (
            run_id, added["c"], added["n"] - added["c"], before["log_rows"] + added["n"],
            before["last_seq"] + 1 + (added["last"] or 0), totals["n"], totals["total"], built.failed_checks, published,
            built.sector.version,
        )
        written = spark.createDataFrame([record], RUNS)
        done = [store.stage(f"{self.name}_runs", self.runs().unionByName(written), single_file=True)]
        if fetched:
            done += [loans, appended, current, quarantine]
        store.publish(*done, *([built.sector, built.features] if published else []))
        return dict(zip(written.columns, record))


def summary(history: RefreshHistory) -> DataFrame:
    """Per refresh: what it changed, the state it left, failed checks and whether it published."""
    return history.runs().select(
        "run_id", "inserted", "updated", "log_rows", "live_loans", "total_funded",
        F.size("failed_checks").alias("failed_checks"), "published",
    )
