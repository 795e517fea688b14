"""Jobs: each reads the stored tables in ``folder`` and returns a DataFrame.

A job composes operators into one Catalyst plan per output.  Jobs that
publish tables (marts, snapshots, compacted logs, models) write under the
session's storage root through ``TableStore`` and return what they published,
read back from storage.

Default reporting instants and ranges are parameters; the defaults describe
the stored sample period (May 2026 for the change log, 2026-06-01 00:00-02:00
for the broker, monitor and metric tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import yyyymm
from ledgerflow.operators import (
    alerts,
    drift,
    envelopes,
    history,
    incidents,
    ingest,
    messages,
    metrics,
    models,
    monitor,
    outcomes,
    quality,
    reconcile,
    stuck_changes,
    versions,
)
from ledgerflow.operators.metrics import TickGrid
from ledgerflow.plans.refreshes import AS_OF, RefreshHistory, run_refresh, summary
from ledgerflow.plans.storage import TableStore
from ledgerflow.schemas import SOURCE_COLUMNS
from ledgerflow.session import input_scope, prepare, storage_root
from ledgerflow.sources import api, read_table

MONITOR_TICKS = TickGrid("2026-06-01T00:01:00+00:00", "2026-06-01T02:00:00+00:00", 60)
LOG_TICKS = TickGrid("2026-05-01T00:05:00+00:00", "2026-06-01T00:00:00+00:00", 60)
AS_OF_VERSION = 1779840000  # 2026-05-27 00:00:00 UTC
TIMELINE_DAYS = ("2026-05-01", "2026-05-31")
BACKFILL_MONTH = 202604
TRAIN_BEFORE = "2026-01-01T00:00:00+00:00"


def _store(spark: SparkSession, folder: str) -> TableStore:
    """The table store of one input folder: outputs of different inputs never mix."""
    return TableStore(prepare(spark), f"{storage_root(spark)}/tables/{input_scope(folder)}")


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored change log of ``folder``."""
    return read_table(prepare(spark), folder, "change_log")


_log = change_log


# -- key resolution ----------------------------------------------------------------


def current_loans(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_loans(_log(spark, folder))


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_by_key(_log(spark, folder))


def current_loans_as_of(spark: SparkSession, folder: str, as_of_version: int = AS_OF_VERSION) -> DataFrame:
    return versions.current_loans_as_of(_log(spark, folder), as_of_version)


def compact_change_log(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the log to each loan's winning version as a new, month-partitioned version."""
    store = store or _store(spark, folder)
    compacted = versions.compact_change_log(_log(spark, folder)).withColumn(
        "posted_yyyymm", yyyymm("posted_date")
    )
    store.publish(store.stage("change_log_compacted", compacted, part_col="posted_yyyymm", sort_by=["id"]))
    return store.read("change_log_compacted", part_col="posted_yyyymm").select(*versions.CHANGE_LOG_COLUMNS)


# -- models and marts --------------------------------------------------------------------


def stage_loans(spark: SparkSession, folder: str) -> DataFrame:
    return models.stage_loans(versions.current_loans(_log(spark, folder)))


def enrich_loans(spark: SparkSession, folder: str) -> DataFrame:
    return models.enrich_loans(models.stage_loans(versions.current_loans(_log(spark, folder))))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_loans(spark, folder)


def sector_mart(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Build the country-sector mart and publish it as one file sorted by country, sector."""
    store = store or _store(spark, folder)
    mart = models.sector_mart(_enriched(spark, folder))
    store.publish(store.stage("sector_mart", mart, sort_by=["country", "sector"], single_file=True))
    return store.read("sector_mart")


def loan_feature_mart(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Build the feature mart and publish it partitioned by posting month, sorted by loan."""
    store = store or _store(spark, folder)
    features = models.loan_feature_mart(_enriched(spark, folder), as_of)
    staged = store.stage(
        "loan_feature_mart", features.withColumn("posted_yyyymm", yyyymm("posted_date")),
        part_col="posted_yyyymm", sort_by=["loan_id"],
    )
    store.publish(staged)
    return store.read("loan_feature_mart", part_col="posted_yyyymm").select(*models.FEATURE_COLUMNS)


def feature_mart_month_backfill(
    spark: SparkSession, folder: str, month: int = BACKFILL_MONTH, as_of: str = AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Rebuild one posting-month partition of the stored feature mart, leaving other months' files alone.

    When no mart has been published yet, a full build comes first.
    """
    store = store or _store(spark, folder)
    if not store.exists("loan_feature_mart"):
        loan_feature_mart(spark, folder, as_of, store)
    log = _log(spark, folder)
    features = models.loan_feature_mart(models.enrich_loans(models.stage_loans(versions.current_loans(log))), as_of)
    month_rows = features.withColumn("posted_yyyymm", yyyymm("posted_date")).filter(F.col("posted_yyyymm") == month)
    store.publish(store.stage_partition("loan_feature_mart", month_rows, "posted_yyyymm", str(month), ["loan_id"]))
    mart = store.read("loan_feature_mart", part_col="posted_yyyymm")
    return mart.filter(F.col("posted_yyyymm") == month).select(*models.FEATURE_COLUMNS)


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return models.portfolio_kpis(_enriched(spark, folder))


def top_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return models.top_sectors(_enriched(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return models.top_countries(_enriched(spark, folder))


def funding_tier_by_posted_month(spark: SparkSession, folder: str) -> DataFrame:
    return models.funding_tier_by_posted_month(_enriched(spark, folder))


def loan_amount_quantiles_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return models.loan_amount_quantiles_by_sector(versions.current_loans(_log(spark, folder)))


def approx_distinct_loans_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return models.approx_distinct_loans_by_country(_log(spark, folder))


# -- data quality --------------------------------------------------------------------------


def quality_relations(log: DataFrame, as_of: str = AS_OF) -> dict[str, DataFrame]:
    """The relations the checks read, all derived from one resolution of the log."""
    staged = models.stage_loans(versions.current_loans(log))
    enriched = models.enrich_loans(staged)
    return {
        "change_log": log,
        "stage_loans": staged,
        "enrich_loans": enriched,
        "sector_mart": models.sector_mart(enriched),
        "loan_feature_mart": models.loan_feature_mart(enriched, as_of),
    }


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(quality_relations(_log(spark, folder)))


def quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_violations(quality_relations(_log(spark, folder)))


def refresh_marts(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Rebuild, check and publish both marts from the stored change log; returns the sector mart built.

    A failed check leaves the published marts untouched and fails the job (see ``run_refresh``).
    """
    store = store or _store(spark, folder)
    return run_refresh(spark, _log(spark, folder), as_of, store).sector_mart


# -- history and audits ---------------------------------------------------------------------


def loan_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.loan_history(_log(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_transitions(_log(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_event_report(_log(spark, folder))


def orphan_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return history.orphan_deletes(_log(spark, folder))


def resurrected_loans(spark: SparkSession, folder: str) -> DataFrame:
    return history.resurrected_loans(_log(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_event_report(_log(spark, folder))


def most_changed_loans(spark: SparkSession, folder: str) -> DataFrame:
    return history.most_changed_loans(_log(spark, folder))


def change_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return history.change_volume_by_day(_log(spark, folder))


def log_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return history.log_partition_stats(_log(spark, folder))


def portfolio_daily_timeline(spark: SparkSession, folder: str, days: tuple[str, str] = TIMELINE_DAYS) -> DataFrame:
    return history.portfolio_daily_timeline(_log(spark, folder), *days)


def replication_latency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return history.replication_latency_by_day(_log(spark, folder))


def log_append_rate(spark: SparkSession, folder: str, grid: TickGrid = LOG_TICKS) -> DataFrame:
    return history.log_append_rate(_log(spark, folder), grid.first, grid.last, 300, grid.step_seconds)


# -- reconciliation --------------------------------------------------------------------------


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "source_loans")


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.source_profile(_source(spark, folder))


def row_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.row_count_drift(_source(spark, folder), versions.current_loans(_log(spark, folder)))


def replication_lag(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return reconcile.replication_lag(versions.current_loans(_log(spark, folder)), as_of)


def row_level_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.row_level_reconciliation(_source(spark, folder), versions.current_loans(_log(spark, folder)))


def source_table_snapshot(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Copy the operational table, unchanged and with its declared types, into a new snapshot version."""
    store = store or _store(spark, folder)
    store.publish(store.stage("source_snapshot", _source(spark, folder), sort_by=["id"]))
    return store.read("source_snapshot").select(*SOURCE_COLUMNS)


def initial_snapshot_events(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return reconcile.initial_snapshot_events(_source(spark, folder), as_of)


def resynced_log(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """The change log followed by the corrections that bring it back to the operational table, which are stored."""
    store = store or _store(spark, folder)
    log = _log(spark, folder)
    last = log.agg(F.max("seq")).first()[0] or 0
    corrections = reconcile.log_corrections(_source(spark, folder), versions.current_loans(log), as_of)
    store.publish(store.stage("log_corrections", corrections.withColumn("seq", F.lit(last) + 1 + F.col("id")), sort_by=["id"]))
    return log.unionByName(store.read("log_corrections"))


def resync_change_log(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Repair the change log after lost or stale changes; returns the corrections appended to it."""
    store = store or _store(spark, folder)
    resynced_log(spark, folder, as_of, store)
    return store.read("log_corrections").drop("seq")


# -- API ingest ---------------------------------------------------------------------------------


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "loan_api_pages")


def paged_api_source(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.paged_api_source(_pages(spark, folder))


def api_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.api_fetch_health(_pages(spark, folder))


def flatten_api_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flatten_api_records(_pages(spark, folder))


def api_repeated_loans(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.api_repeated_loans(ingest.flatten_api_records(_pages(spark, folder)))


def conform_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.conform_source_rows(ingest.flatten_api_records(_pages(spark, folder)))


def _valid_batch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    conformed = ingest.conform_source_rows(ingest.flatten_api_records(_pages(spark, folder)))
    return conformed.filter(F.col("reject_reason").isNull()), conformed.filter(F.col("reject_reason").isNotNull())


def fetch_and_ingest(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Fetch every run's pages, with the stored attempts answering for the API, and ingest what landed.

    Returns per run and page the requests made, the loans received and how many were upserted or rejected.
    """
    store = store or _store(spark, folder)
    stored = _pages(spark, folder)
    landed = api.fetch_runs(stored.select("run_id").distinct(), api.stored_answers(stored))
    conformed = apply_pages(landed, _source(spark, folder), store, as_of, "fetched")
    return ingest.fetch_report(landed, conformed)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and JSON types API loans and change messages carry, against what is read."""
    pages = _pages(spark, folder)
    loans = drift.api_loans(pages, ingest.paged_api_source(pages))
    changes = drift.broker_objects(messages.distinct_records(_messages(spark, folder)))
    return drift.schema_drift(loans, "api", drift.API_FIELDS).unionByName(
        drift.schema_drift(changes, "broker", drift.BROKER_FIELDS)
    )


def keyed_upsert(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    valid, _ = _valid_batch(spark, folder)
    applied = ingest.keyed_upsert(_source(spark, folder), valid, as_of)
    return applied.filter(F.col("action").isNotNull()).select("id", "action", *SOURCE_COLUMNS[1:])


def apply_pages(pages: DataFrame, loans: DataFrame, store: TableStore, as_of: str = AS_OF, name: str = "source") -> DataFrame:
    """Ingest fetched pages: quarantine rejects, upsert the rest onto ``loans``, and publish both in one commit.

    The result depends only on the pages, the loans and ``as_of``, so a rerun yields the same tables.  Pages
    are parsed once into a stored batch, which is returned.
    """
    staged = store.stage(f"{name}_batch", ingest.conform_source_rows(ingest.flatten_api_records(pages)))
    batch = store.spark.read.parquet(f"{store.path(staged.table)}/v={staged.version}")
    table = ingest.keyed_upsert(loans, batch.where("reject_reason IS NULL"), as_of).select(*SOURCE_COLUMNS)
    rejected = batch.where("reject_reason IS NOT NULL").select("run_id", "page", "position", "id", "reject_reason")
    quarantine = "ingest_quarantine" if name == "source" else f"{name}_quarantine"
    store.publish(
        store.stage(f"{name}_loans", table, sort_by=["id"]),
        store.stage(quarantine, rejected, sort_by=["run_id", "page", "position"]),
    )
    return batch


def ingest_api_pages(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    store = store or _store(spark, folder)
    apply_pages(_pages(spark, folder), _source(spark, folder), store, as_of)
    return store.read("source_loans").select(*SOURCE_COLUMNS)


def capture_changes(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Net change events of one ingest: the stored table before, the upserted table after."""
    valid, _ = _valid_batch(spark, folder)
    old = _source(spark, folder)
    new = ingest.keyed_upsert(old, valid, as_of).select(*SOURCE_COLUMNS)
    return reconcile.capture_changes(old, new)


def end_to_end_refresh(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """One refresh from API pages to checked, published marts; returns the sector mart it built.

    It takes all fetch runs since the last refresh, starts from the loan table and change log that one left,
    and appends to them (see ``RefreshHistory``).  Without new runs nothing changes.  Failing checks are
    recorded and hold back the marts.
    """
    store = store or _store(spark, folder)
    history = RefreshHistory(store, _source(spark, folder), _log(spark, folder), "end_to_end")
    last = history.last_run()
    pages = _pages(spark, folder)
    if last:
        pages = pages.where(F.col("run_id") > last["run_id"])
    newest = pages.agg(F.max("run_id")).first()[0]
    if newest is not None or last is None:
        history.refresh(newest or 0, pages, as_of)
        last = history.last_run()
    return spark.read.parquet(f"{store.path('sector_mart')}/v={last['mart_version']}")


def scheduled_refreshes(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """One refresh per fetch run, in order, each on the tables that the one before left; one row per run."""
    store = store or _store(spark, folder)
    history = RefreshHistory(store, _source(spark, folder), _log(spark, folder), "scheduled")
    history.refresh_each(_pages(spark, folder), as_of)
    return summary(history)


# -- broker messages and connector envelopes ----------------------------------------------------


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "change_messages")


def decode_change_json(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_change_json(_messages(spark, folder))


def normalize_changes(spark: SparkSession, folder: str) -> DataFrame:
    return messages.normalize_changes(_messages(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.quarantine_bad_messages(_messages(spark, folder))


def republished_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.republished_messages(_messages(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return messages.offset_gaps(_messages(spark, folder))


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "change_envelopes")


def select_captured_tables(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.select_captured_tables(_envelopes(spark, folder))


def unwrap_change_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.unwrap_change_envelope(_envelopes(spark, folder))


def encode_change_json(spark: SparkSession, folder: str) -> DataFrame:
    captured = envelopes.captured_events(_envelopes(spark, folder))
    return envelopes.encode_change_json(envelopes.unwrap_change_envelope(captured))


def envelopes_to_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.envelopes_to_log_rows(_envelopes(spark, folder))


def incremental_feature_mart(spark: SparkSession, folder: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Bring the stored feature mart up to date with the broker messages; only the months they touch are rewritten."""
    from ledgerflow.plans.feature_updates import FeatureMart
    from ledgerflow.streaming import state as live_state

    mart = FeatureMart(store or _store(spark, folder), _log(spark, folder), as_of)
    changes = messages.normalize_records(messages.decode_records(_messages(spark, folder)))
    mart.apply(live_state.stream_events(changes))
    return mart.rows()


def merge_changes_into_state(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Merge all stored broker messages into the keyed state built from the log, and publish it."""
    from ledgerflow.streaming import state as live_state

    spark = prepare(spark)
    store = store or _store(spark, folder)
    msgs = messages.distinct_records(_messages(spark, folder))
    merged = live_state.merge_events(
        live_state.log_events(_log(spark, folder)),
        live_state.stream_events(messages.normalize_records(messages.decode_records(msgs))),
    )
    store.publish(store.stage("loan_state", merged, sort_by=["id"]))
    return live_state.state_rows(store.read("loan_state"))


def explain_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For every loan on which table and log disagree, the stage its change got stuck at."""
    from ledgerflow.streaming import state as live_state

    records = messages.distinct_records(_messages(spark, folder))
    waiting = live_state.stream_events(messages.normalize_records(messages.decode_records(records)))
    events = live_state.log_events(_log(spark, folder)).unionByName(waiting)
    return stuck_changes.explain_drift(row_level_reconciliation(spark, folder), events, messages.undecodable_ids(records))


# -- monitor, metrics and alerts ----------------------------------------------------------------


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "monitor_polls")


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "metric_samples")


def poll_drift_and_lag(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.poll_drift_and_lag(_polls(spark, folder))


def connector_health(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.connector_health(_polls(spark, folder))


def monitor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.monitor_metrics(_polls(spark, folder))


def connector_downtime_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.connector_downtime_intervals(_polls(spark, folder))


def probe_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.probe_error_counts(_polls(spark, folder))


def lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.lag_percentiles(_polls(spark, folder))


def gauge_at_ticks(spark: SparkSession, folder: str, metric: str = "cdc_lag_seconds", grid: TickGrid = MONITOR_TICKS) -> DataFrame:
    return metrics.gauge_at_ticks(_samples(spark, folder), metric, grid)


def counter_rate(spark: SparkSession, folder: str, metric: str = "log_inserted_rows_total",
                 grid: TickGrid = MONITOR_TICKS, range_seconds: int = 300) -> DataFrame:
    return metrics.counter_rate(_samples(spark, folder), metric, grid, range_seconds)


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counter_resets(_samples(spark, folder))


def min_across_series(spark: SparkSession, folder: str, metric: str = "connector_up", grid: TickGrid = MONITOR_TICKS) -> DataFrame:
    return metrics.min_across_series(metrics.gauge_at_ticks(_samples(spark, folder), metric, grid))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latest_status(_samples(spark, folder))


def missing_scrape_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.missing_scrape_intervals(_samples(spark, folder))


def sustained_alerts(spark: SparkSession, folder: str, grid: TickGrid = MONITOR_TICKS) -> DataFrame:
    return alerts.sustained_alerts(_samples(spark, folder), grid)


def evaluate_alert_rules(spark: SparkSession, folder: str, grid: TickGrid = MONITOR_TICKS) -> DataFrame:
    rules = read_table(prepare(spark), folder, "alert_rules")
    return alerts.evaluate_rules(_samples(spark, folder), rules, grid)


def alert_notifications(spark: SparkSession, folder: str, grid: TickGrid = MONITOR_TICKS) -> DataFrame:
    return alerts.alert_notifications(evaluate_alert_rules(spark, folder, grid))


def monitor_incidents(spark: SparkSession, folder: str, grid: TickGrid = MONITOR_TICKS,
                      store: TableStore | None = None) -> DataFrame:
    """The whole monitoring run: polls to metrics, rules on them, incidents; publishes both tables together."""
    store = store or _store(spark, folder)
    derived = store.stage("monitor_metrics", monitor_metrics(spark, folder), sort_by=["metric", "pipeline", "polled_at"])
    rules = read_table(spark, folder, "alert_rules")
    found = incidents.monitor_incidents(store.read_staged(derived), rules, grid)
    store.publish(derived, store.stage("monitor_incidents", found, sort_by=["rule", "fired_at"]))
    return store.read("monitor_incidents")


def alert_states_on_probe_failure(spark: SparkSession, folder: str, grid: TickGrid = MONITOR_TICKS) -> DataFrame:
    rules = read_table(prepare(spark), folder, "alert_rules")
    return incidents.states_on_probe_failure(_polls(spark, folder), rules, grid)


def funding_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.funding_time_curve(_log(spark, folder))


# -- machine learning ------------------------------------------------------------------------------


def point_in_time_training_set(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Build and publish the training set of open loans, as known on past days."""
    store = store or _store(spark, folder)
    rows = outcomes.point_in_time_training_set(_log(spark, folder))
    store.publish(store.stage("funding_training_set", rows, sort_by=["observed_at", "loan_id"]))
    return store.read("funding_training_set")


def fully_funded_classifier(spark: SparkSession, folder: str, cutoff: str = TRAIN_BEFORE, as_of: str = AS_OF,
                            seed: int = 7, store: TableStore | None = None) -> DataFrame:
    """Train on loans posted before ``cutoff``, store the model, reload it and score the later loans."""
    from ledgerflow.operators import classifier
    from ledgerflow.plans.storage import new_version

    spark = prepare(spark)
    store = store or _store(spark, folder)
    features = models.loan_feature_mart(_enriched(spark, folder), as_of)
    training, _ = classifier.split_by_posting(features, cutoff)
    model_path = f"{store.root}/models/fully_funded/{new_version()}"
    classifier.train(training, seed=seed).write().save(model_path)
    pointer = spark.createDataFrame([(model_path, cutoff, seed)], "path string, cutoff string, seed int")
    store.publish(store.stage("fully_funded_model", pointer, single_file=True))
    return score_recent_loans(spark, folder, cutoff, as_of, store)


def score_recent_loans(spark: SparkSession, folder: str, cutoff: str = TRAIN_BEFORE, as_of: str = AS_OF,
                       store: TableStore | None = None) -> DataFrame:
    """Score loans posted from ``cutoff`` on with the stored model, without retraining."""
    from pyspark.ml import PipelineModel

    from ledgerflow.operators import classifier

    spark = prepare(spark)
    store = store or _store(spark, folder)
    path = store.read("fully_funded_model").first()["path"]  # one row: the current model's location
    features = models.loan_feature_mart(_enriched(spark, folder), as_of)
    _, recent = classifier.split_by_posting(features, cutoff)
    return classifier.score(PipelineModel.load(path), recent)
