"""Reconciliation and health derived from the monitor's polls.

A poll probes four things: the source row count (``source_db``), the live
target row count (``target_rows``), the replication lag (``target_lag``) and
the connector status document (``connect_api``).  Each probe can fail on its
own; gauges then hold their last good value, as a metrics exporter would.
Per-pipeline running state goes through ``keyed_scan`` with polls chunked by
hour, so a pipeline with years of polls is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import (
    clamp_at_zero,
    epoch_seconds_double,
    has_json_field,
    is_json_object,
    seconds_between,
)
from ledgerflow.operators.sequences import LAST_NON_NULL, RUNNING_SUM, Scan, keyed_scan, time_chunk

PROBES = ["source_db", "target_rows", "target_lag", "connect_api"]
POLL_CHUNK_SECONDS = 3600


def _status(status_json: Column) -> Column:
    return F.from_json(status_json, schemas.CONNECTOR_STATUS)


def status_probe_ok(status_json: Column) -> Column:
    """The status probe succeeded: a JSON object without an ``error_code`` field."""
    return is_json_object(status_json) & ~has_json_field(status_json, "error_code")


def connector_up(status_json: Column) -> Column:
    """1 only when the connector and every one of at least one task are RUNNING.

    Missing connector, task list or state fields count as not running;
    ``forall`` is true on an empty array and NULL on a NULL state, so both are
    guarded.
    """
    doc = _status(status_json)
    tasks = doc["tasks"]
    running = (
        (doc["connector"]["state"] == F.lit("RUNNING"))
        & (F.size(tasks) > 0)
        & F.forall(tasks, lambda t: F.coalesce(t["state"] == F.lit("RUNNING"), F.lit(False)))
    )
    return F.when(F.coalesce(running, F.lit(False)), 1).otherwise(0)


def failed_tasks(status_json: Column) -> Column:
    """Number of tasks in state FAILED; 0 when the task list is missing."""
    tasks = _status(status_json)["tasks"]
    return F.when(tasks.isNull(), 0).otherwise(F.size(F.filter(tasks, lambda t: t["state"] == F.lit("FAILED"))))


def probe_failures(polls: DataFrame) -> dict[str, Column]:
    """One boolean column per probe: true when that probe failed in the poll."""
    return {
        "source_db": F.col("source_count").isNull(),
        "target_rows": F.col("target_count").isNull(),
        "target_lag": ~F.col("lag_probe_ok"),
        "connect_api": ~status_probe_ok(F.col("status_json")),
    }


def lag_seconds(polled_at: Column, max_updated_at: Column, lag_ok: Column) -> Column:
    """Seconds since the newest replicated update, never negative; NULL without data."""
    return F.when(lag_ok & max_updated_at.isNotNull(), clamp_at_zero(seconds_between(polled_at, max_updated_at)))


def poll_drift_and_lag(polls: DataFrame) -> DataFrame:
    return polls.select(
        "pipeline",
        "polled_at",
        (F.col("source_count") - F.col("target_count")).alias("drift"),
        lag_seconds(F.col("polled_at"), F.col("max_updated_at"), F.col("lag_probe_ok")).alias("lag_seconds"),
    )


def connector_health(polls: DataFrame) -> DataFrame:
    """Per poll with a usable status document: connector health and failed tasks."""
    status = F.col("status_json")
    return polls.filter(status_probe_ok(status)).select(
        "pipeline",
        "polled_at",
        connector_up(status).cast("int").alias("connector_up"),
        failed_tasks(status).cast("int").alias("failed_tasks"),
    )


def poll_observations(polls: DataFrame) -> DataFrame:
    """What each poll observed, before holding values across polls."""
    fails = probe_failures(polls)
    api_ok = ~fails["connect_api"]
    all_ok = ~(fails["source_db"] | fails["target_rows"] | fails["target_lag"] | fails["connect_api"])
    return polls.select(
        "pipeline",
        "polled_at",
        F.col("source_count").cast("double").alias("obs_source"),
        F.col("target_count").cast("double").alias("obs_target"),
        (F.col("source_count") - F.col("target_count")).cast("double").alias("obs_drift"),
        lag_seconds(F.col("polled_at"), F.col("max_updated_at"), F.col("lag_probe_ok")).alias("obs_lag"),
        F.when(api_ok, connector_up(F.col("status_json"))).otherwise(0).cast("double").alias("obs_up"),
        F.when(api_ok, failed_tasks(F.col("status_json"))).cast("double").alias("obs_failed"),
        *[F.when(fails[p], 1).otherwise(0).cast("bigint").alias(f"err_{p}") for p in PROBES],
        F.when(all_ok, epoch_seconds_double("polled_at")).alias("obs_success"),
        F.lit(False).alias("is_carry"),
    )


HELD = ["obs_source", "obs_target", "obs_drift", "obs_lag", "obs_failed", "obs_success"]


def held_metrics(observations: DataFrame, chunk_seconds: int = POLL_CHUNK_SECONDS) -> DataFrame:
    """Gauges held at their last good value and probe errors counted so far, per poll."""
    scans = [Scan(f"held_{c[4:]}", LAST_NON_NULL, F.col(c)) for c in HELD]
    scans += [Scan(f"total_{p}", RUNNING_SUM, F.col(f"err_{p}")) for p in PROBES]
    return keyed_scan(
        observations,
        key=["pipeline"],
        order=["polled_at"],
        scans=scans,
        chunk=time_chunk(F.unix_seconds("polled_at"), chunk_seconds),
    )


def metrics_long(held: DataFrame) -> DataFrame:
    """The long metric table: one row per metric that has a value at the poll."""
    gauges = [
        ("cdc_source_rows", F.col("held_source")),
        ("cdc_target_rows", F.col("held_target")),
        ("cdc_row_drift", F.col("held_drift")),
        ("cdc_lag_seconds", F.col("held_lag")),
        ("connector_up", F.col("obs_up")),
        ("connector_failed_tasks", F.col("held_failed")),
        ("monitor_last_success_seconds", F.col("held_success")),
    ]
    entries = [F.struct(F.lit(m).alias("metric"), F.lit("").alias("probe"), v.cast("double").alias("value")) for m, v in gauges]
    entries += [
        F.struct(
            F.lit("monitor_errors_total").alias("metric"),
            F.lit(p).alias("probe"),
            F.when(F.col(f"total_{p}") > 0, F.col(f"total_{p}")).cast("double").alias("value"),
        )
        for p in PROBES
    ]
    return (
        held.select("pipeline", "polled_at", F.explode(F.array(*entries)).alias("m"))
        .select("pipeline", "polled_at", "m.metric", "m.probe", "m.value")
        .filter(F.col("value").isNotNull())
    )


def monitor_metrics(polls: DataFrame, chunk_seconds: int = POLL_CHUNK_SECONDS) -> DataFrame:
    return metrics_long(held_metrics(poll_observations(polls), chunk_seconds))


def connector_downtime_intervals(polls: DataFrame, chunk_seconds: int = POLL_CHUNK_SECONDS) -> DataFrame:
    """Maximal runs of consecutive down polls per pipeline, and the poll that ended each.

    Gaps and islands: a running count of up polls numbers the runs; the up
    poll that ends run ``k`` is the first poll with count ``k + 1``.
    """
    status = F.col("status_json")
    down = ~status_probe_ok(status) | (connector_up(status) == 0)
    marked = polls.select("pipeline", "polled_at", F.when(down, 0).otherwise(1).alias("up"))
    numbered = keyed_scan(
        marked,
        key=["pipeline"],
        order=["polled_at"],
        scans=[Scan("ups", RUNNING_SUM, F.col("up"))],
        chunk=time_chunk(F.unix_seconds("polled_at"), chunk_seconds),
    )
    runs = (
        numbered.filter(F.col("up") == 0)
        .groupBy("pipeline", "ups")
        .agg(
            F.min("polled_at").alias("down_from"),
            F.max("polled_at").alias("last_down"),
            F.count(F.lit(1)).alias("down_polls"),
        )
    )
    recoveries = (
        numbered.filter(F.col("up") == 1)
        .groupBy("pipeline", (F.col("ups") - 1).alias("ups"))
        .agg(F.min("polled_at").alias("recovered_at"))
    )
    return runs.join(recoveries, on=["pipeline", "ups"], how="left").select(
        "pipeline", "down_from", "last_down", "recovered_at", "down_polls"
    )


def probe_error_counts(polls: DataFrame) -> DataFrame:
    fails = probe_failures(polls)
    per_probe = F.explode(
        F.array(*[F.struct(F.lit(p).alias("probe"), F.when(fails[p], 1).otherwise(0).alias("failed")) for p in PROBES])
    )
    return (
        polls.select("pipeline", per_probe.alias("x"))
        .groupBy("pipeline", F.col("x.probe").alias("probe"))
        .agg(F.count(F.lit(1)).alias("polls"), F.sum("x.failed").cast("bigint").alias("failures"))
        .select("pipeline", "probe", "polls", "failures", (F.col("failures") / F.col("polls")).alias("failure_rate"))
    )


def lag_percentiles(polls: DataFrame, accuracy: int = 10000) -> DataFrame:
    lags = poll_drift_and_lag(polls).filter(F.col("lag_seconds").isNotNull())
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag_seconds").alias("max_lag")
    ).select(
        "pipeline", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max_lag"
    )


# Equivalent DuckDB SQL over the stored polls, used to test the operators above.
POLL_DRIFT_AND_LAG_SQL = """
SELECT pipeline, polled_at, source_count - target_count AS drift,
       CASE WHEN lag_probe_ok AND max_updated_at IS NOT NULL
            THEN greatest(0.0, (epoch_us(polled_at) - epoch_us(max_updated_at)) / 1e6) END AS lag_seconds
FROM monitor_polls
"""

PROBE_ERRORS_SQL = """
WITH f AS (
    SELECT pipeline,
           source_count IS NULL AS source_db,
           target_count IS NULL AS target_rows,
           NOT lag_probe_ok AS target_lag,
           (status_json IS NULL OR json_valid(status_json) IS NOT TRUE
            OR json_type(status_json) <> 'OBJECT' OR json_exists(status_json, '$.error_code')) AS connect_api
    FROM monitor_polls
), u AS (
    SELECT pipeline, 'source_db' AS probe, source_db AS failed FROM f UNION ALL
    SELECT pipeline, 'target_rows', target_rows FROM f UNION ALL
    SELECT pipeline, 'target_lag', target_lag FROM f UNION ALL
    SELECT pipeline, 'connect_api', connect_api FROM f
)
SELECT pipeline, probe, CAST(count(*) AS BIGINT) AS polls, CAST(sum(CASE WHEN failed THEN 1 ELSE 0 END) AS BIGINT) AS failures,
       sum(CASE WHEN failed THEN 1 ELSE 0 END) / count(*) AS failure_rate
FROM u GROUP BY pipeline, probe
"""

POLL_HEALTH_CTE = """
WITH p AS (
    SELECT *,
           source_count IS NULL AS f_source_db,
           target_count IS NULL AS f_target_rows,
           NOT lag_probe_ok AS f_target_lag,
           (status_json IS NULL OR json_valid(status_json) IS NOT TRUE OR json_type(status_json) <> 'OBJECT'
            OR json_exists(status_json, '$.error_code')) AS f_connect_api,
           json_extract_string(status_json, '$.tasks[*].state') AS states
    FROM monitor_polls
), h AS (
    SELECT *,
           CASE WHEN NOT f_connect_api
                     AND json_extract_string(status_json, '$.connector.state') = 'RUNNING'
                     AND json_type(status_json, '$.tasks') = 'ARRAY'
                     AND json_array_length(status_json, '$.tasks') > 0
                     AND list_bool_and(list_transform(states, lambda s: coalesce(s = 'RUNNING', false)))
                THEN 1 ELSE 0 END AS up,
           CASE WHEN json_type(status_json, '$.tasks') = 'ARRAY'
                THEN len(list_filter(states, lambda s: s = 'FAILED')) ELSE 0 END AS failed
    FROM p
)
"""

CONNECTOR_HEALTH_SQL = POLL_HEALTH_CTE + """
SELECT pipeline, polled_at, CAST(up AS INTEGER) AS connector_up, CAST(failed AS INTEGER) AS failed_tasks
FROM h WHERE NOT f_connect_api
"""

MONITOR_METRICS_SQL = POLL_HEALTH_CTE + """
, held AS (
    SELECT pipeline, polled_at, up,
        last_value(CAST(source_count AS DOUBLE) IGNORE NULLS) OVER w AS src,
        last_value(CAST(target_count AS DOUBLE) IGNORE NULLS) OVER w AS tgt,
        last_value(CAST(source_count - target_count AS DOUBLE) IGNORE NULLS) OVER w AS drift,
        last_value(CASE WHEN lag_probe_ok AND max_updated_at IS NOT NULL
                        THEN greatest(0.0, (epoch_us(polled_at) - epoch_us(max_updated_at)) / 1e6) END IGNORE NULLS) OVER w AS lag,
        last_value(CASE WHEN NOT f_connect_api THEN CAST(failed AS DOUBLE) END IGNORE NULLS) OVER w AS failed_tasks,
        last_value(CASE WHEN NOT (f_source_db OR f_target_rows OR f_target_lag OR f_connect_api)
                        THEN epoch_us(polled_at) / 1e6 END IGNORE NULLS) OVER w AS last_ok,
        sum(CAST(f_source_db AS INTEGER)) OVER w AS e_source_db,
        sum(CAST(f_target_rows AS INTEGER)) OVER w AS e_target_rows,
        sum(CAST(f_target_lag AS INTEGER)) OVER w AS e_target_lag,
        sum(CAST(f_connect_api AS INTEGER)) OVER w AS e_connect_api
    FROM h WINDOW w AS (PARTITION BY pipeline ORDER BY polled_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), long AS (
    SELECT pipeline, polled_at, 'cdc_source_rows' AS metric, '' AS probe, src AS value FROM held UNION ALL
    SELECT pipeline, polled_at, 'cdc_target_rows', '', tgt FROM held UNION ALL
    SELECT pipeline, polled_at, 'cdc_row_drift', '', drift FROM held UNION ALL
    SELECT pipeline, polled_at, 'cdc_lag_seconds', '', lag FROM held UNION ALL
    SELECT pipeline, polled_at, 'connector_up', '', CAST(up AS DOUBLE) FROM held UNION ALL
    SELECT pipeline, polled_at, 'connector_failed_tasks', '', failed_tasks FROM held UNION ALL
    SELECT pipeline, polled_at, 'monitor_last_success_seconds', '', last_ok FROM held UNION ALL
    SELECT pipeline, polled_at, 'monitor_errors_total', 'source_db', CASE WHEN e_source_db > 0 THEN CAST(e_source_db AS DOUBLE) END FROM held UNION ALL
    SELECT pipeline, polled_at, 'monitor_errors_total', 'target_rows', CASE WHEN e_target_rows > 0 THEN CAST(e_target_rows AS DOUBLE) END FROM held UNION ALL
    SELECT pipeline, polled_at, 'monitor_errors_total', 'target_lag', CASE WHEN e_target_lag > 0 THEN CAST(e_target_lag AS DOUBLE) END FROM held UNION ALL
    SELECT pipeline, polled_at, 'monitor_errors_total', 'connect_api', CASE WHEN e_connect_api > 0 THEN CAST(e_connect_api AS DOUBLE) END FROM held
)
SELECT * FROM long WHERE value IS NOT NULL
"""

DOWNTIME_SQL = POLL_HEALTH_CTE + """
, m AS (
    SELECT pipeline, polled_at, (f_connect_api OR up = 0) AS down,
           sum(CASE WHEN f_connect_api OR up = 0 THEN 0 ELSE 1 END)
               OVER (PARTITION BY pipeline ORDER BY polled_at ROWS UNBOUNDED PRECEDING) AS ups,
           lead(polled_at) OVER (PARTITION BY pipeline ORDER BY polled_at) AS next_at
    FROM h
)
SELECT pipeline, min(polled_at) AS down_from, max(polled_at) AS last_down, arg_max(next_at, polled_at) AS recovered_at,
       CAST(count(*) AS BIGINT) AS down_polls
FROM m WHERE down GROUP BY pipeline, ups
"""
