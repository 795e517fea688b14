"""Alert rules on the monitor's own polls: incidents, and states that show failed probes.

``monitor_incidents`` evaluates the rules on the metrics that the monitor derives.  Its gauges hold
their last good value, so a probe that keeps failing hides behind an old one.
``states_on_probe_failure`` therefore reads the polls themselves and gives a failed probe the state that
the rule names for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import alerts, monitor
from ledgerflow.operators.metrics import _US, TickGrid, covering_ticks

_SERIES = "pipeline string, probe string"


def metric_samples(metrics: DataFrame) -> DataFrame:
    """The monitor's metric table as samples, one series per metric, pipeline and probe."""
    return metrics.select(
        "metric", F.to_json(F.struct("pipeline", "probe")).alias("series"), F.col("polled_at").alias("ts"), "value"
    )


def monitor_incidents(metrics: DataFrame, rules: DataFrame, grid: TickGrid) -> DataFrame:
    """Each unbroken run of firing ticks of a rule and series, from its first breach to its recovery.

    Rules on metrics without samples give no rows.  A rule over all series has neither pipeline nor probe.
    An incident that still fires at the last tick has no ``resolved_at``; one without any value, as after
    silence, has no ``worst_value``.
    """
    samples = metric_samples(metrics)
    sampled = rules.join(samples.select("metric").distinct(), "metric", "left_semi")
    states = alerts.evaluate_range(samples, sampled, grid, 0, grid.count - 1)
    # All firing ticks of one breach follow each other: it stops firing only when it ends.
    runs = states.where("state = 'firing'").groupBy("rule", "series", "severity", "run_start").agg(
        F.min("k").alias("first_k"), F.max("k").alias("last_k"), F.max("value").alias("high"), F.min("value").alias("low")
    )
    series = F.from_json("series", _SERIES)
    resolved = F.when(F.col("last_k") < grid.count - 1, grid.tick_ts(F.col("last_k") + 1))
    return runs.join(rules.select("rule", "comparator"), "rule").select(
        "rule",
        F.coalesce(series["pipeline"], F.lit("")).alias("pipeline"),
        F.coalesce(series["probe"], F.lit("")).alias("probe"),
        grid.tick_ts(F.col("first_k")).alias("fired_at"),
        "severity",
        grid.tick_ts(F.col("run_start")).alias("breach_start"),
        resolved.alias("resolved_at"),
        F.when(F.col("comparator") == "gt", F.col("high")).otherwise(F.col("low")).alias("worst_value"),
    )


PROBED_METRICS = ["cdc_row_drift", "cdc_lag_seconds", "connector_up", "connector_failed_tasks"]


def probe_readings(polls: DataFrame) -> DataFrame:
    """What each poll read per probed metric: a value, no data (NULL), or a failed probe."""
    fails = monitor.probe_failures(polls)
    status = F.col("status_json")
    lag = monitor.lag_seconds(F.col("polled_at"), F.col("max_updated_at"), F.col("lag_probe_ok"))
    readings = [
        (F.col("source_count") - F.col("target_count"), fails["source_db"] | fails["target_rows"]),
        (lag, fails["target_lag"]),
        (monitor.connector_up(status), fails["connect_api"]),
        (monitor.failed_tasks(status), fails["connect_api"]),
    ]
    entries = [
        F.struct(F.lit(metric).alias("metric"), F.when(~failed, value).cast("double").alias("value"), failed.alias("failed"))
        for metric, (value, failed) in zip(PROBED_METRICS, readings)
    ]
    return polls.select(F.col("pipeline").alias("series"), "polled_at", F.array(*entries).alias("readings"))


def states_on_probe_failure(polls: DataFrame, rules: DataFrame, grid: TickGrid) -> DataFrame:
    """State of each rule, pipeline and tick, judged by the pipeline's newest poll only.

    The newest poll of the last five minutes decides, also when its probe failed: then the rule's ``on_error``
    counts as a breach (``alerting``), as none (``ok``), or gives the state ``error`` and ends the breach.  A
    rule on the minimum fails as soon as one pipeline's probe does.  A series is named after its pipeline.
    """
    transform = F.coalesce(F.col("transform"), F.lit(""))
    rules = rules.where(F.col("metric").isin(PROBED_METRICS) & (transform != "rate")).select(
        *alerts.RULE_COLUMNS, "on_error"
    )
    plain, minimum = rules.where(transform != "min"), rules.where(transform == "min")
    look_back = F.lit(alerts.GAUGE_LOOKBACK_SECONDS * _US)
    newest = (
        probe_readings(polls)
        .select("series", "polled_at", "readings", F.explode(covering_ticks(F.col("polled_at"), look_back, grid)).alias("k"))
        .groupBy("series", "k")
        .agg(F.max_by("readings", "polled_at").alias("readings"))
        .select("series", "k", F.inline("readings"))
    )
    per_pipeline = newest.join(plain.select("rule", "metric", "transform"), "metric").select(
        "rule", "series", "k", F.when(transform == "abs", F.abs("value")).otherwise(F.col("value")).alias("value"), "failed"
    )
    across = (
        newest.join(minimum.select("rule", "metric"), "metric")
        .groupBy("rule", F.lit("").alias("series"), "k")
        .agg(F.min("value").alias("value"), F.bool_or("failed").alias("failed"))
        .withColumn("value", F.when(~F.col("failed"), F.col("value")))
    )
    # Rules are configuration: a handful of rows, so each pipeline gets one row per rule.
    pipelines = polls.select(F.col("pipeline").alias("series")).distinct()
    targets = pipelines.join(F.broadcast(plain)).select(*plain.columns, "series")
    targets = targets.unionByName(minimum.withColumn("series", F.lit("")))
    cells = targets.withColumn("k", F.explode(grid.indices().cast("array<bigint>")))
    read = cells.join(per_pipeline.unionByName(across), ["rule", "series", "k"], "left")
    value, failed = F.col("value"), F.coalesce(F.col("failed"), F.lit(False))
    no_data = value.isNull() & ~failed
    above = F.when(F.col("comparator") == "gt", value > F.col("threshold")).when(
        F.col("comparator") == "lt", value < F.col("threshold")
    )
    breach = (
        F.when(failed, F.col("on_error") == "alerting")
        .when(no_data, F.col("on_no_data") == "alerting")
        .otherwise(F.coalesce(above, F.lit(False)))
    )
    unjudged = F.when(failed & (F.col("on_error") == "error"), "error").when(
        no_data & (F.col("on_no_data") == "nodata"), "nodata"
    )
    judged = read.select("*", breach.alias("breach"), unjudged.alias("unjudged"))
    return alerts.hold_breaches(judged, grid).select(*alerts.STATE_COLUMNS)


# Equivalent DuckDB SQL.  Incidents are read off the rule states: an incident is a run of consecutive firing
# ticks, and its breach the run of pending and firing ticks around it.
INCIDENTS_SQL = f"""
WITH metric_samples AS (
    SELECT metric, polled_at AS ts, value, 'pipeline="' || pipeline || '",probe="' || probe || '"' AS labels
    FROM ({monitor.MONITOR_METRICS_SQL})
), states AS (
    SELECT * FROM ({alerts.RULE_STATES_SQL})
    WHERE rule IN (SELECT rule FROM alert_rules WHERE metric IN (SELECT metric FROM metric_samples))
), breaches AS (
    SELECT *, epoch(tick) - 60 * row_number() OVER (PARTITION BY rule, series ORDER BY tick) AS breach_run
    FROM states WHERE state IN ('pending', 'firing')
), started AS (
    SELECT *, min(tick) OVER (PARTITION BY rule, series, breach_run) AS breach_start FROM breaches
), firing AS (
    SELECT *, epoch(tick) - 60 * row_number() OVER (PARTITION BY rule, series ORDER BY tick) AS firing_run
    FROM started WHERE state = 'firing'
)
SELECT rule, regexp_extract(series, 'pipeline=(.*),probe=', 1) AS pipeline, regexp_extract(series, 'probe=(.*)$', 1) AS probe,
       min(tick) AS fired_at, any_value(f.severity) AS severity, min(breach_start) AS breach_start,
       CASE WHEN max(tick) < to_timestamp(1780279200) THEN max(tick) + INTERVAL 60 SECOND END AS resolved_at,
       CASE WHEN any_value(comparator) = 'gt' THEN max(value) ELSE min(value) END AS worst_value
FROM firing f JOIN alert_rules USING (rule)
GROUP BY rule, series, firing_run
"""

PROBE_FAILURE_STATES_SQL = monitor.POLL_HEALTH_CTE + """
, readings AS (
    SELECT pipeline, polled_at, 'cdc_row_drift' AS metric, CAST(source_count - target_count AS DOUBLE) AS value,
           f_source_db OR f_target_rows AS failed FROM h UNION ALL
    SELECT pipeline, polled_at, 'cdc_lag_seconds',
           CASE WHEN lag_probe_ok AND max_updated_at IS NOT NULL
                THEN greatest(0.0, (epoch_us(polled_at) - epoch_us(max_updated_at)) / 1e6) END, f_target_lag FROM h UNION ALL
    SELECT pipeline, polled_at, 'connector_up', CASE WHEN NOT f_connect_api THEN CAST(up AS DOUBLE) END, f_connect_api FROM h UNION ALL
    SELECT pipeline, polled_at, 'connector_failed_tasks', CASE WHEN NOT f_connect_api THEN CAST(failed AS DOUBLE) END, f_connect_api FROM h
), ticks AS (SELECT to_timestamp(t) AS tick FROM range(1780272060, 1780279201, 60) r(t)),
rules AS (
    SELECT * FROM alert_rules WHERE metric IN (SELECT metric FROM readings) AND coalesce(transform, '') <> 'rate'
), newest AS (
    SELECT pipeline, metric, tick, arg_max(struct_pack(v := value, f := failed), polled_at) AS r
    FROM readings JOIN ticks ON polled_at > tick - INTERVAL 300 SECOND AND polled_at <= tick
    GROUP BY pipeline, metric, tick
), cells AS (
    SELECT rules.*, pipeline AS series, tick FROM rules, (SELECT DISTINCT pipeline FROM readings), ticks
    WHERE coalesce(transform, '') <> 'min'
    UNION ALL SELECT rules.*, '' AS series, tick FROM rules, ticks WHERE transform = 'min'
), seen AS (
    SELECT c.rule, c.series, c.tick, any_value(c.severity) AS severity, any_value(c.comparator) AS comparator,
           any_value(c.threshold) AS threshold, any_value(c.hold_seconds) AS hold_seconds,
           any_value(c.on_no_data) AS on_no_data, any_value(c.on_error) AS on_error,
           coalesce(bool_or(n.r.f), false) AS failed,
           CASE WHEN NOT coalesce(bool_or(n.r.f), false)
                THEN min(CASE WHEN c.transform = 'abs' THEN abs(n.r.v) ELSE n.r.v END) END AS value
    FROM cells c LEFT JOIN newest n ON n.metric = c.metric AND n.tick = c.tick AND (n.pipeline = c.series OR c.transform = 'min')
    GROUP BY c.rule, c.series, c.tick
), judged AS (
    SELECT *, CASE WHEN failed THEN on_error = 'alerting' WHEN value IS NULL THEN on_no_data = 'alerting'
                   WHEN comparator = 'gt' THEN value > threshold ELSE value < threshold END AS breach
    FROM seen
), runs AS (
    SELECT *, sum(CASE WHEN breach THEN 0 ELSE 1 END) OVER (PARTITION BY rule, series ORDER BY tick) AS run FROM judged
), started AS (
    SELECT *, min(CASE WHEN breach THEN tick END) OVER (PARTITION BY rule, series, run) AS breach_start FROM runs
)
SELECT rule, series, tick, value,
       CASE WHEN failed AND on_error = 'error' THEN 'error'
            WHEN NOT failed AND value IS NULL AND on_no_data = 'nodata' THEN 'nodata'
            WHEN breach AND epoch(tick) - epoch(breach_start) >= hold_seconds THEN 'firing'
            WHEN breach THEN 'pending' ELSE 'inactive' END AS state, severity
FROM started
"""
