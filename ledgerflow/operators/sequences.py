"""Ordered scans per key that do not put a hot key into one task.

Questions such as "the previous version of this loan" or "the running count of
failed probes of this pipeline" are window functions over a key.  A plain
``Window.partitionBy(key)`` sends every row of a key to one task, and one busy
loan can hold a large share of all rows.  ``keyed_scan`` splits each key into
chunks of its ordering (for example one hour of arrival time), runs the window
inside each ``(key, chunk)`` and then adds what the earlier chunks contribute
from a small per-chunk summary, which has one row per chunk.  The result equals
a single window over the whole key.

The ordering must be consistent with the chunk: every row of chunk ``c`` sorts
before every row of a later chunk of the same key.  That holds when the chunk
is a bucket of the leading ordering column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREV = "prev"  # value of the previous row
NEXT = "next"  # value of the next row
LAST_NON_NULL = "last_non_null"  # last non-null value up to and including this row
RUNNING_SUM = "sum"  # sum up to and including this row
MAX_BEFORE = "max_before"  # maximum over strictly earlier rows
FIRST_AFTER = "first_after"  # first non-null value strictly after this row


@dataclass(frozen=True)
class Scan:
    name: str
    kind: str
    expr: Column


def time_chunk(ts_seconds: Column, width_seconds: int) -> Column:
    """Bucket number of an epoch-seconds column, used as the chunk of a scan."""
    return F.floor(ts_seconds / F.lit(width_seconds)).cast("bigint")


def keyed_scan(
    df: DataFrame,
    key: list[str],
    order: list[str],
    scans: list[Scan],
    chunk: Column | None = None,
    dedupe_on: str | None = None,
) -> DataFrame:
    """Add one column per ``Scan`` computed over each key's rows in ``order``.

    ``dedupe_on`` names a column whose repeats within a key are exact copies;
    later copies are dropped before scanning, inside the same shuffle.
    ``chunk`` splits keys as described in the module notes; without it the
    scan is one window per key.
    """
    ck = "__chunk"
    data = df.withColumn(ck, chunk if chunk is not None else F.lit(0).cast("bigint"))
    part = [*key, ck]
    w = Window.partitionBy(*part).orderBy(*order)
    if dedupe_on:
        data = (
            data.withColumn("__prev_id", F.lag(dedupe_on).over(w))
            .filter(F.col("__prev_id").isNull() | (F.col("__prev_id") != F.col(dedupe_on)))
            .drop("__prev_id")
        )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)

    local = {}
    for s in scans:
        wrapped = F.struct(s.expr.alias("v"))
        if s.kind == PREV:
            local[s.name] = F.lag(wrapped).over(w)
        elif s.kind == NEXT:
            local[s.name] = F.lead(wrapped).over(w)
        elif s.kind == LAST_NON_NULL:
            local[s.name] = F.last(s.expr, ignorenulls=True).over(running)
        elif s.kind == RUNNING_SUM:
            local[s.name] = F.sum(s.expr).over(running)
        elif s.kind == MAX_BEFORE:
            local[s.name] = F.max(s.expr).over(before)
        elif s.kind == FIRST_AFTER:
            local[s.name] = F.first(s.expr, ignorenulls=True).over(after)
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    scanned = data.select("*", *[c.alias(f"__local_{n}") for n, c in local.items()])

    if chunk is None:
        out = scanned
        for s in scans:
            c = F.col(f"__local_{s.name}")
            if s.kind in (PREV, NEXT):
                c = c["v"]
            elif s.kind == RUNNING_SUM:
                c = F.coalesce(c, F.lit(0))
            out = out.withColumn(s.name, c)
        return out.drop(ck, *[f"__local_{s.name}" for s in scans])

    # One summary row per (key, chunk), then what earlier or later chunks carry in.
    order_struct = F.struct(*order)
    summary_aggs = []
    for s in scans:
        wrapped = F.struct(s.expr.alias("v"))
        if s.kind == PREV:
            summary_aggs.append(F.max_by(wrapped, order_struct).alias(f"__sum_{s.name}"))
        elif s.kind == NEXT:
            summary_aggs.append(F.min_by(wrapped, order_struct).alias(f"__sum_{s.name}"))
        elif s.kind == LAST_NON_NULL:
            summary_aggs.append(
                F.max_by(s.expr, F.when(s.expr.isNotNull(), order_struct)).alias(f"__sum_{s.name}")
            )
        elif s.kind == RUNNING_SUM:
            summary_aggs.append(F.sum(s.expr).alias(f"__sum_{s.name}"))
        elif s.kind == MAX_BEFORE:
            summary_aggs.append(F.max(s.expr).alias(f"__sum_{s.name}"))
        elif s.kind == FIRST_AFTER:
            summary_aggs.append(
                F.min_by(s.expr, F.when(s.expr.isNotNull(), order_struct)).alias(f"__sum_{s.name}")
            )
    summary = data.groupBy(*part).agg(*summary_aggs)
    wk = Window.partitionBy(*key).orderBy(ck)
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    wk_after = wk.rowsBetween(1, Window.unboundedFollowing)
    carry_cols = []
    for s in scans:
        v = F.col(f"__sum_{s.name}")
        if s.kind == PREV:
            c = F.lag(v).over(wk)
        elif s.kind == NEXT:
            c = F.lead(v).over(wk)
        elif s.kind == LAST_NON_NULL:
            c = F.last(v, ignorenulls=True).over(wk_before)
        elif s.kind == RUNNING_SUM:
            c = F.sum(v).over(wk_before)
        elif s.kind == MAX_BEFORE:
            c = F.max(v).over(wk_before)
        else:  # FIRST_AFTER
            c = F.first(v, ignorenulls=True).over(wk_after)
        carry_cols.append(c.alias(f"__carry_{s.name}"))
    carry = summary.select(*part, *carry_cols)

    out = scanned.join(carry, on=part, how="left")
    for s in scans:
        lc, cc = F.col(f"__local_{s.name}"), F.col(f"__carry_{s.name}")
        if s.kind in (PREV, NEXT):
            c = F.coalesce(lc, cc)["v"]
        elif s.kind in (LAST_NON_NULL, FIRST_AFTER):
            c = F.coalesce(lc, cc)
        elif s.kind == RUNNING_SUM:
            c = F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0))
        else:
            c = F.greatest(lc, cc)
        out = out.withColumn(s.name, c)
    return out.drop(ck, *[f"__local_{s.name}" for s in scans], *[f"__carry_{s.name}" for s in scans])
