"""A paged loan API, live or replayed, read through one interface.

*Answers* turn requested pages into attempts: ``answers(requests)`` gets a DataFrame of run_id and page and
gives one row per attempt in the ``loan_api_pages`` layout.  ``live_answers`` calls the API on executors, each
page with its own retries; ``stored_answers`` replays attempts that were stored before.  ``fetch_runs`` asks for
pages until every run has ended and lands each answer once; what a run keeps is decided afterwards by
``ingest.paged_api_source``, from landed rows alone.

The HTTP call is a *transport*: ``transport(url, params, timeout) -> (status, body)``.  The default uses the
standard library; callers pass their own for authentication headers, proxies or tests.
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import is_json_object
from ledgerflow.operators import ingest
from ledgerflow.schemas import LOAN_API_PAGES
from ledgerflow.session import table_path

Answers = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(headers: dict | None = None) -> Transport:
    """A transport over urllib with the caller's headers."""

    def fetch(url: str, params: dict, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers or {})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")

    return fetch


def is_object(body: str | None) -> bool:
    """Whether a reply's body is one JSON object."""
    try:
        return isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


def fetch_page(transport: Transport, url: str, params: dict, attempts: int, timeout: float,
               backoff: float) -> Iterator[tuple[int, _dt.datetime, int | None, str | None]]:
    """Attempts of one page until one returns HTTP 200 with a JSON object: (attempt, requested_at, status, body)."""
    for attempt in range(1, attempts + 1):
        requested_at = _dt.datetime.now(_dt.timezone.utc)
        try:
            status, body = transport(url, params, timeout)
        except Exception:  # a timeout or connection error is a failed attempt with no status
            status, body = None, None
        yield attempt, requested_at, status, body
        if status == 200 and is_object(body):
            return
        if attempt < attempts and backoff > 0:
            time.sleep(backoff * 2 ** (attempt - 1))


def live_answers(url: str, transport: Transport | None = None, per_page: int = 100, status: str = "funded",
                 attempts: int = 3, timeout: float = 10.0, backoff: float = 1.0, parallel: int = 8) -> Answers:
    """Answers of the live API; ``parallel`` tasks call it at once."""
    bound = transport or http_transport()

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for run_id, page in zip(frame["run_id"].tolist(), frame["page"].tolist()):
                params = {"page": page, "per_page": per_page, "status": status}
                rows = [
                    ((run_id * 1_000_000 + page) * 10 + attempt, run_id, page, per_page, status, attempt, at, code, body)
                    for attempt, at, code, body in fetch_page(bound, url, params, attempts, timeout, backoff)
                ]
                yield pd.DataFrame(rows, columns=[field.split()[0] for field in LOAN_API_PAGES.split(", ")])

    return lambda requests: requests.repartition(parallel, "run_id", "page").mapInPandas(fetch, LOAN_API_PAGES)


def stored_answers(pages: DataFrame, attempts: int = 3) -> Answers:
    """Answers replayed from stored attempts: the nth request for a page gets its nth row.

    Pages above a run's highest stored one have no loans; any other request without a row times out.
    """
    page = ["run_id", "page"]
    order = Window.partitionBy(*page).orderBy("attempt", "fetch_id")
    nth = pages.withColumn("request", F.row_number().over(order)).where(F.col("request") <= attempts)
    stored = nth.select(*page, "request", "fetch_id", "requested_at", "http_status", "body")
    highest = pages.groupBy("run_id").agg(F.max("page").alias("highest"))

    def answer(requests: DataFrame) -> DataFrame:
        tries = requests.join(highest, "run_id", "left").withColumn("request", F.explode(F.sequence(F.lit(1), F.lit(attempts))))
        past = F.coalesce(F.col("page") > F.col("highest"), F.lit(True))
        replies = tries.join(stored, [*page, "request"], "left").select(
            F.coalesce("fetch_id", -((F.col("run_id") * 1_000_000 + F.col("page")) * 10 + F.col("request"))).alias("fetch_id"),
            *page,
            F.lit(100).alias("per_page"),
            F.lit("funded").alias("status_filter"),
            F.col("request").alias("attempt"),
            "requested_at",
            F.when(past, 200).otherwise(F.col("http_status")).alias("http_status"),
            F.when(past, '{"loans": []}').otherwise(F.col("body")).alias("body"),
        )
        # A page is asked for until it succeeds.
        good = (F.col("http_status") == 200) & is_json_object("body")
        earlier = Window.partitionBy(*page).orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
        replies = replies.withColumn("done", F.coalesce(F.bool_or(good).over(earlier), F.lit(False)))
        return replies.where("NOT done").drop("done")

    return answer


def fetch_runs(runs: DataFrame, answers: Answers, max_pages: int | None = None, pages_per_wave: int = 8) -> DataFrame:
    """Fetch the pages of all ``runs`` (run_id), each from 1 until a page is empty or fails: every attempt made.

    Pages are fetched in waves over all open runs.  Each wave is written before the next one, so reading the
    result repeats no call.  A wave may pass a run's end by some pages.  ``max_pages`` ends the runs early.
    """
    spark = runs.sparkSession
    landed = table_path(spark, "api_fetches", uuid.uuid4().hex)
    first, unfinished = 1, runs.select("run_id").distinct()
    while True:
        last = first + pages_per_wave - 1 if max_pages is None else min(first + pages_per_wave - 1, max_pages)
        requests = unfinished.select("run_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page"))
        answers(requests).write.mode("append").parquet(landed)
        attempts = spark.read.schema(LOAN_API_PAGES).parquet(landed)
        pages = ingest.fetch_attempts(attempts.where(F.col("page") >= first)).groupBy("run_id", "page").agg(F.max("n_loans").alias("n"))
        unfinished = pages.groupBy("run_id").agg(F.min(F.coalesce("n", F.lit(0))).alias("fewest")).where("fewest > 0")
        if last == max_pages or unfinished.isEmpty():
            return attempts
        first = last + 1


def fetch_api_pages(spark: SparkSession, url: str, run_id: int, max_pages: int | None = None,
                    transport: Transport | None = None, pages_per_wave: int = 8, **options) -> DataFrame:
    """Fetch one run from the live API; one stored row per attempt."""
    runs = spark.createDataFrame([(run_id,)], "run_id bigint")
    return fetch_runs(runs, live_answers(url, transport, **options), max_pages, pages_per_wave)


# Pages are fetched in Python workers; ship this module by value so workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
