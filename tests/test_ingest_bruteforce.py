"""The ingest chain against a plain-Python reading of its rules, and JSON encoding round trips."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import jobs
from tests.conftest import assert_same_rows

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def kept_pages(rows):
    """(run, page) -> (fetch_id, loans) following the paging rules."""
    usable, highest = {}, {}
    for r in rows:
        highest[r["run_id"]] = max(highest.get(r["run_id"], 0), r["page"])
        if r["http_status"] == 200 and is_object(r["body"]):
            key = (r["run_id"], r["page"])
            if key not in usable or r["attempt"] > usable[key][0]:
                loans = json.loads(r["body"]).get("loans")
                usable[key] = (r["attempt"], r["fetch_id"], loans if isinstance(loans, list) else [])
    kept = {}
    for run, top in highest.items():
        pages, page = {}, 1
        while True:
            if (run, page) not in usable:
                if page <= top:
                    pages = None  # a missing page before the end fails the run
                break
            _, fetch_id, loans = usable[(run, page)]
            if not loans:
                break
            pages[(run, page)] = (fetch_id, loans)
            page += 1
        kept.update(pages or {})
    return kept


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def flatten(kept):
    out = []
    for (run, page), (_, loans) in kept.items():
        for pos, loan in enumerate(loans):
            loan = loan if isinstance(loan, dict) else {}
            loc = loan.get("location") if isinstance(loan.get("location"), dict) else {}
            i = loan.get("id")
            out.append((run, page, pos, i if isinstance(i, int) and not isinstance(i, bool) and abs(i) < 2**63 else None,
                        as_text(loan.get("name")), as_text(loan.get("status")), as_amount(loan.get("funded_amount")),
                        as_amount(loan.get("loan_amount")), as_text(loan.get("activity")), as_text(loan.get("sector")),
                        as_text(loc.get("country")), as_text(loc.get("town")), as_text(loan.get("posted_date"))))
    return out


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_paging_and_flattening(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = pq.read_table(f"{folder}/loan_api_pages.parquet").to_pylist()
    kept = kept_pages(rows)
    pages = [(run, page, fid, len(loans)) for (run, page), (fid, loans) in kept.items()]
    assert_same_rows(jobs.paged_api_source(spark, folder).collect(), pages, 2)
    flat = jobs.flatten_api_records(spark, folder).collect()
    expected = flatten(kept)
    # Text of nested JSON values may differ in spacing; compare the typed columns exactly.
    cols = (0, 1, 2, 3, 5, 6, 7, 10, 11, 12)
    assert_same_rows([tuple(tuple(r)[i] for i in cols) for r in flat], [tuple(r[i] for i in cols) for r in expected], 3)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_upsert_follows_batch_order(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    conformed = jobs.conform_source_rows(spark, folder).collect()
    valid = sorted((r for r in conformed if r["reject_reason"] is None), key=lambda r: (r["run_id"], r["page"], r["position"]))
    stored = {r["id"]: r for r in pq.read_table(f"{folder}/source_loans.parquet").to_pylist()}
    as_of = dt.datetime(2026, 6, 1, 2, tzinfo=dt.timezone.utc)
    first, last = {}, {}
    for r in valid:
        first.setdefault(r["id"], r)
        last[r["id"]] = r
    expected = []
    for i in first:
        f, l = first[i], last[i]
        if i in stored:
            s = stored[i]
            expected.append((i, "update", s["name"], l["status"], l["funded_amount"], s["loan_amount"], s["activity"],
                             s["sector"], s["country"], s["town"], s["posted_date"], s["ingested_at"], as_of))
        else:
            expected.append((i, "insert", f["name"], l["status"], l["funded_amount"], f["loan_amount"], f["activity"],
                             f["sector"], f["country"], f["town"], f["posted_date"], as_of, as_of))
    assert_same_rows(jobs.keyed_upsert(spark, folder).collect(), expected, 1)
    for r in conformed:
        if r["reject_reason"] is None and r["funded_amount"] is not None:
            assert r["funded_amount"] == r["funded_amount"].quantize(Decimal("0.01"))


def test_encoded_messages_round_trip(spark, sf01):
    unwrapped = {r["lsn"]: r for r in jobs.unwrap_change_envelope(spark, sf01).collect()}
    captured = [r["lsn"] for r in jobs.select_captured_tables(spark, sf01).collect()]
    msgs = jobs.encode_change_json(spark, sf01).collect()
    assert len([m for m in msgs if not m["tombstone"]]) == len(captured)
    for m in msgs:
        u = unwrapped[m["lsn"]]
        assert json.loads(m["msg_key"]) == {"id": u["id"]}
        if m["tombstone"]:
            assert m["msg_value"] is None and u["__op"] == "d"
            continue
        value = json.loads(m["msg_value"])
        assert set(value) == {"id", "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country",
                              "town", "posted_date", "ingested_at", "updated_at", "__op", "__deleted"}
        assert all(value[k] == u[k] for k in value)


def test_end_to_end_refresh_equals_log_state_with_upserts(spark, sf01, tmp_path):
    from ledgerflow.operators import models as model_sql
    from ledgerflow.plans.storage import TableStore
    from tests.conftest import duck_for

    got = jobs.end_to_end_refresh(spark, sf01, store=TableStore(spark, str(tmp_path))).collect()
    con = duck_for(sf01)
    con.register("touched", jobs.keyed_upsert(spark, sf01).toPandas())
    con.execute("""
        CREATE VIEW extended AS
        SELECT * FROM change_log
        UNION ALL
        SELECT id, coalesce(name, ''), coalesce(status, ''), coalesce(CAST(funded_amount AS DOUBLE), 0.0),
               coalesce(CAST(loan_amount AS DOUBLE), 0.0), coalesce(activity, ''), coalesce(sector, ''),
               coalesce(country, ''), coalesce(town, ''),
               coalesce(date_trunc('second', posted_date), TIMESTAMPTZ '1970-01-01 00:00:00+00'),
               coalesce(date_trunc('second', updated_at), TIMESTAMPTZ '1970-01-01 00:00:00+00'),
               CASE WHEN action = 'insert' THEN 'c' ELSE 'u' END, 0, 1780279200, 0
        FROM touched
    """)
    expected = con.execute(model_sql.SECTOR_MART_SQL.replace("FROM change_log", "FROM extended")).fetchall()
    assert_same_rows(got, expected, 2)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_fetch_health_and_repeated_loans(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = pq.read_table(f"{folder}/loan_api_pages.parquet").to_pylist()
    kept = kept_pages(rows)
    expected = []
    for run in sorted({r["run_id"] for r in rows}):
        mine = [r for r in rows if r["run_id"] == run]
        ok = [r for r in mine if r["http_status"] == 200 and is_object(r["body"])]
        pages = {p: loans for (rid, p), (_, loans) in kept.items() if rid == run}
        usable = {r["page"] for r in ok}
        empty = sorted(r["page"] for r in ok
                       if r["attempt"] == max(x["attempt"] for x in ok if x["page"] == r["page"])
                       and not (json.loads(r["body"]).get("loans") or []))
        end = empty[0] if empty else max(r["page"] for r in mine) + 1
        failed = any(p not in usable for p in range(1, end))
        expected.append((run, len(mine), len(mine) - len(ok), len(pages), sum(len(v) for v in pages.values()), failed,
                         min(r["requested_at"] for r in mine), max(r["requested_at"] for r in mine)))
    assert_same_rows(jobs.api_fetch_health(spark, folder).collect(), expected, 1)
    repeats = {}
    for (run, page), (_, loans) in kept.items():
        for loan in loans:
            i = loan.get("id") if isinstance(loan, dict) else None
            if isinstance(i, int) and not isinstance(i, bool):
                repeats.setdefault((run, i), []).append(page)
    expected_repeats = [(run, i, len(p), sorted(set(p))) for (run, i), p in repeats.items() if len(p) > 1]
    assert_same_rows(jobs.api_repeated_loans(spark, folder).collect(), expected_repeats, 2)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_ingested_table_and_captured_changes(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    stored = {r["id"]: r for r in pq.read_table(f"{folder}/source_loans.parquet").to_pylist()}
    touched = {r["id"]: r for r in jobs.keyed_upsert(spark, folder).collect()}
    columns = ["id", "name", "status", "funded_amount", "loan_amount", "activity", "sector", "country", "town",
               "posted_date", "ingested_at", "updated_at"]
    table = {i: tuple(r[c] for c in columns) for i, r in stored.items()}
    table.update({i: tuple(r[c] for c in columns) for i, r in touched.items()})
    from ledgerflow.plans.storage import TableStore

    store = TableStore(spark, str(request.getfixturevalue("tmp_path")))
    assert_same_rows(jobs.ingest_api_pages(spark, folder, store=store).collect(), list(table.values()), 1)
    changes = [(i, "u" if i in stored else "c", *table[i][1:]) for i in touched]
    assert_same_rows(jobs.capture_changes(spark, folder).collect(), changes, 1)


def conform_row(run, page, pos, i, name, status, funded, loan, activity, sector, country, town, posted):
    from decimal import ROUND_HALF_UP

    def cents(x):
        if x is None or abs(x) >= 1e13:
            return None
        return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    def wall_time(text):
        if text is None:
            return None
        try:
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)
        except ValueError:
            return None

    def too_long(v, n):
        return v is not None and len(v) > n

    when = wall_time(posted)
    if i is None:
        reason = "null_id"
    elif too_long(name, 255):
        reason = "name_too_long"
    elif too_long(status, 50):
        reason = "status_too_long"
    elif any(too_long(v, 150) for v in (activity, sector, country, town)):
        reason = "text_too_long"
    elif any(v is not None and abs(v) >= 1e13 for v in (funded, loan)):
        reason = "amount_out_of_range"
    elif posted is not None and when is None:
        reason = "bad_posted_date"
    else:
        reason = None
    return (run, page, pos, i, name, status, cents(funded), cents(loan), activity, sector, country, town, when, reason)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_conform_follows_the_rules(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    flat = jobs.flatten_api_records(spark, folder).collect()
    expected = [conform_row(*tuple(r)) for r in flat]
    actual = [tuple(r)[:12] + ((r["posted_date"].replace(tzinfo=None) if r["posted_date"] else None), r["reject_reason"])
              for r in jobs.conform_source_rows(spark, folder).collect()]
    assert_same_rows(actual, expected, 3)
