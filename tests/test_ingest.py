"""Ingest of landed responses: edge cases on built rows and a brute force on the real tables."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.conftest import data_dir
from tickwise.operators import ingest
from tickwise.plans import ingest as ingest_jobs, snapshots as snapshot_jobs
from tickwise.sources import tables

T0 = datetime(2024, 7, 2, 12, 0, tzinfo=timezone.utc)
SCHEMA = "payload_id bigint, endpoint string, symbol string, request_params string, response string, extracted_at timestamp"


def bar(o="1.0", h="2.0", lo="0.5", c="1.5", v="100"):
    fields = {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}
    return {k: x for k, x in fields.items() if x is not ...}


def payload(pid, symbol, body, params=None, at=T0):
    # Made-up API responses and keys, for the test only.
    params = params or {"function": "TIME_SERIES_DAILY", "symbol": symbol, "apikey": "TESTKEY123"}
    text = body if isinstance(body, str) else json.dumps(body)
    return (pid, "TIME_SERIES_DAILY", symbol, json.dumps(params), text, at)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_classification(spark):
    rows = [
        payload(1, "AAA", {"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": {}}),
        payload(2, "AAA", {"Error Message": "Invalid call"}),
        payload(3, "AAA", {"Note": "Our standard API call frequency is 5 calls per minute."}),
        payload(4, "AAA", {"Note": "Some other notice"}),
        payload(5, "AAA", {"unrelated": 1}),
        payload(6, "AAA", '{"Meta Data": {"2. Symbol": "AA'),
        payload(7, " aaa\t", ["not", "an", "object"]),
        payload(7, " aaa\t", ["not", "an", "object"]),
    ]
    got = {r["payload_id"]: (r["symbol"], r["status"]) for r in ingest.classify_payloads(frame(spark, rows)).collect()}
    assert got == {
        1: ("AAA", "ok"),
        2: ("AAA", "error"),
        3: ("AAA", "rate_limited"),
        4: ("AAA", "ok"),
        5: ("AAA", "ok"),
        6: ("AAA", "malformed"),
        7: ("AAA", "malformed"),
    }


def test_broken_json_is_malformed(spark):
    # Made-up texts that lenient parsers accept.
    texts = ["{'a': 1}", '{"a":1} xyz', '{"a":1}, "b": {"c":1}', '"{}"', "", '{"a":1}']
    rows = [payload(i, "AAA", text) for i, text in enumerate(texts)]
    got = {r["payload_id"]: r["status"] for r in ingest.classify_payloads(frame(spark, rows)).collect()}
    assert got == {0: "malformed", 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "ok"}


def test_numbers_and_counts_of_odd_responses(spark):
    series = {"2024-07-01": bar(v="1.99999999999"), "2024-06-28": bar(c="12\n")}
    rows = [
        payload(1, "AAA", {"Time Series (Daily)": series}),
        payload(2, "AAA", {"Error Message": "Invalid call", "Time Series (Daily)": series}),
    ]
    flat = ingest.flatten_daily_prices(frame(spark, rows)).collect()
    assert [(r["date"], r["volume"]) for r in flat] == [(date(2024, 7, 1), 1)]
    assert {r["payload_id"]: r["n_dates"] for r in ingest.payload_stats(frame(spark, rows)).collect()} == {1: 2, 2: 0}


def test_flatten_edge_cases(spark):
    series = (
        '{"Meta Data": {"2. Symbol": "aaa"}, "Time Series (Daily)": {'
        '"2024-07-01": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "1.9"}, '
        '"2024-06-28": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "5. volume": "10"}, '
        '"2024-06-27": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": null, "5. volume": "10"}, '
        '"2024-06-26": {"1. open": "n/a", "2. high": "2.0", "3. low": "0.5", "4. close": "1", "5. volume": "10"}, '
        '"2024-02-30": {"1. open": "1", "2. high": "2.0", "3. low": "0.5", "4. close": "1", "5. volume": "10"}, '
        '"2024-06-25": {"1. open": "123456789", "2. high": "2.0", "3. low": "0.5", "4. close": "1", "5. volume": "10"}, '
        '"2024-06-24": {"1. open": "1e3", "2. high": "2.0", "3. low": "0.5", "4. close": "1", "5. volume": "10"}, '
        '"2024-06-21": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "7.005", "5. volume": "5"}, '
        '"2024-06-21": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "8.125", "5. volume": "-7.9"}}}'
    )
    df = frame(spark, [payload(1, "AAA", series)])
    good = {r["date"]: r for r in ingest.flatten_daily_prices(df).collect()}
    assert set(good) == {date(2024, 7, 1), date(2024, 6, 28), date(2024, 6, 21)}
    assert good[date(2024, 7, 1)]["volume"] == 1
    assert good[date(2024, 7, 1)]["symbol"] == "AAA"
    assert good[date(2024, 6, 28)]["close"] == Decimal("0.00")
    assert good[date(2024, 6, 21)]["close"] == Decimal("8.13")
    assert good[date(2024, 6, 21)]["volume"] == -7
    bad = {r["date_key"]: r["reason"] for r in ingest.rejected_price_rows(df).collect()}
    assert bad == {
        "2024-06-27": "null_value",
        "2024-06-26": "not_numeric",
        "2024-02-30": "bad_date",
        "2024-06-25": "overflow",
        "2024-06-24": "not_numeric",
    }


def test_no_series_gives_no_rows(spark):
    df = frame(spark, [payload(1, "AAA", {"Note": "Some other notice"}), payload(2, "AAA", {"x": 1})])
    assert ingest.flatten_daily_prices(df).count() == 0
    stats = {r["payload_id"]: (r["n_dates"], r["latest_date"]) for r in ingest.payload_stats(df).collect()}
    assert stats == {1: (0, None), 2: (0, None)}


def test_bundle_split(spark):
    a = {"2024-07-01": bar(), "2024-06-28": bar()}
    b = {"2024-07-01": bar()}
    rows = [
        payload(1, "AAA", {"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": a,
                           "Additional Symbols": {"AAA": b, "BBB": a}}),
        payload(2, "CCC", {"Meta Data": {"2. Symbol": "ccc"}, "Time Series (Daily)": a}, at=datetime(2024, 7, 1, tzinfo=timezone.utc)),
        payload(3, "CCC", {"Meta Data": {"2. Symbol": "CCC"}, "Time Series (Daily)": b}, at=datetime(2024, 7, 1, tzinfo=timezone.utc)),
        payload(4, "DDD", {"Error Message": "bad"}),
    ]
    universe = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "symbol string")
    got = {r["symbol"]: tuple(r)[1:] for r in ingest.split_price_bundle(frame(spark, rows), universe).collect()}
    assert got == {
        "AAA": (1, 1, "2024-07-01", None),
        "BBB": (1, 2, "2024-07-01", None),
        "CCC": (3, 1, "2024-07-01", None),
        "DDD": (None, 0, None, "no data"),
    }


def test_overview_bundle_split(spark):
    # Made-up overview documents, for the test only.
    docs = spark.createDataFrame(
        [(1, json.dumps({"AAA": {"Name": "Alpha", "Sector": "TECHNOLOGY", "EPS": "1"}})),
         (2, json.dumps({"AAA": {"Name": "Alpha 2", "Sector": "TECHNOLOGY"}, "bbb": {"Name": "b"}}))],
        "bundle_id bigint, document string",
    )
    universe = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    got = {r["symbol"]: tuple(r)[1:] for r in ingest.split_overview_bundle(docs, universe).collect()}
    assert got == {
        "AAA": ("Alpha 2", "TECHNOLOGY", 2, None),
        "BBB": (None, None, None, "No sample data available for BBB"),
    }


def test_audit_drops_the_key(spark):
    rows = [
        payload(1, "AAA", {"Meta Data": {}, "Time Series (Daily)": {}},
                {"function": "TIME_SERIES_DAILY", "symbol": "AAA", "apikey": "SECRET9", "note": "x-SECRET9"}),
        payload(2, "AAA", {"Error Message": "bad"}),
    ]
    got = ingest.audit_records(frame(spark, rows)).collect()
    assert [r["payload_id"] for r in got] == [1]
    params = got[0]["request_params"]
    assert params == {"function": "TIME_SERIES_DAILY", "symbol": "AAA"}
    assert all("SECRET9" not in v for v in params.values())


PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")


def pairs_last_wins(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def brute_force(rows):
    """Accepted bars and refusals from json.loads, one payload at a time."""
    accepted, rejected = {}, {}
    for pid, symbol, text in rows:
        try:
            obj = json.loads(text, object_pairs_hook=lambda p: p)
        except ValueError:
            continue
        if not isinstance(obj, list):
            continue
        top = dict(obj)
        if "Error Message" in top or ("Note" in top and "API call frequency" in str(top["Note"])):
            continue
        series = top.get("Time Series (Daily)")
        if not isinstance(series, list):
            continue
        meta = dict(top.get("Meta Data") or [])
        sym = (meta.get("2. Symbol") or symbol).strip().upper()
        for key, b in pairs_last_wins(series).items():
            b = dict(b) if isinstance(b, list) else None
            try:
                day = date.fromisoformat(key) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", key) else None
            except ValueError:
                day = None
            if day is None:
                rejected[(pid, key)] = "bad_date"
                continue
            if b is None:
                rejected[(pid, key)] = "not_numeric"
                continue
            vals = [b.get(f, "0") for f in FIELDS]
            if any(f in b and b[f] is None for f in FIELDS):
                rejected[(pid, key)] = "null_value"
                continue
            if any(not isinstance(v, str) or not PLAIN.match(v) for v in vals):
                rejected[(pid, key)] = "not_numeric"
                continue
            prices = [Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in vals[:4]]
            if any(abs(p) >= Decimal("100000000") for p in prices):
                rejected[(pid, key)] = "overflow"
                continue
            accepted[(pid, day)] = (sym, *prices, int(Decimal(vals[4])))
    return accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_brute_force(spark, folder):
    root = data_dir(folder)
    raw = tables.price_payloads(spark, root).dropDuplicates(["payload_id"])
    rows = [(r["payload_id"], r["symbol"], r["response"]) for r in raw.collect()]
    accepted, rejected = brute_force(rows)
    got = {
        (r["payload_id"], r["date"]): (r["symbol"], r["open"], r["high"], r["low"], r["close"], r["volume"])
        for r in ingest_jobs.flatten_daily_prices(spark, root).collect()
    }
    assert got == accepted
    got_bad = {(r["payload_id"], r["date_key"]): r["reason"] for r in ingest_jobs.rejected_price_rows(spark, root).collect()}
    assert got_bad == rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_bundle_split_matches_brute_force(spark, folder):
    root = data_dir(folder)
    universe = {r["symbol"].strip().upper() for r in tables.fetch_requests(spark, root).collect()} - {""}
    best = {}
    for r in tables.price_payloads(spark, root).dropDuplicates(["payload_id"]).collect():
        try:
            obj = json.loads(r["response"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or "Error Message" in obj:
            continue
        if "Note" in obj and "API call frequency" in str(obj["Note"]):
            continue
        carried = {}
        bundle = obj.get("Additional Symbols")
        if isinstance(bundle, dict):
            carried.update({s: v for s, v in bundle.items()})
        meta = obj.get("Meta Data") if isinstance(obj.get("Meta Data"), dict) else {}
        top = meta.get("2. Symbol")
        if top is not None and "Time Series (Daily)" in obj and top.strip().upper() not in carried:
            carried[top.strip().upper()] = obj["Time Series (Daily)"]
        for s, series in carried.items():
            rank = (r["extracted_at"], r["payload_id"])
            if s not in best or rank > best[s][0]:
                keys = list(series) if isinstance(series, dict) else []
                best[s] = (rank, r["payload_id"], len(set(keys)), max(keys) if keys else None)
    expected = {
        s: (best[s][1], best[s][2], best[s][3], None) if s in best else (None, 0, None, "no data") for s in universe
    }
    got = {r["symbol"]: tuple(r)[1:] for r in ingest_jobs.split_price_bundle(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_brute_force(spark, store_dir, folder):
    root = data_dir(folder)
    expected = {}
    for r in tables.price_payloads(spark, root).dropDuplicates(["payload_id"]).collect():
        try:
            obj = json.loads(r["response"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or "Error Message" in obj:
            continue
        if "Note" in obj and "API call frequency" in str(obj["Note"]):
            continue
        params = json.loads(r["request_params"])
        key = params.get("apikey")
        kept = {k: str(v) for k, v in params.items() if k != "apikey" and (key is None or key not in str(v))}
        expected[r["payload_id"]] = (r["endpoint"], kept, r["response"])
    got = {
        r["payload_id"]: (r["endpoint"], dict(r["request_params"]), r["response"])
        for r in ingest_jobs.audit_responses(spark, root).collect()
    }
    assert got == expected


def test_copies_of_a_response_count_once(spark):
    series = {"2024-06-03": bar(), "2024-06-04": bar(c="n/a")}
    row = payload(1, "AAA", {"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": series})
    landed = frame(spark, [row, row, row]).repartition(3)
    assert [r["date"] for r in ingest.flatten_daily_prices(landed).collect()] == [date(2024, 6, 3)]
    assert [tuple(r) for r in ingest.rejected_price_rows(landed).collect()] == [(1, "AAA", "2024-06-04", "not_numeric")]
    wanted = spark.createDataFrame([("AAA",)], "symbol string")
    outcome = ingest.ingest_outcomes(wanted, landed, wanted).first()
    assert (outcome["attempts"], outcome["success"]) == (1, True)


@pytest.mark.parametrize(
    "job",
    [
        ingest_jobs.flatten_daily_prices,
        ingest_jobs.rejected_price_rows,
        ingest_jobs.split_price_bundle,
        ingest_jobs.ingest_metrics,
        ingest_jobs.upsert_preview,
        snapshot_jobs.company_history,
    ],
)
def test_no_shuffle_carries_response_texts(spark, capsys, job):
    job(spark, data_dir("sf0.001")).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any(re.search(r"\b(response|series|_obj)#", columns) for columns in shuffled)
