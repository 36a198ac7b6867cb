"""Approximate answers within their error bounds, brute forces, and the readers."""

from __future__ import annotations

import bisect
import json
import math
import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from tests.compare import duck_rows, same_value
from tests.conftest import data_dir
from tickwise.operators import analytics, screens
from tickwise.plans import market, snapshots as snapshot_jobs, technical
from tickwise.sources import tables
from tickwise.sources.csv import read_company_csv, read_price_csv
from tickwise.sources.payloads import read_landed_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_percentiles_within_one_percent_of_rank(spark, duck_for, folder):
    root = data_dir(folder)
    _, rows = duck_rows(duck_for(root), analytics.SECTOR_RETURNS_SQL)
    values = {}
    for sector, ret in rows:
        values.setdefault(sector, []).append(ret)
    got = {r["sector"]: r for r in technical.return_distribution(spark, root).collect()}
    assert set(got) == set(values)
    for sector, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[sector]
        assert r["n"] == n
        assert same_value(r["mean"], math.fsum(vals) / n)
        for q, col in zip((0.05, 0.25, 0.5, 0.75, 0.95), ("p05", "p25", "p50", "p75", "p95")):
            lo, hi = bisect.bisect_left(vals, r[col]), bisect.bisect_right(vals, r[col])
            assert lo < hi, (sector, col, "not a value of the group")
            target = q * n
            # The value holds ranks lo..hi (ties); the target rank must lie within 1% of n of them.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (sector, col, lo, hi, target)


def test_sector_correlation_matches_brute_force(spark):
    root = data_dir("sf0.01")
    rets = technical.series.daily_returns(technical.staged_prices(spark, root)).collect()
    sectors = {r["symbol"]: r["sector"] for r in technical.staged_companies(spark, root).collect()}
    by_day = {}
    for r in rets:
        s = sectors.get(r["symbol"])
        if r["daily_return_pct"] is None or s is None or r["symbol"] not in sectors:
            continue
        by_day.setdefault((s, r["trading_date"]), []).append((r["symbol"], r["daily_return_pct"]))
    pairs = {}
    for (s, _day), items in by_day.items():
        total = sum(v for _, v in items)
        for sym, v in items:
            if len(items) > 1:
                pairs.setdefault(sym, []).append((v, (total - v) / (len(items) - 1)))
    got = {r["symbol"]: r for r in technical.sector_correlation(spark, root).collect()}
    for sym, xs in pairs.items():
        n = len(xs)
        ma = sum(a for a, _ in xs) / n
        mb = sum(b for _, b in xs) / n
        va = sum((a - ma) ** 2 for a, _ in xs)
        vb = sum((b - mb) ** 2 for _, b in xs)
        if n < 60 or va < 1e-12 or vb < 1e-12:
            assert sym not in got
            continue
        corr = sum((a - ma) * (b - mb) for a, b in xs) / math.sqrt(va * vb)
        assert got[sym]["n_common"] == n
        assert abs(got[sym]["correlation"] - corr) < 1e-9


def test_profiles_format_half_up(spark):
    rows = [
        ("AAA", "Alpha Inc", "Technology", Decimal("12345678901.50"), 12.345, Decimal("31.40"), 1234567.5, "USD"),
        ("BBB", "Beta", "Technology", Decimal("10000000000.00"), None, Decimal("10.00"), None, "USD"),
    ]
    df = spark.createDataFrame(
        rows,
        "symbol string, company_name string, sector string, market_cap decimal(31,2), pe_ratio double, "
        "last_close_price decimal(10,2), avg_daily_volume double, currency string",
    )
    screened = screens.market_cap_screen(df, 10)
    got = {r["symbol"]: r for r in screens.company_profiles(screened).collect()}
    assert got["AAA"]["label"] == "AAA - Alpha Inc"
    assert got["AAA"]["header"] == "Alpha Inc (AAA)"
    assert got["AAA"]["market_cap_text"] == "$12.35B"
    assert got["AAA"]["pe_text"] == "12.35"
    assert got["AAA"]["last_price_text"] == "$31.40"
    assert got["AAA"]["avg_volume_text"] == "1,234,568"
    assert got["BBB"]["market_cap_text"] == "$10.00B"
    assert got["BBB"]["pe_text"] == "N/A"
    assert got["BBB"]["avg_volume_text"] == "nan"


def test_market_page_parts_agree(spark):
    page = market.market_page(spark, data_dir("sf0.01"))
    summary = page["summary"].first()
    hierarchy = page["hierarchy"].collect()
    top = [r for r in hierarchy if r["level"] == "all"]
    sectors = [r for r in hierarchy if r["level"] == "sector"]
    leaves = [r for r in hierarchy if r["level"] == "symbol"]
    assert len(leaves) == summary["companies_count"]
    if leaves:
        assert same_value(top[0]["market_cap_billions"], summary["total_market_cap_billions"])
        assert abs(sum(r["market_cap_billions"] for r in sectors) - top[0]["market_cap_billions"]) < 1e-6
        assert abs(sum(r["cap_share"] for r in page["breakdown"].collect()) - 1.0) < 1e-9


def test_csv_readers_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up seed rows for the test: commas, quotes, spaces, non-ASCII text and empty fields.
    with open(os.path.join(folder, "companies.csv"), "w", encoding="utf-8") as f:
        f.write("symbol,company_name,sector,industry,country,shares_outstanding,currency,earnings_per_share\n")
        f.write('AAA,"Alpha, ""Inc""", Technology ,Software,USA,1000,USD,2.75\n')
        f.write("BBB,Société Générale,,Banks,,,EUR,-0.5\n")
        f.write('CCC,"",Energy,Oil,USA,5,USD,\n')
    got = {r["symbol"]: r for r in read_company_csv(spark, folder).collect()}
    assert got["AAA"]["company_name"] == 'Alpha, "Inc"'
    assert got["AAA"]["sector"] == " Technology "
    assert got["AAA"]["shares_outstanding"] == 1000 and got["AAA"]["earnings_per_share"] == 2.75
    assert got["BBB"]["company_name"] == "Société Générale"
    assert got["BBB"]["sector"] is None and got["BBB"]["shares_outstanding"] is None
    assert got["CCC"]["company_name"] == "" and got["CCC"]["earnings_per_share"] is None
    prices = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(prices, "prices.csv"), "w") as f:
        f.write("symbol,date,open,high,low,close,volume\n")
        f.write("QQA,2023-03-07,20.5,21.25,19.75,21.0,1234\n")
        f.write("QQB,2023-03-07,,8.5,7.25,8.0,\n")
        f.write("QQB,2023-03-07,,8.5,7.25,8.0,\n")
    rows = read_price_csv(spark, prices).collect()
    assert len(rows) == 3
    assert rows[0]["date"] == date(2023, 3, 7) and rows[0]["volume"] == 1234
    assert rows[1]["open"] is None and rows[1]["volume"] is None


def test_landed_files_scan(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up landed responses for the test.
    for endpoint, symbol, body in [("TIME_SERIES_DAILY", "AAA", {"Meta Data": {}}), ("OVERVIEW", "bbb", {"Name": "B"})]:
        d = os.path.join(folder, f"endpoint={endpoint}", f"symbol={symbol}")
        os.makedirs(d)
        with open(os.path.join(d, "response.json"), "w") as f:
            json.dump(body, f)
    got = {(r["endpoint"], r["symbol"]): r for r in read_landed_files(spark, folder).collect()}
    assert set(got) == {("TIME_SERIES_DAILY", "AAA"), ("OVERVIEW", "BBB")}
    assert json.loads(got[("OVERVIEW", "BBB")]["payload"]) == {"Name": "B"}
    assert got[("OVERVIEW", "BBB")]["extracted_at"] is not None


def test_intraday_bars_match_brute_force(spark, store_dir):
    root = data_dir("sf0.01")
    snaps = {}
    for r in tables.intraday_payloads(spark, root).collect():
        k = (r["symbol"], r["interval"], r["extracted_at"])
        if k not in snaps or r["snapshot_id"] > snaps[k]["snapshot_id"]:
            snaps[k] = r
    eastern = ZoneInfo("America/New_York")
    expected = {}
    for (symbol, interval, at), r in snaps.items():
        try:
            obj = json.loads(r["response"])
        except ValueError:
            continue
        series = obj.get(f"Time Series ({interval})") if isinstance(obj, dict) else None
        if not isinstance(series, dict):
            continue
        for key, b in series.items():
            try:
                local = datetime.strptime(key, "%Y-%m-%d %H:%M:%S")
                vals = [float(b[f]) for f in ("1. open", "2. high", "3. low", "4. close")] + [int(b["5. volume"])]
            except (ValueError, KeyError, TypeError):
                continue
            ts = local.replace(tzinfo=eastern).astimezone(timezone.utc).replace(tzinfo=None)
            k = (symbol, interval, ts)
            if k not in expected or (at, r["snapshot_id"]) > expected[k][0]:
                expected[k] = ((at, r["snapshot_id"]), vals)
    got = {(r["symbol"], r["interval"], r["bar_ts"]): r for r in snapshot_jobs.intraday_load(spark, root).collect()}
    assert set(got) == set(expected)
    for k, (_, vals) in expected.items():
        g = got[k]
        assert [g["open"], g["high"], g["low"], g["close"], g["volume"]] == vals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_gaps_match_brute_force(spark, folder):
    from datetime import timedelta

    from tickwise.plans import quality as quality_jobs

    root = data_dir(folder)
    per = {}
    for r in tables.stock_prices(spark, root).select("symbol", "date").distinct().collect():
        per.setdefault(r["symbol"], []).append(r["date"])
    expected = set()
    for s, days in per.items():
        days.sort()
        for a, b in zip(days, days[1:]):
            missing = sum(1 for k in range(1, (b - a).days) if (a + timedelta(days=k)).weekday() < 5)
            if missing >= 1:
                expected.add((s, a + timedelta(days=1), b, missing))
    got = {tuple(r) for r in quality_jobs.history_gaps(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_oversold_screen_agrees_with_screen_and_signals(spark, folder):
    root = data_dir(folder)
    screened = {r["symbol"]: r for r in market.market_cap_screen(spark, root).collect()}
    sig = {r["symbol"]: r for r in technical.all_signals(spark, root).collect()}
    expected = {
        s: (r["company_name"], r["market_cap_billions"], sig[s]["rsi"], sig[s]["trend_signal"], sig[s]["band_signal"])
        for s, r in screened.items()
        if s in sig and sig[s]["rsi_signal"] == "oversold"
    }
    got = {r["symbol"]: tuple(r)[1:] for r in market.oversold_screen(spark, root).collect()}
    assert set(got) == set(expected)
    for s, v in expected.items():
        assert all(same_value(a, b) for a, b in zip(got[s], v))


def test_payload_lines(spark):
    from tickwise.sources.payloads import read_payload_lines

    folder = tempfile.mkdtemp(prefix="lines-")
    # Made-up bulk file for the test: two envelopes and one broken line.
    with open(os.path.join(folder, "bulk.jsonl"), "w") as f:
        f.write(json.dumps({"endpoint": "TIME_SERIES_DAILY", "symbol": " aaa ", "payload": '{"Note": "x"}',
                            "extracted_at": "2024-07-01T12:00:00Z"}) + "\n")
        f.write(json.dumps({"endpoint": "OVERVIEW", "symbol": "BBB", "payload": "{}",
                            "extracted_at": "2024-07-02T12:00:00Z"}) + "\n")
        f.write("{not json\n")
    rows = read_payload_lines(spark, folder).collect()
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert {(r["endpoint"], r["symbol"], r["payload"]) for r in good} == {
        ("TIME_SERIES_DAILY", "AAA", '{"Note": "x"}'),
        ("OVERVIEW", "BBB", "{}"),
    }
    assert sum(1 for r in rows if r["_corrupt_record"] is not None) == 1


def test_profiles_match_python_formatting(spark):
    from decimal import ROUND_HALF_UP

    root = data_dir("sf0.01")
    screened = {r["symbol"]: r for r in market.market_cap_screen(spark, root).collect()}
    got = {r["symbol"]: r for r in market.company_profiles(spark, root).collect()}
    assert set(got) == set(screened)
    for s, r in screened.items():
        cap = (r["market_cap"] / Decimal(10**9)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        pe = "N/A" if r["pe_ratio"] is None else str(Decimal(repr(r["pe_ratio"])).quantize(Decimal("0.01"), ROUND_HALF_UP))
        vol = "nan" if r["avg_daily_volume"] is None else "{:,}".format(
            int(Decimal(repr(r["avg_daily_volume"])).quantize(Decimal("1"), ROUND_HALF_UP))
        )
        g = got[s]
        assert (g["label"], g["header"]) == (f"{s} - {r['company_name']}", f"{r['company_name']} ({s})")
        assert g["market_cap_text"] == f"${cap}B"
        assert g["pe_text"] == pe
        assert g["last_price_text"] == f"${r['last_close_price']}"
        assert g["avg_volume_text"] == vol
