"""Indicators and signals: a worked series, warm-up edges and a brute force over real tables."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import same_value
from tests.conftest import data_dir
from tickwise.operators import indicators, signals
from tickwise.plans import marts as mart_jobs
from tickwise.plans import technical

WORKED = [10.0, 11.0, 13.0, 12.0, 12.0, 15.0]


def series_frame(spark, closes, symbol="AAA", start=date(2024, 1, 1)):
    rows = [(symbol, start + timedelta(days=i), c, c, c, c, 1000) for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "symbol string, trading_date date, open double, high double, low double, close double, volume bigint"
    )


def by_date(df, col):
    return [r[col] for r in df.orderBy("trading_date").collect()]


def approx_list(got, exp, places=6):
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        if e is None:
            assert g is None
        else:
            assert g is not None and round(g, places) == pytest.approx(e, abs=10 ** -places)


def test_worked_series(spark):
    df = series_frame(spark, WORKED)
    approx_list(by_date(indicators.sma(df, 3), "sma_3"), [None, None, 11.333333, 12.0, 12.333333, 13.0])
    bb = indicators.bollinger_bands(df, 3, 2.0).orderBy("trading_date").collect()
    sds = [None if r["bb_middle"] is None else (r["bb_upper"] - r["bb_middle"]) / 2 for r in bb]
    approx_list(sds, [None, None, 1.247219, 0.816497, 0.471405, 1.414214])
    approx_list(by_date(indicators.ema(df, 3), "ema_3"), [None, None, 11.75, 11.875, 11.9375, 13.46875])
    approx_list(by_date(indicators.rsi(df, 3), "rsi"), [None, None, 100.0, 64.0, 64.0, 89.504373])
    m = indicators.macd(df, 2, 3, 2)
    approx_list(by_date(m, "macd"), [None, None, 0.472222, 0.199074, 0.087191, 0.539480])
    approx_list(by_date(m, "macd_signal"), [None, None, None, 0.290123, 0.154835, 0.411265])


@pytest.mark.parametrize("length", [1, 13, 14, 19, 20, 26, 33, 34])
def test_warm_up_rows_are_null(spark, length):
    closes = [100.0 + (i % 7) - (i % 3) for i in range(length)]
    out = indicators.technical_indicators(series_frame(spark, closes), ["all"]).orderBy("trading_date").collect()
    assert len(out) == length
    for i, r in enumerate(out, start=1):
        assert (r["sma_20"] is None) == (i < 20)
        assert (r["bb_upper"] is None) == (i < 20)
        assert (r["ema_20"] is None) == (i < 20)
        assert (r["rsi"] is None) == (i < 14)
        assert (r["macd"] is None) == (i < 26)
        assert (r["macd_signal"] is None) == (i < 34)
        if r["rsi"] is not None:
            assert 0 <= r["rsi"] <= 100
        if r["bb_upper"] is not None:
            assert r["bb_lower"] <= r["bb_middle"] <= r["bb_upper"]


def test_flat_series_signals(spark):
    df = series_frame(spark, [50.0] * 25)
    ind = indicators.technical_indicators(df, ["sma", "bollinger", "rsi"])
    summary = signals.dashboard_summary(ind).collect()[0]
    assert summary["rsi"] == 100.0
    assert summary["rsi_signal"] == "overbought"
    assert summary["trend_signal"] == "bearish"
    assert summary["band_signal"] == "resistance"


def test_unknown_names_are_ignored_and_missing_columns_fail(spark):
    df = series_frame(spark, WORKED)
    out = indicators.technical_indicators(df, ["sma", "nonsense"])
    assert "sma_20" in out.columns and "ema_20" not in out.columns
    default = indicators.technical_indicators(df)
    assert {"sma_20", "ema_20"} <= set(default.columns) and "rsi" not in default.columns
    with pytest.raises(ValueError):
        indicators.technical_indicators(df.drop("volume"))


def smooth(xs, a):
    out, acc = [], None
    for i, x in enumerate(xs):
        acc = x if i == 0 else (1 - a) * acc + a * x
        out.append(acc)
    return out


def brute_force(closes):
    """Plain-Python indicators of one symbol's closes in date order."""
    n = len(closes)
    sma, mid, up, lo = [None] * n, [None] * n, [None] * n, [None] * n
    for i in range(19, n):
        w = closes[i - 19 : i + 1]
        m = sum(w) / 20
        sd = math.sqrt(sum((x - m) ** 2 for x in w) / 20)
        sma[i], mid[i], up[i], lo[i] = m, m, m + 2 * sd, m - 2 * sd
    ema = [e if i >= 19 else None for i, e in enumerate(smooth(closes, 2 / 21))]
    d = [0.0] + [closes[i] - closes[i - 1] for i in range(1, n)]
    g = smooth([max(x, 0.0) for x in d], 1 / 14)
    lo_s = smooth([max(-x, 0.0) for x in d], 1 / 14)
    rsi = [None if i < 13 else (100.0 if lo_s[i] == 0 else 100 - 100 / (1 + g[i] / lo_s[i])) for i in range(n)]
    line = [a - b for a, b in zip(smooth(closes, 2 / 13), smooth(closes, 2 / 27))]
    macd = [v if i >= 25 else None for i, v in enumerate(line)]
    sig = [None] * n
    if n >= 26:
        s = smooth(line[25:], 2 / 10)
        for j, v in enumerate(s):
            if 25 + j >= 33:
                sig[25 + j] = v
    hist = [None if a is None or b is None else a - b for a, b in zip(macd, sig)]
    return dict(sma_20=sma, bb_middle=mid, bb_upper=up, bb_lower=lo, ema_20=ema, rsi=rsi, macd=macd,
                macd_signal=sig, macd_hist=hist)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indicators_match_brute_force(spark, folder):
    out = technical.technical_indicators(spark, data_dir(folder)).collect()
    series = {}
    for r in out:
        series.setdefault(r["symbol"], []).append(r)
    assert series
    for symbol, rows in series.items():
        rows.sort(key=lambda r: r["trading_date"])
        expected = brute_force([r["close"] for r in rows])
        for col, values in expected.items():
            for r, e in zip(rows, values):
                assert same_value(r[col], e) or (
                    e is not None and r[col] is not None and abs(r[col] - e) <= 1e-7 * max(1.0, abs(e))
                ), (symbol, r["trading_date"], col, r[col], e)


def test_signals_read_the_newest_bar(spark):
    root = data_dir("sf0.01")
    ind = technical.technical_indicators(spark, root).collect()
    newest = {}
    for r in ind:
        if r["symbol"] not in newest or r["trading_date"] > newest[r["symbol"]]["trading_date"]:
            newest[r["symbol"]] = r
    for r in technical.rsi_signal(spark, root).collect():
        last = newest[r["symbol"]]
        assert r["trading_date"] == last["trading_date"]
        rsi = last["rsi"]
        exp = "neutral" if rsi is None else "overbought" if rsi > 70 else "oversold" if rsi < 30 else "neutral"
        assert r["signal"] == exp
    for r in technical.trend_signal(spark, root).collect():
        last = newest[r["symbol"]]
        sma = last["sma_20"]
        assert r["signal"] == ("bullish" if sma is not None and last["close"] > sma else "bearish")
    for r in technical.band_signal(spark, root).collect():
        last = newest[r["symbol"]]
        up, lo, c = last["bb_upper"], last["bb_lower"], last["close"]
        exp = None if up is None else "resistance" if c >= up else "support" if c <= lo else None
        assert r["signal"] == exp


def test_latest_quotes_change_and_cap(spark):
    root = data_dir("sf0.01")
    quotes = {r["symbol"]: r for r in technical.latest_quotes(spark, root).collect()}
    ind = technical.rsi(spark, root).collect()
    per = {}
    for r in ind:
        per.setdefault(r["symbol"], []).append(r)
    dims = {r["symbol"]: r for r in mart_jobs.company_dimension(spark, root).collect()}
    assert set(quotes) == set(per) & set(dims)
    for s, q in quotes.items():
        rows = sorted(per[s], key=lambda r: r["trading_date"])
        last = rows[-1]
        prev = rows[-2]["close"] if len(rows) > 1 else None
        assert q["latest_price"] == last["close"]
        assert same_value(q["price_change"], None if prev is None else last["close"] - prev)
        assert same_value(q["rsi"], last["rsi"])
        assert q["market_cap"] == dims[s]["market_cap"]


def test_dashboard_uses_the_look_back_only(spark):
    root = data_dir("sf0.01")
    dash = {r["symbol"]: r for r in technical.technical_dashboard(spark, root).collect()}
    bars = technical.bars(spark, root).where(F.col("trading_date") >= F.lit(date(2024, 1, 4))).collect()
    per = {}
    for r in bars:
        per.setdefault(r["symbol"], []).append(r)
    for s, d in dash.items():
        rows = sorted(per[s], key=lambda r: r["trading_date"])
        exp = brute_force([r["close"] for r in rows])
        assert same_value(d["rsi"], exp["rsi"][-1])
        assert d["trading_date"] == rows[-1]["trading_date"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_matches_brute_force(spark, folder):
    root = data_dir(folder)
    companies = {r["symbol"] for r in mart_jobs.staged_companies(spark, root).collect()}
    bars = technical.bars(spark, root).where(F.col("trading_date") >= F.lit(date(2024, 1, 4))).collect()
    per = {}
    for r in bars:
        if r["symbol"] in companies:
            per.setdefault(r["symbol"], []).append(r)
    got = {r["symbol"]: r for r in technical.technical_dashboard(spark, root).collect()}
    assert set(got) == set(per)
    for s, rows in per.items():
        rows.sort(key=lambda r: r["trading_date"])
        closes = [r["close"] for r in rows]
        exp = brute_force(closes)
        last, prev = closes[-1], (closes[-2] if len(closes) > 1 else None)
        change = None if prev is None else last - prev
        pct = None if prev in (None, 0) else (last - prev) / prev * 100
        rsi, sma, up, lo = exp["rsi"][-1], exp["sma_20"][-1], exp["bb_upper"][-1], exp["bb_lower"][-1]
        g = got[s]
        assert g["close"] == last and g["volume"] == rows[-1]["volume"]
        assert same_value(g["change"], change) and same_value(g["change_pct"], pct) and same_value(g["rsi"], rsi)
        assert g["rsi_signal"] == ("neutral" if rsi is None else "overbought" if rsi > 70 else "oversold" if rsi < 30 else "neutral")
        assert g["trend_signal"] == ("bullish" if sma is not None and last > sma else "bearish")
        assert g["band_signal"] == (None if up is None else "resistance" if last >= up else "support" if last <= lo else None)


def test_volume_average_of_null_volumes_is_null(spark):
    from tickwise.operators import series

    rows = [("AAA", date(2024, 1, 1) + timedelta(days=i), None) for i in range(3)]
    staged = spark.createDataFrame(rows, "symbol string, trading_date date, volume bigint")
    out = series.moving_average_volume(staged).collect()
    assert [r["avg_volume_20d"] for r in out] == [None, None, None]
