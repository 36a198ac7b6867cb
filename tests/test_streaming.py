"""Streams against their batch forms and brute forces, across a stop and restart."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import same_value
from tests.conftest import data_dir
from tickwise.operators.indicators import bollinger_bands, indicator_bars
from tickwise.operators.staging import stage_prices
from tickwise.sources import tables
from tickwise.streaming import alerts as alert_stream
from tickwise.streaming import bars as bar_stream
from tickwise.streaming import indicators as indicator_stream
from tickwise.streaming import quotes as quote_stream


def write_parts(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one write per file."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).asc_nulls_last(), df.columns[0])))
    for k in range(1, parts + 1):
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{k}")
        time.sleep(0.05)


def move_parts(src, dst, ks, spark):
    for k in ks:
        spark.read.parquet(f"{src}/part-{k}").coalesce(1).write.parquet(f"{dst}/part-{k}")
        time.sleep(0.05)


def brute_force_bars(rows, lateness=timedelta(minutes=10), minutes=5):
    rows = sorted(rows, key=lambda r: (r["received_at"], r["trade_id"]))
    seen, top, bars = set(), None, {}
    for r in rows:
        if r["trade_id"] in seen:
            continue
        seen.add(r["trade_id"])
        late = top is not None and r["trade_ts"] < top - lateness
        top = r["trade_ts"] if top is None else max(top, r["trade_ts"])
        if late or r["price"] is None:
            continue
        ts = r["trade_ts"]
        start = ts - timedelta(minutes=ts.minute % minutes, seconds=ts.second, microseconds=ts.microsecond)
        b = bars.setdefault((r["symbol"], start), {"first": None, "last": None, "high": -math.inf, "low": math.inf,
                                                   "volume": 0, "n": 0})
        point = (ts, r["trade_id"], r["price"])
        b["first"] = point if b["first"] is None or point[:2] < b["first"][:2] else b["first"]
        b["last"] = point if b["last"] is None or point[:2] > b["last"][:2] else b["last"]
        b["high"], b["low"] = max(b["high"], r["price"]), min(b["low"], r["price"])
        b["volume"] += r["size"] or 0
        b["n"] += 1
    wm = top - lateness
    return {
        k: (b["first"][2], b["high"], b["low"], b["last"][2], b["volume"], b["n"])
        for k, b in bars.items()
        if k[1] + timedelta(minutes=minutes) <= wm
    }


def test_stream_bars_match_per_tick_rule_across_restart(spark, store_dir):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-bars-")
    staging, landing = f"{work}/staging", f"{work}/landing"
    ticks = tables.trade_ticks(spark, root)
    write_parts(ticks, staging, "received_at", 4)
    move_parts(staging, landing, [1, 2], spark)
    bar_stream.stream_bars(spark, f"{landing}/*", f"{work}/stream", max_files_per_trigger=1)
    move_parts(staging, landing, [3, 4], spark)
    got = bar_stream.stream_bars(spark, f"{landing}/*", f"{work}/stream", max_files_per_trigger=1)
    rows = got.collect()
    assert len(rows) == len({(r["symbol"], r["bar_start"]) for r in rows})
    expected = brute_force_bars(ticks.collect())
    got_map = {(r["symbol"], r["bar_start"]): tuple(r)[2:] for r in rows}
    assert set(got_map) == set(expected)
    for k, v in expected.items():
        assert all(same_value(a, b) for a, b in zip(got_map[k], v)), (k, got_map[k], v)


def test_stream_indicators_match_brute_force_across_restart(spark, store_dir):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-ind-")
    staging, landing = f"{work}/staging", f"{work}/landing"
    raw = tables.stock_prices(spark, root)
    write_parts(raw, staging, "created_at", 3)
    move_parts(staging, landing, [1], spark)
    indicator_stream.stream_indicators(spark, f"{landing}/*", f"{work}/stream", max_files_per_trigger=1)
    move_parts(staging, landing, [2, 3], spark)
    # Bars that were delivered before land once more: they are not counted as skipped.
    spark.read.parquet(f"{staging}/part-1").coalesce(1).write.parquet(f"{landing}/part-4")
    got = {r["symbol"]: r for r in indicator_stream.stream_indicators(
        spark, f"{landing}/*", f"{work}/stream", max_files_per_trigger=1).collect()}
    staged = (
        raw.where(F.col("close").isNotNull()).dropDuplicates(["symbol", "date"])
        .select("symbol", "date", F.col("close").try_cast("decimal(10,2)").cast("double").alias("close"), "created_at")
        .collect()
    )
    per = {}
    def load_order(r):
        return (r["created_at"] is None, r["created_at"] or 0, r["symbol"], r["date"])

    for r in sorted(staged, key=load_order):
        per.setdefault(r["symbol"], []).append(r)
    assert set(got) == set(per)
    a = 2 / 21
    for s, rows in per.items():
        last, applied, skipped, ema = None, [], 0, None
        for r in rows:
            if last is not None and r["date"] <= last:
                skipped += 1
                continue
            ema = r["close"] if not applied else (1 - a) * ema + a * r["close"]
            applied.append(r["close"])
            last = r["date"]
        g = got[s]
        assert g["bar_count"] == len(applied) and g["skipped_count"] == skipped
        assert g["last_date"] == last and g["last_close"] == applied[-1]
        assert same_value(g["sma_20"], math.fsum(applied[-20:]) / 20 if len(applied) >= 20 else None)
        assert same_value(g["ema_20"], ema if len(applied) >= 20 else None)


def brute_force_quotes(ticks, staged):
    trades, quotes = {}, {}
    for r in ticks:
        if r["price"] is not None:
            trades.setdefault(r["symbol"], {})[r["trade_id"]] = r
    for symbol, by_id in trades.items():
        last = max(by_id.values(), key=lambda r: (r["trade_ts"], r["trade_id"]))
        day = last["trade_ts"].date()
        today = [r for r in by_id.values() if r["trade_ts"].date() == day]
        before = [(b["trading_date"], b["close_price"]) for b in staged.get(symbol, []) if b["trading_date"] < day]
        close = max(before)[1] if before else None
        quotes[symbol] = (
            last["trade_ts"],
            last["price"],
            max(r["price"] for r in today),
            min(r["price"] for r in today),
            sum(r["size"] or 0 for r in today),
            close,
            (last["price"] - float(close)) / float(close) * 100 if close else None,
        )
    return quotes


def test_live_quotes_do_not_depend_on_arrival_or_restarts(spark, store_dir):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="live-quotes-")
    staging, landing = f"{work}/staging", f"{work}/landing"
    ticks = tables.trade_ticks(spark, root)
    write_parts(ticks, staging, "received_at", 4)
    bars = stage_prices(tables.stock_prices(spark, root), datetime(2024, 7, 1, tzinfo=timezone.utc))
    # The newest trades land first, and one part lands twice.
    move_parts(staging, landing, [4, 2], spark)
    quote_stream.live_quotes(spark, f"{landing}/*", bars, f"{work}/stream", max_files_per_trigger=1)
    move_parts(staging, landing, [3, 1], spark)
    spark.read.parquet(f"{staging}/part-4").coalesce(1).write.parquet(f"{landing}/part-again")
    quotes = quote_stream.live_quotes(spark, f"{landing}/*", bars, f"{work}/stream", max_files_per_trigger=1)
    staged = {}
    for r in bars.collect():
        staged.setdefault(r["symbol"], []).append(r)
    want = brute_force_quotes(ticks.collect(), staged)
    got = {r["symbol"]: tuple(r)[1:] for r in quotes.collect()}
    assert set(got) == set(want)
    for symbol, row in want.items():
        assert all(same_value(a, b) for a, b in zip(got[symbol], row)), (symbol, got[symbol], row)
    # A micro-batch that is repeated after a stop changes nothing.
    board = quote_stream.QuoteBoard(spark, f"{work}/stream", bars)
    board.write(spark.createDataFrame([], quote_stream.SHARD), 1)
    assert {r["symbol"]: tuple(r)[1:] for r in board.current().collect()} == got


def brute_force_alerts(ticks, bands):
    hits = {}
    for t in {r["trade_id"]: r for r in ticks if r["price"] is not None}.values():
        day = t["trade_ts"].date()
        before = [b for b in bands.get(t["symbol"], []) if b["trading_date"] < day]
        last = max(before, key=lambda b: b["trading_date"]) if before else None
        if last and last["upper"] is not None:
            for signal, band, hit in (("resistance", last["upper"], t["price"] >= last["upper"]), ("support", last["lower"], t["price"] <= last["lower"])):
                if hit:
                    hits.setdefault((t["symbol"], day, signal), []).append((t["trade_ts"], t["trade_id"], t["price"], band))
                    break
    return {key: (min(of)[0], min(of)[2], of[0][3], len(of)) for key, of in hits.items()}


def test_live_alerts_do_not_depend_on_arrival_or_restarts(spark, store_dir):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="live-alerts-")
    staging, landing = f"{work}/staging", f"{work}/landing"
    ticks = tables.trade_ticks(spark, root)
    write_parts(ticks, staging, "received_at", 3)
    # Bars end in the middle of the trades, so later trades compare with the last one.
    bars = stage_prices(tables.stock_prices(spark, root), datetime(2024, 7, 1, tzinfo=timezone.utc)).where("trading_date < '2024-06-14'")
    move_parts(staging, landing, [3], spark)
    alert_stream.live_alerts(spark, f"{landing}/*", bars, f"{work}/stream", max_files_per_trigger=1)
    move_parts(staging, landing, [1, 2], spark)
    spark.read.parquet(f"{staging}/part-3").coalesce(1).write.parquet(f"{landing}/part-again")
    alerts = alert_stream.live_alerts(spark, f"{landing}/*", bars, f"{work}/stream", max_files_per_trigger=1)
    bands = {}
    rounded = [F.round("bb_upper", 4).alias("upper"), F.round("bb_lower", 4).alias("lower")]
    for r in bollinger_bands(indicator_bars(bars)).select("symbol", "trading_date", *rounded).collect():
        bands.setdefault(r["symbol"], []).append(r)
    want = brute_force_alerts(ticks.collect(), bands)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in alerts.collect()}
    assert got == want and {key[2] for key in want} == {"resistance", "support"}
