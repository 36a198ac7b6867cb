"""Signal outcomes and range and volume indicators against plain loops over each symbol's bars."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.compare import same_value
from tickwise.plans import marts, technical


def bars_by_symbol(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["symbol"], r["trading_date"])):
        out[r["symbol"]].append(r)
    return out


def test_range_and_volume_indicators_match_a_loop(spark, tables_dir):
    staged = bars_by_symbol(marts.stage_prices(spark, tables_dir).collect())
    got = bars_by_symbol(technical.range_volume_indicators(spark, tables_dir).collect())
    assert {s: len(b) for s, b in got.items()} == {s: len(b) for s, b in staged.items()}
    for symbol, bars in staged.items():
        average, flow, ks = None, 0, []
        for i, b in enumerate(bars):
            high, low, close = b["high_price"], b["low_price"], b["close_price"]
            before = bars[i - 1]["close_price"] if i else None
            pairs = [(high, low), (high, before), (low, before)]
            ranges = [x - y if j == 0 else abs(x - y) for j, (x, y) in enumerate(pairs) if x is not None and y is not None]
            if ranges:
                true_range = float(max(ranges))
                average = true_range if average is None else average * 13 / 14 + true_range / 14
            frame = bars[max(0, i - 13) : i + 1]
            highs = [x["high_price"] for x in frame if x["high_price"] is not None]
            lows = [x["low_price"] for x in frame if x["low_price"] is not None]
            k = None
            if i >= 13 and highs and lows and max(highs) != min(lows):
                k = 100 * float(close - min(lows)) / float(max(highs) - min(lows))
            ks.append(k)
            d = sum(ks[-3:]) / 3 if len(ks) > 2 and None not in ks[-3:] else None
            if i and close != before:
                flow += (b["volume"] or 0) * (1 if close > before else -1)
            row = got[symbol][i]
            expected = (average if i >= 13 else None, k, d, flow)
            assert all(same_value(x, y) for x, y in zip(tuple(row)[2:], expected)), (row, expected)


def test_signal_outcomes_match_a_loop(spark, tables_dir):
    bars = bars_by_symbol(technical.technical_indicators(spark, tables_dir).collect())
    moves, everything = defaultdict(list), defaultdict(list)
    for rows in bars.values():
        seen = set()
        for i, b in enumerate(rows[19:], 19):
            signals = {"bullish" if b["close"] > b["sma_20"] else "bearish"}
            signals |= {"overbought"} if b["rsi"] > 70 else {"oversold"} if b["rsi"] < 30 else set()
            signals |= {"resistance"} if b["close"] >= b["bb_upper"] else {"support"} if b["close"] <= b["bb_lower"] else set()
            for horizon in (5, 20):
                if i + horizon < len(rows) and b["close"] > 0 and rows[i + horizon]["close"] > 0:
                    change = (rows[i + horizon]["close"] - b["close"]) / b["close"] * 100
                    everything[horizon].append(change)
                    for s in signals - seen:
                        moves[s, horizon].append(change)
            seen = signals
    got = {(r["signal"], r["horizon"]): tuple(r)[2:] for r in technical.signal_outcomes(spark, tables_dir).collect()}
    assert set(got) == set(moves)
    for key, changes in moves.items():
        base = everything[key[1]]
        expected = (len(changes), math.fsum(changes) / len(changes), sum(c > 0 for c in changes) / len(changes), math.fsum(base) / len(base))
        assert got[key] == pytest.approx(expected)
