"""Portfolios against a plain replay of the trades."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.compare import assert_same_rows, spark_rows
from tickwise.operators.portfolio import portfolio_tracking

TRADE = "trade_id bigint, account_id bigint, symbol string, trade_ts timestamp, quantity bigint, price decimal(18,4)"
COLUMNS = ["account_id", "valuation_date", "positions", "market_value", "net_invested", "profit"]


def replay(trades, closes):
    trades = {t[0]: t for t in trades}.values()
    days, rows = sorted({t[3].date() for t in trades}), []
    for account in {t[1] for t in trades}:
        for day in days:
            past = [t for t in trades if t[1] == account and t[3].date() <= day]
            if past:
                held = {s: sum(t[4] for t in past if t[2] == s) for s in {t[2] for t in past}}
                close = lambda s: max(((d, c) for x, d, c in closes if x == s and d <= day and c and c > 0), default=(None, 0))[1]
                worth, paid = sum(n * close(s) for s, n in held.items()), sum(t[4] * t[5] for t in past)
                rows.append((account, day, sum(n != 0 for n in held.values()), Decimal(worth), paid, worth - paid))
    return rows


def test_portfolios_equal_a_replay(spark):
    rng = random.Random(5)
    start = datetime(2024, 6, 3, 14, tzinfo=timezone.utc)
    # Made-up trades: few sizes, so that holdings often return to 0; symbol N has no close.
    trades = [
        (i, rng.randrange(6), rng.choice("ABN"), start + timedelta(days=rng.choice([0, 1, 2, 7, 8, 20])), rng.choice([-2, -1, 1, 2]), Decimal(rng.randrange(10**6)) / 10**4)
        for i in range(80)
    ]
    closes = [(s, date(2024, 5, 28) + timedelta(days=d), Decimal(rng.randrange(0, 300)) / 100) for s in "AB" for d in (0, 3, 6, 9, 14, 90)]
    closes += [("A", date(2024, 6, 10), Decimal(0)), ("B", date(2024, 6, 23), Decimal("-1"))]
    staged = spark.createDataFrame(closes, "symbol string, trading_date date, close_price decimal(10,2)")
    columns, got = spark_rows(portfolio_tracking(spark.createDataFrame(trades + trades[:9], TRADE), staged))
    assert_same_rows(columns, got, COLUMNS, replay(trades, closes), key=COLUMNS[:2])
    assert portfolio_tracking(spark.createDataFrame([], TRADE), staged).count() == 0


def test_holdings_over_months_are_not_shuffled_by_day(spark):
    """One trade held for over three months, and another account's trades that set the valuation days."""
    start = datetime(2024, 1, 30, 14, tzinfo=timezone.utc)
    # Made-up trades: account 1 buys once; account 2 trades daily and holds nothing in between.
    trades = [(0, 1, "A", start, 3, Decimal(2))]
    trades += [(i, 2, "A", start + timedelta(days=i), 1 if i % 3 == 1 else -1, Decimal(1)) for i in range(1, 100) if i % 3]
    closes = [("A", date(2024, 1, 2), Decimal(4)), ("A", date(2024, 3, 31), Decimal(5))]
    staged = spark.createDataFrame(closes, "symbol string, trading_date date, close_price decimal(10,2)")
    result = portfolio_tracking(spark.createDataFrame(trades, TRADE), staged)
    columns, got = spark_rows(result)
    assert_same_rows(columns, got, COLUMNS, replay(trades, closes), key=COLUMNS[:2])
    shuffles = [line for line in result._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(" in line]
    assert shuffles and not any("valuation_date" in line.split("hashpartitioning(")[1].split(")")[0] and "symbol" in line for line in shuffles)
