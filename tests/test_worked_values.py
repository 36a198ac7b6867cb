"""Hand-worked values of the valuation and the sector fact."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tickwise.operators import marts, staging

AS_OF = datetime(2024, 2, 1, 18, 30, tzinfo=timezone.utc)
LOADED = datetime(2024, 1, 29, tzinfo=timezone.utc)
PRICES = "symbol string, date date, open double, high double, low double, close double, volume bigint, created_at timestamp"
COMPANIES = (
    "symbol string, company_name string, sector string, industry string, country string, shares_outstanding bigint, "
    "currency string, earnings_per_share double, created_at timestamp, updated_at timestamp"
)


def companies(spark):
    # Made-up companies for the test.
    rows = [
        ("QQA", "Quill", "Technology", "Hardware", "USA", 4_000_000, "USD", 2.5, LOADED, LOADED),
        ("QQB", "Quartz", "Technology", "Software", "USA", 250_000, "USD", 0.8, LOADED, LOADED),
        ("QQC", "Quince", "Technology", "Services", "USA", 1_000_000, "USD", -1.0, LOADED, LOADED),
    ]
    return staging.stage_companies(spark.createDataFrame(rows, COMPANIES), AS_OF)


def bar(symbol, day, close, volume):
    return (symbol, date(2024, 1, day), close, close + 1, close - 1, close, volume, LOADED)


def test_valuation_of_one_day(spark):
    # Made-up single-day bars for the test.
    rows = [bar("QQA", 30, 20.0, 700), bar("QQB", 30, 64.0, 800), bar("QQC", 30, 3.25, 900)]
    staged = staging.stage_prices(spark.createDataFrame(rows, PRICES), AS_OF)
    got = {r["symbol"]: r for r in marts.company_valuation(companies(spark), marts.latest_prices(staged)).collect()}
    # 4,000,000 * 20; 250,000 * 64; 1,000,000 * 3.25. 20 / 2.5; 64 / 0.8; no ratio for a loss.
    assert {s: r["market_cap"] for s, r in got.items()} == {
        "QQA": Decimal("80000000.00"),
        "QQB": Decimal("16000000.00"),
        "QQC": Decimal("3250000.00"),
    }
    assert got["QQA"]["pe_ratio"] == pytest.approx(8.0)
    assert got["QQB"]["pe_ratio"] == pytest.approx(80.0)
    assert got["QQC"]["pe_ratio"] is None
    assert marts.fact_market_metrics(marts.daily_changes(staged, companies(spark)), AS_OF).count() == 0


def test_sector_fact_after_three_days(spark):
    # Made-up bars for the test: three days of one symbol, one day of another.
    rows = [bar("QQA", 28, 16.0, 100), bar("QQA", 29, 20.0, 200), bar("QQA", 30, 15.0, 300), bar("QQB", 30, 64.0, 800)]
    staged = staging.stage_prices(spark.createDataFrame(rows, PRICES), AS_OF)
    fact = marts.fact_market_metrics(marts.daily_changes(staged, companies(spark)), AS_OF).collect()
    # 4,000,000 shares at the latest close of 15 on both days; 16 to 20 is +25 %, 20 to 15 is -25 %.
    got = {
        r["trading_date"].day: (r["companies_count"], r["gainers_count"], r["losers_count"], r["total_volume"], r["avg_price_change_pct"])
        for r in fact
    }
    assert got == {29: (1, 1, 0, 200, 25.0), 30: (1, 0, 1, 300, -25.0)}
    assert {r["total_market_cap"] for r in fact} == {Decimal("60000000.00")}
