"""Signals and quotes read off each symbol's newest bar.

The newest bar is taken with ``max_by(..., trading_date)``, an aggregate with
a map-side partial step, rather than a sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.marts import market_cap_of
from tickwise.operators.series import percent_change


def _newest(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per symbol holding ``cols`` from its newest bar.

    One ``max_by`` per column keeps fixed-width buffers, so this stays a hash
    aggregate; a symbol has one bar per date, so the picks agree.
    """
    picks = [F.max_by(c, "trading_date").alias(c) for c in cols]
    return df.groupBy("symbol").agg(F.max("trading_date").alias("trading_date"), *picks)


def rsi_label(rsi):
    return F.when(rsi > 70, "overbought").when(rsi < 30, "oversold").otherwise("neutral")


def trend_label(close, sma):
    return F.when(close > sma, "bullish").otherwise("bearish")


def band_label(close, upper, lower):
    return F.when(close >= upper, "resistance").when(close <= lower, "support")


def rsi_signal(ind: DataFrame) -> DataFrame:
    """Over 70 overbought, under 30 oversold, else neutral (also with no RSI)."""
    last = _newest(ind, ["rsi"])
    return last.select("symbol", "trading_date", "rsi", rsi_label(F.col("rsi")).alias("signal"))


def trend_signal(ind: DataFrame, n: int = 20) -> DataFrame:
    """Close above its SMA is bullish; anything else (a tie, no SMA) bearish."""
    last = _newest(ind, ["close", f"sma_{n}"])
    return last.select(
        "symbol", "trading_date", "close", f"sma_{n}", trend_label(F.col("close"), F.col(f"sma_{n}")).alias("signal")
    )


def band_signal(ind: DataFrame) -> DataFrame:
    """Close at or above the upper band is resistance, at or below the lower support, else NULL."""
    last = _newest(ind, ["close", "bb_upper", "bb_lower"])
    return last.select(
        "symbol",
        "trading_date",
        "close",
        "bb_upper",
        "bb_lower",
        band_label(F.col("close"), F.col("bb_upper"), F.col("bb_lower")).alias("signal"),
    )


def with_previous_close(ind: DataFrame) -> DataFrame:
    """Adds the close of the symbol's previous bar, if it is not there yet."""
    if "_prev_close" in ind.columns:
        return ind
    w = Window.partitionBy("symbol").orderBy("trading_date")
    return ind.withColumn("_prev_close", F.lag("close").over(w))


def latest_quotes(ind: DataFrame, companies: DataFrame) -> DataFrame:
    """Latest price, change from the previous bar, RSI, volume and cap per company.

    Symbols must be in both the bars and ``companies`` (staged companies).
    The cap is the newest close times shares outstanding, as the company
    dimension defines it. The change is NULL on a one-bar series and its
    percentage NULL when the previous close is 0.
    """
    last = _newest(with_previous_close(ind), ["close", "_prev_close", "rsi", "volume"])
    change = F.col("close") - F.col("_prev_close")
    cap = market_cap_of(F.col("close").try_cast("decimal(10,2)"), F.col("shares_outstanding"))
    return last.join(companies.select("symbol", "shares_outstanding"), "symbol", "inner").select(
        "symbol",
        "trading_date",
        F.col("close").alias("latest_price"),
        change.alias("price_change"),
        F.when(F.col("_prev_close") != 0, change / F.col("_prev_close") * 100.0).alias("price_change_pct"),
        "rsi",
        "volume",
        cap.alias("market_cap"),
    )


def dashboard_summary(ind: DataFrame, n: int = 20) -> DataFrame:
    """The technical page per symbol: newest close, change, volume, RSI and the three signals."""
    last = _newest(
        with_previous_close(ind), ["close", "_prev_close", "volume", "rsi", f"sma_{n}", "bb_upper", "bb_lower"]
    )
    change = F.col("close") - F.col("_prev_close")
    return last.select(
        "symbol",
        "trading_date",
        "close",
        change.alias("change"),
        percent_change(F.col("close"), F.col("_prev_close")).alias("change_pct"),
        "volume",
        "rsi",
        rsi_label(F.col("rsi")).alias("rsi_signal"),
        trend_label(F.col("close"), F.col(f"sma_{n}")).alias("trend_signal"),
        band_label(F.col("close"), F.col("bb_upper"), F.col("bb_lower")).alias("band_signal"),
    )
