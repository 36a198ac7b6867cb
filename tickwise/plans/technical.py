"""Jobs of technical indicators, signals and cross-sectional analytics.

Indicators run over each symbol's full staged history unless a job says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import as_of_time
from tickwise.operators import analytics, indicators, performance, range_volume, series, signals
from tickwise.plans.marts import staged_companies, staged_prices

KEY = ("symbol", "trading_date")


def bars(spark: SparkSession, root: str) -> DataFrame:
    return indicators.indicator_bars(staged_prices(spark, root))


def closes(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root).select(*KEY, "close")


def sma(spark: SparkSession, root: str) -> DataFrame:
    """20-row SMA of the close."""
    return indicators.sma(closes(spark, root), 20)


def ema(spark: SparkSession, root: str) -> DataFrame:
    """20-period EMA of the close."""
    return indicators.ema(closes(spark, root), 20)


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Bollinger bands 20/2."""
    return indicators.bollinger_bands(closes(spark, root), 20, 2.0).select(
        *KEY, "close", "bb_middle", "bb_upper", "bb_lower"
    )


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-period RSI."""
    return indicators.rsi(closes(spark, root), 14)


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD 12/26/9."""
    return indicators.macd(closes(spark, root))


INDICATOR_COLUMNS = (
    "sma_20", "ema_20", "bb_upper", "bb_middle", "bb_lower", "rsi", "macd", "macd_signal", "macd_hist",
)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """All five indicators on every daily bar."""
    out = indicators.technical_indicators(bars(spark, root), ["all"])
    return out.select(*KEY, "open", "high", "low", "close", "volume", *INDICATOR_COLUMNS)


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each company's latest quote."""
    quoted = signals.with_previous_close(bars(spark, root).select(*KEY, "close", "volume"))
    ind = indicators.rsi(quoted, 14, newest_only=True)
    return signals.latest_quotes(ind, staged_companies(spark, root))


def rsi_signal(spark: SparkSession, root: str) -> DataFrame:
    """RSI signal on each symbol's newest bar."""
    return signals.rsi_signal(indicators.rsi(closes(spark, root), 14, newest_only=True))


def trend_signal(spark: SparkSession, root: str) -> DataFrame:
    """Trend signal on each symbol's newest bar."""
    return signals.trend_signal(indicators.sma(closes(spark, root), 20), 20)


def band_signal(spark: SparkSession, root: str) -> DataFrame:
    """Band signal on each symbol's newest bar."""
    return signals.band_signal(indicators.bollinger_bands(closes(spark, root), 20, 2.0))


def newest_figures(ind: DataFrame) -> DataFrame:
    """Each symbol's newest bar with its previous close, SMA, bands and RSI."""
    ind = indicators.bollinger_bands(indicators.sma(signals.with_previous_close(ind), 20), 20, 2.0)
    return indicators.rsi(ind, 14, newest_only=True)


def technical_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The technical page for every company: 180 days of bars, indicators, quote and signals."""
    as_of = as_of_time(spark)
    staged = staged_prices(spark, root)
    companies = staged_companies(spark, root).select("symbol")
    start = series.lookback_start(as_of, 180)
    recent = staged.where(F.col("trading_date") >= F.lit(start)).join(companies, "symbol", "left_semi")
    # The page shows RSI, the SMA trend and the bands; EMA and MACD do not reach
    # the summary, and only close and volume are carried through the passes.
    ind = indicators.indicator_bars(recent).select(*KEY, "close", "volume")
    return signals.dashboard_summary(newest_figures(ind), 20)


def all_signals(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: newest close, RSI and the three signals, from one indicator pass.

    Only close and volume are carried, so the grouped pass moves no more
    columns than the signals need.
    """
    ind = bars(spark, root).select(*KEY, "close", "volume")
    return signals.dashboard_summary(newest_figures(ind), 20)


def sector_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and day: share of companies closing above their 20-row SMA."""
    return analytics.sector_breadth(indicators.sma(closes(spark, root), 20), staged_companies(spark, root), 20)


def return_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of daily returns per sector."""
    return analytics.return_distribution(series.daily_returns(staged_prices(spark, root)), staged_companies(spark, root))


def sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Each company's return correlation with its sector's mean return."""
    return analytics.sector_correlation(series.daily_returns(staged_prices(spark, root)), staged_companies(spark, root))


def range_volume_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Average true range, stochastic oscillator and on-balance volume on every daily bar."""
    return range_volume.range_volume_indicators(staged_prices(spark, root))


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved 5 and 20 rows after each signal appeared."""
    bands = indicators.bollinger_bands(indicators.sma(closes(spark, root), 20), 20, 2.0)
    compared = ("close", "sma_20", "bb_upper", "bb_lower")
    before = [F.lag(c).over(series.by_symbol()).alias(f"prev_{c}") for c in compared]
    ahead = performance.with_changes_ahead(bands.select("*", *before))
    return performance.signal_outcomes(indicators.rsi(ahead, 14, previous=True))


def performance_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each company's return over four look-backs against its sector's mean."""
    return performance.performance_comparison(staged_prices(spark, root), staged_companies(spark, root), as_of_time(spark))
