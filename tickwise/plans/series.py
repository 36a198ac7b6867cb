"""Jobs over the staged daily series of every symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.config import as_of_time
from tickwise.operators import series
from tickwise.plans.marts import staged_companies, staged_prices
from tickwise.sources import tables


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol daily percent change with close and volume."""
    return series.daily_returns(staged_prices(spark, root))


def close_series(spark: SparkSession, root: str) -> DataFrame:
    """All closes, newest date first."""
    return series.close_series(staged_prices(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """20-row moving average of the close, partial windows included."""
    return series.moving_average(staged_prices(spark, root), 20)


def moving_average_volume(spark: SparkSession, root: str) -> DataFrame:
    """20-row moving average of volume, partial windows included."""
    return series.moving_average_volume(staged_prices(spark, root), 20)


def recent_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest 180 bars, oldest first."""
    return series.recent_prices(staged_prices(spark, root), 180)


def market_data(spark: SparkSession, root: str) -> DataFrame:
    """The last 180 days of bars with sector, industry and cap."""
    return series.market_data(staged_prices(spark, root), staged_companies(spark, root), as_of_time(spark), 180)


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars per symbol."""
    return series.resample_bars(staged_prices(spark, root))


def limit_history(spark: SparkSession, root: str) -> DataFrame:
    """The compact output size applied to the raw table: newest 100 rows per symbol."""
    return series.limit_history(tables.stock_prices(spark, root), "compact")
