"""Jobs of the staging layer and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.config import as_of_time
from tickwise.operators import marts, staging
from tickwise.sources import tables


def staged_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_prices(tables.stock_prices(spark, root), as_of_time(spark))


def staged_companies(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_companies(tables.company_info(spark, root), as_of_time(spark))


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    as_of = as_of_time(spark)
    return marts.dim_company(staged_companies(spark, root), staged_prices(spark, root), as_of)


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of daily prices."""
    return staged_prices(spark, root)


def stage_companies(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of companies."""
    return staged_companies(spark, root)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest staged close and volume."""
    return marts.latest_prices(staged_prices(spark, root))


def average_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily volume per symbol over the last 30 calendar days."""
    return marts.average_daily_volume(staged_prices(spark, root), as_of_time(spark))


def company_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Market cap and P/E per priced company."""
    latest = marts.latest_prices(staged_prices(spark, root))
    return marts.company_valuation(staged_companies(spark, root), latest)


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """The company dimension."""
    return company_dimension(spark, root)


def daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars with previous close, sector and cap."""
    return marts.daily_changes(staged_prices(spark, root), staged_companies(spark, root))


def fact_market_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily sector fact: companies, cap, gainers, losers, volume, mean change."""
    as_of = as_of_time(spark)
    changes = marts.daily_changes(staged_prices(spark, root), staged_companies(spark, root))
    return marts.fact_market_metrics(changes, as_of)
