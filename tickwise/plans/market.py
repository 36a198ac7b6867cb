"""Jobs of the market page: sector screens and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.config import run_dir
from tickwise.operators import screens
from tickwise.plans.marts import company_dimension, staged_companies
from tickwise.plans.technical import all_signals


def screened(spark: SparkSession, root: str, min_billions: float = 10) -> DataFrame:
    return screens.market_cap_screen(screens.sector_screen(company_dimension(spark, root)), min_billions)


def sector_screen(spark: SparkSession, root: str) -> DataFrame:
    """Technology and Communication Services companies with a cap, largest first."""
    return screens.sector_screen(company_dimension(spark, root))


def market_cap_screen(spark: SparkSession, root: str) -> DataFrame:
    """The sector screen kept at 10 billion or more."""
    return screened(spark, root)


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Display labels and figures of the screened companies."""
    return screens.company_profiles(screened(spark, root))


def sector_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Screened cap per sector with its share."""
    return screens.sector_breakdown(screened(spark, root))


def market_cap_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Screened cap at the all, sector and symbol levels."""
    return screens.market_cap_hierarchy(screened(spark, root))


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the screened set, written with its breakdown and hierarchy beside it."""
    folder = run_dir(spark, "market_overview")
    screened(spark, root).write.parquet(f"{folder}/screened")
    kept = spark.read.parquet(f"{folder}/screened")
    screens.sector_breakdown(kept).write.parquet(f"{folder}/sector_breakdown")
    screens.market_cap_hierarchy(kept).write.parquet(f"{folder}/market_cap_hierarchy")
    return screens.market_summary(kept)


def market_page(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Everything the market page shows, sharing one screened frame."""
    s = screened(spark, root)
    return {
        "summary": screens.market_summary(s),
        "breakdown": screens.sector_breakdown(s),
        "hierarchy": screens.market_cap_hierarchy(s),
        "profiles": screens.company_profiles(s),
    }


def oversold_screen(spark: SparkSession, root: str) -> DataFrame:
    """Large screened companies whose newest RSI is oversold."""
    return screens.oversold_from_signals(staged_companies(spark, root), all_signals(spark, root))
