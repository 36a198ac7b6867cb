"""Jobs of the quality gate and the data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import as_of_time, cut_lineage, run_dir
from tickwise.operators import checks, marts, quality
from tickwise.plans.ingest import ingest_metrics
from tickwise.plans.marts import fact_market_metrics, staged_companies, staged_prices
from tickwise.sources import tables
from tickwise.sources.requests import INTERVALS


def universe(spark: SparkSession, root: str) -> DataFrame:
    return quality.request_universe(tables.fetch_requests(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Latest raw date and raw row count per requested symbol."""
    return quality.symbol_coverage(tables.stock_prices(spark, root), universe(spark, root))


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Requested symbols without raw rows."""
    return quality.missing_symbols(tables.stock_prices(spark, root), universe(spark, root))


def stale_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Requested symbols whose newest bar is more than 5 days old."""
    return quality.stale_symbols(symbol_coverage(spark, root), as_of_time(spark), 5)


def insufficient_history(spark: SparkSession, root: str) -> DataFrame:
    """Requested symbols with 1 to 99 raw rows."""
    return quality.insufficient_history(symbol_coverage(spark, root), 100)


def invalid_values(spark: SparkSession, root: str) -> DataFrame:
    """Per requested symbol, raw bars with NULL or zero values."""
    return quality.invalid_values(tables.stock_prices(spark, root), universe(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All quality findings with severity, written with a run status that marks missing symbols as a failure."""
    folder = run_dir(spark, "quality_report")
    quality_findings(spark, root).write.parquet(f"{folder}/findings")
    findings = spark.read.parquet(f"{folder}/findings")
    errors = F.count_if(F.col("severity") == "error")
    status = findings.agg((errors > 0).alias("run_failed"), errors.alias("errors"), F.count(F.lit(1)).alias("findings"))
    status.write.parquet(f"{folder}/run_status")
    return findings


def quality_findings(spark: SparkSession, root: str) -> DataFrame:
    """The findings alone."""
    return quality.quality_report(tables.stock_prices(spark, root), universe(spark, root), as_of_time(spark))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing weekdays between consecutive raw bars of each symbol."""
    return quality.history_gaps(tables.stock_prices(spark, root))


def failure_digest(spark: SparkSession, root: str) -> DataFrame:
    """The failure alert's figures."""
    return quality.failure_digest(ingest_metrics(spark, root), quality_findings(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged prices without a volume."""
    return checks.check_not_null(staged_prices(spark, root), "volume")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw price keys on more than one row."""
    return checks.check_unique(tables.stock_prices(spark, root), ["symbol", "date"])


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose total market cap is not positive."""
    return checks.check_positive(fact_market_metrics(spark, root), "total_market_cap").select(
        "trading_date", "sector", "total_market_cap"
    )


def layer_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of the layered store, computed from the raw tables."""
    as_of = as_of_time(spark)
    # Staged frames feed their own checks, the dimension and the fact;
    # checkpointing them (in the shared checkpoint folder) computes each once.
    staged = cut_lineage(staged_prices(spark, root))
    companies = cut_lineage(staged_companies(spark, root))
    dim = marts.dim_company(companies, staged, as_of)
    return {
        "raw_stock_prices": tables.stock_prices(spark, root),
        "raw_company_info": tables.company_info(spark, root),
        "stg_daily_prices": staged,
        "stg_company_info": companies,
        "dim_company": dim,
        "fact_market_metrics": marts.fact_market_metrics(marts.daily_changes(staged, companies), as_of),
    }


def run_contracts(spark: SparkSession, root: str) -> DataFrame:
    """All 28 declared column checks."""
    return checks.run_contracts(layer_frames(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the table definitions would refuse."""
    return checks.check_constraints(tables.stock_prices(spark, root), tables.company_info(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Requests with an interval outside the accepted list."""
    return checks.check_accepted_values(tables.fetch_requests(spark, root), "interval", INTERVALS).select(
        "request_id", "interval"
    )


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Price symbols with no company row."""
    return checks.check_relationships(tables.stock_prices(spark, root), tables.company_info(spark, root), "symbol")


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged closes outside their day's low and high."""
    return checks.check_range(staged_prices(spark, root), "close_price", "low_price", "high_price").select(
        "symbol", "trading_date", "low_price", "close_price", "high_price"
    )
