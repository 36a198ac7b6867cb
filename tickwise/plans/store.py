"""Jobs that publish the layered store, report on it and back it up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.config import as_of_time, run_dir
from tickwise.operators import checks, marts, retention, staging
from tickwise.plans.ingest import run_daily_ingest
from tickwise.plans.marts import staged_companies, staged_prices
from tickwise.sinks import store
from tickwise.sinks.monthly import PriceTable
from tickwise.sources import tables

RAW_BACKUP_TABLES = (
    "company_info",
    "stock_prices",
    "price_payloads",
    "intraday_payloads",
    "company_overviews",
    "fetch_requests",
)


def publish(spark: SparkSession, root: str, folder: str, staging_tables: bool = False) -> DataFrame:
    """Build staging and marts from the raw tables and publish them under ``folder``."""
    as_of = as_of_time(spark)
    staged = staged_prices(spark, root)
    companies = staged_companies(spark, root)
    dim = marts.dim_company(companies, staged, as_of)
    fact = marts.fact_market_metrics(marts.daily_changes(staged, companies), as_of)
    return store.publish_layers(spark, folder, staged, companies, dim, fact, staging_tables)


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish staging and both marts, run the 28 declared checks on what was
    published and write their results; returns the published fact."""
    folder = run_dir(spark, "build_marts")
    publish(spark, root, folder, staging_tables=True)
    published = {
        "raw_stock_prices": tables.stock_prices(spark, root),
        "raw_company_info": tables.company_info(spark, root),
        **{name: spark.table(name) for name, _ in store.PUBLISHED},
    }
    checks.run_contracts(published).write.parquet(f"{folder}/contract_results")
    return spark.table("fact_market_metrics")


def publish_marts(spark: SparkSession, root: str, prices: DataFrame, folder: str) -> DataFrame:
    """Publish staging and both marts from the given prices; returns the fact's rows with the checksums of their bars."""
    as_of = as_of_time(spark)
    staged, companies = staging.stage_prices(prices, as_of), staged_companies(spark, root)
    marts.sector_days(marts.daily_changes(staged, companies), as_of).write.parquet(f"{folder}/sector_days")
    days = spark.read.parquet(f"{folder}/sector_days")
    store.publish_layers(spark, folder, staged, companies, marts.dim_company(companies, staged, as_of), days, staging_tables=True)
    return days


def run_refresh(spark: SparkSession, root: str, price_dir: str) -> DataFrame:
    """Load the landed responses into the price table at ``price_dir`` and bring the published marts up to date.

    Returns the sector-days whose bars the load added or restated. The caps in
    the fact follow the last closes, so both marts are written anew.
    """
    folder = run_dir(spark, "refresh_marts")
    table = PriceTable.open(spark, price_dir, tables.stock_prices(spark, root))
    before = publish_marts(spark, root, table.read(), f"{folder}/before")
    loaded = run_daily_ingest(spark, root, raise_on_failure=False, price_dir=price_dir).prices
    return marts.changed_sector_days(before, publish_marts(spark, root, loaded, f"{folder}/after"))


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """What one load changed in the published daily sector fact."""
    return run_refresh(spark, root, f"{run_dir(spark, 'refreshed_prices')}/raw_stock_prices")


def materialize_layers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the layers; returns what was published with read-back counts."""
    return publish(spark, root, run_dir(spark, "materialize_layers"))


def layer_status(spark: SparkSession, root: str) -> DataFrame:
    """Publish the layers, then report each layer table's existence and row count."""
    publish(spark, root, run_dir(spark, "layer_status"))
    objects = [
        ("raw", "raw_stock_prices", f"{root.rstrip('/')}/stock_prices.parquet"),
        ("raw", "raw_company_info", f"{root.rstrip('/')}/company_info.parquet"),
        ("staging", "stg_daily_prices", None),
        ("staging", "stg_company_info", None),
        ("marts", "dim_company", None),
        ("marts", "fact_market_metrics", None),
    ]
    return store.layer_status(spark, objects)


def nightly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Back up every raw table under a timestamped folder; returns the verified manifest."""
    frames = {name: tables.read_table(spark, root, name) for name in RAW_BACKUP_TABLES}
    return store.snapshot_tables(spark, frames, run_dir(spark, "nightly_snapshot"), as_of_time(spark))


def retention_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every raw bar with its tier, written partitioned by tier and read back."""
    path = f"{run_dir(spark, 'retention_tiers')}/stock_prices"
    retention.retention_tiers(tables.stock_prices(spark, root), as_of_time(spark)).write.partitionBy("tier").parquet(
        path
    )
    return spark.read.parquet(path)
