"""Loads that carry their changes on into the sector history, without rebuilding it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import as_of_time, run_dir
from tickwise.functions.columns import utc_date
from tickwise.operators import ingest, sector_history as history, upsert
from tickwise.operators.staging import stage_keyed_prices, stage_prices
from tickwise.sinks.monthly import MonthlyTable, PriceTable
from tickwise.sinks.store import publish_table
from tickwise.sources import tables

ENDS = "symbol string, trading_date date, close_price decimal(10,2), volume bigint"
FACT = (
    "trading_date date, sector string, companies_count bigint, total_market_cap decimal(38,2), gainers_count bigint, "
    "losers_count bigint, total_volume bigint, avg_price_change_pct double, calculated_at timestamp"
)


class SectorHistory:
    """A lasting price table and the daily sector fact that its loads keep up to date.

    ``versions`` are the companies' attributes over time. Each load writes the
    price months it touches, then the sector figures of those months and of
    the months whose first bars compare with them. A load that was cut off in
    between is finished by the next one: what the figures still lack is found
    by comparing the loads of both tables.
    """

    def __init__(self, spark: SparkSession, folder: str, raw: DataFrame, versions: DataFrame, as_of: datetime):
        self.spark = spark
        self.versions = versions
        self.prices = PriceTable.open(spark, f"{folder}/prices", raw)
        self.ends = MonthlyTable(spark, f"{folder}/month_ends", ENDS, "trading_date", ("symbol",))
        self.fact = MonthlyTable(spark, f"{folder}/sector_history", FACT, "trading_date", ("trading_date", "sector"))
        self.catch_up(as_of)

    def load(self, updates: DataFrame, as_of: datetime) -> list[str]:
        """Merge updates (one row per key) into the prices and renew what depends on them; returns the renewed months."""
        self.prices.upsert(updates, as_of)
        return self.catch_up(as_of)

    def catch_up(self, as_of: datetime) -> list[str]:
        """Renew the figures of all months that price loads have written since the last renewal."""
        newest, done = self.prices.last_load(), self.fact.last_load()
        if done == newest:
            return []
        written = self.prices.months_since(done)
        self.ends.write(history.month_ends(stage_keyed_prices(self.prices.read(written), as_of)), load=newest)
        ends = self.ends.read()
        months = history.months_to_renew(written, ends)
        bars = stage_keyed_prices(self.prices.read(months), as_of)
        self.fact.write(history.renewed_months(months, bars, ends, self.versions, as_of), load=newest)
        return months


def company_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.company_versions(tables.company_overviews(spark, root))


def sector_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily sector fact with the sector and shares that each company had on the day."""
    as_of = as_of_time(spark)
    return history.sector_history(stage_prices(tables.stock_prices(spark, root), as_of), company_versions(spark, root), as_of)


def historical_market_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily sector fact with the sector and shares known on each day, published as a table.

    Sectors and share counts come from the landed overviews alone, each from
    the newest one that states it.
    """
    as_of = as_of_time(spark)
    staged = stage_prices(tables.stock_prices(spark, root), as_of)
    fact = history.sector_history(staged, history.known_versions(tables.company_overviews(spark, root)), as_of)
    ordered = fact.repartitionByRange("trading_date").sortWithinPartitions("trading_date", "sector")
    name = "historical_market_metrics"
    return publish_table(ordered, name, f"{run_dir(spark, name)}/{name}")


def renewed_sector_history(spark: SparkSession, root: str) -> DataFrame:
    """The sector history after the week's daily loads, each of which renewed only the months that it changed."""
    folder, as_of = run_dir(spark, "sector_history"), as_of_time(spark)
    company_versions(spark, root).write.parquet(f"{folder}/company_versions")
    versions = spark.read.parquet(f"{folder}/company_versions")
    landed = ingest.accepted_bars(tables.price_payloads(spark, root), include_bundles=True)
    landed.withColumn("run_date", utc_date("extracted_at")).write.partitionBy("run_date").parquet(f"{folder}/bars")
    bars = spark.read.parquet(f"{folder}/bars")
    table = SectorHistory(spark, folder, tables.stock_prices(spark, root), versions, as_of)
    # One row per calendar day.
    for (day,) in bars.select("run_date").distinct().orderBy("run_date").collect():
        table.load(upsert.reduce_updates(bars.where(F.col("run_date") == F.lit(day))), as_of)
    return table.fact.read()
