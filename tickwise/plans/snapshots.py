"""Jobs of intraday and company-overview snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.config import as_of_time, run_dir
from tickwise.operators import marts, snapshots, staging
from tickwise.sinks.store import publish_table
from tickwise.sources import tables


def save_intraday_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Intraday responses stored by key; a key landed again replaces and restamps."""
    path = f"{run_dir(spark, 'intraday_snapshots')}/snapshots"
    snapshots.save_intraday_snapshots(tables.intraday_payloads(spark, root), as_of_time(spark)).write.parquet(path)
    return spark.read.parquet(path)


def save_overview_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Overview responses appended by key, so history accumulates."""
    path = f"{run_dir(spark, 'overview_snapshots')}/snapshots"
    rows = snapshots.save_overview_snapshots(tables.company_overviews(spark, root), as_of_time(spark))
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Newest overview snapshot per symbol."""
    return snapshots.latest_snapshots(tables.company_overviews(spark, root))


def intraday_load(spark: SparkSession, root: str) -> DataFrame:
    """Intraday snapshots stored by key, then flattened into typed bars (both written)."""
    folder = run_dir(spark, "intraday_load")
    snapshots.latest_intraday_snapshots(tables.intraday_payloads(spark, root)).write.parquet(f"{folder}/snapshots")
    stored = spark.read.parquet(f"{folder}/snapshots")
    snapshots.flatten_intraday_prices(stored).write.parquet(f"{folder}/bars")
    return spark.read.parquet(f"{folder}/bars")


def overview_load(spark: SparkSession, root: str) -> DataFrame:
    """Overview snapshots appended, then each symbol's newest published as typed columns."""
    folder = run_dir(spark, "overview_load")
    tables.company_overviews(spark, root).distinct().write.mode("append").parquet(
        f"{folder}/snapshots"
    )
    stored = spark.read.parquet(f"{folder}/snapshots")
    snapshots.overview_load(stored).write.parquet(f"{folder}/company_overview")
    return spark.read.parquet(f"{folder}/company_overview")


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of company attributes."""
    return snapshots.company_history(tables.company_overviews(spark, root))


def refresh_companies(spark: SparkSession, root: str, overview_dir: str | None = None) -> DataFrame:
    """Work landed overviews into the company table and publish the dimension built from it.

    ``overview_dir`` is the folder of a lasting overview table: snapshots that
    it lacks are appended, and all that it holds count. Without it, the run has
    one of its own. Returns the published dimension.
    """
    folder, as_of = run_dir(spark, "company_refresh"), as_of_time(spark)
    landed = tables.company_overviews(spark, root).distinct()
    history = overview_dir or f"{folder}/overviews"
    # An append of nothing creates the table, so that it can be read on the first run.
    landed.limit(0).write.mode("append").parquet(history)
    known = spark.read.schema(landed.schema).parquet(history).select("snapshot_id")
    landed.join(known, "snapshot_id", "left_anti").select(*landed.columns).write.mode("append").parquet(history)
    snapshots.renew_companies(
        tables.company_info(spark, root), spark.read.schema(landed.schema).parquet(history), as_of
    ).write.parquet(f"{folder}/company_info")
    companies = staging.stage_companies(spark.read.parquet(f"{folder}/company_info"), as_of)
    prices = staging.stage_prices(tables.stock_prices(spark, root), as_of)
    return publish_table(marts.dim_company(companies, prices, as_of), "dim_company", f"{folder}/dim_company")


def company_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The company dimension after landed overviews were worked into the company table."""
    return refresh_companies(spark, root)
