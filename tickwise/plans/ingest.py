"""Jobs of the daily load: requests, landed responses, flattening and the upsert."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import as_of_time, run_dir
from tickwise.functions.columns import utc_date
from tickwise.operators import ingest, quality, upsert
from tickwise.sinks.monthly import PriceTable
from tickwise.sinks.store import append_audit
from tickwise.sources import payloads as payload_source
from tickwise.sources import requests as request_source
from tickwise.sources import tables


def universe(spark: SparkSession, root: str) -> DataFrame:
    return quality.request_universe(tables.fetch_requests(spark, root))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests as API calls with a refusal reason."""
    return request_source.validate_requests(tables.fetch_requests(spark, root))


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """All landed responses as one uniform scan."""
    return payload_source.read_payloads(
        tables.price_payloads(spark, root), tables.intraday_payloads(spark, root), tables.company_overviews(spark, root)
    )


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Status of each landed daily response."""
    return ingest.classify_payloads(tables.price_payloads(spark, root))


def payload_stats(spark: SparkSession, root: str) -> DataFrame:
    """Dates per landed daily response."""
    return ingest.payload_stats(tables.price_payloads(spark, root))


def split_price_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Each requested symbol's newest carried daily series."""
    return ingest.split_price_bundle(tables.price_payloads(spark, root), universe(spark, root))


def flatten_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of the accepted daily responses."""
    return ingest.flatten_daily_prices(tables.price_payloads(spark, root))


def rejected_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Refused bars with their reason."""
    return ingest.rejected_price_rows(tables.price_payloads(spark, root))


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per requested symbol, whether both fetches succeeded."""
    return ingest.ingest_outcomes(
        universe(spark, root), tables.price_payloads(spark, root), tables.company_overviews(spark, root)
    )


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The extract step's run summary."""
    return ingest.ingest_metrics(ingest_outcomes(spark, root))


def audit_responses(spark: SparkSession, root: str) -> DataFrame:
    """Audit records of accepted responses, appended to an audit table and read back."""
    path = f"{run_dir(spark, 'audit_responses')}/api_responses"
    records = ingest.audit_records(tables.price_payloads(spark, root))
    if not append_audit(records, path):
        return records
    return spark.read.parquet(path).select("payload_id", "endpoint", "request_params", "response", "created_at")


def reduced_updates(spark: SparkSession, root: str, include_bundles: bool = False) -> DataFrame:
    bars = ingest.accepted_bars(tables.price_payloads(spark, root), include_bundles)
    return upsert.reduce_updates(bars)


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    """Flattened daily bars merged into a stored copy of the raw price table."""
    as_of = as_of_time(spark)
    table = PriceTable.open(spark, f"{run_dir(spark, 'upsert_prices')}/raw_stock_prices", tables.stock_prices(spark, root))
    return table.upsert(reduced_updates(spark, root), as_of)


def upsert_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: inserts, restatements and unchanged bars an upsert would make."""
    target = upsert.raw_target(tables.stock_prices(spark, root))
    return upsert.upsert_preview(target, reduced_updates(spark, root))


@dataclass
class IngestRun:
    """What one run of the daily load wrote."""

    folder: str
    prices: DataFrame
    report: DataFrame
    failed: bool
    audited: bool


def run_daily_ingest(
    spark: SparkSession,
    root: str,
    raise_on_failure: bool = True,
    audit_dir: str | None = None,
    price_dir: str | None = None,
) -> IngestRun:
    """The scheduled load, end to end.

    Classifies every landed daily response, flattens accepted bars (bundled
    series included) and quarantines refused ones with their reason, upserts
    the newest bar per key into the stored price table, appends
    an audit record per response without the API key, and writes
    the quality report. Missing symbols fail the run: with
    ``raise_on_failure`` a :class:`~tickwise.operators.quality.QualityGateError`
    is raised once everything is written.

    ``price_dir`` and ``audit_dir`` are the folders of a lasting price table,
    which each load takes up where the last one left it, and of a lasting
    audit table. Without them, the run has its own. A new price table starts
    from the raw one.
    """
    as_of = as_of_time(spark)
    folder = run_dir(spark, "daily_ingest")
    landed = tables.price_payloads(spark, root)
    ingest.classify_payloads(landed).write.parquet(f"{folder}/classified")
    ingest.bar_entries(ingest.series_rows(landed, include_bundles=True)).write.parquet(f"{folder}/bars")
    bars = spark.read.parquet(f"{folder}/bars")
    ingest.refused_bars(bars).write.parquet(f"{folder}/quarantine")
    updates = upsert.reduce_updates(bars.where(F.col("reason").isNull()))
    table = PriceTable.open(spark, price_dir or f"{folder}/raw_stock_prices", tables.stock_prices(spark, root))
    prices = table.upsert(updates, as_of)
    audited = append_audit(ingest.audit_records(landed, accepted_only=False), audit_dir or f"{folder}/api_responses")
    quality.quality_report(prices, universe(spark, root), as_of).write.parquet(f"{folder}/quality_report")
    report = spark.read.parquet(f"{folder}/quality_report")
    failed, error = False, None
    try:
        quality.gate(report)
    except quality.QualityGateError as exc:
        failed, error = True, exc
    status = report.agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
    ).select(F.lit(failed).alias("run_failed"), "errors", "warnings", F.lit(audited).alias("audited"))
    status.write.parquet(f"{folder}/run_status")
    if error is not None and raise_on_failure:
        raise error
    return IngestRun(folder, prices, report, failed, audited)


def daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The loaded raw price table of one daily load; a failed gate is recorded in the run."""
    return run_daily_ingest(spark, root, raise_on_failure=False).prices


@dataclass
class CatchUp:
    """The price table after several daily loads, and one row per load."""

    table: PriceTable
    runs: DataFrame


def run_catch_up_loads(
    spark: SparkSession,
    root: str,
    price_dir: str | None = None,
    after_load: Callable[[date | None, PriceTable], None] | None = None,
) -> CatchUp:
    """One load per day on which responses landed, each on the price table that the last one left.

    Responses are parsed once. A load rewrites only the months that its bars
    fall in and adds one record per response to an audit table without API
    keys; refused bars are kept with their reason. ``price_dir`` is the folder
    of a lasting price table, as in :func:`run_daily_ingest`. ``after_load`` is
    called with each load's day and the table as the load left it, and before
    the first load with no day.
    """
    folder, as_of = run_dir(spark, "catch_up_loads"), as_of_time(spark)
    landed = tables.price_payloads(spark, root)
    run_date = utc_date("extracted_at").alias("run_date")
    parsed = ingest.bar_entries(ingest.series_rows(landed, include_bundles=True)).select("*", run_date)
    parsed.write.partitionBy("run_date").parquet(f"{folder}/bars")
    bars = spark.read.schema(parsed.schema).parquet(f"{folder}/bars")
    ingest.refused_bars(bars, "run_date").write.parquet(f"{folder}/quarantine")
    # One row per calendar day.
    days = landed.groupBy(run_date).agg(F.count_distinct("payload_id").alias("responses")).orderBy("run_date").collect()
    table = PriceTable.open(spark, price_dir or f"{folder}/raw_stock_prices", tables.stock_prices(spark, root))
    price_rows, runs = table.read().count(), []
    if after_load:
        after_load(None, table)
    for day in days:
        accepted = bars.where((F.col("run_date") == F.lit(day["run_date"])) & F.col("reason").isNull())
        updates_path = f"{folder}/updates/{day['run_date']}"
        upsert.reduce_updates(accepted).write.parquet(updates_path)
        updates = spark.read.parquet(updates_path)
        changes = upsert.upsert_preview(table.read(table.touched_months(updates)), updates).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("inserts", "restated", "unchanged")]
        ).first()
        table.upsert(updates, datetime.combine(day["run_date"], as_of.timetz()))
        responses = landed.where(utc_date("extracted_at") == F.lit(day["run_date"]))
        ingest.audit_records(responses, accepted_only=False).write.mode("append").partitionBy("endpoint").parquet(
            f"{folder}/api_responses"
        )
        price_rows += changes["inserts"]
        audit_rows = spark.read.parquet(f"{folder}/api_responses").count()
        runs.append((day["run_date"], day["responses"], *changes, price_rows, audit_rows))
        if after_load:
            after_load(day["run_date"], table)
    columns = "run_date date, responses bigint, inserted bigint, restated bigint, unchanged bigint, price_rows bigint, audit_rows bigint"
    return CatchUp(table, spark.createDataFrame(runs, columns))


def catch_up_loads(spark: SparkSession, root: str) -> DataFrame:
    """What each of the week's daily loads changed in the price table."""
    return run_catch_up_loads(spark, root).runs
