"""Upserts, the stored price table, publishing and backups."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.config import run_dir
from tickwise.operators import ingest
from tickwise.plans import ingest as ingest_jobs
from tickwise.plans import store as store_jobs
from tickwise.sources import tables

AS_OF = datetime(2024, 7, 1, 18, 30, tzinfo=timezone.utc)
LOADED = datetime(2024, 1, 1, tzinfo=timezone.utc)
TARGET = "symbol string, date date, open decimal(10,2), high decimal(10,2), low decimal(10,2), close decimal(10,2), volume bigint, created_at timestamp"
UPDATES = "symbol string, date date, open decimal(10,2), high decimal(10,2), low decimal(10,2), close decimal(10,2), volume bigint"


def d(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_daily_ingest_records_the_gate(spark, store_dir):
    run = ingest_jobs.run_daily_ingest(spark, data_dir("sf0.01"), raise_on_failure=False)
    report = run.report.collect()
    missing = [r for r in report if r["severity"] == "error"]
    assert run.failed == bool(missing)
    assert run.prices.groupBy("symbol", "date").count().where("count > 1").count() == 0
    refused = ingest.rejected_price_rows(tables.price_payloads(spark, data_dir("sf0.01")), include_bundles=True)
    assert spark.read.parquet(f"{run.folder}/quarantine").count() == refused.count() > 0
    payloads = tables.price_payloads(spark, data_dir("sf0.01")).select("payload_id").distinct()
    assert spark.read.parquet(f"{run.folder}/api_responses").count() == payloads.count()
    audit = spark.read.parquet(f"{run.folder}/api_responses")
    assert audit.where(F.map_contains_key("request_params", "apikey")).count() == 0


def test_later_loads_add_to_the_audit_table(spark, store_dir):
    audit = f"{run_dir(spark, 'test_lasting_audit')}/api_responses"
    roots = (data_dir("sf0.001"), data_dir("odd"))
    for root in roots:
        assert ingest_jobs.run_daily_ingest(spark, root, raise_on_failure=False, audit_dir=audit).audited
    n = [tables.price_payloads(spark, root).select("payload_id").distinct().count() for root in roots]
    assert spark.read.parquet(audit).count() == sum(n)


def test_nightly_snapshot_round_trip(spark, store_dir):
    root = data_dir("odd")
    manifest = {r["table_name"]: r for r in store_jobs.nightly_snapshot(spark, root).collect()}
    assert set(manifest) == set(store_jobs.RAW_BACKUP_TABLES)
    for name, row in manifest.items():
        assert row["backup_name"] == "backup_20240701_183000"
        assert row["row_count"] == tables.read_table(spark, root, name).count()


def test_publish_twice_gives_the_same_marts(spark, store_dir):
    root = data_dir("sf0.01")
    first = {r["name"]: r["row_count"] for r in store_jobs.materialize_layers(spark, root).collect()}
    second = {r["name"]: r["row_count"] for r in store_jobs.materialize_layers(spark, root).collect()}
    assert first == second
    assert first["fact_market_metrics"] == spark.table("fact_market_metrics").count()
    status = {r["table_name"]: r for r in store_jobs.layer_status(spark, root).collect()}
    assert all(r["exists"] for r in status.values())
    assert status["dim_company"]["row_count"] == first["dim_company"]


def test_build_marts_returns_the_fact(spark, store_dir):
    from tickwise.plans import marts as mart_jobs

    root = data_dir("odd")
    c1, r1 = spark_rows(store_jobs.build_marts(spark, root))
    c2, r2 = spark_rows(mart_jobs.fact_market_metrics(spark, root))
    assert_same_rows(c1, r1, c2, r2, key=["trading_date", "sector"], label="build_marts")


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_retention_keeps_every_row(spark, store_dir, folder):
    root = data_dir(folder)
    tiers = store_jobs.retention_tiers(spark, root)
    assert tiers.count() == tables.stock_prices(spark, root).dropDuplicates(["symbol", "date"]).count()
    assert {r["tier"] for r in tiers.select("tier").distinct().collect()} <= {"hot", "compressed", "archived"}
