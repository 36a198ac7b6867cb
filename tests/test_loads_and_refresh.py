"""Loads that build on each other, and companies renewed from landed overviews."""

from __future__ import annotations

import json
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

from tests.compare import assert_same_rows, spark_rows
from tickwise.operators.marts import daily_changes, fact_market_metrics
from tickwise.operators.staging import stage_prices
from tickwise.plans import ingest, marts, snapshots as snapshot_jobs, store
from tickwise.sources import tables

NOW = datetime(2024, 7, 1, 18, 30, tzinfo=timezone.utc)
PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def test_daily_loads_end_at_the_table_of_one_load(spark, store_dir, tables_dir):
    done = ingest.run_catch_up_loads(spark, tables_dir)
    runs = done.runs.orderBy("run_date").collect()
    rows = ingest.upsert.raw_target(tables.stock_prices(spark, tables_dir)).count()
    audited = 0
    for run in runs:
        rows, audited = rows + run["inserted"], audited + run["responses"]
        assert (run["price_rows"], run["audit_rows"]) == (rows, audited)
    assert done.table.read().count() == rows
    whole = ingest.run_daily_ingest(spark, tables_dir, raise_on_failure=False).prices
    columns, expected = spark_rows(whole.select(*PRICE_COLUMNS))
    assert_same_rows(columns, spark_rows(done.table.read().select(*PRICE_COLUMNS))[1], columns, expected, key=["symbol", "date"])


def test_refreshed_dimension_is_a_table_for_other_sessions(spark, store_dir, tables_dir):
    history = tempfile.mkdtemp(prefix="overviews-")
    first = snapshot_jobs.refresh_companies(spark, tables_dir, f"{history}/table")
    columns, rows = spark_rows(first)
    stored = spark.read.parquet(f"{history}/table").count()
    again = snapshot_jobs.refresh_companies(spark, tables_dir, f"{history}/table")
    assert_same_rows(columns, spark_rows(again)[1], columns, rows, key=["symbol"])
    assert spark.read.parquet(f"{history}/table").count() == stored == tables.company_overviews(spark, tables_dir).distinct().count()
    assert_same_rows(columns, spark_rows(spark.newSession().table("dim_company"))[1], columns, rows, key=["symbol"])


def test_marts_are_tables_for_other_sessions(spark, store_dir, tables_dir):
    fact = store.build_marts(spark, tables_dir)
    assert spark.newSession().table("fact_market_metrics").count() == fact.count() > 0
    assert isinstance(fact.first()["total_market_cap"], (Decimal, type(None)))
    store.materialize_layers(spark, tables_dir)
    store.build_marts(spark, tables_dir)
    staged = marts.staged_prices(spark, tables_dir)
    for session in (spark, spark.newSession()):
        assert session.table("stg_daily_prices").count() == staged.count()
        assert session.table("stg_company_info").columns == marts.staged_companies(spark, tables_dir).columns
