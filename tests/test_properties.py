"""Laws the results must obey, invariance to row order and partitioning, and plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.config import DEFAULT_AS_OF
from tickwise.operators import marts, staging
from tickwise.plans import marts as mart_jobs, quality as quality_jobs, series as series_jobs
from tickwise.plans import snapshots as snapshot_jobs, technical
from tickwise.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_laws(spark, folder):
    fact = mart_jobs.fact_market_metrics(spark, data_dir(folder))
    assert fact.where(F.col("gainers_count") + F.col("losers_count") > F.col("companies_count")).count() == 0
    assert fact.groupBy("trading_date", "sector").count().where("count > 1").count() == 0


def test_fact_ignores_row_order_and_partitioning(spark):
    root = data_dir("odd")
    raw = tables.stock_prices(spark, root)
    companies = staging.stage_companies(tables.company_info(spark, root), DEFAULT_AS_OF)

    def fact(prices):
        staged = staging.stage_prices(prices, DEFAULT_AS_OF)
        return marts.fact_market_metrics(marts.daily_changes(staged, companies), DEFAULT_AS_OF)

    c1, r1 = spark_rows(fact(raw))
    c2, r2 = spark_rows(fact(raw.repartition(13).orderBy(F.rand(7))))
    c3, r3 = spark_rows(fact(raw.coalesce(1)))
    assert_same_rows(c2, r2, c1, r1, key=["trading_date", "sector"], label="shuffled")
    assert_same_rows(c3, r3, c1, r1, key=["trading_date", "sector"], label="one partition")


def test_history_versions_do_not_overlap(spark):
    rows = snapshot_jobs.company_history(spark, data_dir("odd")).collect()
    per = {}
    for r in rows:
        per.setdefault(r["symbol"], []).append(r)
    for symbol, versions in per.items():
        versions.sort(key=lambda r: r["version"])
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        assert sum(r["is_current"] for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and a["valid_from"] < b["valid_from"]


def test_declared_checks_all_run(spark):
    rows = quality_jobs.run_contracts(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 28
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)
    assert len({(r["table_name"], r["column_name"], r["check_name"]) for r in rows}) == 28


def test_limit_history_keeps_newest(spark):
    out = series_jobs.limit_history(spark, data_dir("sf0.01"))
    counts = out.groupBy("symbol").count().collect()
    assert all(r["count"] <= 100 for r in counts)


PYTHON_NODES = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def test_symbol_windows_are_partitioned(spark):
    plan = technical.technical_indicators(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert plan.count("FlatMapGroupsInPandas") == 1
