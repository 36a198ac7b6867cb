"""Read the raw tables of a store folder.

A store folder holds one Parquet dataset per raw table, named
``<table>.parquet``. Each is read with its declared schema, so the scan
prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import RAW_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the store at ``root``."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def stock_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_prices")


def company_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_info")


def price_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_payloads")


def intraday_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intraday_payloads")


def company_overviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_overviews")


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_requests")


def trade_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")
