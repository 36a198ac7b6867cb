"""Staging: typed, de-duplicated, audit-stamped views of the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import to_price


def stage_prices(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Staged daily prices.

    Drops bars without a close, keeps one copy of repeated raw rows (raw rows
    equal in (symbol, date) are copies), renames ``date`` to ``trading_date``,
    types prices as decimal(10,2) rounded half up and stamps both audit times
    with ``as_of``. Zero and negative values and other NULLs stay; the quality
    checks report them.

    The de-duplication is an aggregate with a map-side partial step, so a
    heavily repeated key is collapsed before it is shuffled.
    """
    return stage_keyed_prices(raw.where(F.col("close").isNotNull()).dropDuplicates(["symbol", "date"]), as_of)


def stage_keyed_prices(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Staged daily prices of a table that holds one row per (symbol, date), which needs no shuffle."""
    stamp = F.lit(as_of)
    return bars.where(F.col("close").isNotNull()).select(
        "symbol",
        F.col("date").alias("trading_date"),
        to_price("open").alias("open_price"),
        to_price("high").alias("high_price"),
        to_price("low").alias("low_price"),
        to_price("close").alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        stamp.alias("extracted_at"),
        stamp.alias("transformed_at"),
    )


def stage_companies(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Staged companies: rows with a name, shares as bigint, EPS as decimal(10,2).

    Text columns are passed through unchanged (no trimming or case change);
    both audit times are ``as_of``.
    """
    stamp = F.lit(as_of)
    return raw.where(F.col("company_name").isNotNull()).select(
        "symbol",
        "company_name",
        "sector",
        "industry",
        "country",
        F.col("shares_outstanding").cast("bigint").alias("shares_outstanding"),
        "currency",
        to_price("earnings_per_share").alias("earnings_per_share"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
