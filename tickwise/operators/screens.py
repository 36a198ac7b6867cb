"""Market-page screens and summaries over the company dimension.

The dimension has one row per company, so these run on a frame that is small
next to the price history; summaries over a handful of sectors use a window
over the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.marts import DIM_COMPANY_SQL

SCREEN_SECTORS = ("Technology", "Communication Services")
SCREEN_COLUMNS = (
    "symbol",
    "company_name",
    "sector",
    "market_cap",
    "pe_ratio",
    "last_close_price",
    "avg_daily_volume",
    "currency",
)


def billions(cap: Column) -> Column:
    return cap.cast("double") / 1e9


def sector_screen(dim: DataFrame, sectors: Iterable[str] = SCREEN_SECTORS) -> DataFrame:
    """Companies of the given sectors (exact text) that have a market cap, largest first."""
    return (
        dim.where(F.col("sector").isin(list(sectors)) & F.col("market_cap").isNotNull())
        .select(*SCREEN_COLUMNS)
        .orderBy(F.col("market_cap").desc())
    )


def market_cap_screen(screened: DataFrame, min_billions: float = 10) -> DataFrame:
    """Adds ``market_cap_billions`` and keeps companies at or above the minimum."""
    cols = list(SCREEN_COLUMNS)
    cols.insert(4, "market_cap_billions")
    return (
        screened.withColumn("market_cap_billions", billions(F.col("market_cap")))
        .where(F.col("market_cap_billions") >= F.lit(float(min_billions)))
        .select(*cols)
    )


def company_profiles(screened: DataFrame, symbols=None) -> DataFrame:
    """Display label, header and formatted figures per screened company.

    ``symbols`` restricts the companies shown.

    Figures are rounded half up on their decimal value before formatting:
    the cap in billions and the price to cents, the P/E to two places ('N/A'
    when missing) and the mean volume to a whole number with thousands
    separators ('nan' when missing).
    """
    cap_billions = (F.round(F.col("market_cap"), -7) / F.lit(1_000_000_000)).cast("decimal(38,2)").cast("string")
    pe = F.round(F.col("pe_ratio").cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    volume = F.round(F.col("avg_daily_volume").cast("decimal(38,6)"), 0)
    if symbols is not None:
        screened = screened.where(F.col("symbol").isin(list(symbols)))
    return screened.select(
        "symbol",
        F.concat_ws(" - ", "symbol", "company_name").alias("label"),
        F.concat(F.col("company_name"), F.lit(" ("), F.col("symbol"), F.lit(")")).alias("header"),
        F.concat(F.lit("$"), cap_billions, F.lit("B")).alias("market_cap_text"),
        F.coalesce(pe, F.lit("N/A")).alias("pe_text"),
        F.concat(F.lit("$"), F.col("last_close_price").cast("string")).alias("last_price_text"),
        F.when(volume.isNull(), F.lit("nan")).otherwise(F.format_number(volume, 0)).alias("avg_volume_text"),
    )


def market_summary(screened: DataFrame) -> DataFrame:
    """One row: total cap in billions, mean non-NULL P/E and company count."""
    return screened.agg(
        billions(F.sum("market_cap")).alias("total_market_cap_billions"),
        F.avg("pe_ratio").alias("avg_pe_ratio"),
        F.count(F.lit(1)).alias("companies_count"),
    )


def sector_breakdown(screened: DataFrame) -> DataFrame:
    """Per sector: cap in billions, company count and share of the screened total."""
    per_sector = screened.groupBy("sector").agg(
        F.sum("market_cap").alias("_cap"), F.count(F.lit(1)).alias("companies_count")
    )
    total = F.sum("_cap").over(Window.partitionBy())
    return per_sector.select(
        "sector",
        billions(F.col("_cap")).alias("market_cap_billions"),
        "companies_count",
        F.try_divide(F.col("_cap").cast("double"), total.cast("double")).alias("cap_share"),
    )


def market_cap_hierarchy(screened: DataFrame, root_label: str = "Tech Sector") -> DataFrame:
    """Cap in billions at three levels: everything, each sector, each symbol.

    One rollup gives all three levels. A rollup of an empty screen has no
    root row, so a one-row default root is merged in by ``max``, which keeps
    the rollup's total when there is one.
    """
    rolled = screened.rollup("sector", "symbol").agg(F.sum("market_cap").alias("_cap"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "symbol").when(F.col("_gid") == 1, "sector").otherwise("all")
    label = (
        F.when(F.col("_gid") == 0, F.col("symbol"))
        .when(F.col("_gid") == 1, F.col("sector"))
        .otherwise(F.lit(root_label))
    )
    nodes = rolled.select(
        level.alias("level"), "sector", "symbol", label.alias("label"), billions(F.col("_cap")).alias("market_cap_billions")
    )
    null = F.lit(None).cast("string")
    default_root = screened.sparkSession.range(1).select(
        F.lit("all").alias("level"), null.alias("sector"), null.alias("symbol"), F.lit(root_label).alias("label"),
        F.lit(None).cast("double").alias("market_cap_billions"),
    )
    # Every node is unique by (level, sector, symbol), so the merge only
    # changes the root; it is one small aggregate over the screened companies.
    return (
        nodes.unionByName(default_root)
        .groupBy("level", "sector", "symbol", "label")
        .agg(F.max("market_cap_billions").alias("market_cap_billions"))
    )


def oversold_from_signals(
    companies: DataFrame, signals: DataFrame, sectors: Iterable[str] = SCREEN_SECTORS, min_billions: float = 10
) -> DataFrame:
    """The oversold screen in one pass over the bars.

    ``signals`` has one row per symbol from its newest bar (``close``,
    ``rsi`` and the three signals), so the screen's cap, newest close x
    shares, comes from the same pass as the signals; ``companies`` are the
    staged companies.
    """
    from tickwise.operators.marts import market_cap_of

    cap = market_cap_of(F.col("close").try_cast("decimal(10,2)"), F.col("shares_outstanding"))
    screened = (
        companies.where(F.col("sector").isin(list(sectors)))
        .select("symbol", "company_name", "shares_outstanding")
        .join(signals, "symbol", "inner")
        .withColumn("market_cap", cap)
        .where(F.col("market_cap").isNotNull())
        .withColumn("market_cap_billions", billions(F.col("market_cap")))
        .where(F.col("market_cap_billions") >= F.lit(float(min_billions)))
    )
    return screened.where(F.col("rsi_signal") == "oversold").select(
        "symbol",
        "company_name",
        "market_cap_billions",
        "rsi",
        F.col("trend_signal").alias("trend"),
        F.col("band_signal").alias("band"),
    )


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
SECTOR_SCREEN_SQL = """
select symbol, company_name, sector, market_cap, pe_ratio, last_close_price, avg_daily_volume, currency
from (""" + DIM_COMPANY_SQL + """)
where sector in ('Technology', 'Communication Services') and market_cap is not null
order by market_cap desc
"""

MARKET_CAP_SCREEN_SQL = """
select symbol, company_name, sector, market_cap, cast(market_cap as double) / 1e9 market_cap_billions,
  pe_ratio, last_close_price, avg_daily_volume, currency
from (""" + SECTOR_SCREEN_SQL + """) where cast(market_cap as double) / 1e9 >= 10
"""

SECTOR_BREAKDOWN_SQL = """
select sector, sum(market_cap_billions) market_cap_billions, count(*) companies_count,
  sum(market_cap_billions) / sum(sum(market_cap_billions)) over () cap_share
from (""" + MARKET_CAP_SCREEN_SQL + """) group by sector
"""

MARKET_CAP_HIERARCHY_SQL = """
with s as (""" + MARKET_CAP_SCREEN_SQL + """)
select 'all' level, null sector, null symbol, 'Tech Sector' label, sum(market_cap_billions) market_cap_billions from s
union all
select 'sector', sector, null, sector, sum(market_cap_billions) from s group by sector
union all
select 'symbol', sector, symbol, symbol, market_cap_billions from s
"""

MARKET_OVERVIEW_SQL = """
select sum(market_cap_billions) total_market_cap_billions, avg(pe_ratio) avg_pe_ratio, count(*) companies_count
from (""" + MARKET_CAP_SCREEN_SQL + """)
"""
