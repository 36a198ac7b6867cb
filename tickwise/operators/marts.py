"""Marts: the company dimension and the daily sector fact.

Price aggregates per symbol are computed in one pass (``groupBy`` with a
map-side partial step) and joined to the company rows; the join strategy is
left to Catalyst and adaptive execution, which broadcasts the dimension only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import days_before

EXCHANGE = "NASDAQ"


def latest_prices(staged: DataFrame) -> DataFrame:
    """Each symbol's close and volume on its newest staged date."""
    return staged.groupBy("symbol").agg(
        F.max("trading_date").alias("trading_date"),
        F.max_by("close_price", "trading_date").alias("last_close_price"),
        F.max_by("volume", "trading_date").alias("last_volume"),
    )


def average_daily_volume(staged: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Mean volume per symbol over dates on or after as_of minus ``days`` calendar days.

    The boundary day is included and there is no upper bound. The date
    predicate reaches the Parquet scan.
    """
    start = days_before(as_of, days)
    return (
        staged.where(F.col("trading_date") >= F.lit(start))
        .groupBy("symbol")
        .agg(F.avg("volume").alias("avg_daily_volume"))
    )


def market_cap_of(close: F.Column, shares: F.Column) -> F.Column:
    """Close x shares as decimal(31,2); NULL when either is NULL."""
    return (close * shares.cast("decimal(20,0)")).cast("decimal(31,2)")


def _valuation(close: F.Column, shares: F.Column, eps: F.Column) -> tuple[F.Column, F.Column]:
    market_cap = market_cap_of(close, shares)
    pe_ratio = F.when(eps > 0, close.cast("double") / eps.cast("double"))
    return market_cap, pe_ratio


def company_valuation(companies: DataFrame, latest: DataFrame) -> DataFrame:
    """Market cap (last close x shares) and P/E (last close / EPS when EPS > 0)."""
    joined = companies.join(latest, "symbol", "inner")
    cap, pe = _valuation(F.col("last_close_price"), F.col("shares_outstanding"), F.col("earnings_per_share"))
    return joined.select("symbol", cap.alias("market_cap"), pe.alias("pe_ratio"))


def price_metrics(staged: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per symbol in one aggregate: newest date, close, volume and recent mean volume."""
    start = days_before(as_of, days)
    return staged.groupBy("symbol").agg(
        F.max_by("close_price", "trading_date").alias("last_close_price"),
        F.avg(F.when(F.col("trading_date") >= F.lit(start), F.col("volume"))).alias("avg_daily_volume"),
    )


def dim_company(
    companies: DataFrame, staged: DataFrame, as_of: datetime, exchange: str = EXCHANGE
) -> DataFrame:
    """The company dimension.

    One row per staged company; a company without prices keeps NULL metrics
    and prices without a company are not output. Market cap and P/E are those
    of :func:`company_valuation`, the last close that of :func:`latest_prices`
    and the mean volume that of :func:`average_daily_volume`. ``exchange`` is
    a constant. EPS is not output.
    """
    stamp = F.lit(as_of)
    metrics = price_metrics(staged, as_of)
    joined = companies.join(metrics, "symbol", "left")
    cap, pe = _valuation(F.col("last_close_price"), F.col("shares_outstanding"), F.col("earnings_per_share"))
    return joined.select(
        "symbol",
        "company_name",
        "sector",
        "industry",
        "country",
        "shares_outstanding",
        "currency",
        F.lit(exchange).alias("exchange"),
        cap.alias("market_cap"),
        pe.alias("pe_ratio"),
        "last_close_price",
        "avg_daily_volume",
        stamp.alias("created_at"),
        stamp.alias("last_updated_at"),
    )


def daily_changes(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Each staged bar of a staged company with its previous close, sector and cap.

    ``prev_close`` is the close of the symbol's previous staged row however
    many days back. The cap is the company's current one (last close x
    shares, as in :func:`dim_company`) on every date, as the sector fact
    defines it. Previous and last close come from one window over the
    symbol's bars, so prices are scanned and shuffled by symbol once.
    """
    w = Window.partitionBy("symbol").orderBy("trading_date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bars = staged.select(
        "symbol",
        "trading_date",
        "close_price",
        "volume",
        F.lag("close_price").over(w).alias("prev_close"),
        F.last("close_price").over(whole).alias("_last_close"),
    )
    joined = bars.join(companies.select("symbol", "sector", "shares_outstanding"), "symbol", "inner")
    cap = market_cap_of(F.col("_last_close"), F.col("shares_outstanding"))
    return joined.select(
        "trading_date", "symbol", "close_price", "volume", "prev_close", "sector", cap.alias("market_cap")
    )


def fact_market_metrics(changes: DataFrame, as_of: datetime, *more: F.Column) -> DataFrame:
    """How each sector did each day.

    Over rows with a previous close, per (trading_date, sector) with the
    sector as written: companies, summed cap, gainers (close above previous),
    losers (below), summed volume and the unweighted mean percent change over
    rows whose previous close is not zero. An unchanged close is neither a
    gainer nor a loser. The cap is today's on every past date.

    ``daily_changes`` has one row per (symbol, date) and one sector per
    symbol, so counting rows counts distinct companies without a distinct
    aggregate; every aggregate here has a map-side partial step, so a sector
    holding a large share of the rows is combined before the shuffle. ``more``
    are further aggregates of the same rows.
    """
    rows = changes.where(F.col("prev_close").isNotNull())
    change_pct = F.when(
        F.col("prev_close") != 0,
        (F.col("close_price") - F.col("prev_close")).cast("double") / F.col("prev_close").cast("double") * 100.0,
    )
    return rows.groupBy("trading_date", "sector").agg(
        F.count("symbol").alias("companies_count"),
        F.sum("market_cap").cast("decimal(38,2)").alias("total_market_cap"),
        F.count_if(F.col("close_price") > F.col("prev_close")).alias("gainers_count"),
        F.count_if(F.col("close_price") < F.col("prev_close")).alias("losers_count"),
        F.sum("volume").alias("total_volume"),
        F.avg(change_pct).alias("avg_price_change_pct"),
        F.lit(as_of).alias("calculated_at"),
        *more,
    )


def sector_days(changes: DataFrame, as_of: datetime) -> DataFrame:
    """The sector fact with ``bars_print``, an order-free checksum of the bars behind each row."""
    bar = F.xxhash64("symbol", "close_price", "prev_close", "volume")
    return fact_market_metrics(changes, as_of, F.sum(bar.cast("decimal(20,0)")).alias("bars_print"))


def changed_sector_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of :func:`sector_days` that are new or rest on other bars than before, with their figures on both sides.

    A new market cap alone is no change: it moves with every close, on all days.
    """
    figures = {"companies": "companies_count", "volume": "total_volume", "change_pct": "avg_price_change_pct"}
    old = before.select(
        F.col("trading_date").alias("_date"),
        F.col("sector").alias("_sector"),
        F.col("bars_print").alias("_print"),
        *[F.col(c).alias(f"{name}_before") for name, c in figures.items()],
    )
    same_day = (F.col("trading_date") == F.col("_date")) & F.col("sector").eqNullSafe(F.col("_sector"))
    pairs = [c for name, column in figures.items() for c in (F.col(f"{name}_before"), F.col(column).alias(f"{name}_after"))]
    change = F.when(F.col("_date").isNull(), "new").otherwise("restated").alias("change")
    other = F.col("_date").isNull() | (F.col("bars_print") != F.col("_print")) | (F.col("companies_count") != F.col("companies_before"))
    return after.join(old, same_day, "left").where(other).select("trading_date", "sector", change, *pairs)


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
AS_OF_SQL = "timestamptz '2024-07-01 18:30:00+00'"

STAGED_PRICES_SQL = """
select distinct symbol, date as trading_date,
  cast(open as decimal(10,2)) open_price, cast(high as decimal(10,2)) high_price,
  cast(low as decimal(10,2)) low_price, cast(close as decimal(10,2)) close_price,
  volume, """ + AS_OF_SQL + """ extracted_at, """ + AS_OF_SQL + """ transformed_at
from stock_prices where close is not null
"""

DIM_COMPANY_SQL = """
with sp as (""" + STAGED_PRICES_SQL + """),
sc as (select * from company_info where company_name is not null),
lp as (select symbol, arg_max(close_price, trading_date) last_close_price from sp group by symbol),
av as (select symbol, avg(volume) avg_daily_volume from sp where trading_date >= date '2024-06-01' group by symbol)
select sc.symbol, sc.company_name, sc.sector, sc.industry, sc.country, sc.shares_outstanding,
  sc.currency, 'NASDAQ' exchange,
  cast(lp.last_close_price * sc.shares_outstanding as decimal(31,2)) market_cap,
  case when cast(sc.earnings_per_share as decimal(10,2)) > 0
       then cast(lp.last_close_price as double) / cast(cast(sc.earnings_per_share as decimal(10,2)) as double) end pe_ratio,
  lp.last_close_price, av.avg_daily_volume, """ + AS_OF_SQL + """ created_at, """ + AS_OF_SQL + """ last_updated_at
from sc left join lp using (symbol) left join av using (symbol)
"""

FACT_MARKET_METRICS_SQL = """
with dim as (""" + DIM_COMPANY_SQL + """),
sp as (""" + STAGED_PRICES_SQL + """),
ch as (
  select sp.trading_date, sp.symbol, sp.close_price, sp.volume,
    lag(sp.close_price) over (partition by sp.symbol order by sp.trading_date) prev_close,
    dim.sector, dim.market_cap
  from sp join dim on sp.symbol = dim.symbol)
select trading_date, sector, count(distinct symbol) companies_count,
  cast(sum(market_cap) as decimal(38,2)) total_market_cap,
  count(*) filter (where close_price > prev_close) gainers_count,
  count(*) filter (where close_price < prev_close) losers_count,
  cast(sum(volume) as bigint) total_volume,
  avg(case when prev_close <> 0 then cast(close_price - prev_close as double) / cast(prev_close as double) * 100 end)
    avg_price_change_pct, """ + AS_OF_SQL + """ calculated_at
from ch where prev_close is not null
group by trading_date, sector
"""

STAGED_COMPANIES_SQL = """
select symbol, company_name, sector, industry, country, shares_outstanding, currency,
  cast(earnings_per_share as decimal(10,2)) earnings_per_share, """ + AS_OF_SQL + """ created_at,
  """ + AS_OF_SQL + """ updated_at
from company_info where company_name is not null
"""

LATEST_PRICES_SQL = """
with sp as (""" + STAGED_PRICES_SQL + """)
select symbol, max(trading_date) trading_date, arg_max(close_price, trading_date) last_close_price,
  arg_max(volume, trading_date) last_volume
from sp group by symbol
"""

AVERAGE_DAILY_VOLUME_SQL = """
with sp as (""" + STAGED_PRICES_SQL + """)
select symbol, avg(volume) avg_daily_volume from sp where trading_date >= date '2024-06-01' group by symbol
"""

COMPANY_VALUATION_SQL = """
with d as (""" + DIM_COMPANY_SQL + """)
select symbol, market_cap, pe_ratio from d where last_close_price is not null
"""

DAILY_CHANGES_SQL = """
with dim as (""" + DIM_COMPANY_SQL + """),
sp as (""" + STAGED_PRICES_SQL + """)
select sp.trading_date, sp.symbol, sp.close_price, sp.volume,
  lag(sp.close_price) over (partition by sp.symbol order by sp.trading_date) prev_close,
  dim.sector, dim.market_cap
from sp join dim on sp.symbol = dim.symbol
"""
