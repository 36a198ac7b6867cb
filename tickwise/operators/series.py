"""Per-symbol daily series: returns, moving averages, recent bars and resampling.

Every window is ``Window.partitionBy("symbol").orderBy(date)``: one hash
shuffle by symbol, after which all of a symbol's bars sit in one task. A
symbol holds at most one bar per calendar day, so these groups stay bounded
however large the table grows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def by_symbol(order: str = "trading_date") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def trailing(n: int, order: str = "trading_date") -> Window:
    """The current row and up to ``n - 1`` earlier rows of the same symbol."""
    return by_symbol(order).rowsBetween(-(n - 1), 0)


def rolling_mean(c: str | Column, w: Window, decimals: int | None = 2) -> Column:
    """Mean over a window frame, exact for prices with ``decimals`` places.

    Prices are stored to the cent, so each value is summed as a whole number
    of cents (a bigint, exact) and divided once by 100 x count: the mean is
    correctly rounded, and a window of equal values has exactly that value
    as its mean, which keeps ties (a close equal to its average) ties. With
    ``decimals=None`` the values are averaged as doubles.
    """
    x = F.col(c) if isinstance(c, str) else c
    if decimals is None:
        return F.avg(x).over(w)
    scale = 10**decimals
    units = F.round(x * F.lit(scale)).cast("bigint")
    return F.try_divide(F.sum(units).over(w).cast("double"), F.count(x).over(w) * F.lit(scale))


def percent_change(now: Column, before: Column) -> Column:
    """(now - before) / before x 100 as a double; NULL when before is NULL or 0."""
    return F.when(before != 0, (now - before).cast("double") / before.cast("double") * 100.0)


def daily_returns(staged: DataFrame) -> DataFrame:
    """Percent change from the symbol's previous close, with close and volume."""
    prev = F.lag("close_price").over(by_symbol())
    return staged.select(
        "symbol", "trading_date", "close_price", "volume", prev.alias("prev_close")
    ).withColumn("daily_return_pct", percent_change(F.col("close_price"), F.col("prev_close")))


def close_series(staged: DataFrame) -> DataFrame:
    """Closes of all symbols, newest date first, then symbol; a distributed range sort."""
    return staged.select("trading_date", "symbol", "close_price").orderBy(
        F.col("trading_date").desc(), F.col("symbol").asc()
    )


def moving_average(staged: DataFrame, n: int = 20) -> DataFrame:
    """``ma_<n>``: mean close over up to ``n`` rows; the first rows average what exists."""
    return staged.select(
        "symbol",
        "trading_date",
        "close_price",
        rolling_mean("close_price", trailing(n)).alias(f"ma_{n}"),
    )


def moving_average_volume(staged: DataFrame, n: int = 20) -> DataFrame:
    """``avg_volume_<n>d``: mean of non-NULL volumes over up to ``n`` rows."""
    w = trailing(n)
    # NULL, not an error, when every volume in the frame is NULL.
    mean = F.try_divide(F.sum("volume").over(w).cast("double"), F.count("volume").over(w))
    return staged.select("symbol", "trading_date", "volume", mean.alias(f"avg_volume_{n}d"))


def recent_prices(staged: DataFrame, n: int = 180, symbols=None) -> DataFrame:
    """Each symbol's newest ``n`` bars, oldest first within a symbol.

    A rank filter over the symbol window (planned as a per-group limit); the
    result stays partitioned by symbol and is sorted inside each partition,
    so no second shuffle is needed for the order. ``symbols`` restricts the
    symbols (the filter reaches the scan).
    """
    if symbols is not None:
        staged = staged.where(F.col("symbol").isin(list(symbols)))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trading_date").desc()))
    return (
        staged.withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .select("symbol", "trading_date", "open_price", "high_price", "low_price", "close_price", "volume")
        .sortWithinPartitions("symbol", "trading_date")
    )


def lookback_start(as_of: datetime, days: int):
    """First date kept by a look-back of ``days`` compared as a time.

    A date counts as its midnight, and must be later than as_of minus
    ``days``; so the day of that instant is always excluded.
    """
    return (as_of - timedelta(days=days)).date() + timedelta(days=1)


def market_data(staged: DataFrame, companies: DataFrame, as_of: datetime, days: int = 180, symbols=None) -> DataFrame:
    """The technical page's bars: the last ``days`` of bars with sector, industry and cap.

    ``companies`` are the staged companies. A symbol appears only when it has
    bars in the look-back, and then its newest bar is among them, so the cap
    (newest close x shares, as in the company dimension) comes from a window
    over those bars without reading the older history. Prices become
    doubles and ``adjusted_close`` copies the close. A symbol's rows lie in one
    partition, ordered by date.
    """
    bars = staged.where(F.col("trading_date") >= F.lit(lookback_start(as_of, days)))
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    whole = Window.partitionBy("symbol").orderBy("trading_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bars = bars.withColumn("_last_close", F.last("close_price").over(whole))
    cap = (F.col("_last_close") * F.col("shares_outstanding").cast("decimal(20,0)")).cast("decimal(31,2)")
    return (
        bars.join(companies.select("symbol", "sector", "industry", "shares_outstanding"), "symbol", "inner")
        .select(
            "symbol",
            F.col("trading_date").alias("date"),
            F.col("open_price").cast("double").alias("open"),
            F.col("high_price").cast("double").alias("high"),
            F.col("low_price").cast("double").alias("low"),
            F.col("close_price").cast("double").alias("close"),
            F.col("close_price").cast("double").alias("adjusted_close"),
            "volume",
            "sector",
            "industry",
            cap.alias("market_cap"),
        )
        .sortWithinPartitions("symbol", "date")
    )


def resample_bars(staged: DataFrame, grains=("week", "month")) -> DataFrame:
    """Weekly (Monday-based) and monthly OHLCV bars per symbol.

    Each daily bar is tagged with every requested grain's period start and
    all grains are aggregated in one pass; open and close are the bars of the
    period's first and last date.
    """
    periods = F.array(
        *[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "trading_date").cast("date").alias("period_start")) for g in grains]
    )
    tagged = staged.select("*", F.inline(periods))
    return tagged.groupBy("symbol", "grain", "period_start").agg(
        F.min_by("open_price", "trading_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trading_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def limit_history(raw: DataFrame, output_size: str = "compact", compact_points: int = 100) -> DataFrame:
    """The API's output size applied at ingest: ``compact`` keeps each symbol's
    newest ``compact_points`` distinct raw rows, ``full`` keeps all."""
    rows = raw.dropDuplicates(["symbol", "date"])
    if output_size == "full":
        return rows
    if output_size != "compact":
        raise ValueError(f"output_size must be 'compact' or 'full', not {output_size!r}")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= compact_points).drop("_rank")


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
_STAGED = """
with sp as (
  select distinct symbol, date as trading_date,
    cast(open as decimal(10,2)) open_price, cast(high as decimal(10,2)) high_price,
    cast(low as decimal(10,2)) low_price, cast(close as decimal(10,2)) close_price, volume
  from stock_prices where close is not null)
"""

DAILY_RETURNS_SQL = _STAGED + """
select symbol, trading_date, close_price, volume, prev_close,
  case when prev_close <> 0 then cast(close_price - prev_close as double) / cast(prev_close as double) * 100 end
    daily_return_pct
from (select *, lag(close_price) over (partition by symbol order by trading_date) prev_close from sp)
"""

CLOSE_SERIES_SQL = _STAGED + """
select trading_date, symbol, close_price from sp order by trading_date desc, symbol
"""

MOVING_AVERAGE_SQL = _STAGED + """
select symbol, trading_date, close_price,
  avg(cast(close_price as double)) over (partition by symbol order by trading_date
    rows between 19 preceding and current row) ma_20
from sp
"""

MOVING_AVERAGE_VOLUME_SQL = _STAGED + """
select symbol, trading_date, volume,
  avg(volume) over (partition by symbol order by trading_date rows between 19 preceding and current row)
    avg_volume_20d
from sp
"""

RECENT_PRICES_SQL = _STAGED + """
select symbol, trading_date, open_price, high_price, low_price, close_price, volume
from (select *, row_number() over (partition by symbol order by trading_date desc) rn from sp)
where rn <= 180
"""

RESAMPLE_BARS_SQL = _STAGED + """,
tagged as (
  select *, 'week' grain, cast(date_trunc('week', trading_date) as date) period_start from sp
  union all
  select *, 'month' grain, cast(date_trunc('month', trading_date) as date) period_start from sp)
select symbol, grain, period_start, arg_min_null(open_price, trading_date) open_price, max(high_price) high_price,
  min(low_price) low_price, arg_max(close_price, trading_date) close_price, cast(sum(volume) as bigint) volume,
  count(*) bar_count
from tagged group by symbol, grain, period_start
"""

LIMIT_HISTORY_SQL = """
select symbol, date, open, high, low, close, volume, created_at
from (select *, row_number() over (partition by symbol order by date desc) rn
      from (select distinct * from stock_prices))
where rn <= 100
"""


def _market_data_sql():
    from tickwise.operators.marts import DIM_COMPANY_SQL, STAGED_PRICES_SQL

    return (
        """
with sp as (""" + STAGED_PRICES_SQL + """), d as (""" + DIM_COMPANY_SQL + """)
select sp.symbol, sp.trading_date date, cast(open_price as double) open, cast(high_price as double) high,
  cast(low_price as double) low, cast(close_price as double) close, cast(close_price as double) adjusted_close,
  volume, d.sector, d.industry, d.market_cap
from sp join d on sp.symbol = d.symbol
where sp.trading_date > timestamptz '2024-07-01 18:30:00+00' - interval 180 day
order by sp.symbol, sp.trading_date
"""
    )


MARKET_DATA_SQL = _market_data_sql()
