"""Cross-sectional analytics over daily bars: breadth, return distributions and
co-movement with the sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.marts import DIM_COMPANY_SQL, STAGED_PRICES_SQL

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def sector_breadth(ind: DataFrame, dim: DataFrame, n: int = 20) -> DataFrame:
    """Per (trading_date, sector): companies with an SMA, how many close above it, and the share.

    ``ind`` holds per-symbol bars with ``close`` and ``sma_<n>``; ``dim``
    gives each company's sector (the staged companies or the dimension).
    """
    rows = ind.where(F.col(f"sma_{n}").isNotNull()).join(dim.select("symbol", "sector"), "symbol", "inner")
    return (
        rows.groupBy("trading_date", "sector")
        .agg(F.count(F.lit(1)).alias("companies"), F.count_if(F.col("close") > F.col(f"sma_{n}")).alias("above"))
        .withColumn("breadth", F.col("above") / F.col("companies"))
    )


def return_distribution(returns: DataFrame, dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics of daily percent returns per sector.

    Count and mean are exact; the 5th, 25th, 50th, 75th and 95th
    percentiles come from a mergeable quantile sketch whose rank error is at
    most n / ``accuracy``.
    """
    rows = returns.where(F.col("daily_return_pct").isNotNull()).join(dim.select("symbol", "sector"), "symbol", "inner")
    pct = F.percentile_approx("daily_return_pct", list(QUANTILES), accuracy)
    return rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"), F.avg("daily_return_pct").alias("mean"), pct.alias("_p")
    ).select(
        "sector",
        "n",
        "mean",
        *[F.col("_p")[i].alias(name) for i, name in enumerate(("p05", "p25", "p50", "p75", "p95"))],
    )


def sector_correlation(returns: DataFrame, dim: DataFrame, min_common: int = 60) -> DataFrame:
    """Per company, the Pearson correlation of its daily returns with its sector's.

    The sector's return on a date is the mean over the sector's other
    companies that have one; dates without another company do not count.
    This is linear in the bars: sums by (sector, date), from which each
    company's own return is taken off, and one aggregate per symbol. Companies
    with fewer than ``min_common`` dates, or a constant series on either side,
    are omitted.
    """
    rows = (
        returns.where(F.col("daily_return_pct").isNotNull())
        .join(dim.where(F.col("sector").isNotNull()).select("symbol", "sector"), "symbol", "inner")
        .select("symbol", "sector", "trading_date", F.col("daily_return_pct").alias("r"))
    )
    days = rows.groupBy("sector", "trading_date").agg(F.sum("r").alias("day_r"), F.count(F.lit(1)).alias("sector_n"))
    paired = (
        rows.join(days.where("sector_n > 1"), ["sector", "trading_date"])
        .withColumn("sector_r", (F.col("day_r") - F.col("r")) / (F.col("sector_n") - 1))
    )
    stats = paired.groupBy("sector", "symbol").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.corr("r", "sector_r").alias("correlation"),
        F.stddev_pop("r").alias("_sd_a"),
        F.stddev_pop("sector_r").alias("_sd_b"),
        F.avg("sector_n").alias("avg_peers"),
    )
    return stats.where(
        (F.col("n_common") >= min_common) & (F.col("_sd_a") > 0) & (F.col("_sd_b") > 0)
    ).select("sector", "symbol", "n_common", "correlation", "avg_peers")




# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
_DIM, _SP = DIM_COMPANY_SQL, STAGED_PRICES_SQL

SECTOR_BREADTH_SQL = """
with sp as (""" + _SP + """),
s as (select symbol, trading_date, cast(close_price as double) close,
        case when count(*) over w = 20 then avg(cast(close_price as double)) over w end sma_20
      from sp window w as (partition by symbol order by trading_date rows between 19 preceding and current row)),
d as (""" + _DIM + """)
select trading_date, d.sector, count(*) companies, count(*) filter (where close > sma_20) above,
  count(*) filter (where close > sma_20) / count(*) breadth
from s join d using (symbol) where sma_20 is not null group by trading_date, d.sector
"""

SECTOR_RETURNS_SQL = """
with sp as (""" + _SP + """),
r as (select symbol, case when lag(close_price) over w <> 0 then
        cast(close_price - lag(close_price) over w as double) / cast(lag(close_price) over w as double) * 100 end ret
      from sp window w as (partition by symbol order by trading_date)),
d as (""" + _DIM + """)
select d.sector, ret from r join d using (symbol) where ret is not null
"""
