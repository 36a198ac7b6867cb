"""How companies and signals performed: returns against the sector, and price moves after a signal."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import days_before
from tickwise.operators.series import by_symbol, percent_change
from tickwise.operators.signals import band_label, rsi_label, trend_label

LOOKBACK_DAYS = (30, 90, 180, 365)
HORIZONS = (5, 20)
#: Name under which the mean change over all rows travels with the signals.
EVERY_ROW = "every row"


def lookback_returns(staged: DataFrame, as_of: datetime, lookbacks: Sequence[int] = LOOKBACK_DAYS) -> DataFrame:
    """Each symbol's percent return since ``as_of`` minus each number of days.

    The start is the newest close on or before that day, the end the newest
    close of all; closes that are not above 0 do not count. A symbol needs a
    close on both sides. All look-backs come from one aggregate per symbol.
    """
    closes = staged.where("close_price > 0")
    starts = []
    for days in lookbacks:
        before = F.col("trading_date") <= F.lit(days_before(as_of, days))
        starts.append(F.max_by("close_price", F.when(before, F.col("trading_date"))).alias(f"start_{days}"))
    ends = closes.groupBy("symbol").agg(
        F.max("trading_date").alias("end_date"), F.max_by("close_price", "trading_date").alias("end_close"), *starts
    )
    spans = F.array(
        *[
            F.struct(
                F.lit(days).alias("days"),
                F.lit(days_before(as_of, days)).alias("start_date"),
                F.col(f"start_{days}").alias("start_close"),
            )
            for days in lookbacks
        ]
    )
    return (
        ends.select("symbol", "end_date", "end_close", F.inline(spans))
        .where(F.col("start_close").isNotNull() & (F.col("end_date") > F.col("start_date")))
        .select("symbol", "days", "start_close", "end_close", percent_change(F.col("end_close"), F.col("start_close")).alias("return_pct"))
    )


def performance_comparison(
    staged: DataFrame, companies: DataFrame, as_of: datetime, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Each company's return over the look-backs, its sector's mean and its rank in the sector.

    Companies without a sector form a sector of their own. Equal returns share
    a rank. Returns are ranked inside slots of one percentage point and each
    slot adds the companies of the slots above it, so no task sorts a whole sector.
    """
    returns = lookback_returns(staged, as_of, lookbacks).join(companies.select("symbol", "sector"), "symbol")
    returns = returns.withColumn("slot", F.floor("return_pct"))
    group = ["days", "sector"]
    above = Window.partitionBy(*group).orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    slots = (
        returns.groupBy(*group, "slot")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("return_pct").alias("total"))
        .select(
            F.col("days").alias("slot_days"),
            F.col("sector").alias("slot_sector"),
            F.col("slot").alias("slot_no"),
            F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
            (F.sum("total").over(whole) / F.sum("n").over(whole)).alias("sector_return_pct"),
        )
    )
    same_slot = (
        (F.col("days") == F.col("slot_days"))
        & F.col("sector").eqNullSafe(F.col("slot_sector"))
        & (F.col("slot") == F.col("slot_no"))
    )
    in_slot = F.rank().over(Window.partitionBy(*group, "slot").orderBy(F.col("return_pct").desc()))
    return returns.withColumn("in_slot", in_slot).join(slots, same_slot).select(
        "symbol",
        "days",
        "sector",
        "start_close",
        "end_close",
        "return_pct",
        "sector_return_pct",
        (F.col("return_pct") - F.col("sector_return_pct")).alias("excess_pct"),
        (F.col("n_above") + F.col("in_slot")).cast("int").alias("sector_rank"),
    )


def with_changes_ahead(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Adds ``row`` (from 1) and ``change_<h>``: the percent change to the close ``h`` rows later.

    A change is NULL where that row does not exist or either close is not above 0.
    """
    row = F.row_number().over(by_symbol())
    changes = []
    for h in horizons:
        later = F.lead("close", h).over(by_symbol())
        changes.append(F.when((F.col("close") > 0) & (later > 0), percent_change(later, F.col("close"))).alias(f"change_{h}"))
    return bars.select("*", row.alias("row"), *changes)


def signal_outcomes(ind: DataFrame, n: int = 20, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """How prices moved after each signal appeared, next to how they moved in general.

    ``ind`` has per-symbol bars with :func:`with_changes_ahead`, ``sma_<n>``,
    the Bollinger bands, ``rsi`` and all of these of the previous bar, prefixed
    ``prev_``. A signal appears on a row from the ``n``-th on that has it while
    the row before has not. One row per signal and horizon with a change.
    """

    def labels(prefix: str) -> list[Column]:
        c = lambda name: F.col(prefix + name)
        return [
            rsi_label(c("rsi")),
            trend_label(c("close"), c(f"sma_{n}")),
            band_label(c("close"), c("bb_upper"), c("bb_lower")),
        ]

    appeared = [
        F.when((now != "neutral") & ((F.col("row") == n) | ~now.eqNullSafe(before)), now)
        for now, before in zip(labels(""), labels("prev_"))
    ]
    changes = [f"change_{h}" for h in horizons]
    events = ind.where(F.col("row") >= n).select(F.explode(F.array(F.lit(EVERY_ROW), *appeared)).alias("signal"), *changes)
    figures = events.where(F.col("signal").isNotNull()).groupBy("signal").agg(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                F.count(f"change_{h}").alias("events"),
                F.avg(f"change_{h}").alias("mean_change_pct"),
                F.count_if(F.col(f"change_{h}") > 0).alias("rises"),
            ).alias(f"after_{h}")
            for h in horizons
        ]
    )
    rows = figures.select("signal", F.inline(F.array(*[f"after_{h}" for h in horizons])))
    # One row per signal and horizon is left by now.
    baseline = F.max(F.when(F.col("signal") == EVERY_ROW, F.col("mean_change_pct"))).over(Window.partitionBy("horizon"))
    return (
        rows.withColumn("baseline_pct", baseline)
        .where((F.col("signal") != EVERY_ROW) & (F.col("events") > 0))
        .select("signal", "horizon", "events", "mean_change_pct", (F.col("rises") / F.col("events")).alias("hit_rate"), "baseline_pct")
    )


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
PERFORMANCE_COMPARISON_SQL = """
with closes as (
  select distinct symbol, date, cast(close as decimal(10,2)) c, sector
  from stock_prices join company_info using (symbol)
  where company_name is not null and cast(close as decimal(10,2)) > 0),
spans as (select unnest([30, 90, 180, 365]) as days),
r as (
  select symbol, days, any_value(sector) sector,
    arg_max(c, date) filter (where date <= date '2024-07-01' - days) start_close, arg_max(c, date) end_close
  from closes, spans group by symbol, days
  having start_close is not null and max(date) > date '2024-07-01' - days),
p as (select *, cast(end_close - start_close as double) / cast(start_close as double) * 100 return_pct from r)
select symbol, days, sector, start_close, end_close, return_pct,
  avg(return_pct) over (partition by days, sector) sector_return_pct,
  return_pct - avg(return_pct) over (partition by days, sector) excess_pct,
  cast(rank() over (partition by days, sector order by return_pct desc) as integer) sector_rank
from p
"""
