"""Indicators from a bar's range and volume: average true range, stochastic oscillator, on-balance volume."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.series import by_symbol, trailing

# The grouped-map function travels to executors by value, as in the indicators module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def range_volume_indicators(staged: DataFrame, n: int = 14, smooth: int = 3) -> DataFrame:
    """``atr_<n>``, ``stoch_k``, ``stoch_d`` and ``obv`` for every staged bar.

    The true range is the greatest of the day's range and the distances of its
    high and low from the previous close, missing ones left out. Its average
    is recursive (weight 1/n; a missing range keeps it) and NULL for the first
    n - 1 rows, like ``stoch_k``: where the close lies between the least low
    and the greatest high of ``n`` rows, in percent, NULL where these are
    equal. ``stoch_d`` is its mean over ``smooth`` rows that all have one.
    ``obv`` adds a day's volume when the close rose and subtracts it when it fell.
    """
    before = F.lag("close_price").over(by_symbol())
    frame = trailing(n)
    low, high = F.min("low_price").over(frame), F.max("high_price").over(frame)
    bars = staged.select(
        "symbol",
        "trading_date",
        F.greatest(
            F.col("high_price") - F.col("low_price"), F.abs(F.col("high_price") - before), F.abs(F.col("low_price") - before)
        ).cast("double").alias("true_range"),
        F.when(
            (F.row_number().over(by_symbol()) >= n) & (high != low),
            100.0 * (F.col("close_price") - low).cast("double") / (high - low).cast("double"),
        ).alias("stoch_k"),
        F.coalesce(F.signum(F.col("close_price") - before).cast("bigint") * F.col("volume"), F.lit(0)).alias("flow"),
    )
    last = trailing(smooth)
    measured = bars.select(
        "symbol",
        "trading_date",
        "true_range",
        "stoch_k",
        F.when(F.count("stoch_k").over(last) == smooth, F.avg("stoch_k").over(last)).alias("stoch_d"),
        F.sum("flow").over(by_symbol()).alias("obv"),
    )

    def average_range(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("trading_date")
        average = bars.pop("true_range").astype("float64").ewm(alpha=1 / n, adjust=False, ignore_na=True).mean()
        average.iloc[: n - 1] = float("nan")
        bars.insert(2, f"atr_{n}", average)
        return bars

    return measured.groupBy("symbol").applyInPandas(
        average_range,
        f"symbol string, trading_date date, atr_{n} double, stoch_k double, stoch_d double, obv bigint",
    )
