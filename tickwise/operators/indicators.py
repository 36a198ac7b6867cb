"""Technical indicators over daily bars, for every symbol at once.

Input bars have ``symbol``, ``trading_date`` and ``close`` (double), and for
:func:`technical_indicators` also open, high, low and volume. Rows count from
1 within a symbol in date order; ``n`` is the window or span.

- SMA and Bollinger bands have a finite frame and run JVM-side as window
  aggregates over ``rowsBetween(-(n-1), 0)``.
- EMA, RSI and MACD are recursive, which no finite frame expresses. They run
  in one ``groupBy("symbol").applyInPandas`` pass that sorts a symbol's bars
  and applies the recursion. A symbol has at most one bar per day, so a
  group is bounded by its history; the pass follows the window's shuffle by
  symbol and adds none of its own.

Warm-up rows are NULL (never NaN, which compares greater than any number).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.operators.series import rolling_mean

# The grouped-map functions of this module travel to executors by value, so
# Python workers need numpy and pandas but not an installed copy of tickwise.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OHLCV = ("open", "high", "low", "close", "volume")
RECURSIVE = ("ema", "rsi", "macd")
ALL_INDICATORS = ("sma", "ema", "bollinger", "rsi", "macd")
DEFAULT_INDICATORS = ("sma", "ema")


def indicator_bars(staged: DataFrame) -> DataFrame:
    """Staged prices as indicator input: OHLC as doubles, volume, by symbol and date."""
    return staged.select(
        "symbol",
        "trading_date",
        F.col("open_price").cast("double").alias("open"),
        F.col("high_price").cast("double").alias("high"),
        F.col("low_price").cast("double").alias("low"),
        F.col("close_price").cast("double").alias("close"),
        "volume",
    )


def _frame(n: int) -> Window:
    return Window.partitionBy("symbol").orderBy("trading_date").rowsBetween(-(n - 1), 0)


def sma(bars: DataFrame, n: int = 20, price: str = "close", decimals: int | None = 2) -> DataFrame:
    """Adds ``sma_<n>``: mean of the last ``n`` rows, NULL until the window is full.

    ``decimals`` is the number of places prices are stored to (see
    :func:`~tickwise.operators.series.rolling_mean`).
    """
    w = _frame(n)
    full = F.count(price).over(w) == n
    return bars.withColumn(f"sma_{n}", F.when(full, rolling_mean(price, w, decimals)))


def bollinger_bands(
    bars: DataFrame, n: int = 20, k: float = 2.0, price: str = "close", decimals: int | None = 2
) -> DataFrame:
    """Adds ``bb_middle`` (the SMA) and ``bb_upper``/``bb_lower`` at ``k``
    population standard deviations either side; NULL until the window is full."""
    w = _frame(n)
    full = F.count(price).over(w) == n
    middle = F.when(full, rolling_mean(price, w, decimals))
    sd = F.when(full, F.stddev_pop(price).over(w))
    return (
        bars.withColumn("bb_middle", middle)
        .withColumn("_bb_sd", sd)
        .withColumn("bb_upper", F.col("bb_middle") + F.lit(k) * F.col("_bb_sd"))
        .withColumn("bb_lower", F.col("bb_middle") - F.lit(k) * F.col("_bb_sd"))
        .drop("_bb_sd")
    )


def smooth(values: np.ndarray, alpha: float) -> np.ndarray:
    """e[0] = x[0]; e[i] = (1 - alpha) * e[i-1] + alpha * x[i].

    pandas' ``ewm(adjust=False)`` runs this recursion in compiled code; the
    inputs here never hold NaN, where the two would differ.
    """
    if len(values) == 0:
        return np.empty(0, dtype="float64")
    return pd.Series(values, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def ema_values(x: np.ndarray, span: int) -> np.ndarray:
    """EMA seeded with the first value, reported from row ``span``."""
    out = smooth(x, 2.0 / (span + 1))
    out[: span - 1] = np.nan
    return out


def rsi_values(x: np.ndarray, n: int) -> np.ndarray:
    """RSI with gains and losses smoothed at alpha 1/n; 100 when the loss is 0."""
    d = np.diff(x, prepend=x[:1]) if len(x) else x
    gain = np.where(d > 0, d, 0.0)
    loss = np.where(d < 0, -d, 0.0)
    g = smooth(gain, 1.0 / n)
    lo = smooth(loss, 1.0 / n)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(lo == 0, 100.0, 100.0 - 100.0 / (1.0 + g / lo))
    out[: n - 1] = np.nan
    return out


def macd_values(x: np.ndarray, fast: int, slow: int, signal: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MACD line (EMA fast - EMA slow, from row ``slow``), its signal (EMA
    ``signal`` seeded at row ``slow``, reported from row slow + signal - 1)
    and the histogram."""
    line = smooth(x, 2.0 / (fast + 1)) - smooth(x, 2.0 / (slow + 1))
    line[: slow - 1] = np.nan
    sig = np.full(len(x), np.nan)
    if len(x) >= slow:
        sig[slow - 1 :] = smooth(line[slow - 1 :], 2.0 / (signal + 1))
        sig[: slow + signal - 2] = np.nan
    return line, sig, line - sig


def _recursive_pass(
    bars: DataFrame,
    wanted: set[str],
    ema_span: int,
    rsi_n: int,
    macd_spans: tuple[int, int, int],
    price: str,
    newest_only: bool = False,
    previous: bool = False,
) -> DataFrame:
    new_cols: list[str] = []
    if "ema" in wanted:
        new_cols.append(f"ema_{ema_span}")
    if "rsi" in wanted:
        new_cols += ["rsi", "prev_rsi"] if previous else ["rsi"]
    if "macd" in wanted:
        new_cols += ["macd", "macd_signal", "macd_hist"]
    schema = StructType(list(bars.schema.fields) + [StructField(c, DoubleType(), True) for c in new_cols])
    order = "trading_date"

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = pdf[price].to_numpy(dtype="float64")
        if "ema" in wanted:
            pdf[f"ema_{ema_span}"] = ema_values(x, ema_span)
        if "rsi" in wanted:
            pdf["rsi"] = rsi_values(x, rsi_n)
            if previous:
                pdf["prev_rsi"] = pdf["rsi"].shift(1)
        if "macd" in wanted:
            line, sig, hist = macd_values(x, *macd_spans)
            pdf["macd"], pdf["macd_signal"], pdf["macd_hist"] = line, sig, hist
        return pdf.tail(1) if newest_only else pdf

    return bars.groupBy("symbol").applyInPandas(per_symbol, schema)


def ema(bars: DataFrame, n: int = 20, price: str = "close") -> DataFrame:
    """Adds ``ema_<n>``: a = 2/(n+1), seeded with the first close; NULL for rows 1 to n-1."""
    return _recursive_pass(bars, {"ema"}, n, 14, (12, 26, 9), price)


def rsi(
    bars: DataFrame, n: int = 14, price: str = "close", newest_only: bool = False, previous: bool = False
) -> DataFrame:
    """Adds ``rsi``: relative strength index at alpha 1/n; NULL for rows 1 to n-1.

    With ``newest_only`` just each symbol's newest bar is returned; with
    ``previous`` the index of the bar before is added as ``prev_rsi``.
    """
    return _recursive_pass(bars, {"rsi"}, 20, n, (12, 26, 9), price, newest_only, previous)


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, price: str = "close") -> DataFrame:
    """Adds ``macd``, ``macd_signal`` and ``macd_hist``."""
    return _recursive_pass(bars, {"macd"}, 20, 14, (fast, slow, signal), price)


def technical_indicators(
    bars: DataFrame,
    indicators: Iterable[str] | None = None,
    n: int = 20,
    k: float = 2.0,
    rsi_n: int = 14,
    macd_spans: tuple[int, int, int] = (12, 26, 9),
) -> DataFrame:
    """Adds a chosen set of indicators to every bar.

    ``indicators`` names any of sma, ema, bollinger, rsi and macd; ``all``
    means all five, unknown names are ignored and the default is sma and ema.
    A missing OHLCV column raises ``ValueError``. The recursive ones share a
    single grouped pass, which is skipped when none is asked for.
    """
    missing = [c for c in OHLCV if c not in bars.columns]
    if missing:
        raise ValueError(f"bars lack the columns {missing}")
    names = {str(i).lower() for i in (indicators if indicators is not None else DEFAULT_INDICATORS)}
    if "all" in names:
        names = set(ALL_INDICATORS)
    out = bars
    if "sma" in names:
        out = sma(out, n)
    if "bollinger" in names:
        out = bollinger_bands(out, n, k)
    wanted = names & set(RECURSIVE)
    if wanted:
        out = _recursive_pass(out, wanted, n, rsi_n, macd_spans, "close")
    return out


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
_CLOSES_SQL = """
with sp as (select distinct symbol, date trading_date, cast(cast(close as decimal(10,2)) as double) close
            from stock_prices where close is not null)
"""

SMA_SQL = _CLOSES_SQL + """
select symbol, trading_date, close,
  case when count(*) over w = 20 then avg(close) over w end sma_20
from sp window w as (partition by symbol order by trading_date rows between 19 preceding and current row)
"""

BOLLINGER_BANDS_SQL = _CLOSES_SQL + """
select symbol, trading_date, close, bb_middle, bb_middle + 2 * sd bb_upper, bb_middle - 2 * sd bb_lower
from (select *, case when count(*) over w = 20 then avg(close) over w end bb_middle,
        case when count(*) over w = 20 then stddev_pop(close) over w end sd
      from sp window w as (partition by symbol order by trading_date rows between 19 preceding and current row))
"""
