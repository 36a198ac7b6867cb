"""Per-symbol indicator state kept over a stream of daily bars.

Instead of recomputing indicators over the whole history whenever bars
arrive, each symbol keeps a small state: the last applied date and close,
counts of applied and skipped bars, the running EMA and the last ``n``
closes. Bars arrive in load order (created_at, then trading date); a bar
dated after the symbol's last applied one is applied, an older one is
skipped and left to a batch rerun. Bars without a load time come last in
their micro-batch. Copies of a delivered bar do not count again, for which the
state keeps one bit for each calendar day: about 1.4 KB for 30 years.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwise.schemas import STOCK_PRICES

# The state function travels to executors by value; workers need pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N = 20
OUTPUT = (
    "symbol string, last_date date, last_close double, bar_count bigint, skipped_count bigint, "
    "sma_20 double, ema_20 double"
)
STATE = (
    "last_date date, last_close double, bar_count bigint, skipped_count bigint, ema double, "
    "window string, first_day int, seen binary"
)


class DaySet:
    """A set of calendar days, one bit each, counted from the earliest one."""

    def __init__(self, first: int | None = None, days: bytes = b""):
        self.first = first
        self.bits = int.from_bytes(days, "little")

    def add(self, day: int) -> bool:
        """Add a day (its ordinal); false if it was there before."""
        if self.first is None:
            self.first = day
        if day < self.first:
            self.bits <<= self.first - day
            self.first = day
        new = not self.bits >> (day - self.first) & 1
        self.bits |= 1 << (day - self.first)
        return new

    def to_bytes(self) -> bytes:
        return self.bits.to_bytes((self.bits.bit_length() + 7) // 8, "little")


def update_symbol(key, batches, state):
    """Apply one micro-batch of a symbol's bars to its state and emit the new figures."""
    if state.exists:
        last_date, last_close, count, skipped, ema, window, first_day, days = state.get
        closes = [float(x) for x in window.split(",")] if window else []
        seen = DaySet(first_day, days)
    else:
        last_date, last_close, count, skipped, ema = None, None, 0, 0, None
        closes, seen = [], DaySet()
    alpha = 2.0 / (N + 1)
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values(["created_at", "trading_date"], kind="mergesort", na_position="last")
    for day, close in zip(rows["trading_date"], rows["close"]):
        if not seen.add(day.toordinal()):
            continue
        if last_date is not None and day <= last_date:
            skipped += 1
            continue
        close = float(close)
        ema = close if count == 0 else (1 - alpha) * ema + alpha * close
        count += 1
        last_date, last_close = day, close
        closes = (closes + [close])[-N:]
    state.update(
        (
            last_date,
            last_close,
            count,
            skipped,
            ema,
            ",".join(repr(c) for c in closes),
            seen.first,
            seen.to_bytes(),
        )
    )
    sma = math.fsum(closes) / N if len(closes) == N else None
    yield pd.DataFrame(
        {
            "symbol": [key[0]],
            "last_date": [last_date],
            "last_close": [last_close],
            "bar_count": [count],
            "skipped_count": [skipped],
            "sma_20": [sma],
            "ema_20": [ema if count >= N else None],
        }
    )


def staged_bar_stream(raw_stream: DataFrame) -> DataFrame:
    """Staged bars of a raw price stream: rows with a close, close as a double of cents."""
    return raw_stream.where(F.col("close").isNotNull()).select(
        "symbol",
        F.col("date").alias("trading_date"),
        F.col("close").try_cast("decimal(10,2)").cast("double").alias("close"),
        "created_at",
    )


def indicator_updates(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").applyInPandasWithState(
        update_symbol, OUTPUT, STATE, "update", GroupStateTimeout.NoTimeout
    )


class IndicatorStream:
    """Sink of the indicator stream: every update, tagged with its micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.sink = f"{folder}/updates"

    def write(self, batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(self.sink)

    def current(self) -> DataFrame:
        """Each symbol's newest figures (a replayed batch writes identical rows)."""
        try:
            updates = self.spark.read.parquet(self.sink)
        except Exception:
            return self.spark.createDataFrame([], OUTPUT)
        cols = [c for c in updates.columns if c not in ("symbol", "epoch")]
        newest = F.max_by(F.struct(*cols), "epoch")
        return updates.groupBy("symbol").agg(newest.alias("_n")).select("symbol", "_n.*")


def start_stream_indicators(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None, available_now=True):
    """Start the indicator stream over raw price files in the folder ``source``."""
    sink = IndicatorStream(spark, folder)
    reader = spark.readStream.schema(STOCK_PRICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = indicator_updates(staged_bar_stream(reader.parquet(source)))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda df, epoch: sink.write(df, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink


def stream_indicators(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger=None
) -> DataFrame:
    """Drain the price stream and return each symbol's current indicator state."""
    query, sink = start_stream_indicators(spark, source, folder, max_files_per_trigger)
    query.awaitTermination()
    return sink.current()
