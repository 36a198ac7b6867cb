"""Real-time quotes from the trade stream.

A quote describes one day: that of the symbol's latest trade. So each symbol
keeps the figures of its newest trading day only, and the ids of that day's
trades, which tell re-delivered trades apart however late they come. A new day
starts afresh; trades of earlier days no longer matter.

A symbol's trades are spread over several states by trade id, so a symbol that
carries a large part of all trades is not the work of one task. The quotes are
the states put together, with the previous close from the daily price table.
They are written anew after each micro-batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwise.schemas import TRADE_TICKS
from tickwise.sinks.store import finished_copy, last_finished

# The state function travels to executors by value; workers need pandas and numpy only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: States that share a symbol's trades.
SHARDS = 16
DAY_MICROS = 86_400_000_000

FIGURES = "day bigint, trade_micros bigint, trade_id bigint, price double, day_high double, day_low double, day_volume bigint"
SHARD = f"symbol string, shard int, {FIGURES}"
QUOTE = (
    "symbol string, trade_ts timestamp, price double, day_high double, day_low double, day_volume bigint, "
    "prev_close decimal(10,2), change_pct double"
)


def update_day(key, batches, state):
    """Add a micro-batch of trades to the figures of the newest day."""
    trades = pd.concat([b for b in batches])
    day, micros, last_id, price, high, low, volume, known = (
        state.get if state.exists else (None, None, None, None, None, None, 0, b"")
    )
    newest = int(trades["trade_micros"].max() // DAY_MICROS)
    if day is None or newest > day:
        day, high, low, volume, known = newest, None, None, 0, b""
    ids = np.frombuffer(known, np.int64)
    trades = trades[trades["trade_micros"] // DAY_MICROS == day].drop_duplicates("trade_id")
    trades = trades[~np.isin(trades["trade_id"], ids)]
    if len(trades):
        last = trades.sort_values(["trade_micros", "trade_id"]).iloc[-1]
        latest = (int(last["trade_micros"]), int(last["trade_id"]), float(last["price"]))
        if micros is None or latest[:2] > (micros, last_id):
            micros, last_id, price = latest
        high = max(x for x in (high, float(trades["price"].max())) if x is not None)
        low = min(x for x in (low, float(trades["price"].min())) if x is not None)
        volume += int(trades["size"].sum())
        ids = np.concatenate([ids, trades["trade_id"].to_numpy(np.int64)])
    figures = (day, micros, last_id, price, high, low, volume)
    state.update((*figures, ids.tobytes()))
    yield pd.DataFrame([(*key, *figures)], columns=[c.split()[0] for c in SHARD.split(", ")])


def day_updates(trades: DataFrame) -> DataFrame:
    """The newest day's figures of every state that new trades reach."""
    rows = trades.where("price is not null and trade_ts is not null").select(
        "symbol",
        F.pmod(F.xxhash64("trade_id"), F.lit(SHARDS)).cast("int").alias("shard"),
        F.unix_micros("trade_ts").alias("trade_micros"),
        "trade_id",
        "price",
        F.coalesce("size", F.lit(0)).alias("size"),
    )
    return rows.groupBy("symbol", "shard").applyInPandasWithState(
        update_day, SHARD, f"{FIGURES}, known binary", "update", GroupStateTimeout.NoTimeout
    )


def combine_shards(shards: DataFrame) -> DataFrame:
    """One row per symbol: its latest trade, and the figures of that trade's day."""
    # At most SHARDS rows for each symbol.
    newest = shards.groupBy("symbol").agg(F.max("day").alias("newest")).withColumnRenamed("symbol", "of")
    of_day = shards.join(newest, (F.col("symbol") == F.col("of")) & (F.col("day") == F.col("newest")))
    return of_day.groupBy("symbol").agg(
        F.max(F.struct("trade_micros", "trade_id", "price")).alias("last"),
        F.max("day_high").alias("day_high"),
        F.min("day_low").alias("day_low"),
        F.sum("day_volume").alias("day_volume"),
        F.date_from_unix_date(F.max("day").cast("int")).alias("day"),
    )


def previous_closes(days: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """For each (``symbol``, ``day``), the close of the symbol's newest staged bar before that day."""
    bars = staged_prices.select(F.col("symbol").alias("bar_symbol"), "trading_date", "close_price")
    earlier = (F.col("symbol") == F.col("bar_symbol")) & (F.col("trading_date") < F.col("day"))
    return days.join(bars, earlier).groupBy("symbol", "day").agg(F.max_by("close_price", "trading_date").alias("prev_close"))


class QuoteBoard:
    """The written quotes. Each micro-batch writes a new version, which readers then take."""

    def __init__(self, spark: SparkSession, folder: str, staged_prices: DataFrame):
        self.spark = spark
        self.folder = folder
        self.staged_prices = staged_prices

    def write(self, updates: DataFrame, epoch: int) -> None:
        """Put a micro-batch's figures in place of the earlier ones of the same states, and write the quotes.

        A batch that is repeated after a stop finds its version complete, or
        writes it again from the one before.
        """
        spark = updates.sparkSession
        shards, done = finished_copy(spark, f"{self.folder}/shards/epoch-{epoch}")
        if not done:
            earlier = last_finished(spark, f"{self.folder}/shards", before=epoch)
            rows = updates.withColumn("epoch", F.lit(epoch).cast("long"))
            if earlier:
                rows = rows.unionByName(spark.read.schema(rows.schema).parquet(earlier))
            columns = [c for c in rows.columns if c not in ("symbol", "shard", "epoch")]
            newest = rows.groupBy("symbol", "shard").agg(F.max_by(F.struct(*columns, "epoch"), "epoch").alias("n"))
            newest.select("symbol", "shard", "n.*").write.parquet(shards)
        quotes, done = finished_copy(spark, f"{self.folder}/quotes/epoch-{epoch}")
        if not done:
            self._quotes(spark.read.schema(f"{SHARD}, epoch bigint").parquet(shards), epoch).write.parquet(quotes)

    def _quotes(self, shards: DataFrame, epoch: int) -> DataFrame:
        """All quotes. Only symbols with a new day look their previous close up; the others keep it."""
        spark = shards.sparkSession
        today = combine_shards(shards)
        earlier = last_finished(spark, f"{self.folder}/quotes", before=epoch)
        schema = f"{QUOTE}, day date"
        known = spark.read.schema(schema).parquet(earlier) if earlier else spark.createDataFrame([], schema)
        known = known.select("symbol", "day", "prev_close")
        new_days = today.select("symbol", "day").join(known, ["symbol", "day"], "left_anti")
        closes = previous_closes(new_days, self.staged_prices).unionByName(known)
        change = (F.col("last.price") - F.col("prev_close")) / F.col("prev_close") * 100
        return today.join(closes, ["symbol", "day"], "left").select(
            "symbol",
            F.timestamp_micros("last.trade_micros").alias("trade_ts"),
            "last.price",
            "day_high",
            "day_low",
            "day_volume",
            "prev_close",
            F.when(F.col("prev_close") != 0, change).alias("change_pct"),
            "day",
        )

    def current(self) -> DataFrame:
        """The newest quotes, one row per symbol."""
        newest = last_finished(self.spark, f"{self.folder}/quotes")
        if not newest:
            return self.spark.createDataFrame([], QUOTE)
        return self.spark.read.schema(f"{QUOTE}, day date").parquet(newest).drop("day")


def start_live_quotes(
    spark: SparkSession,
    source: str,
    staged_prices: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the quotes over trade files in the folder ``source``; a restart with the same ``folder`` resumes.

    Returns the streaming query and the board that the quotes are on.
    """
    board = QuoteBoard(spark, folder, staged_prices)
    reader = spark.readStream.schema(TRADE_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        day_updates(reader.parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda updates, epoch: board.write(updates, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), board


def live_quotes(
    spark: SparkSession, source: str, staged_prices: DataFrame, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the trade stream and return the quotes."""
    query, board = start_live_quotes(spark, source, staged_prices, folder, max_files_per_trigger)
    query.awaitTermination()
    return board.current()
