"""Real-time alerts: trades that reach a Bollinger band of their symbol's last daily bar.

The bands that hold on each day are laid out once, before the stream starts, so
each trade finds its own by symbol and day. Only trades at or beyond a band
enter the stream's state: their ids, which tell re-delivered trades apart
however late they come, and one row per alert. After each micro-batch the
alerts that it changed are written beside the earlier ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date
from tickwise.operators.indicators import bollinger_bands, indicator_bars
from tickwise.schemas import TRADE_TICKS
from tickwise.sinks.store import finished_copy, finished_folders

#: Parts that a symbol's trades of one day are spread over when they look up their bands.
SHARDS = 16

BANDS = "symbol string, day date, bb_upper double, bb_lower double"
ALERT = (
    "symbol string, trading_date date, signal string, first_hit_at timestamp, first_price double, band double, hits bigint"
)


def bands_by_day(staged_prices: DataFrame) -> DataFrame:
    """The bands in force on each day: those of the symbol's newest bar before it.

    The days of all symbols end with the one after the newest bar of any.
    """
    last_day = staged_prices.agg(F.date_add(F.max("trading_date"), 1)).first()[0]
    rounded = [F.round(c, 4).alias(c) for c in ("bb_upper", "bb_lower")]
    bars = bollinger_bands(indicator_bars(staged_prices)).select("symbol", "trading_date", *rounded)
    until = F.coalesce(F.lead("trading_date").over(Window.partitionBy("symbol").orderBy("trading_date")), F.lit(last_day))
    days = F.sequence(F.date_add("trading_date", 1), F.col("until"))
    return bars.withColumn("until", until).select("symbol", F.explode(days).alias("day"), "bb_upper", "bb_lower")


def band_hits(trades: DataFrame, bands: DataFrame, last_day: date | None) -> DataFrame:
    """Trades at or beyond a band. Days after ``last_day`` take the bands of that day."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1)))
    dated = trades.where("price is not null").select(
        "symbol",
        "trade_id",
        "trade_ts",
        "price",
        utc_date("trade_ts").alias("trading_date"),
        F.least(utc_date("trade_ts"), F.lit(last_day)).alias("day"),
        F.pmod(F.xxhash64("trade_id"), F.lit(SHARDS)).cast("int").alias("shard"),
    )
    held = dated.join(bands.withColumn("shard", parts), ["symbol", "day", "shard"])
    above, below = F.col("price") >= F.col("bb_upper"), F.col("price") <= F.col("bb_lower")
    signal = F.when(above, "resistance").when(below, "support")
    band = F.when(above, F.col("bb_upper")).otherwise(F.col("bb_lower"))
    return held.select("symbol", "trading_date", signal.alias("signal"), "trade_id", "trade_ts", "price", band.alias("band")).where(
        "signal is not null"
    )


def alerts_of(hits: DataFrame) -> DataFrame:
    """One row per symbol, day and signal: its earliest hit and the number of hits. A repeated trade counts once."""
    first = F.min(F.struct("trade_ts", "trade_id", "price")).alias("first")
    sums = hits.dropDuplicates(["trade_id"]).groupBy("symbol", "trading_date", "signal").agg(
        first, F.max("band").alias("band"), F.count(F.lit(1)).alias("hits")
    )
    return sums.select(
        "symbol",
        "trading_date",
        "signal",
        F.col("first.trade_ts").alias("first_hit_at"),
        F.col("first.price").alias("first_price"),
        "band",
        "hits",
    )


def write_changes(alerts: DataFrame, folder: str, epoch: int) -> None:
    """Write the alerts that a micro-batch changed; a batch that is repeated after a stop writes them once."""
    path, done = finished_copy(alerts.sparkSession, f"{folder}/alerts/epoch-{epoch}")
    if not done:
        alerts.withColumn("epoch", F.lit(epoch).cast("long")).write.parquet(path)


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert as the last micro-batch that changed it left it."""
    written = [f"{folder}/alerts/{name}" for name in finished_folders(spark, f"{folder}/alerts")]
    if not written:
        return spark.createDataFrame([], ALERT)
    rows = spark.read.schema(f"{ALERT}, epoch bigint").parquet(*written)
    figures = ["first_hit_at", "first_price", "band", "hits"]
    return rows.groupBy("symbol", "trading_date", "signal").agg(*[F.max_by(c, "epoch").alias(c) for c in figures])


def start_live_alerts(
    spark: SparkSession,
    source: str,
    staged_prices: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the alerts over trade files in the folder ``source``; a restart with the same ``folder`` resumes.

    A restart keeps the bands that the first start laid out.
    """
    path, done = finished_copy(spark, f"{folder}/bands")
    if not done:
        bands_by_day(staged_prices).write.parquet(path)
    bands = spark.read.schema(BANDS).parquet(path)
    last_day = bands.agg(F.max("day")).first()[0]
    reader = spark.readStream.schema(TRADE_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        alerts_of(band_hits(reader.parquet(source), bands, last_day))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda alerts, epoch: write_changes(alerts, folder, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def live_alerts(
    spark: SparkSession, source: str, staged_prices: DataFrame, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the trade stream and return the alerts."""
    start_live_alerts(spark, source, staged_prices, folder, max_files_per_trigger).awaitTermination()
    return current_alerts(spark, folder)
