"""Intraday OHLCV bars from a stream of trades, with a per-tick watermark.

Ticks are taken in arrival order (received_at, then trade_id). A tick is
late, and dropped, when its trade time is more than ``lateness`` before the
greatest trade time received before it; a re-delivered trade_id counts only
at its first arrival and trades without a price are dropped. A bar is
emitted once the watermark (greatest trade time minus ``lateness``) reaches
its end, exactly once, and is never revised.

Spark's built-in watermark advances only between micro-batches, so it
cannot apply this per-tick rule inside a batch. Each micro-batch therefore
computes, for every tick, the greatest earlier trade time as a distributed
prefix maximum: the batch is split into balanced ranges of arrival order, a
window gives the running maximum inside each range and a prefix over the
ranges' maxima adds what came before, so a burst of ticks in one second is
spread over many tasks. Open bars,
the running maximum and the trade ids that can still be re-delivered are
state, written as a new version per micro-batch under the stream's folder
and committed last, so a replayed batch finds its work already done.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.ticks import bar_start, trade_order
from tickwise.schemas import TRADE_TICKS

BAR_MINUTES = 5
LATENESS = timedelta(minutes=10)
BAR_STATE = (
    "symbol string, bar_start timestamp, first_key decimal(38,0), open double, last_key decimal(38,0), "
    "close double, high double, low double, volume bigint, trade_count bigint"
)


def arrival_ranges(ticks: DataFrame) -> DataFrame:
    """Adds ``_range``: ticks split into contiguous, balanced ranges of arrival order.

    The split is on (received_at, trade_id); trade ids are unique after
    de-duplication, so even a burst that fills one second is spread over
    ranges. The range number must be stored with the rows (it is fixed once
    written), so that later steps agree on it.
    """
    return ticks.repartitionByRange("received_at", "trade_id").withColumn("_range", F.spark_partition_id())


def greatest_earlier(ticks: DataFrame, prior_max) -> DataFrame:
    """Adds ``earlier_max``: the greatest trade_ts among ticks received before each tick.

    ``ticks`` carry ``_range`` from :func:`arrival_ranges` (as stored);
    ``prior_max`` is the greatest trade time of earlier micro-batches (or
    None). Within a range a window gives the running maximum; across ranges
    a prefix over the ranges' maxima (one row per range) adds what came
    before. Every task holds one balanced range.
    """
    per_range = ticks.groupBy("_range").agg(F.max("trade_ts").alias("_range_max"))
    before_range = per_range.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_range"),
    )
    within = Window.partitionBy("_range").orderBy("received_at", "trade_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = ticks.withColumn("_within", F.max("trade_ts").over(within)).join(before_range, "_range", "left")
    prior = F.lit(prior_max).cast("timestamp")
    return rows.withColumn("earlier_max", F.greatest("_within", "_before_range", prior)).drop(
        "_range", "_within", "_before_range"
    )


def partial_bars(ticks: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Mergeable bar aggregates of accepted ticks.

    Open and close carry the trade-order key of their trade, so partial bars
    of different micro-batches merge with the same hash aggregates.
    """
    key = trade_order()
    return ticks.groupBy("symbol", bar_start("trade_ts", minutes).alias("bar_start")).agg(
        F.min(key).alias("first_key"),
        F.min_by("price", key).alias("open"),
        F.max(key).alias("last_key"),
        F.max_by("price", key).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "bar_start").agg(
        F.min("first_key").alias("first_key"),
        F.min_by("open", "first_key").alias("open"),
        F.max("last_key").alias("last_key"),
        F.max_by("close", "last_key").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("trade_count").cast("bigint").alias("trade_count"),
    )


def finished_bars(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "bar_start", "open", "high", "low", "close", "volume", "trade_count")


class BarStream:
    """State and sink of one bar stream under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, minutes: int = BAR_MINUTES, lateness: timedelta = LATENESS):
        self.spark = spark
        self.folder = folder
        self.minutes = minutes
        self.lateness = lateness
        self.commits = f"{folder}/state/commits"

    def _committed(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.commits)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _last_commit(self, before_epoch: int | None = None):
        commits = self._committed()
        if commits is None:
            return None
        if before_epoch is not None:
            commits = commits.where(F.col("epoch") < before_epoch)
        return commits.orderBy(F.col("epoch").desc()).first()

    def _is_done(self, epoch: int) -> bool:
        commits = self._committed()
        return commits is not None and commits.where(F.col("epoch") == epoch).limit(1).count() > 0

    def process(self, batch: DataFrame, epoch: int) -> None:
        if self._is_done(epoch):
            return
        spark = self.spark
        prev = self._last_commit(before_epoch=epoch)
        prior_max = prev["max_trade_ts"] if prev is not None else None
        if prev is not None:
            open_bars = spark.read.parquet(f"{prev['path']}/open_bars")
            seen = spark.read.parquet(f"{prev['path']}/seen")
        else:
            open_bars = spark.createDataFrame([], BAR_STATE)
            seen = spark.createDataFrame([], "trade_id bigint, trade_ts timestamp")
        ticks = batch.distinct().join(seen.select("trade_id"), "trade_id", "left_anti")
        attempt = f"{self.folder}/state/epoch={epoch}/attempt={uuid.uuid4().hex[:12]}"
        arrival_ranges(ticks).write.parquet(f"{attempt}/arrivals")
        greatest_earlier(spark.read.parquet(f"{attempt}/arrivals"), prior_max).write.parquet(f"{attempt}/ticks")
        ticks = spark.read.parquet(f"{attempt}/ticks")
        batch_max = ticks.agg(F.max("trade_ts")).first()[0]
        new_max = max([t for t in (prior_max, batch_max) if t is not None], default=None)
        late = F.col("earlier_max").isNotNull() & (
            F.col("trade_ts") < F.col("earlier_max") - F.expr(f"INTERVAL {int(self.lateness.total_seconds())} SECONDS")
        )
        accepted = ticks.where(~late & F.col("price").isNotNull())
        merged = merge_bars(open_bars.unionByName(partial_bars(accepted, self.minutes)))
        if new_max is None:
            merged.write.parquet(f"{attempt}/open_bars")
            spark.createDataFrame([], BAR_STATE).write.parquet(f"{attempt}/emitted")
            seen.write.parquet(f"{attempt}/seen")
        else:
            watermark = new_max - self.lateness
            end = F.col("bar_start") + F.expr(f"INTERVAL {self.minutes} MINUTES")
            merged.write.parquet(f"{attempt}/bars")
            bars = spark.read.parquet(f"{attempt}/bars")
            bars.where(end <= F.lit(watermark)).write.parquet(f"{attempt}/emitted")
            bars.where(end > F.lit(watermark)).write.parquet(f"{attempt}/open_bars")
            seen.unionByName(ticks.select("trade_id", "trade_ts")).where(
                F.col("trade_ts") >= F.lit(watermark)
            ).write.parquet(f"{attempt}/seen")
        spark.createDataFrame(
            [(epoch, attempt, new_max)], "epoch bigint, path string, max_trade_ts timestamp"
        ).write.mode("append").parquet(self.commits)

    def emitted(self) -> DataFrame:
        """Every bar emitted by committed micro-batches."""
        commits = self._committed()
        if commits is None:
            return finished_bars(self.spark.createDataFrame([], BAR_STATE))
        paths = [f"{r['path']}/emitted" for r in commits.dropDuplicates(["epoch"]).select("path").collect()]
        return finished_bars(self.spark.read.schema(BAR_STATE).parquet(*paths))


def start_stream_bars(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None, available_now=True):
    """Start the bar stream over trade files in the folder ``source``; returns (query, BarStream)."""
    bars = BarStream(spark, folder)
    reader = spark.readStream.schema(TRADE_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda df, epoch: bars.process(df, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), bars


def stream_bars(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None) -> DataFrame:
    """Drain the trade stream and return every emitted bar."""
    query, bars = start_stream_bars(spark, source, folder, max_files_per_trigger)
    query.awaitTermination()
    return bars.emitted()
