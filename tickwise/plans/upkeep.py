"""Jobs that look after the price table over a week of loads: backups and the course of its quality."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import run_dir
from tickwise.operators import quality
from tickwise.plans.ingest import run_catch_up_loads, universe
from tickwise.sinks.backups import PriceBackups
from tickwise.sinks.monthly import MonthlyTable, PriceTable


def restore_prices(spark: SparkSession, root: str, night: date = date(2024, 7, 2)) -> DataFrame:
    """The price table as it stood after the load of ``night``, from backups taken after each of the week's loads."""
    folder = run_dir(spark, "restore_prices")
    backups, nights = PriceBackups(spark, f"{folder}/backups"), {}

    def back_up(day: date | None, table: PriceTable) -> None:
        nights[backups.back_up(table)] = day

    run_catch_up_loads(spark, root, after_load=back_up)
    last = max(number for number, day in nights.items() if day is None or day <= night)
    return backups.restore(last, f"{folder}/restored").read()


class QualityLog:
    """The findings of every load on one price table, kept in one lasting table.

    The table's profile is kept by month. A load renews the profiles of the
    months it wrote; the other months' bars are not read again.
    """

    FINDINGS = "category string, symbol string, issue string, severity string, value bigint, run_date date"
    RUNS = "missing bigint, failed boolean, run_date date"

    def __init__(self, spark: SparkSession, folder: str, requested: DataFrame):
        self.spark = spark
        self.folder = folder
        self.requested = requested
        self.profile = MonthlyTable(spark, f"{folder}/profile", quality.PROFILE, "latest_date", ("symbol",))

    def renew_profile(self, table: PriceTable) -> None:
        newest, done = table.last_load(), self.profile.last_load()
        if newest != done:
            self.profile.write(quality.monthly_profile(table.read(table.months_since(done))), load=newest)

    def record(self, day: date | None, table: PriceTable) -> None:
        """Store the findings on the table as the load of ``day`` left it. Missing symbols mark the load as failed."""
        self.renew_profile(table)
        if day is None:
            return
        profile = quality.combine_profiles(self.profile.read(), self.requested)
        found = quality.profile_findings(profile, datetime.combine(day, time(), timezone.utc))
        found.write.parquet(f"{self.folder}/findings/run_date={day}")
        missing = F.count_if(F.col("issue") == "missing")
        status = self.findings().where(F.col("run_date") == F.lit(day)).agg(missing.alias("missing"), (missing > 0).alias("failed"))
        status.write.parquet(f"{self.folder}/runs/run_date={day}")

    def findings(self) -> DataFrame:
        return self.spark.read.schema(self.FINDINGS).parquet(f"{self.folder}/findings")

    def runs(self) -> DataFrame:
        return self.spark.read.schema(self.RUNS).parquet(f"{self.folder}/runs")


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """After each of the week's loads: how many findings of each kind stand, are new, or are resolved."""
    folder = run_dir(spark, "quality_trend")
    universe(spark, root).write.parquet(f"{folder}/requested")
    log = QualityLog(spark, folder, spark.read.parquet(f"{folder}/requested"))
    run_catch_up_loads(spark, root, after_load=log.record)
    return quality.findings_trend(log.findings(), log.runs())
