"""Backups of a lasting price table that store only the bars changed since the backup before.

Each backup is a folder of new and restated bars and a manifest with one line
per month: where the table keeps the month, its row count and a checksum. The
table writes a changed month to a new folder, so months that lie where they lay
at the last backup are not read again. A backup counts once its manifest is
complete; nothing that is stored is ever changed. One writer at a time is
assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.upsert import KEY, VALUES, by_key
from tickwise.sinks.monthly import PRICE_COLUMNS, PriceTable
from tickwise.sinks.store import finished_folders

MANIFEST = "month string, source string, row_count bigint, checksum decimal(38,0)"
STORED = (*VALUES, "created_at")
COLUMNS = (*KEY, *STORED)


class PriceBackups:
    """The backups under ``folder``, numbered from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def names(self) -> list[str]:
        """Names of all complete backups, oldest first; a name's place in the list is its number."""
        return finished_folders(self.spark, f"{self.folder}/manifests")

    def _manifest(self, name: str) -> dict[str, tuple]:
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifests/{name}")
        # One row per calendar month.
        return {r["month"]: (r["source"], r["row_count"], r["checksum"]) for r in rows.collect()}

    def back_up(self, table: PriceTable) -> int:
        """Store what changed in ``table`` since the last backup; returns the new backup's number."""
        names = self.names()
        known = self._manifest(names[-1]) if names else {}
        folders = table.month_folders()
        moved = [month for month, source in folders.items() if month not in known or known[month][0] != source]
        # A name of its own for each attempt: one that was cut off is never taken for this one.
        name = f"{len(names):09d}-{uuid.uuid4().hex[:12]}"
        now = table.read(moved).select(*COLUMNS)
        changed = self._changed(now, names, moved, table) if names else table.arranged(now)
        changed.write.partitionBy("month").parquet(f"{self.folder}/bars/backup={name}")
        prints = {month: (folders[month], *sums) for month, sums in month_prints(now).items()}
        lines = [(month, *line) for month, line in sorted({**known, **prints}.items())]
        self.spark.createDataFrame(lines, MANIFEST).coalesce(1).write.parquet(f"{self.folder}/manifests/{name}")
        return len(names)

    def _bars(self, names: list[str]) -> DataFrame:
        """All bars of the named backups, with the backup's number and the month."""
        folders = [f"{self.folder}/bars/backup={name}" for name in names]
        schema = f"{PRICE_COLUMNS}, backup string, month string"
        rows = self.spark.read.schema(schema).option("basePath", f"{self.folder}/bars").parquet(*folders)
        return rows.select(*COLUMNS, F.substring("backup", 1, 9).cast("int").alias("number"), "month")

    def _changed(self, now: DataFrame, names: list[str], months: list[str], table: PriceTable) -> DataFrame:
        """Bars of ``now`` that the named backups lack or hold otherwise, with their month.

        Loads never take a key away, so each key's newest line is its bar of ``now``.
        """
        stored = self._bars(names).where(F.col("month").isin(months)).drop("month")
        lines = now.withColumn("number", F.lit(len(names))).unionByName(stored)
        earlier = F.when(F.col("number") < len(names), F.col("number"))
        bars = by_key(lines, table.arranged).agg(
            F.min("number").alias("first"),
            *[F.max_by(c, "number").alias(c) for c in STORED],
            *[F.max_by(c, earlier).alias(f"stored_{c}") for c in STORED],
        )
        differs = F.col("first") == len(names)
        for c in STORED:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
        return bars.where(differs).select(*COLUMNS, "month")

    def restore(self, number: int, path: str) -> PriceTable:
        """Write the table of backup ``number`` to the new folder ``path`` and check it against the manifest.

        The backed-up table and all backups stay as they are. Raises
        ``RuntimeError`` if the restored months are not those backed up.
        """
        names = self.names()[: number + 1]
        if len(names) <= number:
            raise ValueError(f"there is no backup {number}")
        table = PriceTable(self.spark, path)
        if table.last_load() is not None:
            raise ValueError(f"{path} already holds a table")
        # Loads never take a key away, so the newest bar of each key counts.
        newest = by_key(self._bars(names), table.arranged).agg(*[F.max_by(c, "number").alias(c) for c in STORED])
        table.write(newest, load=0, arranged=True)
        wanted = {month: line[1:] for month, line in self._manifest(names[-1]).items()}
        if month_prints(table.read()) != wanted:
            raise RuntimeError(f"the restored table differs from backup {number}")
        return table


def month_prints(bars: DataFrame) -> dict[str, tuple]:
    """Row count and an order-free checksum of the bars of each month."""
    checksum = F.sum(F.xxhash64(*COLUMNS).cast("decimal(20,0)")).cast("decimal(38,0)")
    sums = bars.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("n"), checksum.alias("h"))
    # One row per calendar month.
    return {r["month"]: (r["n"], r["h"]) for r in sums.collect()}
