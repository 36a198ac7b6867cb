"""Run settings shared by the jobs: the as-of time and where jobs write.

Nothing here reads the wall clock implicitly. A job's notion of "now" is its
``as_of`` argument; when a job is started without one it reads the session
setting ``tickwise.as_of`` (ISO-8601 text) and falls back to
``DEFAULT_AS_OF``, the weekday 18:30 UTC run of the landed batch.

Jobs that write (upserts, published layers, backups, stream sinks) write under
a store folder. It comes from the session setting ``tickwise.store.dir``, else
from the cluster's shared ``spark.checkpoint.dir``. Each run takes its own
sub-folder so that concurrent runs never clash.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

# Scheduled run time of the landed batch: weekdays at 18:30 UTC.
DEFAULT_AS_OF = datetime(2024, 7, 1, 18, 30, tzinfo=timezone.utc)


def as_of_time(spark: SparkSession | None = None, as_of: datetime | str | None = None) -> datetime:
    """Return the run's as-of instant as an aware UTC datetime."""
    if as_of is None and spark is not None:
        as_of = spark.conf.get("tickwise.as_of", None)
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def as_of_date(as_of: datetime) -> date:
    """Calendar date of the as-of instant in UTC."""
    return as_of.astimezone(timezone.utc).date()


def days_before(as_of: datetime, days: int) -> date:
    return as_of_date(as_of) - timedelta(days=days)


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs write; shared storage on a cluster."""
    root = spark.conf.get("tickwise.store.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no store folder: set tickwise.store.dir or spark.checkpoint.dir to shared storage"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/tickwise/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` into the cluster's checkpoint folder when one is set.

    Without a checkpoint folder the frame is returned as is and recomputed
    where it is used again; this never picks a folder of its own.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return df
