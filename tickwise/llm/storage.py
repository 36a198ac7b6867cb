"""Intermediate tables in the folder that a cluster's machines share, and this library for their Python workers."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.text import text_hash


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Only a session that runs in one process may do without the setting; it
    then gets a temporary folder of this machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    folder = tempfile.mkdtemp(prefix="tickwise-shared-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared table and return the table.

    Later steps read the table instead of computing ``df`` again, and a lost
    executor costs only the tasks that were running on it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers that every executor can hold, about 60 MB.
SMALL_ROWS = 1_000_000


def small_side(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` as one side of a join: broadcast if it is counted to be small, else joined as Spark sees fit."""
    table = stored(df, label)
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs``, all columns unchanged, without the rows whose id and text hash ``dropped`` lists (``id``, ``text_hash``)."""
    listed = small_side(dropped.select(F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct(), "dropped-rows")
    row = docs.select(F.struct("*").alias("row"))
    same = F.col("row")[id_col].eqNullSafe(F.col("dropped_id")) & (text_hash(F.col("row")[text_col]) == F.col("dropped_hash"))
    return row.join(listed, same, "left_anti").select("row.*")


def free_memory() -> None:
    """Give memory that this Python worker no longer uses back to its machine.

    Workers live on between tasks. Without this they hold the most that any
    batch ever took while other stages need the room.
    """
    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors' Python workers this library, once per application."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        root = Path(__file__).parents[2]
        base = Path(tempfile.mkdtemp(prefix="tickwise-package-")) / "tickwise_library"
        spark.sparkContext.addPyFile(shutil.make_archive(str(base), "zip", root, "tickwise"))
        _SHIPPED.add(app)
