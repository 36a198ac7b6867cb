"""Relational tables over JDBC, read in parallel partitions or bulk-written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    df: DataFrame | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
) -> DataFrame | None:
    """Read ``table`` (or a ``(query) alias``) into a frame, or write ``df`` to it.

    Reads split on ``partition_column`` when bounds are given, so each
    executor reads a range; writes use batched inserts.
    """
    props = dict(properties or {})
    if df is not None:
        df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=props)
        return None
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
