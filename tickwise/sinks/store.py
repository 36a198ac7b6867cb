"""Writing to the layered store.

Writers return DataFrames that read back what was written, so a caller can
verify a write without collecting it. Tables that outlive a load are in
:mod:`tickwise.sinks.monthly`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_copy(spark: SparkSession, base: str) -> tuple[str, bool]:
    """Where a table written once under ``base`` lies, and whether it is complete.

    A write that was cut off leaves a folder without a success marker. The next
    write then takes the next number (``base-0``, ``base-1``, ...), so nothing
    has to be deleted before a restart.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    files = path_of(base).getFileSystem(spark._jsc.hadoopConfiguration())
    n = 0
    while files.exists(path_of(f"{base}-{n}")):
        if files.exists(path_of(f"{base}-{n}/_SUCCESS")):
            return f"{base}-{n}", True
        n += 1
    return f"{base}-{n}", False


def last_finished(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The complete copy of the highest epoch under ``folder``, written as :func:`finished_copy` names them.

    With ``before``, only earlier epochs count.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    files = path_of(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path_of(folder)):
        return None
    found = []
    for entry in files.listStatus(path_of(folder)):
        name = entry.getPath().getName()
        _, epoch, attempt = name.split("-")
        if before is None or int(epoch) < before:
            found.append((int(epoch), int(attempt), f"{folder}/{name}"))
    return next((path for _, _, path in sorted(found, reverse=True) if files.exists(path_of(f"{path}/_SUCCESS"))), None)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose write was completed, sorted."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(entry.getPath().getParent().getName() for entry in found or [])


def append_audit(records: DataFrame, path: str) -> bool:
    """Append audit records partitioned by endpoint; a failed write is reported, not raised."""
    try:
        records.write.mode("append").partitionBy("endpoint").parquet(path)
        return True
    except Exception:  # an audit failure must not fail the load
        return False


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and point the catalog table ``name`` at it.

    Other sessions read the table by its name. Publishing again moves the name
    to the new folder; files of earlier versions stay where they are.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    table = f"{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    return spark.read.schema(df.schema).parquet(path)


def publish_layers(
    spark: SparkSession,
    root: str,
    staged_prices: DataFrame,
    staged_companies: DataFrame,
    dim: DataFrame,
    fact: DataFrame,
    staging_tables: bool = False,
) -> DataFrame:
    """Register the staging views and rebuild the two mart tables in full.

    With ``staging_tables``, staging is published as tables too, which other
    sessions can read as they can the marts. Each table is
    written to a new version folder under ``root``, so a rerun replaces what is
    published and never appends to it. Returns (name, kind, row_count) counted
    from what was published.
    """
    version = uuid.uuid4().hex[:12]
    for name, staged in (("stg_daily_prices", staged_prices), ("stg_company_info", staged_companies)):
        if staging_tables:
            # A view of the same name would hide the table from this session.
            spark.catalog.dropTempView(name)
            publish_table(staged, name, f"{root}/{name}/version={version}")
        else:
            staged.createOrReplaceTempView(name)
    publish_table(dim, "dim_company", f"{root}/dim_company/version={version}")
    # The fact holds a handful of rows per date; range-sorted files let
    # Parquet statistics skip dates without a folder per date.
    ordered = fact.select(*FACT_COLUMNS).repartitionByRange("trading_date").sortWithinPartitions("trading_date", "sector")
    publish_table(ordered, "fact_market_metrics", f"{root}/fact_market_metrics/version={version}")
    return _manifest([(name, "table" if staging_tables else kind, spark.table(name)) for name, kind in PUBLISHED])


FACT_COLUMNS = (
    "trading_date",
    "sector",
    "companies_count",
    "total_market_cap",
    "gainers_count",
    "losers_count",
    "total_volume",
    "avg_price_change_pct",
    "calculated_at",
)

# Objects that a build publishes, with their kind.
PUBLISHED = (
    ("stg_daily_prices", "view"),
    ("stg_company_info", "view"),
    ("dim_company", "table"),
    ("fact_market_metrics", "table"),
)


def _manifest(parts) -> DataFrame:
    out = None
    for name, kind, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def layer_status(spark: SparkSession, objects: list[tuple[str, str, str | None]]) -> DataFrame:
    """Whether each (layer, table, location) exists and how many rows it holds.

    ``location`` is a folder of a stored table, or None for a view or table
    of the session catalog named ``table``. An absent object gives exists
    false and a NULL count.
    """
    out = None
    for layer, table, location in objects:
        try:
            df = spark.table(table) if location is None else spark.read.parquet(location)
            one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(True).alias("exists"), "row_count"
            )
        except AnalysisException:
            one = spark.range(1).select(
                F.lit(layer).alias("layer"),
                F.lit(table).alias("table_name"),
                F.lit(False).alias("exists"),
                F.lit(None).cast("bigint").alias("row_count"),
            )
        out = one if out is None else out.unionByName(one)
    return out


def _fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free checksum of all rows."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h"))


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, as_of: datetime) -> DataFrame:
    """Write every table in full under ``<root>/backup_<YYYYMMDD_HHMMSS>`` and verify it.

    The backup folder must not exist yet; nothing is overwritten.

    Each copy is read back; its row count and an order-free checksum of its
    rows must equal the source's, or ``RuntimeError`` is raised. Returns the
    manifest (table_name, row_count, backup_name) read from the copies.
    """
    name = "backup_" + as_of.strftime("%Y%m%d_%H%M%S")
    folder = f"{root}/{name}"
    out = None
    for table, df in tables.items():
        target = f"{folder}/{table}"
        df.write.mode("errorifexists").parquet(target)
        copy = spark.read.schema(df.schema).parquet(target)
        source_print, copy_print = _fingerprint(df).first(), _fingerprint(copy).first()
        if tuple(source_print) != tuple(copy_print):
            raise RuntimeError(f"backup copy of {table} differs from its source")
        one = copy.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count", F.lit(name).alias("backup_name")
        )
        out = one if out is None else out.unionByName(one)
    return out
