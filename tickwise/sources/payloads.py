"""Landed API responses as one uniform scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import clean_symbol


def read_payloads(prices: DataFrame, intraday: DataFrame, overviews: DataFrame) -> DataFrame:
    """All landed responses as (endpoint, source_id, symbol, interval, payload, extracted_at).

    Repeated source rows (copies) appear once; payload text is unchanged even
    when it does not parse; the symbol is trimmed and upper-cased.
    """

    def shape(df, endpoint, id_col, interval):
        return df.distinct().select(
            F.lit(endpoint).alias("endpoint"),
            F.col(id_col).alias("source_id"),
            clean_symbol("symbol").alias("symbol"),
            interval.alias("interval"),
            F.col("response").alias("payload"),
            "extracted_at",
        )

    no_interval = F.lit(None).cast("string")
    return (
        shape(prices, "TIME_SERIES_DAILY", "payload_id", no_interval)
        .unionByName(shape(intraday, "TIME_SERIES_INTRADAY", "snapshot_id", F.col("interval")))
        .unionByName(shape(overviews, "OVERVIEW", "snapshot_id", no_interval))
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files, one response per file, under ``<path>/<endpoint>/<symbol>/``.

    Returns (endpoint, symbol, payload, extracted_at) with the file's
    modification time as the extraction time; partition folders of the form
    ``endpoint=...``/``symbol=...`` are discovered as columns as well.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", False).text(path)
    return files.select(
        (F.col("endpoint") if "endpoint" in files.columns else F.lit(None).cast("string")).alias("endpoint"),
        (clean_symbol(F.col("symbol")) if "symbol" in files.columns else F.lit(None).cast("string")).alias("symbol"),
        F.col("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("extracted_at"),
    )


# One landed response per line of a bulk file.
ENVELOPE = "endpoint string, symbol string, interval string, payload string, extracted_at timestamp"


def read_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bulk loads: JSON Lines files of envelopes (endpoint, symbol, interval, payload, extracted_at).

    ``payload`` is the response as JSON text (a string field), kept unchanged;
    a line that is not an envelope is kept with NULL fields and its text in
    ``_corrupt_record`` so it can be quarantined rather than lost.
    """
    schema = ENVELOPE + ", _corrupt_record string"
    rows = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return rows.select(
        "endpoint",
        clean_symbol("symbol").alias("symbol"),
        "interval",
        "payload",
        "extracted_at",
        "_corrupt_record",
    )


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
_CLEAN = "upper(trim(symbol, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

READ_PAYLOADS_SQL = f"""
select distinct 'TIME_SERIES_DAILY' endpoint, payload_id source_id, {_CLEAN} symbol, cast(null as varchar) interval,
  response payload, extracted_at from price_payloads
union all
select distinct 'TIME_SERIES_INTRADAY', snapshot_id, {_CLEAN}, interval, response, extracted_at from intraday_payloads
union all
select distinct 'OVERVIEW', snapshot_id, {_CLEAN}, null, response, extracted_at from company_overviews
"""
