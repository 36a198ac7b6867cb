"""Seed CSV files of prices and companies, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwise.schemas import COMPANY_CSV, PRICE_CSV

# Spark reads both an empty unquoted field and an empty quoted field as the
# null value; an empty quoted field is read as this marker first and turned
# back into '' so that NULL and '' stay apart.
_EMPTY_MARK = "\u0000"


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed OHLCV CSV: prices double, volume bigint, dates yyyy-MM-dd; nothing inferred."""
    return (
        spark.read.schema(PRICE_CSV)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed company CSV: shares bigint, EPS double, text as written.

    Quoted fields keep commas, quotes, non-ASCII text and surrounding spaces;
    an empty unquoted field is NULL and an empty quoted field is ''.
    """
    rows = (
        spark.read.schema(COMPANY_CSV)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return rows.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in COMPANY_CSV.fields
        ]
    )
