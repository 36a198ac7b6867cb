"""Storage tiers of raw daily bars by age. Nothing is deleted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.config import as_of_date

HOT_DAYS = 90
COMPRESSED_DAYS = 365


def retention_tiers(raw: DataFrame, as_of: datetime, hot_days: int = HOT_DAYS, compressed_days: int = COMPRESSED_DAYS) -> DataFrame:
    """Every distinct raw bar with ``age_days`` and its tier.

    hot up to ``hot_days`` (dates after as_of too), compressed up to
    ``compressed_days``, archived beyond.
    """
    age = F.datediff(F.lit(as_of_date(as_of)), F.col("date"))
    tier = F.when(age <= hot_days, "hot").when(age <= compressed_days, "compressed").otherwise("archived")
    return raw.dropDuplicates(["symbol", "date"]).select("*", age.alias("age_days"), tier.alias("tier"))


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
RETENTION_TIERS_SQL = """
select *, cast(date '2024-07-01' - date as integer) age_days,
  case when date '2024-07-01' - date <= 90 then 'hot' when date '2024-07-01' - date <= 365 then 'compressed'
       else 'archived' end tier
from (select distinct * from stock_prices)
"""
