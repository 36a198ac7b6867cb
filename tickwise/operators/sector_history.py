"""How each sector did each day, with the sector and shares that each company had on that day.

:func:`~tickwise.operators.marts.fact_market_metrics` values past days at
today's market cap. Here every bar takes its company's attributes from the
version that was valid then, so a day's row stays as it is when companies or
later prices change, and can be renewed month by month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import time_then_id, utc_date
from tickwise.functions.payloads import unwrap_response, wrap_response
from tickwise.operators.marts import fact_market_metrics, market_cap_of
from tickwise.operators.snapshots import company_history, overview_number, overview_value


def company_versions(overviews: DataFrame) -> DataFrame:
    """``symbol``, ``valid_from`` (a UTC date), ``sector`` and ``shares_outstanding`` of each company version.

    Symbols are upper-cased and sectors written with capitalised words, as in
    the company table. Of versions that start on one day, the last one counts.
    """
    history = company_history(overviews.withColumn("symbol", F.upper("symbol")))
    dated = history.select("symbol", utc_date("valid_from").alias("valid_from"), "version", F.initcap("sector").alias("sector"), "shares_outstanding")
    newest = F.max_by(F.struct("sector", "shares_outstanding"), "version").alias("n")
    return dated.groupBy("symbol", "valid_from").agg(newest).select("symbol", "valid_from", "n.*")


def known_versions(overviews: DataFrame) -> DataFrame:
    """What was known of each company from each snapshot day on, in the columns of :func:`company_versions`.

    Sector and shares are looked up separately: a snapshot that lacks one of
    them (absent, a missing-value marker, 0 or unparsable) leaves the last
    value in force, and days before the first value take that first one.
    Symbols match exactly and sectors stay as written. Repeated snapshots
    change nothing.
    """
    wrapped = overviews.select("symbol", "extracted_at", "snapshot_id", wrap_response(F.col("response")).alias("wrapped"))
    parsed = wrapped.withColumn("overview", unwrap_response(F.col("wrapped")))
    obj = F.col("overview")
    values = parsed.select(
        "symbol",
        utc_date("extracted_at").alias("valid_from"),
        time_then_id("extracted_at", "snapshot_id").alias("key"),
        F.when(obj["Sector"] != "0", overview_value(obj, "Sector")).alias("sector"),
        F.when(obj["SharesOutstanding"] != "0", overview_number(obj, "SharesOutstanding", "bigint")).alias("shares_outstanding"),
    )
    names = ("sector", "shares_outstanding")
    of_day = values.groupBy("symbol", "valid_from").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("key"))).alias(c) for c in names]
    )
    order = Window.partitionBy("symbol").orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ever = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = [F.coalesce(F.last(c, True).over(so_far), F.first(c, True).over(ever)).alias(c) for c in names]
    return of_day.select("symbol", "valid_from", *known)


def changes_as_of(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Each bar with its symbol's previous close, and the sector and cap of its day.

    Bars (``symbol``, ``trading_date``, ``close_price``, ``volume``) and
    versions are laid into one sequence per symbol, in which each bar looks
    back to the last version: one shuffle, and no join by date range. Bars
    before the first version take that one, as nothing older is known. Bars
    of symbols without a version are left out. The first version is looked up
    over the whole sequence: a frame from each row onward would read a symbol's
    remaining rows again for every bar.
    """
    version = F.struct("sector", "shares_outstanding").alias("version")
    lines = bars.select("symbol", F.col("trading_date").alias("day"), F.lit(1).alias("kind"), "close_price", "volume").unionByName(
        versions.select("symbol", F.col("valid_from").alias("day"), F.lit(0).alias("kind"), version), allowMissingColumns=True
    )
    order = Window.partitionBy("symbol").orderBy("day", "kind")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    ever = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A version line has no close, which every bar has.
    seen = lines.select(
        "symbol",
        F.col("day").alias("trading_date"),
        "kind",
        "close_price",
        "volume",
        F.last("close_price", ignorenulls=True).over(earlier).alias("prev_close"),
        F.coalesce(F.last("version", ignorenulls=True).over(so_far), F.first("version", ignorenulls=True).over(ever)).alias("version"),
    )
    valid = seen.where((F.col("kind") == 1) & F.col("version").isNotNull())
    cap = market_cap_of(F.col("close_price"), F.col("version.shares_outstanding"))
    return valid.select("trading_date", "symbol", "close_price", "volume", "prev_close", "version.sector", cap.alias("market_cap"))


def sector_history(staged: DataFrame, versions: DataFrame, as_of: datetime) -> DataFrame:
    """The columns of the daily sector fact, with each day's own sectors and caps."""
    return fact_market_metrics(changes_as_of(staged, versions), as_of)


def month_ends(bars: DataFrame) -> DataFrame:
    """Each symbol's last bar of each month."""
    # Plain values keep this a hash aggregate; a struct would make it sort all bars.
    last = [F.max_by(c, "trading_date").alias(c) for c in ("close_price", "volume")]
    by_month = bars.groupBy("symbol", F.date_format("trading_date", "yyyy-MM").alias("month"))
    return by_month.agg(F.max("trading_date").alias("trading_date"), *last).drop("month")


def months_to_renew(written: list[str], ends: DataFrame) -> list[str]:
    """Months whose figures depend on the bars of the written months.

    Those are the months themselves, and the months of their symbols' next
    bars, which compare with them. ``ends`` holds the last bars of all months.
    """
    month = F.date_format("trading_date", "yyyy-MM")
    following = F.lead("month").over(Window.partitionBy("symbol").orderBy("month")).alias("next")
    after = ends.select("symbol", month.alias("month")).select("month", following).where(F.col("month").isin(written))
    # At most one row per calendar month.
    return sorted({*written, *(r[0] for r in after.where("next is not null").select("next").distinct().collect())})


def renewed_months(months: list[str], bars: DataFrame, ends: DataFrame, versions: DataFrame, as_of: datetime) -> DataFrame:
    """The sector fact of the given months from their bars alone.

    Of all other months only the last bars are needed: they hold the close
    that a symbol's first bar of a month compares with.
    """
    in_months = F.date_format("trading_date", "yyyy-MM").isin(months)
    columns = ["symbol", "trading_date", "close_price", "volume"]
    lines = bars.where(in_months).select(*columns).unionByName(ends.where(~in_months).select(*columns))
    return fact_market_metrics(changes_as_of(lines, versions).where(in_months), as_of)
