"""What each account holds, what that is worth and what it has earned, day by day.

Trades are first added up per account, symbol and day. A holding or a close
lasts until it changes next. Holdings meet the closes of a symbol's whole month
at once and are laid out over single days only where they are added up, so no
shuffle carries a row per holding and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date

MONEY = "decimal(38,4)"


def until_next(rows: DataFrame, keys: list[str], day: str, first: date | None, last: date | None) -> DataFrame:
    """Each row with the days ``_from`` and ``_to`` between which it is the newest of its keys, within ``first`` and ``last``."""
    following = F.date_sub(F.lead(day).over(Window.partitionBy(*keys).orderBy(day)), 1)
    return rows.withColumn("_from", F.greatest(day, F.lit(first))).withColumn("_to", F.coalesce(F.least(following, F.lit(last)), F.lit(last)))


def days_of(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end)).alias("valuation_date")


def monthly_closes(staged: DataFrame, dates: list[date], first: date | None, last: date | None) -> DataFrame:
    """Per symbol and month, the newest close above 0 on each of the dates."""
    priced = staged.where("close_price > 0").select("symbol", "trading_date", "close_price")
    lasting = until_next(priced, ["symbol"], "trading_date", first, last).where("_from <= _to")
    daily = lasting.select("symbol", "close_price", days_of(F.col("_from"), F.col("_to"))).where(F.col("valuation_date").isin(dates))
    closes = F.map_from_entries(F.collect_list(F.struct("valuation_date", "close_price"))).alias("closes")
    return daily.groupBy("symbol", F.trunc("valuation_date", "month").alias("month")).agg(closes)


def portfolio_tracking(trades: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per account and day on which anyone traded, from the account's first trade on.

    ``trades`` has ``trade_id``, ``account_id``, ``symbol``, ``trade_ts``,
    ``quantity`` (negative for a sale) and ``price``; a repeated trade counts
    once. Holdings may be negative. They are valued at the symbol's newest
    staged close above 0; without one they count nothing. Trades without an
    account are added up as money only.
    """
    dated = trades.select("trade_id", "account_id", "symbol", utc_date("trade_ts").alias("day"), "quantity", "price")
    # One row per calendar day.
    dates = sorted(r["day"] for r in dated.select("day").distinct().collect() if r["day"])
    first, last = (dates[0], dates[-1]) if dates else (None, None)
    daily = (
        dated.dropDuplicates(["trade_id"])
        .groupBy("account_id", "symbol", "day")
        .agg(F.sum("quantity").alias("quantity"), F.sum((F.col("price") * F.col("quantity").cast("decimal(19,0)")).cast(MONEY)).alias("paid"))
    )
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    held = until_next(daily.withColumn("holding", F.sum("quantity").over(so_far("account_id", "symbol"))), ["account_id", "symbol"], "day", first, last)
    # A sold holding counts on its day only, for what was paid.
    owned = F.coalesce((F.col("holding") != 0) & (F.col("_from") <= F.col("_to")) & F.col("account_id").isNotNull(), F.lit(False))
    lines = held.select("account_id", "symbol", "paid", "_from", F.when(owned, F.col("_to")).otherwise(F.col("_from")).alias("_to"), F.when(owned, F.col("holding")).alias("holding"))
    month = F.explode(F.expr("sequence(trunc(_from, 'month'), trunc(_to, 'month'), interval 1 month)")).alias("month")
    priced = lines.select("*", month).join(monthly_closes(staged, dates, first, last), ["symbol", "month"], "left")
    days = priced.select("*", days_of(F.greatest("_from", "month"), F.least("_to", F.last_day("month")))).where(F.col("valuation_date").isin(dates))
    value = F.col("holding").cast("decimal(19,0)") * F.col("closes")[F.col("valuation_date")]
    totals = days.groupBy("account_id", F.col("valuation_date").alias("day")).agg(
        F.count("holding").alias("positions"),
        F.sum(value).cast(MONEY).alias("market_value"),
        F.sum(F.when(F.col("valuation_date") == F.col("_from"), F.col("paid"))).alias("paid"),
    )
    invested = totals.withColumn("net_invested", F.sum("paid").over(so_far("account_id")).cast(MONEY))
    # Between two of its rows an account holds nothing.
    accounts = until_next(invested, ["account_id"], "day", first, last).select("*", days_of(F.col("_from"), F.col("_to")))
    own_day = F.col("valuation_date") == F.col("day")
    market_value = F.coalesce(F.when(own_day, F.col("market_value")), F.lit(0).cast(MONEY))
    return accounts.where(F.col("valuation_date").isin(dates)).select(
        "account_id",
        "valuation_date",
        F.when(own_day, F.col("positions")).otherwise(0).alias("positions"),
        market_value.alias("market_value"),
        "net_invested",
        (market_value - F.col("net_invested")).cast(MONEY).alias("profit"),
    )
