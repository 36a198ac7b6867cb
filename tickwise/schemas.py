"""Declared schemas of the raw tables, seed files and API payloads.

Every input is read with a declared schema; nothing is inferred.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Raw company rows as the CSV feed delivers them, with load times.
COMPANY_INFO = _struct(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("country", StringType()),
    ("shares_outstanding", LongType()),
    ("currency", StringType()),
    ("earnings_per_share", DoubleType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

# Raw daily OHLCV bars, the target of the daily upsert.
STOCK_PRICES = _struct(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("created_at", TimestampType()),
)

# Landed daily-series API responses.
PRICE_PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("endpoint", StringType()),
    ("symbol", StringType()),
    ("request_params", StringType()),
    ("response", StringType()),
    ("extracted_at", TimestampType()),
)

# Landed intraday responses.
INTRADAY_PAYLOADS = _struct(
    ("snapshot_id", LongType()),
    ("symbol", StringType()),
    ("interval", StringType()),
    ("response", StringType()),
    ("extracted_at", TimestampType()),
)

# Landed company-overview responses.
COMPANY_OVERVIEWS = _struct(
    ("snapshot_id", LongType()),
    ("symbol", StringType()),
    ("response", StringType()),
    ("extracted_at", TimestampType()),
)

# The requested universe.
FETCH_REQUESTS = _struct(
    ("request_id", LongType()),
    ("endpoint", StringType()),
    ("symbol", StringType()),
    ("output_size", StringType()),
    ("interval", StringType()),
    ("requested_at", TimestampType()),
)

# Trades as delivered by a feed.
TRADE_TICKS = _struct(
    ("trade_id", LongType()),
    ("symbol", StringType()),
    ("trade_ts", TimestampType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("received_at", TimestampType()),
)

RAW_TABLES = {
    "company_info": COMPANY_INFO,
    "stock_prices": STOCK_PRICES,
    "price_payloads": PRICE_PAYLOADS,
    "intraday_payloads": INTRADAY_PAYLOADS,
    "company_overviews": COMPANY_OVERVIEWS,
    "fetch_requests": FETCH_REQUESTS,
    "trade_ticks": TRADE_TICKS,
}

# Seed CSV of daily prices: prices float, volume bigint.
PRICE_CSV = _struct(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

# Seed CSV of companies: shares bigint, EPS float.
COMPANY_CSV = _struct(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("country", StringType()),
    ("shares_outstanding", LongType()),
    ("currency", StringType()),
    ("earnings_per_share", DoubleType()),
)

# A JSON object read as text values: nested objects stay JSON text, a JSON
# null stays a NULL value under its key, so "absent" and "null" differ.
JSON_OBJECT = MapType(StringType(), StringType())
