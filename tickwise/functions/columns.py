"""Scalar column helpers. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as the API writes it: optional minus, digits and an
# optional fraction. Exponents, "NaN" and other text are refused.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# A calendar date key as the API writes it.
DATE_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

PRICE_TYPE = "decimal(10,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c: str | Column) -> Column:
    """Symbol with surrounding white space (tabs included) removed, upper-cased."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def to_price(c: str | Column) -> Column:
    """Double or text to decimal(10,2), rounding half up; NULL when it does not fit."""
    return col(c).try_cast(PRICE_TYPE)


def plain_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number."""
    return col(c).rlike(PLAIN_NUMBER)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def time_then_id(ts: str | Column, ident: str | Column) -> Column:
    """One decimal(38,0) that orders rows by a timestamp, then by a 64-bit id.

    A fixed-width key keeps ``max_by``/``min_by`` in hash aggregation, where
    a struct key would force a sort of every row.
    """
    micros = F.unix_micros(col(ts)).cast("decimal(38,0)")
    shifted = col(ident).cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return (micros * F.lit(str(10**20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")
