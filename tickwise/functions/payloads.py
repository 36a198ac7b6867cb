"""Expressions over landed API responses (JSON text).

Responses are parsed to ``map<string,string>`` rather than structs: a map
tells an absent key from a JSON null, keeps nested objects as JSON text, and
keeps a key that is repeated inside one object, so the later occurrence can
win as it does for a JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.schemas import JSON_OBJECT

SERIES_KEY = "Time Series (Daily)"
BUNDLE_KEY = "Additional Symbols"
META_KEY = "Meta Data"
META_SYMBOL = "2. Symbol"
ERROR_KEY = "Error Message"
NOTE_KEY = "Note"
RATE_LIMIT_TEXT = "API call frequency"
# The five fields of a daily bar, in order.
BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def parse_object(text: Column) -> Column:
    """A JSON object as a map of key to value text; NULL when the text is not an object."""
    return F.from_json(text, JSON_OBJECT)


def wrap_response(text: Column) -> Column:
    """The text as the only value of a JSON object, or NULL if it would break that object.

    A lenient parser accepts single quotes and ignores what follows an object;
    inside another object neither goes unnoticed.
    """
    wrapped = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), JSON_OBJECT, {"allowSingleQuotes": "false"})
    return F.when(F.ltrim(text).startswith("{"), wrapped)


def unwrap_response(wrapped: Column) -> Column:
    """The response object inside, as a map; NULL unless it is the only value."""
    return F.when(F.size(wrapped) == 1, parse_object(wrapped["r"]))


def response_status(obj: Column) -> Column:
    """malformed, error, rate_limited or ok, first that applies."""
    return (
        F.when(obj.isNull(), F.lit("malformed"))
        .when(F.map_contains_key(obj, ERROR_KEY), F.lit("error"))
        .when(
            F.map_contains_key(obj, NOTE_KEY) & F.coalesce(obj[NOTE_KEY].contains(RATE_LIMIT_TEXT), F.lit(False)),
            F.lit("rate_limited"),
        )
        .otherwise(F.lit("ok"))
    )


def meta_symbol(obj: Column) -> Column:
    """The metadata's symbol as written, NULL when absent."""
    return parse_object(obj[META_KEY])[META_SYMBOL]


def sorted_entries(series: Column) -> Column:
    """Entries of a map as (key, neg_pos, value), sorted by key, later occurrences first."""
    tagged = F.transform(
        F.map_entries(series),
        lambda e, i: F.struct(e["key"].alias("key"), (-i).alias("neg_pos"), e["value"].alias("value")),
    )
    return F.sort_array(tagged)


def first_of_each_key(ordered: Column) -> Column:
    """Keeps the first entry of each key of an array sorted by key.

    Each entry is paired with the key before it (``arrays_zip`` of the array
    and its keys shifted by one), so no lambda refers back to the array and
    the array is evaluated once per row.
    """
    keys = F.transform(ordered, lambda e: e["key"])
    shifted = F.concat(
        F.array(F.lit(None).cast("string")),
        F.slice(keys, 1, F.greatest(F.size(ordered) - 1, F.lit(0))),
    )
    pairs = F.arrays_zip(ordered.alias("entry"), shifted.alias("prev"))
    kept = F.filter(
        pairs, lambda p: p["entry"].isNotNull() & (p["prev"].isNull() | (p["prev"] != p["entry"]["key"]))
    )
    return F.transform(kept, lambda p: p["entry"])


def distinct_key_count(series: Column) -> Column:
    """Number of distinct keys of a map; 0 when the map is NULL."""
    return F.when(series.isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(F.map_keys(series))))


def greatest_key(series: Column) -> Column:
    return F.array_max(F.map_keys(series))
