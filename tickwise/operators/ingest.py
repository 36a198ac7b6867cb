"""Ingest of landed daily-price responses.

A landed response is one row of (payload_id, endpoint, symbol,
request_params, response, extracted_at). The operators here classify
responses, count their dates, split multi-symbol bundles, flatten series into
typed bars (and return refused bars with a reason), and summarise each
requested symbol's load. Everything works row by row on the JSON text;
per-symbol choices are aggregates with a map-side partial step, so a symbol
fetched many times is combined before any shuffle. A response may have landed
in several copies. They are parsed like any other, and what came out of them is
made distinct, so the texts themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import DATE_KEY, PRICE_TYPE, clean_symbol, plain_number
from tickwise.functions.payloads import (
    BAR_COLUMNS,
    BAR_FIELDS,
    BUNDLE_KEY,
    NOTE_KEY,
    SERIES_KEY,
    distinct_key_count,
    first_of_each_key,
    greatest_key,
    meta_symbol,
    parse_object,
    response_status,
    unwrap_response,
    wrap_response,
    sorted_entries,
)

NO_SAMPLE_NOTE = "No sample data available for "


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id, for results that keep the response texts.

    Rows sharing an id are copies, so a distinct over whole rows is the same
    and runs as a hash aggregate with a map-side step, without sorting the
    texts.
    """
    return payloads.distinct()


def with_status(payloads: DataFrame) -> DataFrame:
    """Adds the parsed response ``_obj`` and its ``status``."""
    wrapped = payloads.withColumn("_wrapped", wrap_response(F.col("response")))
    parsed = wrapped.withColumn("_obj", unwrap_response(F.col("_wrapped"))).drop("_wrapped")
    return parsed.withColumn("status", response_status(F.col("_obj")))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Each distinct response labelled ok, error, rate_limited or malformed."""
    labelled = with_status(payloads).select("payload_id", clean_symbol("symbol").alias("symbol"), "status")
    return labelled.distinct()


def payload_stats(payloads: DataFrame) -> DataFrame:
    """Per response: distinct date keys of its daily series (0 if none) and the greatest key."""
    rows = with_status(payloads)
    plain = ~F.coalesce(F.map_contains_key(F.col("_obj"), NOTE_KEY), F.lit(False)) & (F.col("status") == "ok")
    series = F.when(plain, parse_object(F.col("_obj")[SERIES_KEY]))
    return rows.select(
        "payload_id",
        clean_symbol("symbol").alias("symbol"),
        distinct_key_count(series).alias("n_dates"),
        greatest_key(series).alias("latest_date"),
    ).distinct()


CARRIER = "array<struct<symbol:string,series:string>>"


def _carriers(top_symbol: Column, top_series: Column, bundle: Column, top_when: Column) -> Column:
    """The series a response carries, as an array of (symbol, series text).

    The top-level series (when ``top_when`` holds) and every series under
    ``Additional Symbols`` come out of one pass over the response.
    """
    empty = F.array().cast(CARRIER)
    top = F.when(top_when, F.array(F.struct(top_symbol.alias("symbol"), top_series.alias("series")))).otherwise(empty)
    bundled = F.transform(
        F.map_entries(F.coalesce(bundle, F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(e["key"].alias("symbol"), e["value"].alias("series")),
    )
    return F.concat(top.cast(CARRIER), bundled.cast(CARRIER))


def series_rows(payloads: DataFrame, include_bundles: bool = False) -> DataFrame:
    """One row per (accepted response row, series): payload_id, symbol, extracted_at, series text.

    Copies of a response each give their series.

    The top-level series takes the metadata symbol, trimmed and upper-cased,
    or the landed symbol when the metadata has none. With ``include_bundles``
    each series under ``Additional Symbols`` is added under its own key.
    """
    rows = with_status(payloads).where(F.col("status") == "ok")
    sym = F.coalesce(clean_symbol(meta_symbol(F.col("_obj"))), clean_symbol("symbol"))
    series = F.col("_obj")[SERIES_KEY]
    if not include_bundles:
        return rows.where(series.isNotNull()).select(
            "payload_id", sym.alias("symbol"), "extracted_at", series.alias("series")
        )
    bundle = parse_object(F.col("_obj")[BUNDLE_KEY])
    return rows.select(
        "payload_id", "extracted_at", F.inline(_carriers(sym, series, bundle, series.isNotNull()))
    ).select("payload_id", "symbol", "extracted_at", "series")


def _field_checks(bar: Column) -> tuple[list[Column], Column, Column, Column]:
    """Values and refusal flags of the five bar fields."""
    values, is_null, not_numeric, overflow = [], [], [], []
    for field, name in zip(BAR_FIELDS, BAR_COLUMNS):
        present = F.map_contains_key(bar, field)
        text = bar[field]
        is_null.append(present & text.isNull())
        not_numeric.append(present & text.isNotNull() & ~plain_number(text))
        if name == "volume":
            parsed = F.substring_index(text, ".", 1).try_cast("bigint")
        else:
            parsed = text.try_cast(PRICE_TYPE)
        overflow.append(present & text.isNotNull() & plain_number(text) & parsed.isNull())
        zero = F.lit(0).cast("bigint" if name == "volume" else PRICE_TYPE)
        values.append(F.when(present, parsed).otherwise(zero).alias(name))

    def any_of(cs):
        out = cs[0]
        for c in cs[1:]:
            out = out | c
        return out

    return values, any_of(is_null), any_of(not_numeric), any_of(overflow)


def bar_entries(series: DataFrame) -> DataFrame:
    """Every surviving entry of every series, parsed, with ``reason`` NULL when accepted.

    Within a series a repeated date key keeps only its later occurrence. A
    field that is absent reads as 0; a JSON null, non-numeric text or a price
    outside decimal(10,2) refuses the bar; volume is truncated toward zero.
    """
    ordered = series.select(
        "payload_id", "symbol", "extracted_at", sorted_entries(parse_object(F.col("series"))).alias("_sorted")
    )
    # Each bar is parsed inside the array, so the parsed map is a column of
    # the generator's output and every check below reads it once.
    parsed = F.transform(
        first_of_each_key(F.col("_sorted")),
        lambda e: F.struct(
            e["key"].alias("date_key"), e["value"].alias("bar_text"), parse_object(e["value"]).alias("_bar")
        ),
    )
    entries = ordered.select("payload_id", "symbol", "extracted_at", F.inline(parsed))
    bar = F.col("_bar")
    values, has_null, has_text, has_overflow = _field_checks(bar)
    date = F.when(F.col("date_key").rlike(DATE_KEY), F.try_to_date(F.col("date_key"), "yyyy-MM-dd"))
    reason = (
        F.when(date.isNull(), F.lit("bad_date"))
        .when(bar.isNull() & (F.col("bar_text").isNull() | (F.col("bar_text") == "null")), F.lit("null_value"))
        .when(bar.isNull(), F.lit("not_numeric"))
        .when(has_null, F.lit("null_value"))
        .when(has_text, F.lit("not_numeric"))
        .when(has_overflow, F.lit("overflow"))
    )
    return entries.select(
        "payload_id", "symbol", "extracted_at", "date_key", date.alias("date"), *values, reason.alias("reason")
    )


def accepted_bars(payloads: DataFrame, include_bundles: bool = False) -> DataFrame:
    """Typed bars of every accepted response; copies of a response repeat them.

    For merges that pick one bar per key anyway, which saves a shuffle.
    """
    return (
        bar_entries(series_rows(payloads, include_bundles))
        .where(F.col("reason").isNull())
        .select("payload_id", "symbol", "date", *BAR_COLUMNS, "extracted_at")
    )


def flatten_daily_prices(payloads: DataFrame, include_bundles: bool = False) -> DataFrame:
    """Typed bars, one per accepted (payload_id, date) of every accepted response."""
    return accepted_bars(payloads, include_bundles).distinct()


def refused_bars(entries: DataFrame, *more: str) -> DataFrame:
    """The refused among parsed entries, once each, with the first reason that applies."""
    return entries.where(F.col("reason").isNotNull()).select(*more, "payload_id", "symbol", "date_key", "reason").distinct()


def rejected_price_rows(payloads: DataFrame, include_bundles: bool = False) -> DataFrame:
    """The entries :func:`flatten_daily_prices` refuses, with the first reason that applies."""
    return refused_bars(bar_entries(series_rows(payloads, include_bundles)))


def split_price_bundle(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Per requested symbol, the newest accepted response that carries its daily series.

    A response carries a symbol under ``Additional Symbols``, or at top level
    when its metadata symbol (trimmed, upper-cased) matches and it has a daily
    series; the bundle wins when both apply. The newest is the latest
    extracted_at, then the larger payload_id. Symbols with no carrier get
    the note ``no data``.
    """
    rows = with_status(payloads).where(F.col("status") == "ok")
    parsed = rows.select(
        "payload_id",
        "extracted_at",
        F.col("_obj")[SERIES_KEY].alias("_top"),
        clean_symbol(meta_symbol(F.col("_obj"))).alias("_top_symbol"),
        parse_object(F.col("_obj")[BUNDLE_KEY]).alias("_bundle"),
    )
    top_when = (
        F.col("_top").isNotNull()
        & F.col("_top_symbol").isNotNull()
        & ~F.coalesce(F.map_contains_key(F.col("_bundle"), F.col("_top_symbol")), F.lit(False))
    )
    carriers = parsed.select(
        "payload_id",
        "extracted_at",
        F.inline(_carriers(F.col("_top_symbol"), F.col("_top"), F.col("_bundle"), top_when)),
    ).withColumn("_series", parse_object(F.col("series")))
    chosen = carriers.groupBy("symbol").agg(
        F.max_by(
            F.struct(
                F.col("payload_id"),
                distinct_key_count(F.col("_series")).alias("n_dates"),
                greatest_key(F.col("_series")).alias("latest_date"),
            ),
            F.struct("extracted_at", "payload_id"),
        ).alias("_c")
    )
    return universe.join(chosen, "symbol", "left").select(
        "symbol",
        F.col("_c.payload_id").alias("payload_id"),
        F.coalesce(F.col("_c.n_dates"), F.lit(0)).alias("n_dates"),
        F.col("_c.latest_date").alias("latest_date"),
        F.when(F.col("_c").isNull(), F.lit("no data")).alias("note"),
    )


def split_overview_bundle(bundles: DataFrame, universe: DataFrame) -> DataFrame:
    """Per requested symbol, its overview from documents keyed by symbol.

    ``bundles`` has ``bundle_id`` and ``document``, a JSON object mapping
    symbols to overview objects; when several documents carry a symbol the
    larger bundle_id wins. Keys match exactly. A symbol without an entry gets
    the note 'No sample data available for <symbol>'.
    """
    entries = bundles.select("bundle_id", F.explode(parse_object(F.col("document"))).alias("symbol", "overview"))
    picked = entries.groupBy("symbol").agg(F.max_by("overview", "bundle_id").alias("overview"))
    obj = parse_object(F.col("overview"))
    return universe.join(picked, "symbol", "left").select(
        "symbol",
        obj["Name"].alias("name"),
        obj["Sector"].alias("sector"),
        F.when(obj.isNotNull(), F.size(obj)).alias("field_count"),
        F.when(F.col("overview").isNull(), F.concat(F.lit(NO_SAMPLE_NOTE), F.col("symbol"))).alias("note"),
    )


def ingest_outcomes(universe: DataFrame, payloads: DataFrame, overviews: DataFrame) -> DataFrame:
    """Per requested symbol: daily attempts, whether a daily and an overview fetch
    succeeded, overall success and the first reason for failure."""
    daily = (
        classify_payloads(payloads)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("attempts"), F.bool_or(F.col("status") == "ok").alias("daily_ok"))
    )
    have_overview = overviews.select("symbol").distinct().withColumn("overview_ok", F.lit(True))
    joined = universe.join(daily, "symbol", "left").join(have_overview, "symbol", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    daily_ok = F.coalesce(F.col("daily_ok"), F.lit(False))
    overview_ok = F.coalesce(F.col("overview_ok"), F.lit(False))
    error = (
        F.when(attempts == 0, F.lit("no daily response"))
        .when(~daily_ok, F.lit("daily fetch failed"))
        .when(~overview_ok, F.lit("no overview"))
    )
    return joined.select(
        "symbol",
        attempts.alias("attempts"),
        daily_ok.alias("daily_ok"),
        overview_ok.alias("overview_ok"),
        (daily_ok & overview_ok).alias("success"),
        error.alias("error"),
    )


def ingest_metrics(outcomes: DataFrame) -> DataFrame:
    """One row: successes, failures, total, success rate in percent and whether the run failed.

    The run fails only when there were symbols and none succeeded.
    """
    agg = outcomes.agg(
        F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "successful",
        "failed",
        "total",
        F.when(F.col("total") > 0, F.col("successful") / F.col("total") * 100.0).alias("success_rate"),
        ((F.col("total") > 0) & (F.col("successful") == 0)).alias("run_failed"),
    )


def audit_records(payloads: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Audit rows of accepted (or all) responses: request parameters without the API key.

    Any parameter whose value contains the key's value is dropped as well.
    """
    rows = distinct_payloads(payloads)
    if accepted_only:
        rows = with_status(rows).where(F.col("status") == "ok")
    params = parse_object(F.col("request_params"))
    secret = params["apikey"]
    cleaned = F.map_filter(
        params,
        lambda k, v: (k != "apikey") & (secret.isNull() | v.isNull() | ~F.coalesce(v.contains(secret), F.lit(False))),
    )
    return rows.select(
        "payload_id",
        "endpoint",
        cleaned.alias("request_params"),
        "response",
        F.col("extracted_at").alias("created_at"),
    )


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
_CLEAN = "upper(trim(symbol, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

CLASSIFY_PAYLOADS_SQL = f"""
select distinct payload_id, {_CLEAN} symbol,
  case when not coalesce(json_valid(response), false) or json_type(response) <> 'OBJECT' then 'malformed'
       when list_contains(json_keys(response), 'Error Message') then 'error'
       when list_contains(json_keys(response), 'Note')
            and coalesce(strpos(json_extract_string(response, '$.Note'), 'API call frequency') > 0, false)
         then 'rate_limited'
       else 'ok' end status
from price_payloads
"""

PAYLOAD_STATS_SQL = f"""
with p as (select distinct payload_id, {_CLEAN} symbol, response from price_payloads),
k as (select payload_id, symbol,
        case when coalesce(json_valid(response), false) and json_type(response) = 'OBJECT'
              and json_type(response, '$."Time Series (Daily)"') = 'OBJECT'
             then json_keys(response, '$."Time Series (Daily)"') end ks
      from p)
select payload_id, symbol, coalesce(len(list_distinct(ks)), 0) n_dates, list_max(ks) latest_date from k
"""

INGEST_OUTCOMES_SQL = f"""
with u as (
  select distinct {_CLEAN} symbol from fetch_requests where {_CLEAN} <> ''),
c as (""" + CLASSIFY_PAYLOADS_SQL + """),
d as (select symbol, count(*) attempts, bool_or(status = 'ok') daily_ok from c group by symbol),
o as (select distinct symbol from company_overviews)
select u.symbol, coalesce(d.attempts, 0) attempts, coalesce(d.daily_ok, false) daily_ok,
  o.symbol is not null overview_ok,
  coalesce(d.daily_ok, false) and o.symbol is not null success,
  case when coalesce(d.attempts, 0) = 0 then 'no daily response'
       when not coalesce(d.daily_ok, false) then 'daily fetch failed'
       when o.symbol is null then 'no overview' end error
from u left join d using (symbol) left join o on o.symbol = u.symbol
"""

INGEST_METRICS_SQL = """
select count(*) filter (where success) successful, count(*) filter (where not success) failed, count(*) total,
  case when count(*) > 0 then count(*) filter (where success) * 100.0 / count(*) end success_rate,
  count(*) > 0 and count(*) filter (where success) = 0 run_failed
from (""" + INGEST_OUTCOMES_SQL + """)
"""
