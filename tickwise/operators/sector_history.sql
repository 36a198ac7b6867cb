-- The daily sector fact with each day's own sectors and caps (DuckDB with TimeZone UTC, over views named as the raw
-- tables, and "company_versions": symbol, valid_from, valid_to, sector, shares_outstanding, one row per dated version).
with bars as (
  select distinct symbol, date trading_date, cast(close as decimal(10,2)) close_price, volume
  from stock_prices where close is not null),
changes as (
  select *, lag(close_price) over (partition by symbol order by trading_date) prev_close from bars),
first_version as (select symbol, min(valid_from) first_from from company_versions group by symbol),
dated as (
  select c.*, v.sector, c.close_price * v.shares_outstanding market_cap
  from changes c join first_version f using (symbol)
  join company_versions v on v.symbol = c.symbol and greatest(c.trading_date, f.first_from) >= v.valid_from
    and (v.valid_to is null or greatest(c.trading_date, f.first_from) < v.valid_to))
select trading_date, sector, count(*) companies_count, cast(sum(market_cap) as decimal(38,2)) total_market_cap,
  count(*) filter (where close_price > prev_close) gainers_count,
  count(*) filter (where close_price < prev_close) losers_count,
  cast(sum(volume) as bigint) total_volume,
  avg(case when prev_close <> 0 then cast(close_price - prev_close as double) / cast(prev_close as double) * 100 end)
    avg_price_change_pct
from dated where prev_close is not null group by trading_date, sector
