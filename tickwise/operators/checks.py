"""Generic data checks and the declared column checks of the layered store.

Each check returns the failing rows (an empty result passes). Running the
declared checks evaluates all checks of a table in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Non-NULL keys that occur in more than one row, with ``n_records``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is zero, negative or NULL."""
    return df.where((F.col(column) <= 0) | F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose non-NULL value is outside ``values`` (exact match)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationships(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child keys without a parent row, with the child's row count ``n_rows``."""
    parents = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return (
        child.where(F.col(key).isNotNull())
        .join(parents, key, "left_anti")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_range(df: DataFrame, column: str, low: str | Column | None, high: str | Column | None) -> DataFrame:
    """Rows outside [low, high], bounds inclusive; a NULL bound is not checked on its side.

    A bound may be a column name, a Column or a literal value.
    """

    def bound(b):
        if b is None:
            return None
        if isinstance(b, Column):
            return b
        if isinstance(b, str) and b in df.columns:
            return F.col(b)
        return F.lit(b)

    x = F.col(column)
    lo, hi = bound(low), bound(high)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (lo.isNotNull() & (x < lo))
    if hi is not None:
        cond = cond | (hi.isNotNull() & (x > hi))
    return df.where(cond)


# The declared column checks of the layered store: (table, column, check).
DECLARED_CHECKS = (
    ("raw_stock_prices", "symbol", "not_null"),
    ("raw_stock_prices", "date", "not_null"),
    ("raw_company_info", "symbol", "not_null"),
    ("raw_company_info", "company_name", "not_null"),
    ("stg_daily_prices", "symbol", "not_null"),
    ("stg_daily_prices", "trading_date", "not_null"),
    ("stg_daily_prices", "open_price", "not_null"),
    ("stg_daily_prices", "high_price", "not_null"),
    ("stg_daily_prices", "low_price", "not_null"),
    ("stg_daily_prices", "close_price", "not_null"),
    ("stg_daily_prices", "volume", "not_null"),
    ("stg_daily_prices", "extracted_at", "not_null"),
    ("stg_daily_prices", "transformed_at", "not_null"),
    ("stg_company_info", "symbol", "not_null"),
    ("stg_company_info", "company_name", "not_null"),
    ("stg_company_info", "created_at", "not_null"),
    ("stg_company_info", "updated_at", "not_null"),
    ("stg_company_info", "symbol", "unique"),
    ("dim_company", "symbol", "not_null"),
    ("dim_company", "company_name", "not_null"),
    ("dim_company", "exchange", "not_null"),
    ("dim_company", "currency", "not_null"),
    ("dim_company", "market_cap", "not_null"),
    ("dim_company", "last_updated_at", "not_null"),
    ("dim_company", "symbol", "unique"),
    ("fact_market_metrics", "trading_date", "not_null"),
    ("fact_market_metrics", "sector", "not_null"),
    ("fact_market_metrics", "total_market_cap", "positive"),
)


def _row_check(column: str, check: str) -> Column:
    c = F.col(column)
    if check == "not_null":
        return F.count_if(c.isNull())
    if check == "positive":
        return F.count_if(c.isNull() | (c <= 0))
    raise ValueError(f"unknown row check {check!r}")


def run_contracts(tables: Mapping[str, DataFrame], checks: Iterable[tuple[str, str, str]] = DECLARED_CHECKS) -> DataFrame:
    """Run declared checks; one row per check with its failure count and pass flag.

    Row checks of a table share one aggregate; a uniqueness check counts the
    non-NULL values that occur more than once.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, check in checks:
        by_table.setdefault(table, []).append((column, check))
    for table, items in by_table.items():
        df = tables[table]
        row_items = [(c, k) for c, k in items if k != "unique"]
        if row_items:
            agg = df.agg(*[_row_check(c, k).alias(f"{k}:{c}") for c, k in row_items])
            stack = F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(k).alias("check_name"),
                            F.col(f"`{k}:{c}`").alias("failures"),
                        )
                        for c, k in row_items
                    ]
                )
            )
            parts.append(agg.select(F.lit(table).alias("table_name"), stack))
        for c, k in items:
            if k == "unique":
                dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(
                    dup.select(
                        F.lit(table).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.lit("unique").alias("check_name"),
                        "failures",
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_constraints(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Raw rows that the declared table definitions would refuse, with the rule.

    Prices: NULL or over-long symbol, NULL date, a price outside
    decimal(10,2), a (symbol, date) key on several rows. Companies: over-long
    symbol, NULL or over-long name, over-long sector, industry, country or
    currency, EPS outside decimal(10,2), a symbol on several rows. Lengths
    count characters. Repeated identical findings appear once.
    """
    limit = 100_000_000

    def over(c):
        return F.col(c).isNotNull() & (F.abs(F.col(c)) >= limit)

    def too_long(c, n):
        return F.length(F.col(c)) > n

    def rules(pairs):
        return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))

    n_rows = F.count(F.lit(1))
    price_key = F.concat_ws("|", F.col("symbol"), F.col("date").cast("string"))
    price_rules = (
        prices.groupBy("symbol", "date")
        .agg(
            n_rows.alias("n_rows"),
            F.bool_or(F.coalesce(over("open") | over("high") | over("low") | over("close"), F.lit(False))).alias("overflow"),
        )
        .select(
            F.lit("stock_prices").alias("table_name"),
            price_key.alias("row_id"),
            F.explode(
                rules(
                    [
                        ("null_symbol", F.col("symbol").isNull()),
                        ("long_symbol", too_long("symbol", 10)),
                        ("null_date", F.col("date").isNull()),
                        ("price_overflow", F.col("overflow")),
                        ("duplicate_key", F.col("symbol").isNotNull() & F.col("date").isNotNull() & (F.col("n_rows") > 1)),
                    ]
                )
            ).alias("rule"),
        )
    )
    company_tests = {
        "null_name": F.col("company_name").isNull(),
        "long_name": too_long("company_name", 255),
        "long_sector": too_long("sector", 100),
        "long_industry": too_long("industry", 100),
        "long_country": too_long("country", 50),
        "long_currency": too_long("currency", 3),
        "eps_overflow": over("earnings_per_share"),
    }
    company_rules = (
        companies.groupBy("symbol")
        .agg(n_rows.alias("n_rows"), *[F.bool_or(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in company_tests.items()])
        .select(
            F.lit("company_info").alias("table_name"),
            F.col("symbol").alias("row_id"),
            F.explode(
                rules(
                    [
                        ("long_symbol", too_long("symbol", 10)),
                        *[(name, F.col(name)) for name in company_tests],
                        ("duplicate_key", F.col("symbol").isNotNull() & (F.col("n_rows") > 1)),
                    ]
                )
            ).alias("rule"),
        )
    )
    return price_rules.unionByName(company_rules).distinct()


# Reference SQL (DuckDB, over views named as the raw tables) used by the tests.
CHECK_UNIQUE_SQL = """
select symbol, date, count(*) n_records from stock_prices
where symbol is not null and date is not null group by symbol, date having count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
select request_id, interval from fetch_requests
where interval is not null and interval not in ('1min', '5min', '15min', '30min', '60min')
"""

CHECK_RELATIONSHIPS_SQL = """
select symbol, count(*) n_rows from stock_prices
where symbol is not null and symbol not in (select symbol from company_info where symbol is not null)
group by symbol
"""

CHECK_RANGE_SQL = """
select symbol, trading_date, low_price, close_price, high_price from (
  select distinct symbol, date trading_date, cast(low as decimal(10,2)) low_price,
    cast(close as decimal(10,2)) close_price, cast(high as decimal(10,2)) high_price
  from stock_prices where close is not null)
where close_price < low_price or close_price > high_price
"""

def _check_not_null_sql():
    from tickwise.operators.marts import STAGED_PRICES_SQL

    return "select * from (" + STAGED_PRICES_SQL + ") where volume is null"


CHECK_NOT_NULL_SQL = _check_not_null_sql()

CHECK_CONSTRAINTS_SQL = """
with p as (select *, symbol || '|' || strftime(date, '%Y-%m-%d') row_id from stock_prices),
c as (select *, symbol row_id from company_info)
select distinct * from (
  select 'stock_prices' table_name, row_id, 'null_symbol' rule from p where symbol is null
  union all select 'stock_prices', row_id, 'long_symbol' from p where length(symbol) > 10
  union all select 'stock_prices', row_id, 'null_date' from p where date is null
  union all select 'stock_prices', row_id, 'price_overflow' from p
    where abs(open) >= 1e8 or abs(high) >= 1e8 or abs(low) >= 1e8 or abs(close) >= 1e8
  union all select 'stock_prices', row_id, 'duplicate_key' from p
    where symbol is not null and date is not null and (symbol, date) in
      (select (symbol, date) from stock_prices group by symbol, date having count(*) > 1)
  union all select 'company_info', row_id, 'long_symbol' from c where length(symbol) > 10
  union all select 'company_info', row_id, 'null_name' from c where company_name is null
  union all select 'company_info', row_id, 'long_name' from c where length(company_name) > 255
  union all select 'company_info', row_id, 'long_sector' from c where length(sector) > 100
  union all select 'company_info', row_id, 'long_industry' from c where length(industry) > 100
  union all select 'company_info', row_id, 'long_country' from c where length(country) > 50
  union all select 'company_info', row_id, 'long_currency' from c where length(currency) > 3
  union all select 'company_info', row_id, 'eps_overflow' from c where abs(earnings_per_share) >= 1e8
  union all select 'company_info', row_id, 'duplicate_key' from c
    where symbol in (select symbol from company_info group by symbol having count(*) > 1))
"""


def _check_positive_sql():
    from tickwise.operators.marts import FACT_MARKET_METRICS_SQL

    return (
        "select trading_date, sector, total_market_cap from (" + FACT_MARKET_METRICS_SQL + ")"
        " where total_market_cap <= 0 or total_market_cap is null"
    )


CHECK_POSITIVE_SQL = _check_positive_sql()


def _run_contracts_sql():
    from tickwise.operators.marts import DIM_COMPANY_SQL, FACT_MARKET_METRICS_SQL, STAGED_COMPANIES_SQL, STAGED_PRICES_SQL

    sources = {
        "raw_stock_prices": "stock_prices",
        "raw_company_info": "company_info",
        "stg_daily_prices": "(" + STAGED_PRICES_SQL + ")",
        "stg_company_info": "(" + STAGED_COMPANIES_SQL + ")",
        "dim_company": "(" + DIM_COMPANY_SQL + ")",
        "fact_market_metrics": "(" + FACT_MARKET_METRICS_SQL + ")",
    }
    parts = []
    for table, column, check in DECLARED_CHECKS:
        src = sources[table]
        if check == "not_null":
            count = f"(select count(*) from {src} where {column} is null)"
        elif check == "positive":
            count = f"(select count(*) from {src} where {column} <= 0 or {column} is null)"
        else:
            count = (
                f"(select count(*) from (select {column} from {src} where {column} is not null"
                f" group by {column} having count(*) > 1))"
            )
        parts.append(
            f"select '{table}' table_name, '{column}' column_name, '{check}' check_name, {count} failures"
        )
    return "select *, failures = 0 passed from (\n" + "\nunion all\n".join(parts) + "\n)"


RUN_CONTRACTS_SQL = _run_contracts_sql()
