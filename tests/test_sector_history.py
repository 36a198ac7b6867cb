"""The sector history against SQL, and its renewal by loads against a full rebuild."""

from __future__ import annotations

import json
import random
import re
import tempfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from importlib.resources import files

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir, duck
from tickwise.operators import sector_history as history
from tickwise.operators.series import daily_returns
from tickwise.operators.staging import stage_prices
from tickwise.plans import renewal
from tickwise.schemas import COMPANY_OVERVIEWS, STOCK_PRICES
from tickwise.sources import tables

NOW = datetime(2024, 7, 1, 18, 30, tzinfo=timezone.utc)
KEY = ["trading_date", "sector"]


def test_history_matches_sql(spark, tables_dir):
    versions = renewal.company_versions(spark, tables_dir).toPandas().sort_values(["symbol", "valid_from"])
    versions["valid_to"] = versions.groupby("symbol")["valid_from"].shift(-1)
    con = duck(tables_dir)
    con.register("versions", versions)
    con.execute(
        "create view company_versions as select symbol, cast(valid_from as date) valid_from, cast(valid_to as date) valid_to, "
        "sector, cast(shares_outstanding as bigint) shares_outstanding from versions"
    )
    sql = con.execute(files("tickwise.operators").joinpath("sector_history.sql").read_text())
    want = [tuple(r) for r in sql.fetchall()]
    columns, got = spark_rows(renewal.sector_history(spark, tables_dir).drop("calculated_at"))
    assert len(want) > 0
    assert_same_rows(columns, got, [c[0] for c in sql.description], want, key=KEY, label="sector_history")


def stated(response, key):
    """A value that an overview states, or None."""
    try:
        overview = json.loads(response)
    except ValueError:
        return None
    value = overview.get(key) if isinstance(overview, dict) else None
    return None if value is None or str(value) in ("None", "-", "0") else str(value)


def test_metrics_use_what_was_known_on_the_day(spark, store_dir):
    """A plain loop over bars and snapshots gives the same figures."""
    root = data_dir("odd")
    snapshots = {}
    for r in tables.company_overviews(spark, root).distinct().collect():
        shares = stated(r["response"], "SharesOutstanding")
        shares = int(shares) if shares and re.fullmatch(r"-?[0-9]+", shares) else None
        snapshots.setdefault(r["symbol"], []).append((r["extracted_at"], r["snapshot_id"], stated(r["response"], "Sector"), shares))

    def known(symbol, day, place):
        values = [s for s in sorted(snapshots[symbol], key=lambda s: s[:2]) if s[place] is not None]
        past = [s for s in values if s[0].date() <= day]
        return (past[-1] if past else values[0])[place] if values else None

    want = {}
    for r in daily_returns(stage_prices(tables.stock_prices(spark, root), NOW)).where("prev_close is not null").collect():
        if r["symbol"] in snapshots:
            day, shares = r["trading_date"], known(r["symbol"], r["trading_date"], 3)
            cap = None if shares is None else r["close_price"] * shares
            want.setdefault((day, known(r["symbol"], day, 2)), []).append((cap, r["close_price"] > r["prev_close"], r["volume"]))
    got = {(r["trading_date"], r["sector"]): r for r in renewal.historical_market_metrics(spark, root).collect()}
    assert set(got) == set(want) and len(want) > 0
    for key, rows in want.items():
        caps, volumes = ([r[i] for r in rows if r[i] is not None] for i in (0, 2))
        figures = (len(rows), sum(caps) if caps else None, sum(r[1] for r in rows), sum(volumes) if volumes else None)
        assert tuple(got[key][c] for c in ("companies_count", "total_market_cap", "gainers_count", "total_volume")) == figures, key
    assert spark.newSession().table("historical_market_metrics").count() == len(want)


def test_known_values_outlast_snapshots_that_lack_them(spark):
    # Overviews are made up for the test.
    at = lambda day, hour: datetime(2024, 5, day, hour, tzinfo=timezone.utc)
    landed = [
        (1, "A", '{"Sector": "-", "SharesOutstanding": "10"}', at(1, 9)),
        (2, "A", '{"Sector": "ENERGY", "SharesOutstanding": "x"}', at(2, 9)),
        (3, "A", '{"Sector": "RETAIL", "SharesOutstanding": "20"}', at(3, 9)),
        (4, "A", '{"SharesOutstanding": "0"}', at(3, 10)),
        (5, "B", "not json", at(3, 9)),
    ]
    rows = history.known_versions(spark.createDataFrame(landed + landed[1:3], COMPANY_OVERVIEWS)).collect()
    assert sorted((r["symbol"], r["valid_from"].day, r["sector"], r["shares_outstanding"]) for r in rows) == [
        ("A", 1, "ENERGY", 10),
        ("A", 2, "ENERGY", 10),
        ("A", 3, "RETAIL", 20),
        ("B", 3, None, None),
    ]


def test_week_of_loads_equals_rebuild(spark, store_dir, tables_dir):
    from tickwise.plans.ingest import run_catch_up_loads

    columns, got = spark_rows(renewal.renewed_sector_history(spark, tables_dir))
    staged = stage_prices(run_catch_up_loads(spark, tables_dir).table.read(), NOW)
    _, want = spark_rows(history.sector_history(staged, renewal.company_versions(spark, tables_dir), NOW))
    assert_same_rows(columns, got, columns, want, key=KEY, label="renewed history")


def test_random_loads_renew_only_what_they_change(spark):
    rng = random.Random(3)
    folder = tempfile.mkdtemp(prefix="sector-history-")
    day = lambda: date(2023, 1, 1) + timedelta(days=rng.randrange(500))
    price = lambda: Decimal(rng.randrange(100, 900)) / 100
    # Made-up bars; symbol C trades in a few months only.
    bars = {(s, day()): price() for s in "ABD" for _ in range(60)} | {("C", date(2023, m, 5)): price() for m in (1, 6, 12)}
    raw = spark.createDataFrame([(s, d, *[float(p)] * 4, 10, NOW) for (s, d), p in bars.items()], STOCK_PRICES)
    versions = spark.createDataFrame(
        [("A", date(2023, 3, 1), "X", 10), ("A", date(2023, 9, 1), "Y", 20), ("B", date(2023, 1, 1), "X", 5), ("C", date(2024, 1, 1), None, None)],
        "symbol string, valid_from date, sector string, shares_outstanding bigint",
    )
    table = renewal.SectorHistory(spark, folder, raw, versions, NOW)
    updates = "symbol string, date date, open decimal(10,2), high decimal(10,2), low decimal(10,2), close decimal(10,2), volume bigint"
    for changed in ([("C", date(2023, 1, 9))], [(rng.choice("ABCD"), day()) for _ in range(6)], [("B", date(2025, 1, 1))]):
        rows = {key: price() for key in changed}
        months = table.load(spark.createDataFrame([(s, d, *[p] * 4, 10) for (s, d), p in rows.items()], updates), NOW)
        if changed[0] == ("C", date(2023, 1, 9)):
            # Symbol C's next bar is in June; the others trade in February.
            assert {"2023-01", "2023-06"} <= set(months) and len(months) < 6
        columns, got = spark_rows(table.fact.read())
        full = history.sector_history(stage_prices(table.prices.read(), NOW), versions, NOW)
        assert_same_rows(columns, got, columns, spark_rows(full)[1], key=KEY, label="after a load")
    assert table.catch_up(NOW) == []
    assert table.fact.read().where(F.col("sector") == "X").count() > 0


def test_a_long_history_is_read_once_per_symbol(spark):
    """No window frame runs from each bar to the end, which would take time in the square of a symbol's bars."""
    bars = spark.createDataFrame([("A", date(2024, 1, 2), Decimal(1), 5)], "symbol string, trading_date date, close_price decimal(10,2), volume bigint")
    versions = spark.createDataFrame([("A", date(2024, 3, 1), "X", 10)], "symbol string, valid_from date, sector string, shares_outstanding bigint")
    for frame in (history.changes_as_of(bars, versions), history.known_versions(spark.createDataFrame([], COMPANY_OVERVIEWS))):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "specifiedwindowframe" in plan and "currentrow$(), unboundedfollowing$()" not in plan
    assert [r["sector"] for r in history.changes_as_of(bars, versions).collect()] == ["X"]
