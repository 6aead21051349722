"""Physical plans: no row-at-a-time Python, no Cartesian products, filters reach
the scan, and windows are partitioned where the data is large."""

from __future__ import annotations

import datetime as dt

import pytest

from closebook.operators import ingest, performance, prices, risk, valuation
from closebook.plans import queries
from closebook.plans.book import Book
from closebook.sources.tables import InputTables
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def book(spark):
    return Book.from_inputs(InputTables(spark, data_dir("sf0.001")), materialize=False)


@pytest.mark.parametrize("frame", ["ledger", "pnl", "nav", "returns", "attribution_booked",
                                   "asof_marks", "booked_flows"])
def test_valuation_plans_stay_in_the_jvm(book, frame):
    plan = _plan(getattr(book, frame))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{frame}: {bad}"


def test_position_windows_are_partitioned(book):
    plan = book.ledger._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    assert "SinglePartition" not in plan.split("Window")[0]


@pytest.mark.parametrize("report", ["account_days", "daily_pnl", "nav_reconciliation", "attribution_reconciliation", "margin_calls"])
def test_daily_rows_are_summed_after_the_shuffle(spark, report):
    """Sums before it would hold a buffer for nearly every ledger row."""
    def frame(columns):
        return spark.createDataFrame([], f"tradeday date, account string, {columns}")

    returns = frame("nav double, prev_nav double, flow double, ret double")
    plan = _plan({
        "account_days": lambda: valuation.account_days(frame("quantity double, market_value double, dividend_cash double, cost double")),
        "daily_pnl": lambda: valuation.daily_pnl_by_account(frame("pnl double")),
        "nav_reconciliation": lambda: performance.nav_reconciliation(returns, frame("pnl double")),
        "attribution_reconciliation": lambda: performance.attribution_reconciliation(returns, frame("attr double")),
        "margin_calls": lambda: performance.margin_calls(frame("type string, nav double"), dt.date(2024, 1, 2)),
    }[report]()).splitlines()
    steps = [line for line in plan if "Project" not in line]
    daily = [at for at, line in enumerate(steps) if "partial_" in line and "account#" in line and "tradeday#" in line.split("functions=")[0]]
    assert daily and all("Exchange hashpartitioning(account#" in steps[at + 1] for at in daily)


def test_statements_make_the_ledger_once(spark):
    """Their P&L is summed together with the market values behind the NAV."""
    plan = _plan(queries.account_statements(spark, data_dir("sf0.001")))
    assert "pnl#" in plan and "last_seq#" not in plan


def test_account_days_stay_together_from_cash_to_previous_nav(book):
    """One shuffle by account serves the running cash, the NAV and its lag."""
    lag, found, _ = _plan(book.previous_nav).partition("Window [sum(")
    assert found and "lag(nav#" in lag and "Exchange" not in lag and "Union" not in lag


def test_return_sketches_are_made_after_the_shuffle(spark):
    """Sketches before it would hold few returns each."""
    returns = spark.createDataFrame([], "account string, tradeday date, ret double")
    assert "Exchange" not in _plan(performance.return_percentiles(returns)).split("partial_percentile_approx")[0]


def test_scenarios_are_summed_where_the_account_is(book):
    """Sums by ticker would be held for nearly every position and day."""
    held = valuation.holdings_on(book.ledger_on(book.bounds.n_days))
    plan = _plan(risk.historical_value_at_risk(held, book.ticker_histories, book.bounds.n_days))
    above = plan.split("Generate posexplode(")[0]
    assert above != plan and "Exchange" not in above


def test_busy_tickers_are_spread_over_tasks(book):
    """Net trades meet their ticker's day, not its whole history, and windows see one position."""
    above = _plan(book.runs).split("SortMergeJoin")[0].split("BroadcastHashJoin [ticker")[0]
    assert "Window" in above and "Exchange hashpartitioning(account" in above
    assert "collect_list(struct(seq" not in _plan(book.runs)


def test_filters_and_columns_reach_the_scan(spark):
    payloads = InputTables(spark, data_dir("sf0.001")).vendor_payloads()
    recent = payloads.where(payloads.fetched_at >= dt.datetime(2024, 6, 24)).select("ticker")
    plan = _plan(recent)
    assert "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual(fetched_at" in plan
    assert "ReadSchema: struct<ticker:string,fetched_at:timestamp>" in plan


def test_latest_prices_limits_before_the_shuffle(spark):
    archive = InputTables(spark, data_dir("sf0.001")).price_archive()
    plan = _plan(prices.latest_prices(archive))
    assert plan.count("WindowGroupLimit") >= 2


def test_resolving_prices_reads_the_archive_once(spark):
    inputs = InputTables(spark, data_dir("sf0.001"))
    plan = _plan(prices.resolve_prices(inputs.price_archive(), inputs.pin_rules()))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("price_archive" in line for line in scans) == 1 and len(scans) == 2
    assert plan.count("WindowGroupLimit") >= 2 and "BroadcastHashJoin" in plan


def test_payload_parsing_uses_no_python(spark):
    payloads = InputTables(spark, data_dir("sf0.001")).vendor_payloads()
    plan = _plan(ingest.normalize_payloads(payloads))
    assert "Python" not in plan
