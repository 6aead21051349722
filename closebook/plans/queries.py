"""Named queries over a directory of input tables.

Each function takes ``(spark, source_dir)``, reads the input tables stored as
``<source_dir>/<name>.parquet`` and returns the query's DataFrame.  Queries
that replace or append tables write them through ``closebook.plans.eod`` and
``closebook.plans.loads``; the ones here only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import (audit, benchmarks, calendar, flows, ingest, ledger, performance, price_history,
                                 prices, risk, statements, tax_lots as lots, trades, universe, valuation,
                                 wash_sales as washes)
from closebook.plans.book import Book
from closebook.sources.tables import InputTables

# Start of the price-load run whose pending tickers are listed (UTC).
RUN_START = dt.datetime(2024, 6, 24, 0, 0, 0, tzinfo=dt.timezone.utc)
# Date of the point-in-time holdings report.
HOLDINGS_DATE = dt.date(2024, 3, 28)
# Moment of the NAV report that is explained (UTC).
KNOWN_AT = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Benchmark of the performance factsheet.
FACTSHEET_BENCHMARK = "SPY"
# Weekend load gives a ticker up after this many failed attempts.
WEEKEND_MAX_ATTEMPTS = 2


def book(spark: SparkSession, source_dir: str) -> Book:
    return Book.from_inputs(InputTables(spark, source_dir))


def dates_only(spark: SparkSession, source_dir: str) -> Book:
    """A book for a query that needs no prices but their dates: it writes no shared tables."""
    return Book.from_inputs(InputTables(spark, source_dir), materialize=False)


def _inputs(spark: SparkSession, source_dir: str) -> InputTables:
    return InputTables(spark, source_dir)


# -- universes -------------------------------------------------------------------
def traded_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return universe.traded_universe(_inputs(spark, source_dir).trade_log())


def index_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return universe.index_universe(_inputs(spark, source_dir).index_members())


def list_futures_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return universe.futures_universe(_inputs(spark, source_dir).futures_roster())


# -- payloads --------------------------------------------------------------------
def normalize_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.normalize_payloads(_inputs(spark, source_dir).vendor_payloads())


def reject_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.reject_payloads(_inputs(spark, source_dir).vendor_payloads())


def pending_tickers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = _inputs(spark, source_dir)
    return ingest.pending_tickers(universe.traded_universe(inputs.trade_log()),
                                  inputs.vendor_payloads(), RUN_START)


def pending_tickers_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = _inputs(spark, source_dir)
    return ingest.pending_tickers(universe.index_universe(inputs.index_members()),
                                  inputs.vendor_payloads(), RUN_START, WEEKEND_MAX_ATTEMPTS)


# -- prices ----------------------------------------------------------------------
def newest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.newest_vintage(_inputs(spark, source_dir).price_archive())


def latest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.latest_prices(_inputs(spark, source_dir).price_archive())


def pin_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = _inputs(spark, source_dir)
    return prices.resolve_prices(inputs.price_archive(), inputs.pin_rules())


def relevant_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    return prices.relevant_prices(b.prices, b.held_tickers, b.benchmark_frame)


def price_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.price_restatements(_inputs(spark, source_dir).price_archive())


def vintage_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.vintage_inventory(_inputs(spark, source_dir).price_archive())


def corporate_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.corporate_actions(book(spark, source_dir).prices)


def price_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    return audit.price_coverage(b.prices, b.calendar)


def price_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each price with the time span in which it was believed."""
    return price_history.price_validity_intervals(_inputs(spark, source_dir).price_archive())


def adjusted_close_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closes adjusted for splits and dividends, and how far the vendor's departs."""
    return price_history.adjusted_closes(dates_only(spark, source_dir).prices)


def suspect_price_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).suspect_price_flags()


# -- calendar, trades, flows -------------------------------------------------------
def trade_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return dates_only(spark, source_dir).calendar


def validate_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return trades.validate_trades(_inputs(spark, source_dir).trade_log())


def booked_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return dates_only(spark, source_dir).booked_trades


def net_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return dates_only(spark, source_dir).net_trades.select(
        "tradeday", "account", "ticker", "net_quantity", "net_cost", "n_trades")


def off_calendar_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    b = dates_only(spark, source_dir)
    return trades.off_calendar_trades(b.trade_log, b.calendar, b.day_map, b.bounds)


def booked_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return dates_only(spark, source_dir).booked_flows.select("tradeday", "account", "amount", "n_flows")


def daily_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return flows.daily_flows(_inputs(spark, source_dir).cash_flows())


def funded_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return flows.funded_accounts(_inputs(spark, source_dir).cash_flows())


# -- ticker and position level ------------------------------------------------------
def split_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).split_factors


def asof_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).asof_marks


def position_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return dates_only(spark, source_dir).position_calendar.select("account", "ticker", "tradeday")


def position_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).ledger.select(
        "account", "ticker", "tradeday", "quantity", "market_value", "cost", "dividend_cash")


def holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).holdings


def pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).pnl


def cash_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).cash


def nav(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).nav


def dividend_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuation.dividend_income(book(spark, source_dir).ledger)


def holdings_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    seq = b.calendar.where(F.col("tradeday") <= F.lit(HOLDINGS_DATE)).count()
    return valuation.holdings_on(b.ledger_on(seq))


def stale_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    return valuation.stale_marks(b.ledger, b.calendar)


def unpriced_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuation.unpriced_positions(book(spark, source_dir).ledger)


def book_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuation.book_exposure(book(spark, source_dir).ledger)


def daily_pnl_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuation.daily_pnl_by_account(book(spark, source_dir).pnl)


# -- account level ----------------------------------------------------------------
def account_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).account_nav


def previous_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).previous_nav


def account_daily_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).returns


def attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).attribution_stored_dates.drop("pnl")


def attribution_booked(spark: SparkSession, source_dir: str) -> DataFrame:
    return book(spark, source_dir).attribution_booked.drop("pnl")


def nav_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    return performance.nav_reconciliation(b.returns, b.pnl)


def attribution_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    return performance.attribution_reconciliation(b.returns, b.attribution_booked)


def contribution_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.contribution_totals(book(spark, source_dir).attribution_booked)


def linked_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticker's contribution to its account's compounded monthly return."""
    return performance.linked_contributions(book(spark, source_dir).attribution_grown)


def margin_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each funded account was below its maintenance margin, and by how much."""
    b = book(spark, source_dir)
    return performance.margin_calls(b.nav, b.bounds.last_day)


def pnl_explained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily P&L as price moves, trading against the day's mark, and dividends."""
    return valuation.pnl_explained(book(spark, source_dir).ledger)


def time_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.time_weighted_return(book(spark, source_dir).returns)


def money_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    b = book(spark, source_dir)
    if b.bounds.empty:
        return spark.createDataFrame([], performance.MWR_SCHEMA)
    return performance.money_weighted_return(b.closing_nav, b.booked_flows, b.funded,
                                             b.bounds.last_day)


def account_return_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.return_percentiles(book(spark, source_dir).returns)


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statement of every funded account."""
    b = book(spark, source_dir)
    position_days = b.account_pnl_days
    moved = calendar.book_on_calendar(b.cash_flows, "tradeday", b.day_map, b.bounds)
    return statements.account_statements(b.returns, position_days, moved)


def nav_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """NAV as prices were known at ``KNOWN_AT``, beside the NAV with today's prices."""
    now = book(spark, source_dir)
    then = book(spark, source_dir)
    then.use("price_archive", now.price_archive.where(F.col("modified") <= F.lit(KNOWN_AT)))
    return statements.nav_changes(then.account_nav, now.account_nav)


# -- gains, risk and benchmarks ------------------------------------------------------
def tax_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales matched with purchases, first in, first out, and the lots still open."""
    b = book(spark, source_dir)
    # Marks planned afresh: only their split factors are computed.
    return lots.tax_lots(b.booked_trades, ledger.ticker_marks(b.ticker_days, b.calendar, b.bounds))


def wash_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Losses that may not be deducted, as the account bought the ticker again within 30 days."""
    return washes.wash_sales(tax_lots(spark, source_dir))


def historical_value_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-day value at risk of every account's present positions."""
    b = book(spark, source_dir)
    held = valuation.holdings_on(b.ledger_on(b.bounds.n_days))
    return risk.historical_value_at_risk(held, b.ticker_histories, b.bounds.n_days)


def ewma_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present risk of every account, recent moves counting most, by position."""
    b = book(spark, source_dir)
    held = valuation.holdings_on(b.ledger_on(b.bounds.n_days))
    return risk.ewma_volatility(held, b.ticker_histories, b.bounds.n_days)


def benchmark_relative_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily returns of funded accounts less those of each benchmark."""
    return book(spark, source_dir).benchmark_returns


def performance_factsheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volatility, tracking error, beta and largest drawdown against ``FACTSHEET_BENCHMARK``."""
    relative = book(spark, source_dir).benchmark_returns
    return benchmarks.factsheet(relative.where(F.col("benchmark") == FACTSHEET_BENCHMARK))
