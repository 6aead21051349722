"""The book: every derived frame of one end-of-day state, built lazily.

``Book`` wires the operators together once so that each job or query asks
for the frame it needs (``book.ledger``, ``book.returns``, ...) and Spark
plans only that lineage.  The trading calendar and its day map are small
(bounded by the span in days) and cached, since nearly every frame
broadcasts them.

Frames that many others reuse (resolved prices, ticker marks, net trades, the
runs between a position's trades and the daily totals of accounts) are
materialized as Parquet tables in the session's checkpoint folder: each is
computed once, later plans start from its files, and a lost executor costs a
re-read, not a recomputation of the whole lineage.  The position ledger is by
far the largest frame and is made from the runs wherever it is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import (audit, benchmarks, calendar as cal, flows, ingest, ledger, performance,
                                 prices, trades, universe, valuation)
from closebook.schemas import INPUT_SCHEMAS
from closebook.sources.scratch import materialize
from closebook.sources.tables import InputTables


class Book:
    """Derived frames over input tables, given by name or read from ``inputs``.

    ``resolved_prices`` may be passed to value the book on an already written
    eod_price table instead of resolving the archive again.  With
    ``materialize=False`` shared frames stay lazy (one plan per action).
    """

    def __init__(self, spark: SparkSession, *, inputs: InputTables | None = None,
                 resolved_prices: DataFrame | None = None,
                 benchmarks: Sequence[str] = universe.DEFAULT_BENCHMARKS,
                 materialize: bool = True, **tables: DataFrame):
        self.spark = spark
        self.materialize = materialize
        self._inputs = inputs
        self._resolved = resolved_prices
        unknown = set(tables) - set(INPUT_SCHEMAS)
        if unknown:
            raise TypeError(f"not input tables: {sorted(unknown)}")
        for name, frame in tables.items():
            self.use(name, frame)
        self.benchmarks = tuple(benchmarks)

    @classmethod
    def from_inputs(cls, inputs, **kwargs) -> "Book":
        """A book over the input tables of an ``InputTables`` directory."""
        return cls(inputs.spark, inputs=inputs, **kwargs)

    def __getattr__(self, name: str) -> DataFrame:
        """Input tables are opened on first use, so a job needs only those it reads."""
        inputs = self.__dict__.get("_inputs")
        if name not in INPUT_SCHEMAS or inputs is None:
            raise AttributeError(f"the book has no {name}")
        return self.use(name, inputs.read(name))

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize else df

    def use(self, name: str, frame: DataFrame) -> DataFrame:
        """Serve ``name`` (e.g. ``ledger``) from ``frame``, such as a table just written."""
        self.__dict__[name] = frame
        return frame

    # -- prices and calendar ---------------------------------------------------
    @cached_property
    def prices(self) -> DataFrame:
        if self._resolved is not None:
            return self._resolved
        return self._shared(prices.resolve_prices(self.price_archive, self.pin_rules))

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.trade_calendar(self.prices).cache()

    @cached_property
    def bounds(self) -> cal.CalendarBounds:
        return cal.calendar_bounds(self.calendar)

    @cached_property
    def day_map(self) -> DataFrame:
        return cal.day_map(self.calendar).cache()

    @cached_property
    def benchmark_frame(self) -> DataFrame:
        return universe.benchmark_frame(self.spark, self.benchmarks)

    # -- trades and flows ------------------------------------------------------
    @cached_property
    def booked_trades(self) -> DataFrame:
        return trades.booked_trades(self.trade_log, self.day_map, self.bounds)

    @cached_property
    def net_trades(self) -> DataFrame:
        return self._shared(trades.net_trades(self.booked_trades))

    @cached_property
    def booked_flows(self) -> DataFrame:
        return flows.booked_flows(self.cash_flows, self.day_map, self.bounds)

    @cached_property
    def funded(self) -> DataFrame:
        return flows.funded_accounts(self.cash_flows)

    @cached_property
    def daily_flows(self) -> DataFrame:
        return flows.daily_flows(self.cash_flows)

    # -- ticker level ----------------------------------------------------------
    @cached_property
    def ticker_days(self) -> DataFrame:
        return ledger.ticker_days(self.prices)

    @cached_property
    def split_factors(self) -> DataFrame:
        return ledger.split_factors(self.ticker_days)

    @cached_property
    def ticker_marks(self) -> DataFrame:
        return self._shared(ledger.ticker_marks(self.ticker_days, self.calendar, self.bounds))

    @cached_property
    def asof_marks(self) -> DataFrame:
        # Not from the shared table: marks need no dividends, so conflicts there do not matter.
        return ledger.asof_marks(ledger.ticker_marks(self.ticker_days, self.calendar, self.bounds))

    # -- positions -------------------------------------------------------------
    @cached_property
    def position_calendar(self) -> DataFrame:
        return ledger.position_calendar(self.net_trades, self.calendar, self.bounds)

    @cached_property
    def ticker_histories(self) -> DataFrame:
        return ledger.ticker_histories(self.ticker_marks)

    @cached_property
    def runs(self) -> DataFrame:
        return self._shared(ledger.position_runs(self.net_trades, self.ticker_marks, self.calendar, self.bounds))

    @cached_property
    def held_tickers(self) -> DataFrame:
        return ledger.held_tickers(self.net_trades, self.ticker_marks, self.calendar, self.bounds)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.position_ledger(self.runs, self.ticker_histories, self.calendar)

    @cached_property
    def account_days(self) -> DataFrame:
        return self._shared(valuation.account_days(self.ledger))

    @cached_property
    def account_pnl_days(self) -> DataFrame:
        """``account_days`` with P&L and trades.  Asked for first, it serves as ``account_days`` too."""
        return self.use("account_days", self._shared(valuation.account_days(self.ledger, with_pnl=True)))

    def ledger_on(self, seq: int) -> DataFrame:
        """Ledger rows of one trading day (by its number), without making those of other days."""
        held = self.runs.where(F.lit(seq).between(F.col("seq"), F.col("last_seq")))
        return ledger.position_ledger(held, self.ticker_histories, self.calendar, lambda day, booked, info: day == seq)

    @cached_property
    def cash_ledger(self) -> DataFrame:
        """Ledger rows of the days on which a position trades or may earn a dividend."""
        return ledger.position_ledger(self.runs, self.ticker_histories, self.calendar,
                                      lambda day, booked, info: booked | F.coalesce(info["dividend"] != 0, F.lit(False)))

    @cached_property
    def holdings(self) -> DataFrame:
        return valuation.eod_holdings(self.ledger)

    @cached_property
    def pnl(self) -> DataFrame:
        return valuation.eod_pnl(self.ledger)

    @cached_property
    def account_balances(self) -> DataFrame:
        """Cash and market value of every account and day."""
        return valuation.cash_balance(self.account_days, self.net_trades, self.booked_flows,
                                      self.calendar, self.bounds)

    @cached_property
    def cash(self) -> DataFrame:
        return self.account_balances.drop("equity")

    @cached_property
    def nav(self) -> DataFrame:
        return valuation.eod_nav(self.ledger, self.cash, self.funded)

    # -- account level ---------------------------------------------------------
    @cached_property
    def nav_totals(self) -> DataFrame:
        return valuation.nav_totals(self.account_balances, self.funded)

    @cached_property
    def account_nav(self) -> DataFrame:
        return performance.account_nav(self.nav_totals)

    @cached_property
    def closing_nav(self) -> DataFrame:
        """NAV of every account on the last trading day."""
        return valuation.closing_nav(self.ledger_on(self.bounds.n_days), self.cash_ledger, self.booked_flows,
                                     self.bounds.last_day)

    @cached_property
    def benchmark_returns(self) -> DataFrame:
        """Daily returns of the funded accounts against each benchmark."""
        days = ledger.ticker_days(prices.latest_prices(self.benchmark_archive))
        return benchmarks.relative_returns(self.returns, benchmarks.benchmark_returns(
            days, self.calendar, self.benchmarks))

    @cached_property
    def previous_nav(self) -> DataFrame:
        return performance.previous_nav(self.account_nav)

    @cached_property
    def returns(self) -> DataFrame:
        return performance.account_daily_return(self.previous_nav, self.booked_flows)

    def _attribution(self, account_days: DataFrame) -> DataFrame:
        """Attribution from what each account had invested each day, with the other values of its days."""
        runs = ledger.on_days_of(self.runs, account_days, self.calendar)
        rows = valuation.pnl_rows(ledger.position_ledger(runs, self.ticker_histories, self.calendar))
        values = [c for c in account_days.columns if c not in ("tradeday", "account")]
        return performance.attribution(rows.select("tradeday", "account", "ticker", "pnl", *values))

    @cached_property
    def attribution_stored_dates(self) -> DataFrame:
        """Attribution with same-day flows matched on their stored dates."""
        return self._attribution(performance.invested(self.previous_nav, self.daily_flows))

    @cached_property
    def attribution_booked(self) -> DataFrame:
        """Attribution with flows moved to their booking day."""
        return self._attribution(performance.invested(self.previous_nav, self.booked_flows))

    @cached_property
    def attribution_grown(self) -> DataFrame:
        """``attribution_booked`` with the growth of the account since the month began."""
        invested = performance.invested(self.previous_nav, self.booked_flows)
        return self._attribution(invested.join(performance.growth(self.returns), ["tradeday", "account"]))

    # -- ingest ----------------------------------------------------------------
    @cached_property
    def traded_universe(self) -> DataFrame:
        return universe.traded_universe(self.trade_log, self.benchmarks)

    @cached_property
    def index_universe(self) -> DataFrame:
        return universe.index_universe(self.index_members)

    @cached_property
    def normalized_payloads(self) -> DataFrame:
        return ingest.normalize_payloads(self.vendor_payloads)

    @cached_property
    def rejected_payloads(self) -> DataFrame:
        return ingest.reject_payloads(self.vendor_payloads)

    # -- audits ----------------------------------------------------------------
    def suspect_price_flags(self, threshold: float = 0.1) -> DataFrame:
        return audit.suspect_price_flags(self.ticker_days, self.split_factors, threshold)
