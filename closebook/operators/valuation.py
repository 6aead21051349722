"""Holdings, P&L, cash and NAV derived from the position ledger.

Decisions: a dividend is paid in cash on its row's date on the shares carried
into that day; NAV covers only funded accounts (those with any cash flow);
each funded account has one cash row per trading day from its first booked
trade or flow, and an equity row per open position.  Negative cash is allowed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum, is_open, round_half_even
from closebook.operators.calendar import CalendarBounds
from closebook.operators.ledger import _expand, by_account_day, holdings


def eod_holdings(ledger: DataFrame) -> DataFrame:
    """Split-adjusted shares per (tradeday, account, ticker) of open positions."""
    return holdings(ledger).select("tradeday", "account", "ticker", "quantity")


def _has_pnl() -> Column:
    return is_open(F.col("prev_quantity")) | (F.col("n_trades") > 0)


def _day_pnl() -> Column:
    worth = F.when(is_open(F.col("quantity")), F.col("market_value")).otherwise(0.0)
    before = F.when(is_open(F.col("prev_quantity")), F.col("prev_market_value")).otherwise(0.0)
    return round_half_even(worth - before - F.col("cost") + F.col("dividend_cash"), 6)


def pnl_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that carry a P&L row, with the rounded ``pnl``.

    A row exists while the position was open the day before or a trade was
    booked that day, so the day of a full exit has a row and later days do
    not.  A closed position is worth nothing, also one that never had a price.
    """
    return ledger.where(_has_pnl()).withColumn("pnl", _day_pnl())


def eod_pnl(ledger: DataFrame) -> DataFrame:
    """Daily P&L per (tradeday, account, ticker), rounded to 6 places, halves to even."""
    return pnl_rows(ledger).select("tradeday", "account", "ticker", "pnl")


def pnl_explained(ledger: DataFrame) -> DataFrame:
    """Daily P&L split into price moves, trading and dividends.

    ``carried`` is what the shares of the day before gained by the day's mark,
    and 0 while the ticker has none; ``traded`` is what the day's trades gained
    or lost against the mark.
    """
    rows = pnl_rows(ledger)
    held = is_open(F.col("prev_quantity"))
    before = F.when(held, F.col("prev_market_value")).otherwise(0.0)
    moved = F.when(held, F.col("prev_quantity") * F.col("split") * F.col("mark")).otherwise(0.0) - before
    carried = F.when(F.col("mark").isNotNull(), moved).otherwise(0.0)
    worth = F.when(is_open(F.col("quantity")), F.col("market_value")).otherwise(0.0)
    return rows.select("tradeday", "account", "ticker", carried.alias("carried"),
                       (worth - before - F.col("cost") - carried).alias("traded"), F.col("dividend_cash").alias("dividends"), "pnl")


def account_days(ledger: DataFrame, with_pnl: bool = False) -> DataFrame:
    """Market value, dividends and trade cost of each account's positions on each day, in one pass over the ledger.

    ``with_pnl`` adds their P&L and number of trades in the same pass.
    """
    worth = F.when(is_open(F.col("quantity")), F.col("market_value"))
    more = [F.when(_has_pnl(), _day_pnl()).alias("pnl"), "n_trades"] if with_pnl else []
    sums = [exact_sum("pnl").alias("pnl"), F.sum("n_trades").alias("n_trades")] if with_pnl else []
    rows = ledger.select("account", "tradeday", worth.alias("equity"), "dividend_cash", "cost", *more)
    return by_account_day(rows).agg(
        exact_sum("equity").alias("equity"), exact_sum("dividend_cash").alias("dividends"), exact_sum("cost").alias("cost"), *sums)


def cash_balance(totals: DataFrame, net: DataFrame, booked: DataFrame, calendar: DataFrame,
                 bounds: CalendarBounds) -> DataFrame:
    """Running cash of every account from flows, trade settlements and dividends.

    One row per account and trading day from its first booked trade or flow.
    ``totals`` has the market value, dividends and trade cost of each account and
    day, so the account-level window holds one row per trading day.  ``equity``,
    the market value, is passed on beside the cash.
    """
    per_day = totals.select("account", "tradeday", "equity", "dividends", F.col("cost").alias("_cost"))
    starts = (net.select("account", "tradeday")
              .unionByName(booked.select("account", "tradeday"))
              .groupBy("account").agg(F.min("tradeday").alias("start_day")))
    grid = _expand(starts, ["account"], calendar, bounds)
    rows = (grid.join(per_day, ["account", "tradeday"], "left")
            .join(booked.select("account", "tradeday", F.col("amount").alias("flow")),
                  ["account", "tradeday"], "left"))
    flow = F.coalesce(F.col("flow"), F.lit(0.0))
    dividends = F.coalesce(F.col("dividends"), F.lit(0.0))
    trade_cash = -F.coalesce(F.col("_cost"), F.lit(0.0)) + 0.0
    w = (Window.partitionBy("account").orderBy("tradeday")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.select("account", "tradeday", "equity", flow.alias("flow"), dividends.alias("dividends"),
                      trade_cash.alias("trade_cash"))
    return out.withColumn(
        "cash", F.sum(F.col("flow") + F.col("dividends") + F.col("trade_cash")).over(w) + 0.0)


def eod_nav(ledger: DataFrame, cash: DataFrame, funded: DataFrame) -> DataFrame:
    """NAV components of funded accounts: 'equity' per open position, 'cash' per day."""
    equity = (holdings(ledger).join(funded, "account", "left_semi")
              .select("tradeday", "account", F.lit("equity").alias("type"), "ticker",
                      F.col("market_value").alias("nav")))
    cash_rows = (cash.join(funded, "account", "left_semi")
                 .select("tradeday", "account", F.lit("cash").alias("type"),
                         F.lit(None).cast("string").alias("ticker"), F.col("cash").alias("nav")))
    return equity.unionByName(cash_rows)


def nav_totals(balances: DataFrame, funded: DataFrame) -> DataFrame:
    """NAV components of funded accounts, with all positions of a day in one 'equity' row.

    ``balances`` has the ``equity`` and ``cash`` of every account and day.  Each
    of its rows is turned into both components where it is, so an account's days
    stay together for the sums and windows that follow.
    """
    parts = F.array(*[F.struct(F.lit(name).alias("type"), F.col(name).alias("nav")) for name in ("equity", "cash")])
    return balances.join(funded, "account", "left_semi").select("tradeday", "account", F.inline(parts)).where(
        F.col("nav").isNotNull())


def dividend_income(ledger: DataFrame) -> DataFrame:
    """Dividend cash per (tradeday, account, ticker) on the shares carried into the day."""
    return (ledger.where(F.col("dividend_cash") != 0)
            .select("tradeday", "account", "ticker",
                    (F.col("prev_quantity") * F.col("split") + 0.0).alias("shares"),
                    "dividend", "dividend_cash"))


def holdings_on(day_ledger: DataFrame) -> DataFrame:
    """Open positions with market value and mark, from the ledger rows of one day."""
    return holdings(day_ledger).select("tradeday", "account", "ticker", "quantity", "market_value", "mark")


def closing_nav(day_ledger: DataFrame, cash_ledger: DataFrame, booked: DataFrame, day: dt.date) -> DataFrame:
    """Each account's NAV on the last trading day, without the days before it.

    It adds the positions of that day's ledger rows, the dividends and
    settlements of the ledger rows that move cash, and the booked flows.
    """
    parts = (holdings(day_ledger).select("account", F.col("market_value").alias("part"))
             .unionByName(cash_ledger.select("account", (F.col("dividend_cash") - F.col("cost")).alias("part")))
             .unionByName(booked.select("account", F.col("amount").alias("part"))))
    return parts.groupBy("account").agg(exact_sum("part").alias("nav")).select(
        F.lit(day).alias("tradeday"), "account", "nav")


def stale_marks(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open positions marked at a carried-forward close, with the days since it."""
    stale = holdings(ledger).where(F.col("priced_day") < F.col("tradeday"))
    priced = F.broadcast(calendar.select(F.col("tradeday").alias("priced_day"),
                                         F.col("seq").alias("_priced_seq")))
    return (stale.join(priced, "priced_day")
            .select("tradeday", "account", "ticker", "quantity", "priced_day", "mark",
                    (F.col("seq") - F.col("_priced_seq")).cast("int").alias("stale_days")))


def unpriced_positions(ledger: DataFrame) -> DataFrame:
    """Open positions carried at cost because the ticker has no close on or before the day."""
    return (holdings(ledger).where(F.col("mark").isNull())
            .select("tradeday", "account", "ticker", "quantity", "market_value"))


def book_exposure(ledger: DataFrame) -> DataFrame:
    """Firm-wide holders, long and short shares and market value per (tradeday, ticker)."""
    q = F.col("quantity")
    return (holdings(ledger).groupBy("tradeday", "ticker")
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 F.coalesce(exact_sum(F.when(q > 0, q)), F.lit(0.0)).alias("long_quantity"),
                 F.coalesce(exact_sum(F.when(q < 0, q)), F.lit(0.0)).alias("short_quantity"),
                 exact_sum("market_value").alias("market_value")))


def daily_pnl_by_account(pnl: DataFrame) -> DataFrame:
    """Account-level daily P&L: sum of rounded ticker P&L and the number of rows."""
    return (by_account_day(pnl.select("tradeday", "account", "pnl"))
            .agg(exact_sum("pnl").alias("pnl"), F.count(F.lit(1)).alias("n_tickers"))
            .select("tradeday", "account", "pnl", "n_tickers"))
