"""Monthly account statements and the comparison of two valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum, zero_if_null


def account_statements(returns: DataFrame, position_days: DataFrame, moved_flows: DataFrame) -> DataFrame:
    """Statement of every account and month that has a NAV.

    ``returns`` holds the daily NAV, previous NAV and return, ``position_days``
    what each account's positions earned and traded each day, ``moved_flows`` the
    single cash flows with their ``booked_day``.  Opening NAV plus deposits,
    withdrawals and P&L (dividends included) gives the closing NAV, up to the
    rounding of the P&L; a month's closing NAV is the next one's opening NAV.
    """
    month = F.trunc("tradeday", "month").alias("month")
    days = returns.groupBy("account", month).agg(
        F.min_by("prev_nav", "tradeday").alias("opening_nav"), F.max_by("nav", "tradeday").alias("closing_nav"),
        (F.product(F.col("ret") + 1.0) - 1.0).alias("ret"))
    amount = F.col("amount")
    flows = moved_flows.groupBy("account", F.trunc("booked_day", "month").alias("month")).agg(
        exact_sum(F.when(amount > 0, amount)).alias("deposits"), exact_sum(F.when(amount < 0, amount)).alias("withdrawals"))
    positions = position_days.groupBy("account", month).agg(
        exact_sum("dividends").alias("dividends"), exact_sum("pnl").alias("pnl"), F.sum("n_trades").alias("n_trades"))
    rows = days.join(flows, ["account", "month"], "left").join(positions, ["account", "month"], "left")
    return rows.select("account", "month", "opening_nav", *[zero_if_null(F.col(c)).alias(c) for c in (
        "deposits", "withdrawals", "dividends", "pnl")], "closing_nav", "ret", F.coalesce("n_trades", F.lit(0)).alias("n_trades"))


def nav_changes(then: DataFrame, now: DataFrame) -> DataFrame:
    """Each NAV of an earlier valuation beside that of a later one (NULL where it has none)."""
    later = now.select("tradeday", "account", F.col("nav").alias("nav_now"))
    return then.join(later, ["tradeday", "account"], "left").select(
        "tradeday", "account", F.col("nav").alias("nav_then"), "nav_now", (F.col("nav_now") - F.col("nav")).alias("change"))
