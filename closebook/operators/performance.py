"""Account NAV, returns, attribution and their reconciliations.

Flows count as arriving at the start of the day, so a day's return is
``nav / (prev_nav + flow) - 1`` and a ticker's contribution is
``pnl / (prev_nav + flow)``.  "Previous" is the account's previous NAV row in
tradeday order (0 on its first row), never the previous calendar day.  A zero
denominator gives NULL instead of an infinity.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum, safe_ratio, zero_if_null
from closebook.operators.ledger import by_account_day


def account_nav(nav: DataFrame) -> DataFrame:
    """Total NAV per (tradeday, account): the sum of its equity and cash rows."""
    return nav.groupBy("tradeday", "account").agg(exact_sum("nav").alias("nav"))


def previous_nav(acct_nav: DataFrame) -> DataFrame:
    """Each NAV row with the account's previous row's NAV (0 on the first)."""
    w = Window.partitionBy("account").orderBy("tradeday")
    return acct_nav.select("tradeday", "account", "nav",
                           F.lag("nav", 1, 0.0).over(w).alias("prev_nav"))


def account_daily_return(prev: DataFrame, booked: DataFrame) -> DataFrame:
    """Daily return per funded account with the booked flow counted at the start."""
    rows = prev.join(booked.select("tradeday", "account", F.col("amount").alias("flow")),
                     ["tradeday", "account"], "left")
    flow = F.coalesce(F.col("flow"), F.lit(0.0))
    ratio = safe_ratio(F.col("nav"), F.col("prev_nav") + flow)
    return rows.select("tradeday", "account", "nav", "prev_nav", flow.alias("flow"),
                       (ratio - 1.0).alias("ret"))


def invested(prev: DataFrame, amounts: DataFrame) -> DataFrame:
    """What each funded account had at the start of each day: its previous NAV and the day's flows.

    ``amounts`` is (tradeday, account, amount): the same-day flows to count.
    """
    rows = prev.join(amounts.select("tradeday", "account", "amount"), ["tradeday", "account"], "left")
    return rows.select("tradeday", "account", (F.col("prev_nav") + zero_if_null(F.col("amount"))).alias("invested"))


def attribution(pnl: DataFrame) -> DataFrame:
    """Each P&L row's contribution to its funded account's return that day.

    The rows carry what their account had ``invested`` that day; ``attr`` is
    NULL where that is 0.
    """
    others = [c for c in pnl.columns if c not in ("tradeday", "account", "ticker", "pnl", "invested")]
    return pnl.select("tradeday", "account", "ticker", safe_ratio(F.col("pnl"), F.col("invested")).alias("attr"), "pnl", *others)


def nav_reconciliation(returns: DataFrame, pnl: DataFrame) -> DataFrame:
    """NAV change against flows plus P&L per account and day; ``diff`` shows breaks."""
    per_day = by_account_day(pnl.select("tradeday", "account", "pnl")).agg(exact_sum("pnl").alias("pnl"))
    rows = returns.join(per_day, ["tradeday", "account"], "left")
    p = F.coalesce(F.col("pnl"), F.lit(0.0))
    expected = F.col("prev_nav") + F.col("flow") + p
    return rows.select("tradeday", "account", "nav", p.alias("pnl"), expected.alias("expected"),
                       (F.col("nav") - expected).alias("diff"))


def attribution_reconciliation(returns: DataFrame, attr: DataFrame) -> DataFrame:
    """Daily return against the sum of ticker contributions."""
    per_day = by_account_day(attr.select("tradeday", "account", "attr")).agg(exact_sum("attr").alias("attr_sum"))
    rows = returns.where(F.col("ret").isNotNull()).join(per_day, ["tradeday", "account"], "left")
    attr_sum = F.coalesce(F.col("attr_sum"), F.lit(0.0))
    return rows.select("tradeday", "account", "ret", attr_sum.alias("attr_sum"),
                       (F.col("ret") - attr_sum).alias("diff"))


def contribution_totals(attr: DataFrame) -> DataFrame:
    """Summed daily contribution and P&L of each (account, ticker)."""
    return (attr.groupBy("account", "ticker")
            .agg(exact_sum("attr").alias("total_attr"), exact_sum("pnl").alias("total_pnl"),
                 F.count(F.lit(1)).alias("days"), F.min("tradeday").alias("first_day"),
                 F.max("tradeday").alias("last_day")))


def growth(returns: DataFrame) -> DataFrame:
    """What each account's money had grown to since the month began, before each day: the product of 1 + ret."""
    so_far = (Window.partitionBy("account", F.trunc("tradeday", "month")).orderBy("tradeday")
              .rowsBetween(Window.unboundedPreceding, -1))
    return returns.select("tradeday", "account", F.coalesce(
        F.product(F.coalesce(F.col("ret") + 1.0, F.lit(1.0))).over(so_far), F.lit(1.0)).alias("growth"))


def linked_contributions(attr: DataFrame) -> DataFrame:
    """Each ticker's contribution to its account's compounded return of a month.

    A day's contribution grows with the returns of the days before it, so it
    counts times the row's ``growth``.  Over all tickers the results add up to
    the month's return.  Days without a return contribute nothing.  Also has
    the month's summed P&L.
    """
    return attr.groupBy("account", F.trunc("tradeday", "month").alias("month"), "ticker").agg(
        zero_if_null(exact_sum(F.col("attr") * F.col("growth"))).alias("contribution"), exact_sum("pnl").alias("pnl"))


def margin_calls(nav: DataFrame, last_day: dt.date | None, long_share: float = 0.25, short_share: float = 0.3) -> DataFrame:
    """Unbroken runs of days on which an account's equity is below its maintenance margin.

    The margin is a share of the long and of the short market value.  ``nav``
    holds the equity and cash rows of each day.  One row per account and run:
    its first and last day, number of days, worst and last shortfall, and
    whether it lasts until ``last_day``.
    """
    equity = F.when(F.col("type") == "equity", F.col("nav"))
    long, short = (zero_if_null(exact_sum(F.when(side, equity))) for side in (equity > 0, equity < 0))
    days = by_account_day(nav.select("account", "tradeday", "type", "nav")).agg(
        (long * long_share - short * short_share - exact_sum("nav")).alias("shortfall"))
    by_day = Window.partitionBy("account").orderBy("tradeday")
    called = days.withColumn("day", F.row_number().over(by_day)).where(F.col("shortfall") >= 0.01)
    # Days in a row are as far from the first as there are called days between.
    runs = called.withColumn("run", F.col("day") - F.row_number().over(by_day))
    return runs.groupBy("account", "run").agg(
        F.min("tradeday").alias("first_day"), F.max("tradeday").alias("last_day"), F.count("*").alias("n_days"),
        F.max("shortfall").alias("worst_shortfall"), F.max_by("shortfall", "tradeday").alias("last_shortfall")).select(
        "account", "first_day", "last_day", "n_days", "worst_shortfall", "last_shortfall",
        (F.col("last_day") == F.lit(last_day)).alias("is_open"))


def time_weighted_return(returns: DataFrame) -> DataFrame:
    """Compounded daily returns per account: product(1 + ret) - 1 over non-NULL rets."""
    r = F.col("ret")
    return (returns.groupBy("account")
            .agg((F.coalesce(F.product(F.when(r.isNotNull(), 1.0 + r)), F.lit(1.0)) - 1.0)
                 .alias("twr"),
                 F.count(r).alias("n_days"),
                 F.min("tradeday").alias("first_day"), F.max("tradeday").alias("last_day")))


def return_percentiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each account's daily returns.

    ``percentile_approx`` keeps a bounded sketch per account, so even an
    account with a very long history never gathers its returns in one place;
    its rank error is at most n / accuracy.  Returns come by day, so an
    account's are brought together first: else nearly each would start a
    sketch of its own, to be sent and merged.
    """
    rets = returns.where(F.col("ret").isNotNull()).select("account", "ret").repartition("account")
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    return (rets.groupBy("account")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("account", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


# Rate bracket searched for the money-weighted return (open interval).
MWR_LOW, MWR_HIGH = -0.99, 100.0
MWR_SCHEMA = "account string, mwr double, n_flows long, nav_end double"


def solve_mwr(amounts: np.ndarray, years: np.ndarray, target: float) -> float | None:
    """Rate r in (-0.99, 100) with sum(a * (1 + r) ** years) = target, nearest 0.

    Ranges of rates are searched in order of their distance from 0.  Inflows
    and outflows each grow with the rate, which bounds the difference and its
    slope over a range: a range is dropped where no root fits, bisected where
    the slope keeps its sign, and halved otherwise, so close pairs of roots
    are found as well.
    """
    gain, loss = np.maximum(amounts, 0.0), np.maximum(-amounts, 0.0)

    def sides(rate: float) -> tuple[float, float]:
        power = np.power(1.0 + rate, years)
        return gain @ power, loss @ power

    def value(rate: float) -> float:
        return float(amounts @ np.power(1.0 + rate, years)) - target

    waiting = [(0.0, MWR_LOW, 0.0), (0.0, 0.0, MWR_HIGH)]
    best: float | None = None
    while waiting:
        near, low, high = heapq.heappop(waiting)
        if best is not None and near >= abs(best):
            break
        (in_low, out_low), (in_high, out_high) = sides(low), sides(high)
        if in_high - out_low < target or in_low - out_high > target:
            continue
        root = None
        if _one_way(amounts, years, low, high) or high - low < 1e-12:
            root = _bisect(value, low, high)
        else:
            middle = 0.5 * (low + high)
            for a, b in ((low, middle), (middle, high)):
                heapq.heappush(waiting, (min(abs(a), abs(b)), a, b))
        if root is not None and MWR_LOW < root < MWR_HIGH and (best is None or abs(root) < abs(best)):
            best = root
    return best


def _one_way(amounts: np.ndarray, years: np.ndarray, low: float, high: float) -> bool:
    """Whether the value only rises or only falls between two rates."""
    slopes = np.stack([years * np.power(1.0 + r, years - 1.0) for r in (low, high)])
    least, most = slopes.min(axis=0), slopes.max(axis=0)
    lower = np.where(amounts > 0, amounts * least, amounts * most).sum()
    upper = np.where(amounts > 0, amounts * most, amounts * least).sum()
    return lower >= 0 or upper <= 0


def _bisect(value: Callable[[float], float], low: float, high: float) -> float | None:
    """The root between two rates, if the value changes its sign there."""
    at_low, at_high = value(low), value(high)
    if at_low == 0.0 or at_high == 0.0:
        return low if at_low == 0.0 else high
    if (at_low < 0) == (at_high < 0):
        return None
    while high - low > 1e-15 * max(1.0, abs(low)):
        middle = 0.5 * (low + high)
        if middle in (low, high):
            break
        if (value(middle) < 0) == (at_low < 0):
            low = middle
        else:
            high = middle
    return 0.5 * (low + high)


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for accounts in batches:
        rates = [solve_mwr(np.asarray(a, float), np.asarray(t, float), nav)
                 for a, t, nav in zip(accounts["amounts"], accounts["years"], accounts["nav_end"])]
        yield accounts[["account"]].assign(mwr=pd.Series(rates, index=accounts.index, dtype=float),
                                           n_flows=accounts["amounts"].map(len), nav_end=accounts["nav_end"])


def money_weighted_return(acct_nav: DataFrame, booked: DataFrame, funded: DataFrame,
                          last_day: dt.date) -> DataFrame:
    """Annualized internal rate of return per funded account, solved for the rate.

    Flows (t_i, a_i) are the account's booked flows; the rate solves
    ``sum a_i (1 + r) ** ((T - t_i) / 365) = nav(T)`` with T the last trading
    day.  Root finding needs a solver, which runs in pandas over batches of
    accounts, each with one flow per booking day: at most the number of
    trading days, however many raw flows the account has.
    """
    nav_end = (acct_nav.where(F.col("tradeday") == F.lit(last_day))
               .select("account", F.col("nav").alias("nav_end")))
    flows = (booked.join(funded, "account", "left_semi").join(nav_end, "account")
             .select("account", "amount", "nav_end",
                     (F.datediff(F.lit(last_day), F.col("tradeday")) / 365.0).alias("years")))
    listed = flows.groupBy("account").agg(F.array_sort(F.collect_list(F.struct("years", "amount"))).alias("flows"),
                                          F.first("nav_end").alias("nav_end"))
    return listed.select("account", F.col("flows.amount").alias("amounts"), F.col("flows.years").alias("years"),
                         "nav_end").mapInPandas(_solve_batches, MWR_SCHEMA)
