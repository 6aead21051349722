"""Value at risk from the price moves of the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VAR_SCHEMA = "account string, n long, var_95 double, var_99 double, shortfall_95 double"


def past_moves(held: DataFrame, histories: DataFrame, n_days: int) -> DataFrame:
    """``held`` with ``moves``, what each position's ticker did on every trading day but the first.

    ``histories`` holds each ticker's marks as an array in day order.  Moves
    are relative and split-adjusted; a ticker without a mark on the day before
    does not move.
    """
    def move(seq: Column) -> Column:
        day = F.when(seq > F.col("first_seq"), F.get("days", seq - F.col("first_seq")))
        return F.coalesce(F.try_divide(day["mark"] * day["split"], day["prev_mark"]) - 1.0, F.lit(0.0))

    moves = histories.select("ticker", F.transform(F.sequence(F.lit(2), F.lit(n_days)), move).alias("moves"))
    unmoved = F.array_repeat(F.lit(0.0), n_days - 1)
    return held.join(moves, "ticker", "left").select(*held.columns, F.coalesce("moves", unmoved).alias("moves"))


def scenario_results(moved: DataFrame) -> DataFrame:
    """What each account's present positions would have gained on each past day (``scenario``).

    ``moved`` has all positions of an account in one task, where they are
    summed: sums made before, by ticker, would be held for nearly every
    position and day.
    """
    scenarios = moved.select("account", "market_value", F.posexplode("moves").alias("scenario", "move"))
    return scenarios.groupBy("account", "scenario").agg(F.sum(F.col("market_value") * F.col("move")).alias("result"))


def historical_value_at_risk(held: DataFrame, histories: DataFrame, n_days: int) -> DataFrame:
    """One-day value at risk of every account that holds a position.

    ``held`` has the market values of the last of ``n_days`` trading days and
    ``histories`` each ticker's marks as an array in day order.  Every trading
    day but the first is a scenario: the present positions gain or lose what
    their tickers did that day, split-adjusted.  A ticker without a mark on
    the day before does not move.  With results in ascending order, ``var_95``
    is the loss at 5% of the days, ``var_99`` at 1%, and ``shortfall_95`` the
    mean loss up to 5%; all are NULL with fewer than two days.
    """
    n = n_days - 1
    if n < 1:
        nothing = F.lit(None).cast("double")
        return held.select("account", F.lit(0).cast("long").alias("n"), nothing.alias("var_95"),
                           nothing.alias("var_99"), nothing.alias("shortfall_95")).distinct()

    results = scenario_results(past_moves(held.select("account", "ticker", "market_value"), histories, n_days).repartition("account"))
    # One result per trading day, however many positions the account has.
    ordered = results.groupBy("account").agg(F.array_sort(F.collect_list("result")).alias("results"))
    k, j = -(-n // 20), -(-n // 100)
    worst = F.aggregate(F.slice("results", 1, k), F.lit(0.0), lambda total, result: total + result)
    return ordered.select("account", F.lit(n).cast("long").alias("n"), (0.0 - F.get("results", F.lit(k - 1))).alias("var_95"),
                          (0.0 - F.get("results", F.lit(j - 1))).alias("var_99"), (0.0 - worst / k).alias("shortfall_95"))


def ewma_volatility(held: DataFrame, histories: DataFrame, n_days: int, decay: float = 0.94) -> DataFrame:
    """Volatility of every account for one day, in money, and each position's contribution to it.

    The account's results on past days, as for the value at risk, are weighted
    by ``decay`` to the power of the trading days since, and the weights add
    up to 1.  Contributions add up to the volatility; a hedge has a negative
    one.  Both are NULL with fewer than two days.
    """
    columns = ["account", "ticker", "market_value"]
    n = n_days - 1
    if n < 1:
        nothing = F.lit(None).cast("double")
        return held.select(*columns, nothing.alias("contribution"), nothing.alias("volatility"))
    moved = past_moves(held.select(*columns), histories, n_days).repartition("account")
    # One number per trading day, however many positions the account has.
    accounts = scenario_results(moved).groupBy("account").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("scenario", "result"))), lambda day: day["result"]).alias("results"))
    total = (1.0 - decay ** n) / (1.0 - decay)

    def weighted(values: Column) -> Column:
        """Sum of values in day order, each weighing ``decay`` times the next."""
        return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far * decay + value) / total

    volatility = accounts.select("account", "results", F.sqrt(weighted(F.transform("results", lambda x: x * x))).alias("volatility"))
    together = F.col("market_value") * weighted(F.zip_with("moves", "results", lambda move, result: move * result))
    # Hashing the accounts, one row each, spares sorting the positions with their moves.
    return moved.join(volatility.hint("shuffle_hash"), "account").select(
        *columns, F.when(F.col("volatility") == 0, 0.0).otherwise(F.try_divide(together, "volatility")).alias("contribution"), "volatility")
