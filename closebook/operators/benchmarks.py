"""Accounts against benchmarks: relative daily returns and the figures of a factsheet."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.columns import safe_ratio

TRADING_DAYS_A_YEAR = 252


def benchmark_returns(days: DataFrame, calendar: DataFrame, benchmarks: Sequence[str]) -> DataFrame:
    """Split-adjusted return of each benchmark on each trading day.

    ``days`` holds the benchmarks' price days (ticker, tradeday, split, close),
    which need not be trading days of the book.  The last close is carried
    forward; the return is NULL until there are two trading days with a value.
    The result has one row per trading day and benchmark.
    """
    by_day = Window.partitionBy("benchmark").orderBy("tradeday")
    levels = days.where(F.col("ticker").isin(*benchmarks)).withColumnRenamed("ticker", "benchmark").select(
        "benchmark", "tradeday", (F.col("close") * F.product("split").over(by_day)).alias("level"))
    asked = calendar.select(F.explode(F.array(*map(F.lit, benchmarks))).alias("benchmark"), "tradeday", "seq")
    # Rows of one day are peers in this window, so a trading day sees its own close.
    carried = asked.unionByName(levels, allowMissingColumns=True).select(
        "benchmark", "tradeday", "seq", F.last("level", ignorenulls=True).over(by_day).alias("level"))
    trading = carried.where(F.col("seq").isNotNull())
    return trading.select("benchmark", "tradeday", (safe_ratio(
        F.col("level"), F.lag("level").over(by_day)) - 1.0).alias("benchmark_ret"))


def relative_returns(returns: DataFrame, benchmark_rets: DataFrame) -> DataFrame:
    """Each account's daily return less that of each benchmark.

    The benchmarks' returns are broadcast: they hold one row per trading day
    and benchmark, whatever the number of accounts.
    """
    return returns.join(F.broadcast(benchmark_rets), "tradeday").select(
        "tradeday", "account", "benchmark", "ret", "benchmark_ret", (F.col("ret") - F.col("benchmark_ret")).alias("excess"))


def factsheet(relative: DataFrame) -> DataFrame:
    """Risk and performance of each account over its days with a return and a benchmark return.

    ``relative`` holds the rows of one benchmark.  Volatility and tracking
    error are annualized; ``max_drawdown`` is the greatest loss from a peak of
    the compounded returns, the start included, and ``trough_day`` the first
    day on which it is reached (NULL if the value never falls).
    """
    by_day = Window.partitionBy("account").orderBy("tradeday")
    worth = relative.where(F.col("excess").isNotNull()).withColumn("worth", F.product(F.col("ret") + 1.0).over(by_day))
    peak = F.greatest(F.max("worth").over(by_day), F.lit(1.0))
    falls = worth.withColumn("fall", 1.0 - F.col("worth") / peak)
    year = math.sqrt(TRADING_DAYS_A_YEAR)
    figures = falls.groupBy("account").agg(
        F.count(F.lit(1)).alias("n"), (F.stddev_samp("ret") * year).alias("volatility"),
        (F.stddev_samp("excess") * year).alias("tracking_error"),
        safe_ratio(F.covar_samp("ret", "benchmark_ret"), F.var_samp("benchmark_ret")).alias("beta"),
        F.max("fall").alias("max_drawdown"),
        F.max(F.struct("fall", (-F.unix_date("tradeday")).alias("day"))).alias("deepest"))
    return figures.select("account", "n", "volatility", "tracking_error", "beta", "max_drawdown", F.when(
        F.col("max_drawdown") > 0, F.date_from_unix_date(-F.col("deepest.day"))).alias("trough_day"))
