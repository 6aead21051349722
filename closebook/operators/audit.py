"""Audits of the price archive and the resolved price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_restatements(archive: DataFrame) -> DataFrame:
    """Closes that a later download changed, per (ticker, tradeday, modified).

    Each load time's close is the greatest close it holds for the day (NULL if
    all are NULL); a row is emitted where it differs from the previous load
    time's, NULL counting as a value of its own.
    """
    per_vintage = (archive.where(F.col("modified").isNotNull())
                   .groupBy("ticker", "tradeday", "modified")
                   .agg(F.max("close").alias("new_close")))
    w = Window.partitionBy("ticker", "tradeday").orderBy("modified")
    with_prev = per_vintage.select(
        "ticker", "tradeday", F.lag("modified").over(w).alias("prev_modified"), "modified",
        F.lag("new_close").over(w).alias("old_close"), "new_close")
    return with_prev.where(F.col("prev_modified").isNotNull()
                           & ~F.col("old_close").eqNullSafe(F.col("new_close")))


def vintage_inventory(archive: DataFrame) -> DataFrame:
    """Rows and day range per (ticker, modified); NULL load times form one group."""
    return (archive.groupBy("ticker", "modified")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("tradeday").alias("n_days"),
                 F.min("tradeday").alias("first_day"), F.max("tradeday").alias("last_day")))


def corporate_actions(prices: DataFrame) -> DataFrame:
    """Distinct splits (not 1) and dividends (not 0) in the resolved prices."""
    s, d = F.col("split"), F.col("dividend")
    return (prices.where((s.isNotNull() & (s != 1)) | (d.isNotNull() & (d != 0)))
            .select("ticker", "tradeday", "split", "dividend").distinct())


def price_coverage(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker: day range, days present, calendar days missing, days without a close."""
    per_day = (prices.groupBy("ticker", "tradeday")
               .agg(F.max("close").alias("_close")))
    per_ticker = (per_day.groupBy("ticker")
                  .agg(F.min("tradeday").alias("first_day"), F.max("tradeday").alias("last_day"),
                       F.count(F.lit(1)).alias("n_days"),
                       F.count(F.when(F.col("_close").isNull(), 1)).alias("n_null_close")))
    cal = F.broadcast(calendar)
    with_seq = (per_ticker
                .join(cal.select(F.col("tradeday").alias("first_day"),
                                 F.col("seq").alias("_first_seq")), "first_day")
                .join(cal.select(F.col("tradeday").alias("last_day"),
                                 F.col("seq").alias("_last_seq")), "last_day"))
    missing = (F.col("_last_seq") - F.col("_first_seq") + 1 - F.col("n_days")).cast("bigint")
    return with_seq.select("ticker", "first_day", "last_day", "n_days",
                           missing.alias("n_missing"), "n_null_close")


def suspect_price_flags(days: DataFrame, factors: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Split-adjusted closes that jump by more than ``threshold`` and revert at once.

    ``days`` is one row per (ticker, tradeday) with its close (conflicts have
    already failed the job); ``factors`` the cumulative split factors.
    """
    closes = (days.where(F.col("close").isNotNull())
              .join(factors.select("ticker", "tradeday", "factor"), ["ticker", "tradeday"]))
    w = Window.partitionBy("ticker").orderBy("tradeday")
    a = F.col("close") * F.col("factor")
    adj = closes.withColumn("_a", a)
    moves = adj.select(
        "ticker", "tradeday", "close",
        (F.try_divide(F.col("_a"), F.lag("_a").over(w)) - 1.0).alias("r1"),
        (F.try_divide(F.lead("_a").over(w), F.col("_a")) - 1.0).alias("r2"))
    t = F.lit(threshold)
    return moves.where((F.abs("r1") > t) & (F.abs("r2") > t)
                       & (F.signum("r1") * F.signum("r2") < 0))
