"""Matching sales with purchases, first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum

# Matches of fewer units are float error of the split arithmetic.
LEAST_UNITS = 1e-4


def tax_lots(booked: DataFrame, factors: DataFrame) -> DataFrame:
    """Realized gains and open lots of each account and ticker.

    Trades are counted in split-adjusted units; ``factors`` holds the ticker's
    cumulative split factor per trading day (1 where it has none).  A day's
    purchases form one lot, as do its sales, so the order within a day never
    matters.  The n-th unit sold closes the n-th unit bought, whichever came
    first; a lot's units without a counterpart give one row with the other
    side NULL.

    Purchases and sales lie on the same axis of units counted from the first.
    Between two neighbouring lot ends, all units belong to one purchase and
    one sale, so one sorted pass over the lots finds every match and no pairs
    are generated.  A position has at most two lots a day.
    """
    daily = booked.groupBy("account", "ticker", F.col("booked_day").alias("tradeday"), "side").agg(
        exact_sum("quantity").alias("quantity"), exact_sum(F.col("quantity") * F.col("price")).alias("money"))
    lots = daily.join(factors.select("ticker", "tradeday", "factor"), ["ticker", "tradeday"], "left").withColumn(
        "units", F.col("quantity") / F.coalesce("factor", F.lit(1.0)))
    side = Window.partitionBy("account", "ticker", "side").orderBy("tradeday")
    ends = lots.withColumn("end", F.sum("units").over(side)).withColumn(
        "lot", F.struct(F.col("tradeday").alias("day"), "units", "money"))
    position = Window.partitionBy("account", "ticker").orderBy("end", "side")
    ahead = position.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def lot_of(name: str) -> Column:
        return F.first(F.when(F.col("side") == name, F.col("lot")), ignorenulls=True).over(ahead)

    pieces = ends.select("account", "ticker", (F.col("end") - F.lag("end", 1, 0.0).over(position)).alias("units"),
                         lot_of("BUY").alias("buy"), lot_of("SELL").alias("sell")).where(F.col("units") >= LEAST_UNITS)
    cost, proceeds = (F.col("units") / F.col(f"{s}.units") * F.col(f"{s}.money") for s in ("buy", "sell"))
    return pieces.select("account", "ticker", F.col("buy.day").alias("buy_day"), F.col("sell.day").alias("sell_day"),
                         "units", cost.alias("cost"), proceeds.alias("proceeds"), (proceeds - cost).alias("gain"))
