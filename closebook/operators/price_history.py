"""What prices were believed when, and closes adjusted for splits and dividends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["close", "dividend", "split"]


def price_validity_intervals(archive: DataFrame) -> DataFrame:
    """Every version of each price with the span of load times in which it was believed.

    Columns: ticker, tradeday, close, dividend, split, valid_from, valid_to
    (exclusive; NULL for the present version).  Loads that repeat the values
    before them join their span; where rows of one load disagree, the greatest
    value of each column counts.  A load that lacks a day ends nothing.  Rows
    without a load time are ignored.

    Repeated loads shrink to one row before the only shuffle.
    """
    loads = archive.where(F.col("modified").isNotNull()).groupBy("ticker", "tradeday", "modified").agg(
        *[F.max(c).alias(c) for c in VALUES])
    history = Window.partitionBy("ticker", "tradeday").orderBy("modified")

    def unchanged(column: str) -> Column:
        return F.lag(column).over(history).eqNullSafe(F.col(column))

    new = F.lag("modified").over(history).isNull() | ~(unchanged("close") & unchanged("dividend") & unchanged("split"))
    versions = loads.withColumn("new", new).where("new")
    return versions.select("ticker", "tradeday", *VALUES, F.col("modified").alias("valid_from"),
                           F.lead("modified").over(history).alias("valid_to"))


def believed_prices(intervals: DataFrame, questions: DataFrame) -> DataFrame:
    """``questions`` (ticker, tradeday, moment and more) with the values believed at that moment.

    They are NULL where no load up to the moment had the day.
    """
    spans = intervals.select(F.col("ticker").alias("_ticker"), F.col("tradeday").alias("_day"), *VALUES, "valid_from", "valid_to")
    fits = ((F.col("ticker") == F.col("_ticker")) & (F.col("tradeday") == F.col("_day")) & (F.col("valid_from") <= F.col("moment"))
            & (F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to"))))
    return questions.join(spans, fits, "left").select(*questions.columns, *VALUES)


def adjusted_closes(prices: DataFrame) -> DataFrame:
    """Closes on the share basis of the last day, with dividends reinvested, beside the vendor's.

    Going back in time, each day u divides the closes before it by its split s
    and takes off its dividend d relative to the last close c before it:
    factor[u] = (1 - s * d / c) / s.  A factor that is missing or not positive
    is 1.  ``deviation`` is the vendor's adjusted close relative to ours, less
    one.  Repeated rows count once; where rows of a day disagree, the greatest
    value of each column counts.
    """
    days = prices.groupBy("ticker", "tradeday").agg(*[F.max(c).alias(c) for c in [*VALUES, "adj"]])
    forward = Window.partitionBy("ticker").orderBy("tradeday").rowsBetween(Window.unboundedPreceding, -1)
    split, dividend = F.coalesce("split", F.lit(1.0)), F.coalesce("dividend", F.lit(0.0))
    factor = F.try_divide(1.0 - F.try_divide(split * dividend, F.last("close", ignorenulls=True).over(forward)), split)
    usable = (factor > 0) & (factor < float("inf"))
    # Later days first, so that the product grows by one factor a row.
    backward = Window.partitionBy("ticker").orderBy(F.col("tradeday").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.product("factor").over(backward), F.lit(1.0))
    return (days.withColumn("factor", F.when(usable, factor).otherwise(1.0))
            .withColumn("adj_close", F.col("close") * later).where(F.col("close").isNotNull())
            .select("ticker", "tradeday", "close", "adj_close", F.col("adj").alias("vendor_adj"),
                    (F.try_divide("adj", "adj_close") - 1.0).alias("deviation")))
