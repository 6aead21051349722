"""Resolving the versioned price archive.

Every download ("vintage") of a ticker restates its whole history under one
load time ``modified``.  The current price of a (tradeday, ticker) is the row
of its newest vintage; rows tied on that load time all stay.  Pinned
corrections then replace a ticker's early history with one chosen vintage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook import schemas


def _keyed(archive: DataFrame) -> DataFrame:
    return archive.where(F.col("tradeday").isNotNull() & F.col("ticker").isNotNull()
                         & F.col("modified").isNotNull())


def newest_vintage(archive: DataFrame) -> DataFrame:
    """Greatest non-NULL load time of each (tradeday, ticker)."""
    return (_keyed(archive).groupBy("tradeday", "ticker")
            .agg(F.max("modified").alias("modified")))


def latest_rows(archive: DataFrame) -> DataFrame:
    """Archive rows of the newest vintage of their (tradeday, ticker), ``modified`` kept.

    Planned as a rank-1 window: Spark applies a partial group limit before the
    shuffle, so superseded vintages are mostly dropped map-side.
    """
    w = Window.partitionBy("tradeday", "ticker").orderBy(F.col("modified").desc())
    return (_keyed(archive).withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def latest_prices(archive: DataFrame) -> DataFrame:
    """Newest version of every business day and ticker; ties and repeats kept."""
    return latest_rows(archive).select(*schemas.PRICE_COLUMNS)


def resolve_prices(archive: DataFrame, pins: DataFrame) -> DataFrame:
    """The current price history: newest vintages, then pinned corrections.

    Each pinned ticker's history through ``through_day`` is replaced by its
    pinned vintage.  ``pins`` holds one rule per ticker (ticker, through_day,
    modified_from, modified_to); both load-time bounds are inclusive.  Rows of
    the pinned window are added whatever their tradeday and as often as stored;
    a window holding no vintage leaves the ticker without history through the
    day.

    The archive is read once: its rows are told apart by the role they can
    have, and every role keeps its top rank, so that superseded vintages are
    mostly dropped before the shuffle.  The rule table is a short configuration
    list; Spark broadcasts it when it is under the broadcast threshold.
    """
    rules = pins.groupBy(F.col("ticker").alias("_pin_ticker")).agg(
        F.collect_list(F.struct("through_day", "modified_from", "modified_to")).alias("_rules"))

    def ruled(test) -> Column:
        return F.coalesce(F.exists("_rules", test), F.lit(False))

    pinned = ruled(lambda r: F.col("modified").between(r["modified_from"], r["modified_to"]))
    replaced = ruled(lambda r: F.col("tradeday") <= r["through_day"])
    keyed = F.col("tradeday").isNotNull() & F.col("ticker").isNotNull() & F.col("modified").isNotNull()
    # Pinned rows have no load time to compete with, so all of them tie.
    roles = F.array(F.when(keyed & ~replaced, F.struct(F.lit("latest").alias("name"), F.col("modified").alias("since"))),
                    F.when(pinned, F.struct(F.lit("pinned").alias("name"), F.lit(None).cast("timestamp").alias("since"))))
    rows = (archive.join(rules, archive["ticker"] == rules["_pin_ticker"], "left")
            .select(*schemas.PRICE_COLUMNS, F.explode(F.array_compact(roles)).alias("_role")))
    best = Window.partitionBy("tradeday", "ticker", "_role.name").orderBy(F.col("_role.since").desc())
    return rows.withColumn("_rank", F.rank().over(best)).where("_rank = 1").select(*schemas.PRICE_COLUMNS)


def relevant_prices(prices: DataFrame, held_tickers: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Whole price history of every ticker ever held, plus the benchmarks."""
    keep = held_tickers.select("ticker").unionByName(benchmarks.select("ticker")).distinct()
    return prices.join(keep, "ticker", "left_semi").select(*schemas.PRICE_COLUMNS)


def compact_archive(archive: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULLs equal), keeping one of each.

    Vintages loaded twice collapse; rows that differ anywhere, including two
    vintages sharing a load time, are untouched, so every price query returns
    what it returned over the archive without exact repeats.
    """
    return archive.distinct()
