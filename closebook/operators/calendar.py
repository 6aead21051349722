"""The trading calendar and booking of dated events onto it.

The calendar is the set of business days with a resolved price row.  It grows
with the time span covered, not with the number of trades, so after its
distributed distinct it is small enough to number in one task and broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trade_calendar(prices: DataFrame) -> DataFrame:
    """Distinct tradedays of the resolved prices with 1-based ``seq``."""
    days = prices.select("tradeday").where(F.col("tradeday").isNotNull()).distinct()
    return days.withColumn("seq", F.row_number().over(Window.orderBy("tradeday")).cast("int"))


@dataclass(frozen=True)
class CalendarBounds:
    first_day: dt.date | None
    last_day: dt.date | None
    n_days: int

    @property
    def empty(self) -> bool:
        return self.n_days == 0


def calendar_bounds(calendar: DataFrame) -> CalendarBounds:
    """First and last trading day and the number of days (one small aggregate)."""
    row = calendar.agg(F.min("tradeday"), F.max("tradeday"), F.count(F.lit(1))).first()
    return CalendarBounds(row[0], row[1], int(row[2]))


def day_map(calendar: DataFrame) -> DataFrame:
    """Map every date between the first and last trading day to its booking day.

    A date books on the first trading day on or after it.  One row per
    calendar date in the span, so its size is bounded by the span in days.
    """
    w = Window.orderBy("tradeday")
    prev = F.lag("tradeday").over(w)
    spans = calendar.select(
        F.col("tradeday").alias("booked_day"),
        F.col("seq").alias("booked_seq"),
        F.coalesce(F.date_add(prev, 1), F.col("tradeday")).alias("_from"))
    return spans.select(
        F.explode(F.sequence("_from", "booked_day")).alias("date"), "booked_day", "booked_seq")


def book_on_calendar(df: DataFrame, date_col: str, days: DataFrame, bounds: CalendarBounds,
                     keep_waiting: bool = False) -> DataFrame:
    """Add ``booked_day``/``booked_seq``: the first trading day on or after ``date_col``.

    Dates before the first trading day book on it; dates after the last one
    wait for a later run and are dropped, unless ``keep_waiting`` keeps them
    with NULL booking columns.  The day map is broadcast: its size is the
    calendar span in days.
    """
    if bounds.empty:
        empty = df.where(F.lit(False)) if not keep_waiting else df
        return (empty.withColumn("booked_day", F.lit(None).cast("date"))
                .withColumn("booked_seq", F.lit(None).cast("int")))
    key = F.greatest(F.col(date_col), F.lit(bounds.first_day))
    keyed = df.withColumn("_book_key", key)
    if not keep_waiting:
        keyed = keyed.where(F.col(date_col) <= F.lit(bounds.last_day))
    mapped = F.broadcast(days.withColumnRenamed("date", "_book_key"))
    how = "left" if keep_waiting else "inner"
    return keyed.join(mapped, "_book_key", how).drop("_book_key")


def seq_of(calendar: DataFrame, column: str, alias: str) -> DataFrame:
    """Calendar renamed for joining a day column to its sequence number."""
    return F.broadcast(calendar.select(F.col("tradeday").alias(column), F.col("seq").alias(alias)))
