"""Validation and booking of trades.

Accounting decisions (kept here so they change in one place):

1. ``action`` is BUY (+) or SELL (-) after trimming white space and ignoring
   case; anything else, a NULL price or quantity, a quantity <= 0 or a negative
   price sets the trade aside with a reason.  Short positions are allowed.
2. Trades dated off the trading calendar book on the next trading day; those
   after the last trading day wait for a later run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum, normalized_action
from closebook.operators.calendar import CalendarBounds, book_on_calendar

TRADE_COLUMNS = ["tradeday", "account", "ticker", "action", "price", "quantity"]


def trade_reason(action, price, quantity):
    """First reason a trade cannot be valued, NULL for a valid trade."""
    side = normalized_action(action)
    return (F.when(action.isNull() | ~side.isin("BUY", "SELL"), F.lit("bad_action"))
            .when(price.isNull(), F.lit("null_price"))
            .when(quantity.isNull(), F.lit("null_quantity"))
            .when(quantity <= 0, F.lit("bad_quantity"))
            .when(price < 0, F.lit("bad_price")))


def with_trade_reason(trades: DataFrame) -> DataFrame:
    return trades.withColumn("reason", trade_reason(F.col("action"), F.col("price"),
                                                    F.col("quantity")))


def validate_trades(trades: DataFrame) -> DataFrame:
    """Trades that cannot be valued, as stored, with the first failing reason."""
    return with_trade_reason(trades).where(F.col("reason").isNotNull()) \
        .select(*TRADE_COLUMNS, "reason")


def valid_trades(trades: DataFrame) -> DataFrame:
    """The trades every valuation uses."""
    return with_trade_reason(trades).where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def booked_trades(trades: DataFrame, days: DataFrame, bounds: CalendarBounds) -> DataFrame:
    """Valid trades on their booking day, with side, signed quantity and signed cost."""
    booked = book_on_calendar(valid_trades(trades), "tradeday", days, bounds)
    side = normalized_action(F.col("action"))
    signed = F.when(side == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    return booked.select(
        "tradeday", "booked_day", "account", "ticker", side.alias("side"), "price", "quantity",
        signed.alias("signed_quantity"), (signed * F.col("price")).alias("signed_cost"))


def net_trades(booked: DataFrame) -> DataFrame:
    """Net signed quantity and cost per (account, ticker, booking day).

    Partial aggregation runs before the shuffle, so a busy account or ticker
    sends one row per day and partition, not one per trade.
    """
    return (booked.groupBy("account", "ticker", F.col("booked_day").alias("tradeday"))
            .agg(exact_sum("signed_quantity").alias("net_quantity"),
                 exact_sum("signed_cost").alias("net_cost"),
                 F.count(F.lit(1)).alias("n_trades")))


def off_calendar_trades(trades: DataFrame, calendar: DataFrame, days: DataFrame,
                        bounds: CalendarBounds) -> DataFrame:
    """Valid trades not dated on a trading day: 'moved' (with booked_day) or 'waiting'."""
    valid = valid_trades(trades)
    off = valid.join(F.broadcast(calendar.select("tradeday")), "tradeday", "left_anti")
    booked = book_on_calendar(off, "tradeday", days, bounds, keep_waiting=True)
    status = F.when(F.col("booked_day").isNull(), F.lit("waiting")).otherwise(F.lit("moved"))
    return booked.select(*TRADE_COLUMNS, status.alias("status"), "booked_day")
