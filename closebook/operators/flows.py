"""Cash flows: stored daily nets, booked nets and the funded-account scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum

from closebook.operators.calendar import CalendarBounds, book_on_calendar


def daily_flows(flows: DataFrame) -> DataFrame:
    """Net amount per (tradeday, account) as stored; NULL when all amounts are NULL."""
    return flows.groupBy("tradeday", "account").agg(exact_sum("amount").alias("amount"))


def booked_flows(flows: DataFrame, days: DataFrame, bounds: CalendarBounds) -> DataFrame:
    """Flows moved to their booking day and netted per (account, day).

    A positive amount is a deposit.  Flows after the last trading day wait.
    """
    booked = book_on_calendar(flows, "tradeday", days, bounds)
    return (booked.groupBy(F.col("booked_day").alias("tradeday"), "account")
            .agg(F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount"),
                 F.count(F.lit(1)).alias("n_flows")))


def funded_accounts(flows: DataFrame) -> DataFrame:
    """Accounts with any cash-flow row; only these get NAV and attribution."""
    return flows.select("account").where(F.col("account").isNotNull()).distinct()
