"""Losses that may not be deducted because the same security was bought again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.tax_lots import LEAST_UNITS

# Calendar days before and after a loss within which a purchase replaces it.
WINDOW_DAYS = 30
# Losses below this are float error.
LEAST_LOSS = 0.005

COLUMNS = "account string, ticker string, buy_day date, sell_day date, rebuy_day date, units double, disallowed double"


def replaced_units(lots: list[dict]) -> Iterator[tuple[dict, int, float]]:
    """Match the losses of one position with the purchases that replace them.

    ``lots`` are matched lots with days as numbers.  Losses in order of sale
    each take free units in order of purchase; a unit replaces only once.
    Yields the loss, the day of the replacing purchase and the units taken.
    """
    never = float("inf")
    bought = sorted((lot for lot in lots if lot["buy_day"] is not None and lot["buy_day"] <= (lot["sell_day"] or never)),
                    key=lambda lot: (lot["buy_day"], lot["sell_day"] or never))
    free = [lot["units"] for lot in bought]
    losses = sorted((lot for lot in bought if lot["gain"] is not None and lot["gain"] < -LEAST_LOSS),
                    key=lambda lot: (lot["sell_day"], lot["buy_day"]))
    for loss in losses:
        wanted, taken = loss["units"], {}
        for k, lot in enumerate(bought):
            if lot["buy_day"] > loss["sell_day"] + WINDOW_DAYS or wanted <= 0:
                break
            if lot["buy_day"] >= loss["sell_day"] - WINDOW_DAYS and (lot["sell_day"] or never) > loss["sell_day"]:
                units = min(wanted, free[k])
                free[k] -= units
                wanted -= units
                taken[lot["buy_day"]] = taken.get(lot["buy_day"], 0.0) + units
        yield from ((loss, day, units) for day, units in taken.items() if units >= LEAST_UNITS)


def wash_sales(lots: DataFrame) -> DataFrame:
    """Losses replaced within 30 days: one row per loss and day of a replacing purchase.

    ``lots`` are the rows of ``tax_lots``.  ``units`` tells how many of the
    lost units the purchase replaces and ``disallowed`` their share of the
    loss.  Purchases that close a short sale replace nothing.

    A position has at most two lots a day, so its lots fit into one row.  They
    are gathered where ``tax_lots`` left them, and only positions with a loss
    reach the matching.
    """
    lot = F.struct(F.unix_date("buy_day").alias("buy_day"), F.unix_date("sell_day").alias("sell_day"), "units", "gain")
    positions = lots.groupBy("account", "ticker").agg(F.collect_list(lot).alias("lots"), F.min("gain").alias("worst"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for position in batch.to_pylist():
                rows += [{"account": position["account"], "ticker": position["ticker"], "buy_day": loss["buy_day"],
                          "sell_day": loss["sell_day"], "rebuy_day": day, "units": units,
                          "disallowed": -loss["gain"] * units / loss["units"]}
                         for loss, day, units in replaced_units(position["lots"])]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, MATCHED)

    return positions.where(F.col("worst") < -LEAST_LOSS).select("account", "ticker", "lots").mapInArrow(match, COLUMNS)


MATCHED = pa.schema([("account", pa.string()), ("ticker", pa.string()), ("buy_day", pa.date32()), ("sell_day", pa.date32()),
                     ("rebuy_day", pa.date32()), ("units", pa.float64()), ("disallowed", pa.float64())])
