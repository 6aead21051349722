"""Parsing of daily-history responses for continuous futures.

A good response is a JSON object whose ``dataset`` names its columns in
``column_names`` and holds one list of values per day in ``data``.  The order
and choice of columns differ by exchange; a NULL value is a day without trade.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.payload_json import is_iso_date, is_number

DATE_FIELD = "Date"
# Vendor field name -> archive column.
FUTURES_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Settle": "settle",
    "Last": "last",
    "Change": "change",
    "Volume": "volume",
    "Previous Day Open Interest": "previous_open_interest",
}


def history(top: Column) -> Column:
    """Column names and rows of a response's dataset; NULL when it has none."""
    return F.from_json(top["dataset"], "column_names array<string>, data array<array<string>>")


def field(names: Column, row: Column, name: str) -> Column:
    """Value of a named column in one row, NULL where the exchange does not report it."""
    return F.get(row, (F.array_position(names, name) - 1).cast("int"))


def rejection_reason(top: Column, parsed: Column) -> Column:
    """First failing reason of a response, NULL when it is accepted."""
    names, rows = parsed["column_names"], parsed["data"]
    short_row = F.exists(rows, lambda row: F.coalesce(F.size(row) != F.size(names), F.lit(True)))
    bad_date = F.exists(rows, lambda row: ~F.coalesce(is_iso_date(field(names, row, DATE_FIELD)), F.lit(False)))

    def bad_value(row: Column) -> Column:
        values = [field(names, row, name) for name in FUTURES_FIELDS]
        return F.exists(F.array(*values), lambda v: F.coalesce(~is_number(v) & v.isNotNull(), F.lit(False)))

    return (F.when(top.isNull(), F.lit("invalid_json"))
            .when(F.coalesce(F.size(rows), F.lit(0)) < 1, F.lit("missing_series"))
            .when(short_row, F.lit("short_row"))
            .when(bad_date, F.lit("bad_date"))
            .when(F.exists(rows, bad_value), F.lit("bad_number")))
