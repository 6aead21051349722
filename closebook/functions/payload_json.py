"""Parsing of vendor daily-history responses.

A good response is a JSON object whose ``Time Series (Daily)`` member maps
``YYYY-MM-DD`` date keys to objects of numeric fields.  Values are parsed as
strings first: with a numeric schema a single quoted number would void the
whole series, and we also need to tell ``"n/a"`` apart from an absent field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_KEY = "Time Series (Daily)"

# Vendor field name -> archive column, in archive order.
VENDOR_FIELDS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. adjusted close": "adj",
    "6. volume": "volume",
    "7. dividend amount": "dividend",
    "8. split coefficient": "split",
}

# Reasons a response is rejected, in the order they are tested.
REASONS = ["invalid_json", "missing_series", "bad_date", "bad_number"]

NUMBER_PATTERN = r"^-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def top_level(body: Column) -> Column:
    """Top-level members of a JSON object as raw JSON text; NULL if not exactly one object.

    Read as the only element of a list, text after the object or a second
    object makes the whole body invalid.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def series(top: Column) -> Column:
    """Date key -> field -> raw value; NULL when the member is absent or not an object."""
    return F.from_json(top[SERIES_KEY], "map<string,map<string,string>>")


def distinct_days(parsed_series: Column) -> Column:
    """(key, value) entries of a series, the last one of each repeated date key.

    Only the keys are sorted, with their places.  ``parsed_series`` should be a
    stored column: its values are then looked up by place, and the work stays
    in proportion to the days.
    """
    order = F.array_sort(F.transform(F.map_keys(parsed_series), lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    last = F.zip_with(order, F.slice(order, F.lit(2), F.greatest(F.size(order), F.lit(0))), lambda this, following: F.when(
        following.isNull() | (following["key"] != this["key"]), this))
    return F.transform(F.filter(last, lambda day: day.isNotNull()), lambda day: F.struct(
        day["key"].alias("key"), F.get(F.map_values(parsed_series), day["at"]).alias("value")))


def is_iso_date(key: Column) -> Column:
    return key.rlike(DATE_PATTERN) & F.try_to_date(key, "yyyy-MM-dd").isNotNull()


def is_number(value: Column) -> Column:
    return value.isNotNull() & value.rlike(NUMBER_PATTERN)


def rejection_reason(top: Column, parsed_series: Column) -> Column:
    """First failing reason of a response, NULL when it is accepted.

    The series is NULL as a whole if the value of one date is not an object;
    its dates are then read without their values.
    """
    def has_bad_date(days: Column) -> Column:
        return F.exists(F.map_keys(days), lambda k: ~is_iso_date(k))

    plain = F.from_json(top[SERIES_KEY], "map<string,string>")
    bad_number = F.exists(
        F.map_values(parsed_series),
        lambda fields: F.coalesce(F.exists(F.map_values(fields), lambda v: ~is_number(v)),
                                  F.lit(True)))
    return (F.when(top.isNull(), F.lit("invalid_json"))
            .when(parsed_series.isNull(), F.when(F.coalesce(F.size(plain), F.lit(0)) <= 0, F.lit("missing_series"))
                  .when(has_bad_date(plain), F.lit("bad_date")).otherwise(F.lit("bad_number")))
            .when(F.size(parsed_series) == 0, F.lit("missing_series"))
            .when(has_bad_date(parsed_series), F.lit("bad_date"))
            .when(bad_number, F.lit("bad_number")))
