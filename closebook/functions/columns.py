"""Scalar column helpers.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
whole-stage code generation; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions whose absolute share count is below this are treated as closed.
CLOSED_POSITION = 1e-6
# Float dust from split arithmetic: the share of all shares ever traded in a
# position that its balance may be off by, and the least such bound.
DUST_SHARE, LEAST_DUST = 1e-14, 1e-9


# White-space characters trimmed from free-form codes: space, tab, line feed,
# carriage return, form feed, vertical tab.
BLANKS = " \t\n\r\f\x0b"


def strip_blanks(c: Column) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(BLANKS))


def normalized_action(c: Column) -> Column:
    """'BUY' or 'SELL' from a free-form action; anything else stays as typed, upper-cased."""
    return F.upper(strip_blanks(c))


def round_half_even(x: Column, places: int = 6) -> Column:
    """Round to ``places`` decimals with halves to even, and turn -0.0 into 0.0.

    ``rint(x * 10**p) / 10**p`` reproduces NumPy's rounding on half-way values,
    which ``round``/``bround`` on decimals do not.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles that does not depend on the order rows arrive in.

    Each value below 1e18 is cut into whole numbers, and each of them is added
    as a long: multiples of 2**30, units, and the fraction, as millionths where
    the value has at most 6 decimal places (so amounts of money keep their
    decimal total) and else in two steps of 30 bits.  Whole numbers add exactly,
    so reruns and different partitionings give bit-identical totals, at a small
    part of what decimals cost.  Larger values, infinities and NaN are added as
    doubles.  NULLs are skipped; all-NULL gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    unit, million = float(2 ** 30), 1e6
    value = F.when(F.abs(col) < 1e18, col)
    high = (value / unit).cast("long")
    below = value - high * unit
    ones = below.cast("long")
    fraction = (below - ones) * unit
    low = fraction.cast("long")
    least = ((fraction - low) * unit).cast("long")
    millionths = F.when(F.abs(col) < 1e9, F.rint(col * million))
    short = millionths / million == col
    high, ones, millionths, low, least = (F.sum(part).cast("double") for part in (
        high, ones, F.when(short, (millionths - ones * million).cast("long")).otherwise(0),
        F.when(short, 0).otherwise(low), F.when(short, 0).otherwise(least)))
    # The small parts first, so that a small total keeps its digits.
    small = high * unit + ((ones * million + millionths) / million + (low / unit + least / unit ** 2))
    large = F.sum(F.when(F.abs(col) >= 1e18, col))
    return F.coalesce(small + large, small, large)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def snap_dust(shares: Column, traded: Column) -> Column:
    """Turn a balance that is only float dust into exactly zero.

    ``traded`` is the sum of all shares bought and sold so far, on which the
    rounding errors depend; the bound stays within that of a closed position.
    """
    bound = F.greatest(F.lit(LEAST_DUST), F.least(traded * DUST_SHARE, F.lit(CLOSED_POSITION)))
    return F.when(F.abs(shares) < bound, F.lit(0.0)).otherwise(shares)


def is_open(quantity: Column) -> Column:
    """True for a position that is not closed."""
    return F.abs(quantity) >= F.lit(CLOSED_POSITION)


def fail_when(condition: Column, message: Column | str, value: Column) -> Column:
    """Return ``value`` but fail the task (and so the job) where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)
