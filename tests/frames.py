"""Order-insensitive comparison of result frames, with a float tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["trade_log", "cash_flows", "price_archive", "vendor_payloads", "index_members",
                "futures_roster", "pin_rules"]


def duckdb_over(directory: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``directory``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{directory}/{name}.parquet')")
    return con


def _as_text(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and np.isnan(value)):
        return None
    ts = pd.Timestamp(value)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.isoformat()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Dates and timestamps of either engine as ISO text (UTC)."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        sample = s.dropna()
        datetime_like = (pd.api.types.is_datetime64_any_dtype(s)
                         or (len(sample) and hasattr(sample.iloc[0], "isoformat")
                             and not isinstance(sample.iloc[0], str)))
        if datetime_like:
            out[c] = s.astype(object).map(_as_text)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9, rounded: tuple[str, ...] = (),
                     max_flip_share: float = 1e-4, residuals: tuple[str, ...] = ()) -> None:
    """Same columns and the same multiset of rows, floats within tolerance.

    ``rounded`` columns hold values rounded to six decimals (or sums of
    them).  Two engines that add the same doubles in a different order can
    differ in the last bit before rounding, which flips a value lying on a
    half by one unit of 1e-6; such flips are allowed on at most
    ``max_flip_share`` of the rows.  ``residuals`` are differences of large
    nearly equal numbers (reconciliation breaks); they are compared with an
    absolute tolerance of 1e-5, the scale of rounding plus float error.
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                           list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    a, e = _normalize(actual), _normalize(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or
              pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys + floats, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        left = a[c].astype(object).where(a[c].notna(), None)
        right = e[c].astype(object).where(e[c].notna(), None)
        bad = [(x, y) for x, y in zip(left, right) if not (x == y or (x is None and y is None))]
        assert not bad, f"column {c}: {bad[:5]}"
    for c in floats:
        x, y = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
        tol = 1e-5 if c in residuals else abs_tol
        same = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=rel, atol=tol)
        if c in rounded:
            flips = ~same & (np.abs(x - y) <= 2.5e-6)
            assert flips.sum() <= max(1, max_flip_share * len(x)), f"{c}: {flips.sum()} flips"
            same = same | flips
        assert same.all(), f"column {c}: {list(zip(x[~same][:5], y[~same][:5]))}"
