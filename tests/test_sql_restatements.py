"""Each query with a SQL restatement returns the same rows as the SQL (DuckDB)."""

from __future__ import annotations

import pytest

from closebook.operators import sql_statements
from closebook.plans import queries, runs
from conftest import data_dir
from frames import assert_same_rows, duckdb_over

STATEMENTS = sql_statements()
# Columns holding P&L rounded to six decimals, or values built from it.
ROUNDED = ("pnl", "total_pnl", "expected")
# Reconciliation residuals: differences of nearly equal large numbers.
RESIDUALS = ("diff",)


def _query(name):
    return getattr(queries, name, None) or getattr(runs, name)


@pytest.fixture(scope="module")
def con():
    return duckdb_over(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, con, name):
    expected = con.execute(STATEMENTS[name]).df()
    actual = _query(name)(spark, data_dir("sf0.01")).toPandas()
    assert_same_rows(actual, expected, rounded=ROUNDED, residuals=RESIDUALS)


def test_nav_as_reported_compares_two_archives(spark):
    """The SQL of account NAVs over the archive as it was then, beside the same over today's."""
    directory = data_dir("sf0.001")
    then, now = duckdb_over(directory), duckdb_over(directory)
    then.execute(f"""CREATE OR REPLACE VIEW price_archive AS SELECT * FROM read_parquet('{directory}/price_archive.parquet')
                     WHERE modified <= '{queries.KNOWN_AT:%Y-%m-%d %H:%M:%S}'""")
    old, new = (con.execute(STATEMENTS["account_nav"]).df() for con in (then, now))
    expected = old.merge(new, "left", ["tradeday", "account"], suffixes=("_then", "_now"))
    expected["change"] = expected["nav_now"] - expected["nav_then"]
    assert 0 < len(old) < len(new) and (expected["change"].abs() > 1).any()
    assert_same_rows(queries.nav_as_reported(spark, directory).toPandas(), expected, residuals=("change",))
