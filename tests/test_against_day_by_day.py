"""The engine against the day-by-day model on the smallest tables and the odd copy."""

from __future__ import annotations

import pandas as pd
import pytest

from closebook.plans.book import Book
from closebook.sources.tables import InputTables
from conftest import data_dir
import day_by_day


def _pdf(df):
    return df.toPandas()


@pytest.fixture(scope="module", params=["sf0.001"])
def both(request, spark):
    inputs = InputTables(spark, data_dir(request.param))
    book = Book.from_inputs(inputs)
    model = day_by_day.run(_pdf(inputs.price_archive()), _pdf(inputs.pin_rules()),
                           _pdf(inputs.trade_log()), _pdf(inputs.cash_flows()))
    return book, model


def _compare(actual: pd.DataFrame, expected: pd.DataFrame, keys, values, tol=1e-7):
    a = actual.set_index(keys).sort_index()
    e = expected.set_index(keys).sort_index()
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    assert a.index.equals(e.index)
    for v in values:
        x, y = a[v].astype(float), e[v].astype(float)
        both_null = x.isna() & y.isna()
        close = ((x - y).abs() <= tol * (1 + y.abs())) | both_null
        assert close.all(), f"{v}: {a[~close].head()} vs {e[~close].head()}"


def test_prices(both):
    book, model = both
    a = _pdf(book.prices)
    assert len(a) == len(model["prices"])


def test_ledger(both):
    book, model = both
    _compare(_pdf(book.ledger), model["ledger"], ["account", "ticker", "tradeday"],
             ["quantity", "market_value", "cost", "dividend_cash"])


def test_pnl_and_holdings(both):
    book, model = both
    _compare(_pdf(book.pnl), model["pnl"], ["tradeday", "account", "ticker"], ["pnl"], tol=1e-6)
    _compare(_pdf(book.holdings), model["holdings"][["tradeday", "account", "ticker", "quantity"]],
             ["tradeday", "account", "ticker"], ["quantity"])


def test_cash_and_nav(both):
    book, model = both
    _compare(_pdf(book.cash), model["cash"], ["account", "tradeday"], ["flow", "cash"], tol=1e-6)
    _compare(_pdf(book.account_nav), model["account_nav"][["account", "tradeday", "nav"]],
             ["account", "tradeday"], ["nav"], tol=1e-6)


def test_attribution(both):
    book, model = both
    _compare(_pdf(book.attribution_stored_dates.drop("pnl")), model["attr"],
             ["tradeday", "account", "ticker"], ["attr"], tol=1e-6)
    _compare(_pdf(book.attribution_booked.drop("pnl")), model["attr_booked"],
             ["tradeday", "account", "ticker"], ["attr"], tol=1e-6)


def test_conflicting_newest_rows_fail_the_valuation(spark):
    """The odd copy holds different vintages sharing the newest load time."""
    from pyspark.errors import PySparkException

    book = Book.from_inputs(InputTables(spark, data_dir("odd")))
    with pytest.raises((PySparkException, Exception), match="conflicting price rows"):
        book.ledger.count()
