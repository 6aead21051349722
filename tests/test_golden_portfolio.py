"""The worked portfolio: one account over five trading days.

It covers a 2-for-1 split, a dividend, a missing price, a partial sale, a
full exit and a withdrawal.  Values are made up for the test and worked out
by hand from the accounting rules in ``closebook.operators.ledger``.
"""

from __future__ import annotations

import datetime as dt

import pytest

from closebook import schemas
from closebook.plans.book import Book

D = dt.date


def _prices(spark):
    rows = [
        (D(2019, 8, 1), "AAA", 100.0, 0.0, 1.0), (D(2019, 8, 2), "AAA", 102.0, 0.0, 1.0),
        (D(2019, 8, 5), "AAA", 52.0, 0.0, 2.0), (D(2019, 8, 6), "AAA", 51.0, 0.5, 1.0),
        (D(2019, 8, 7), "AAA", 53.0, 0.0, 1.0), (D(2019, 8, 1), "BBB", 20.0, 0.0, 1.0),
        (D(2019, 8, 2), "BBB", 21.0, 0.0, 1.0), (D(2019, 8, 6), "BBB", 22.0, 0.0, 1.0),
        (D(2019, 8, 7), "BBB", 23.0, 0.0, 1.0),
    ]
    full = [(d, t, c, c, c, c, c, 1000.0, div, s) for d, t, c, div, s in rows]
    return spark.createDataFrame(full, schemas.EOD_PRICE)


def _book(spark):
    trades = spark.createDataFrame([
        (D(2019, 8, 1), "A", "AAA", "BUY", 99.0, 10.0),
        (D(2019, 8, 2), "A", "BBB", "BUY", 20.5, 50.0),
        (D(2019, 8, 6), "A", "AAA", "SELL", 51.5, 5.0),
        (D(2019, 8, 7), "A", "BBB", "SELL", 22.5, 50.0),
    ], schemas.TRADE_LOG)
    flows = spark.createDataFrame([
        (D(2019, 8, 1), "A", 6000.0), (D(2019, 8, 1), "A", 4000.0), (D(2019, 8, 6), "A", -1000.0),
    ], schemas.CASH_FLOWS)
    return Book(spark, trade_log=trades, cash_flows=flows, resolved_prices=_prices(spark))


EXPECTED = [
    # tradeday, ticker, quantity, market value, pnl, attribution denominator
    (D(2019, 8, 1), "AAA", 10, 1000, 10, 10000),
    (D(2019, 8, 2), "AAA", 10, 1020, 20, 10010),
    (D(2019, 8, 2), "BBB", 50, 1050, 25, 10010),
    (D(2019, 8, 5), "AAA", 20, 1040, 20, 10055),
    (D(2019, 8, 5), "BBB", 50, 1050, 0, 10055),
    (D(2019, 8, 6), "AAA", 15, 765, -7.5, 9075),
    (D(2019, 8, 6), "BBB", 50, 1100, 50, 9075),
    (D(2019, 8, 7), "AAA", 15, 795, 30, 9117.5),
    (D(2019, 8, 7), "BBB", 0, 0, 25, 9117.5),
]
TOTALS = [
    (D(2019, 8, 1), 9010, 10010), (D(2019, 8, 2), 7985, 10055), (D(2019, 8, 5), 7985, 10075),
    (D(2019, 8, 6), 7252.5, 9117.5), (D(2019, 8, 7), 8377.5, 9172.5),
]


def test_positions_pnl_and_attribution(spark):
    book = _book(spark)
    ledger = {(r.tradeday, r.ticker): r for r in book.ledger.collect()}
    pnl = {(r.tradeday, r.ticker): r.pnl for r in book.pnl.collect()}
    attr = {(r.tradeday, r.ticker): r.attr for r in book.attribution_stored_dates.collect()}
    holdings = {(r.tradeday, r.ticker): r.quantity for r in book.holdings.collect()}
    for day, ticker, qty, mv, p, denom in EXPECTED:
        row = ledger[(day, ticker)]
        assert row.quantity == pytest.approx(qty)
        assert row.market_value == pytest.approx(mv)
        assert pnl[(day, ticker)] == pytest.approx(p)
        assert attr[(day, ticker)] == pytest.approx(p / denom)
        assert ((day, ticker) in holdings) == (qty != 0)
    assert len(pnl) == len(EXPECTED)


def test_cash_and_nav(spark):
    book = _book(spark)
    cash = {r.tradeday: r.cash for r in book.cash.collect()}
    nav = {r.tradeday: r.nav for r in book.account_nav.collect()}
    for day, c, n in TOTALS:
        assert cash[day] == pytest.approx(c)
        assert nav[day] == pytest.approx(n)
    cash_rows = [r for r in book.nav.collect() if r.type == "cash"]
    assert len(cash_rows) == 5 and all(r.ticker is None for r in cash_rows)


def test_nav_change_equals_flows_plus_pnl(spark):
    from closebook.operators import performance

    book = _book(spark)
    recon = performance.nav_reconciliation(book.returns, book.pnl).collect()
    assert recon and all(abs(r.diff) < 1e-9 for r in recon)
