"""Accounting invariants on random small books (Hypothesis).

Prices, trades and flows are generated for the test: binary-fraction prices
and quantities keep every sum exact, so the invariants hold to the cent.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from closebook import schemas
from closebook.plans.book import Book

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
TICKERS = ["AAA", "BBB"]

price = st.integers(min_value=4, max_value=400).map(lambda x: x / 4)
trade = st.tuples(st.sampled_from(DAYS), st.sampled_from(["A", "B"]), st.sampled_from(TICKERS),
                  st.sampled_from(["BUY", "SELL", "buy"]), price,
                  st.integers(min_value=1, max_value=40).map(lambda x: x / 2))
flow = st.tuples(st.sampled_from(DAYS), st.sampled_from(["A", "B"]),
                 st.integers(min_value=-400, max_value=4000).map(float))


@st.composite
def book_inputs(draw):
    closes = {(d, t): draw(price) for d in DAYS for t in TICKERS}
    split_day = draw(st.sampled_from(DAYS[1:]))
    rows = []
    for (d, t), c in closes.items():
        split = 2.0 if (t == "AAA" and d == split_day) else 1.0
        dividend = 0.5 if (t == "BBB" and d == DAYS[3]) else 0.0
        rows.append((d, t, c, c, c, c, c, 100.0, dividend, split))
    trades = draw(st.lists(trade, min_size=1, max_size=12))
    flows = draw(st.lists(flow, min_size=1, max_size=6))
    return rows, trades, flows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(book_inputs())
def test_nav_change_is_flows_plus_pnl_and_contributions_add_up(spark, data):
    rows, trades, flows = data
    book = Book(spark, materialize=False,
                trade_log=spark.createDataFrame(trades, schemas.TRADE_LOG),
                cash_flows=spark.createDataFrame(flows, schemas.CASH_FLOWS),
                resolved_prices=spark.createDataFrame(rows, schemas.EOD_PRICE))
    from closebook.operators import performance

    recon = performance.nav_reconciliation(book.returns, book.pnl).collect()
    assert all(abs(r.diff) <= 1e-6 * max(1, 1 + abs(r.nav)) for r in recon)
    attr = performance.attribution_reconciliation(book.returns, book.attribution_booked).collect()
    assert all(abs(r.diff) <= 1e-9 for r in attr)


def test_split_with_matching_price_change_gives_no_pnl(spark):
    days = DAYS[:3]
    rows = [(days[0], "AAA", 100.0, 0.0, 1.0), (days[1], "AAA", 50.0, 0.0, 2.0),
            (days[2], "AAA", 50.0, 0.0, 1.0)]
    prices = spark.createDataFrame([(d, t, c, c, c, c, c, 1.0, dv, s) for d, t, c, dv, s in rows],
                                   schemas.EOD_PRICE)
    trades = spark.createDataFrame([(days[0], "A", "AAA", "BUY", 100.0, 10.0)], schemas.TRADE_LOG)
    flows = spark.createDataFrame([(days[0], "A", 1000.0)], schemas.CASH_FLOWS)
    book = Book(spark, trade_log=trades, cash_flows=flows, resolved_prices=prices,
                materialize=False)
    pnl = {r.tradeday: r.pnl for r in book.pnl.collect()}
    assert pnl == {days[0]: 0.0, days[1]: 0.0, days[2]: 0.0}
    assert {r.tradeday: r.quantity for r in book.holdings.collect()}[days[1]] == 20.0
