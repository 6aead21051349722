"""Tax lots, value at risk, benchmark figures, statements and futures responses against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics

import pytest

from closebook.operators import benchmarks, ingest, ledger, risk, tax_lots
from closebook.plans import queries
from conftest import data_dir

D = dt.date
DAYS = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]


def _matched_units(trades, factors):
    """First in, first out, a hundredth of a unit at a time."""
    units = {"BUY": [], "SELL": []}
    for day, side, quantity in sorted(trades):
        units[side] += [day] * round(quantity / factors[day] * 100)
    out = {}
    for i in range(max(map(len, units.values()))):
        pair = tuple(units[s][i] if i < len(units[s]) else None for s in ("BUY", "SELL"))
        out[pair] = out.get(pair, 0) + 0.01
    return out


@pytest.mark.parametrize("seed", range(3))
def test_tax_lots_match_units_in_order(spark, seed):
    rng = random.Random(seed)
    factors = {day: 1.0 if day < DAYS[6] else 2.0 for day in DAYS}
    trades = [(rng.choice(DAYS), rng.choice(["BUY", "SELL"]), float(rng.randrange(1, 30))) for _ in range(25)]
    booked = spark.createDataFrame([("A", "T", d, s, 10.0 + d.day, q) for d, s, q in trades] + [("B", "NEW", DAYS[0], "SELL", 3.0, 2.0)],
                                   "account string, ticker string, booked_day date, side string, price double, quantity double")
    known = spark.createDataFrame([("T", d, f) for d, f in factors.items()], "ticker string, tradeday date, factor double")
    rows = tax_lots.tax_lots(booked, known).collect()
    expected = _matched_units(trades, factors)
    got = {(r.buy_day, r.sell_day): r for r in rows if r.account == "A"}
    assert {k: r.units for k, r in got.items()} == pytest.approx(expected)
    for (buy, sell), row in got.items():
        assert row.cost == (None if buy is None else pytest.approx(row.units * factors[buy] * (10 + buy.day)))
        assert row.proceeds == (None if sell is None else pytest.approx(row.units * factors[sell] * (10 + sell.day)))
        assert row.gain == (None if None in (buy, sell) else pytest.approx(row.proceeds - row.cost))
    assert [tuple(r) for r in rows if r.account == "B"] == [("B", "NEW", None, DAYS[0], 2.0, None, 6.0, None)]


def test_value_at_risk_revalues_present_positions(spark):
    rng = random.Random(5)
    n = 45
    marks = {"S": [100 * math.exp(rng.gauss(0, 0.05)) for _ in range(n)], "L": [20 + rng.random() for _ in range(n - 10)]}
    rows = [(t, D(2024, 1, 1) + dt.timedelta(days=i + n - len(ms)), i + n - len(ms) + 1, 2.0 if i == 7 else 1.0, 0.0, 1.0, None, m)
            for t, ms in marks.items() for i, m in enumerate(ms)]
    frame = spark.createDataFrame(rows, "ticker string, tradeday date, seq int, split double, dividend double, factor double, "
                                        "priced_day date, mark double")
    held = spark.createDataFrame([("A", "S", 1000.0), ("A", "L", -300.0), ("A", "NONE", 50.0), ("B", "NONE", 9.0)],
                                 "account string, ticker string, market_value double")
    out = {r.account: r for r in risk.historical_value_at_risk(held, ledger.ticker_histories(frame), n).collect()}
    results = [0.0] * (n - 1)
    for ticker, value in (("S", 1000.0), ("L", -300.0)):
        ms = marks[ticker]
        for i in range(1, len(ms)):
            results[i + n - len(ms) - 1] += value * (ms[i] * (2.0 if i == 7 else 1.0) / ms[i - 1] - 1)
    results.sort()
    assert out["A"].n == n - 1
    assert out["A"].var_95 == pytest.approx(-results[2]) and out["A"].var_99 == pytest.approx(-results[0])
    assert out["A"].shortfall_95 == pytest.approx(-statistics.mean(results[:3]))
    assert tuple(out["B"]) == ("B", n - 1, 0.0, 0.0, 0.0)
    assert risk.historical_value_at_risk(held, ledger.ticker_histories(frame), 1).first().var_95 is None


def test_benchmark_returns_and_factsheet(spark):
    calendar = spark.createDataFrame([(D(2024, 1, d), i + 1) for i, d in enumerate((1, 2, 4, 5))], "tradeday date, seq int")
    # The close of the 3rd, no trading day of the book, counts on the 4th; a 2-for-1 split on the 5th.
    days = spark.createDataFrame([("X", D(2024, 1, 2), 1.0, 100.0), ("X", D(2024, 1, 3), 1.0, 110.0), ("X", D(2024, 1, 5), 2.0, 66.0)],
                                 "ticker string, tradeday date, split double, close double")
    rets = benchmarks.benchmark_returns(days, calendar, ["X", "Y"])
    got = {(r.benchmark, r.tradeday.day): r.benchmark_ret for r in rets.collect()}
    assert [got["X", d] for d in (1, 2)] == [None, None] and got["Y", 5] is None and len(got) == 8
    assert got["X", 4] == pytest.approx(0.1) and got["X", 5] == pytest.approx(0.2)

    returns = spark.createDataFrame([(D(2024, 1, 2), "A", 0.5), (D(2024, 1, 4), "A", -0.1), (D(2024, 1, 5), "A", 0.05),
                                     (D(2024, 1, 5), "B", 0.2), (D(2024, 1, 4), "C", None)], "tradeday date, account string, ret double")
    relative = benchmarks.relative_returns(returns, rets)
    assert relative.count() == 10
    sheet = {r.account: r for r in benchmarks.factsheet(relative.where("benchmark = 'X'")).collect()}
    assert set(sheet) == {"A", "B"}
    a, b = sheet["A"], sheet["B"]
    assert a.n == 2 and a.volatility == pytest.approx(statistics.stdev([-0.1, 0.05]) * math.sqrt(252))
    assert a.tracking_error == pytest.approx(statistics.stdev([-0.2, -0.15]) * math.sqrt(252))
    assert a.beta == pytest.approx(1.5) and a.max_drawdown == pytest.approx(0.1) and a.trough_day == D(2024, 1, 4)
    assert tuple(b) == ("B", 1, None, None, None, 0.0, None)


def test_statements_add_up_and_continue(spark):
    rows = queries.account_statements(spark, data_dir("sf0.001")).orderBy("account", "month").collect()
    assert rows
    for row in rows:
        total = row.opening_nav + row.deposits + row.withdrawals + row.pnl
        assert total == pytest.approx(row.closing_nav, abs=0.01, rel=1e-9)
    for before, after in zip(rows, rows[1:]):
        if before.account == after.account:
            assert after.opening_nav == before.closing_nav


def test_futures_responses(spark):
    """Responses made up for the test, one per kind."""
    def body(names, data):
        return json.dumps({"dataset": {"column_names": names, "data": data}})

    good = body(["Date", "Settle", "Open"], [["2024-01-03", 5.5, None], ["2024-01-02", 5, 4.5]])
    bodies = [good, good, "<html>", body(["Date", "Open"], []), body(["Date", "Open"], [["2024-01-02"]]),
              body(["Date", "Open"], [["2024-02-30", 1.0]]), body(["Date", "Open"], [["2024-02-03", "n/a"]]), None]
    at = dt.datetime(2024, 6, 1)
    parsed = ingest.parse_futures(spark.createDataFrame([(i, "C", at, b) for i, b in enumerate(bodies)],
                                                        "payload_id long, ticker string, fetched_at timestamp, body string"))
    assert [r.reason for r in parsed.orderBy("payload_id").collect()] == [
        None, None, "invalid_json", "missing_series", "short_row", "bad_date", "bad_number", "invalid_json"]
    days = ingest.explode_futures(parsed.where("payload_id = 0")).orderBy("tradeday").collect()
    assert [(r.tradeday, r.open, r.settle, r.volume) for r in days] == [
        (D(2024, 1, 2), 4.5, 5.0, None), (D(2024, 1, 3), None, 5.5, None)]
