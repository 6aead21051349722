"""Wash sales, price versions, explained P&L and position risk against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from closebook.operators import ledger, price_history, prices, risk, wash_sales
from closebook.plans import queries
from closebook.sources import InputTables
from conftest import data_dir

D = dt.date
LOTS = "account string, ticker string, buy_day date, sell_day date, units double, cost double, proceeds double, gain double"


def replaced_one_by_one(lots):
    """Units as single things: each loss looks for the first free one, in order of purchase."""
    never = D(9999, 1, 1)
    pool = sorted([(buy, sell or never) for _, _, buy, sell, units, *_ in lots if buy and buy <= (sell or never)
                   for _ in range(round(units))])
    free, found = [True] * len(pool), {}
    for sell, buy, gain, units in sorted((lot[3], lot[2], lot[7], lot[4]) for lot in lots
                                         if lot[2] and lot[3] and lot[2] <= lot[3] and lot[7] < -0.005):
        for _ in range(round(units)):
            for k, (bought, sold) in enumerate(pool):
                if free[k] and abs((bought - sell).days) <= 30 and sold > sell:
                    free[k] = False
                    n, money = found.get((buy, sell, bought), (0, 0.0))
                    found[buy, sell, bought] = n + 1, money - gain / units
                    break
    return found


@pytest.mark.parametrize("seed", range(4))
def test_wash_sales_replace_each_unit_once(spark, seed):
    pick = random.Random(seed)
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(0, 120, 3)]
    keys = {(pick.choice([*days, None]), pick.choice([*days, None])) for _ in range(60)} - {(None, None)}
    lots = [("A", "T", buy, sell, float(pick.randint(1, 9)), 1.0, 1.0, pick.choice([-90.0, -5.0, 0.0, 7.0]) if buy and sell else None)
            for buy, sell in keys]
    rows = wash_sales.wash_sales(spark.createDataFrame([*lots, ("B", "T", days[0], days[1], 5.0, 9.0, 1.0, -8.0)], LOTS)).collect()
    assert {(r.buy_day, r.sell_day, r.rebuy_day): (r.units, pytest.approx(r.disallowed)) for r in rows} == replaced_one_by_one(lots)
    assert rows and all(r.account == "A" for r in rows)


def test_wash_sales_never_exceed_the_loss(spark):
    lost = {tuple(r[:4]): -r.gain for r in queries.tax_lots(spark, data_dir("sf0.001")).collect() if r.gain is not None}
    total = {}
    for row in queries.wash_sales(spark, data_dir("sf0.001")).collect():
        key = tuple(row[:4])
        total[key] = total.get(key, 0.0) + row.disallowed
    assert total and all(money <= lost[key] * (1 + 1e-9) for key, money in total.items())


def test_versions_answer_what_was_known(spark):
    """At any moment the valid version is the newest row loaded until then."""
    archive = InputTables(spark, data_dir("sf0.001")).price_archive()
    versions = price_history.price_validity_intervals(archive).cache()
    moment = dt.datetime(2024, 2, 1)
    known = prices.latest_prices(archive.where(archive.modified <= moment)).select("ticker", "tradeday", "close").distinct()
    single = known.join(known.groupBy("ticker", "tradeday").count().where("count = 1"), ["ticker", "tradeday"])
    asked = single.selectExpr("ticker", "tradeday", "close as expected", f"timestamp'{moment}' as moment")
    found = price_history.believed_prices(versions, asked)
    assert found.count() == single.count() > 1000
    assert found.where("not (close <=> expected)").count() == 0
    before = asked.selectExpr("ticker", "tradeday", "timestamp'1999-01-01' as moment")
    assert price_history.believed_prices(versions, before).where("close is not null").count() == 0


def test_explained_pnl_adds_up(spark):
    rows = queries.pnl_explained(spark, data_dir("sf0.001"))
    assert rows.where("abs(carried + traded + dividends - pnl) > 1e-5").count() == 0
    quiet = queries.net_trades(spark, data_dir("sf0.001")).select("tradeday", "account", "ticker")
    still = rows.join(quiet, ["tradeday", "account", "ticker"], "left_anti")
    assert still.count() > 1000 and still.where("abs(traded) > 1e-5").count() == 0
    assert rows.where("abs(traded) > 1").count() > 100


def test_volatility_is_shared_out_among_positions(spark):
    pick, n = random.Random(3), 40
    marks = {t: [50 + 10 * pick.random() for _ in range(n)] for t in ("S", "L")}
    frame = spark.createDataFrame(
        [(t, D(2024, 1, 1) + dt.timedelta(days=i), i + 1, 1.0, 0.0, 1.0, None, m) for t, ms in marks.items() for i, m in enumerate(ms)],
        "ticker string, tradeday date, seq int, split double, dividend double, factor double, priced_day date, mark double")
    held = spark.createDataFrame([("A", "S", 1000.0), ("A", "L", -300.0), ("A", "NONE", 50.0), ("B", "NONE", 9.0)],
                                 "account string, ticker string, market_value double")
    found = {(r.account, r.ticker): r for r in risk.ewma_volatility(held, ledger.ticker_histories(frame), n).collect()}
    gains = {t: value * np.array([b / a - 1 for a, b in zip(marks[t], marks[t][1:])]) for t, value in (("S", 1000), ("L", -300))}
    weight = 0.94 ** np.arange(n - 1)[::-1]
    weight /= weight.sum()
    together = gains["S"] + gains["L"]
    volatility = np.sqrt((weight * together ** 2).sum())
    for ticker, gain in gains.items():
        row = found["A", ticker]
        assert (row.volatility, row.contribution) == (pytest.approx(volatility), pytest.approx((weight * gain * together).sum() / volatility))
    assert found["A", "NONE"].contribution == found["B", "NONE"].contribution == found["B", "NONE"].volatility == 0
    assert risk.ewma_volatility(held, ledger.ticker_histories(frame), 1).where("volatility is null").count() == 4
