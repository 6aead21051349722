"""Daily rows of positions are made where they are used: never written out, joined or sorted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closebook.functions.columns import exact_sum
from closebook.operators import ledger, performance
from closebook.plans.book import Book

JANUARY = [dt.date(2024, 1, day) for day in (2, 3, 4, 5, 8, 9)]


@pytest.fixture()
def book(spark):
    """Two accounts, one of them funded, made up for the tests."""
    prices = spark.createDataFrame([(day, "AAA", 1.0, 0.0, 10.0 + i) for i, day in enumerate(JANUARY)],
                                   "tradeday date, ticker string, split double, dividend double, close double")
    trades = spark.createDataFrame([(JANUARY[1], "one", "AAA", "BUY", 11.0, 5.0), (JANUARY[3], "one", "AAA", "SELL", 13.0, 2.0),
                                    (JANUARY[0], "two", "AAA", "BUY", 10.0, 1.0)],
                                   "tradeday date, account string, ticker string, action string, price double, quantity double")
    flows = spark.createDataFrame([(JANUARY[0], "one", 1000.0)], "tradeday date, account string, amount double")
    return Book(spark, trade_log=trades, cash_flows=flows, resolved_prices=prices, materialize=False)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_days_are_expanded_last_and_in_generated_code(book):
    plan = _plan(book.ledger)
    above = plan.split("Generate explode(sequence(")[0]
    assert above != plan, "only day numbers are expanded"
    assert "SortMergeJoin" not in above and "Exchange hashpartitioning" not in above and "lambda" not in above


def test_attribution_joins_no_daily_rows(book):
    above = _plan(book.attribution_booked).split("Generate explode(sequence(")[0]
    assert "SortMergeJoin" not in above and "Exchange hashpartitioning" not in above


def test_attribution_finds_the_days_of_its_account(book):
    rows = {r.tradeday: r for r in book.attribution_booked.collect()}
    assert {r.account for r in rows.values()} == {"one"}
    assert sorted(rows) == JANUARY[1:]
    nav = {r.tradeday: r.prev_nav + r.flow for r in book.returns.collect()}
    for day, row in rows.items():
        assert row.attr == pytest.approx(row.pnl / nav[day])


def test_runs_carry_plain_numbers_of_their_account(book):
    days = performance.invested(book.previous_nav, book.booked_flows)
    runs = ledger.on_days_of(book.runs, days, book.calendar)
    assert runs.schema["account_values"].dataType.simpleString() == "struct<invested:array<double>>"
    assert {len(r.account_values.invested) - (r.last_seq - r.seq) for r in runs.collect()} == {1}


def test_linked_contributions_add_up_to_the_return(book):
    linked = performance.linked_contributions(book.attribution_grown).collect()
    total = performance.time_weighted_return(book.returns).first()
    assert [r.contribution for r in linked] == [pytest.approx(total.twr)]


def test_exact_sums_use_no_decimals(spark):
    values = spark.createDataFrame([(1e17,), (0.25,), (-1e17,), (1e-12,), (3e9,), (-3e9,)], "x double")
    total = values.agg(exact_sum("x").alias("x"))
    assert total.first()["x"] == pytest.approx(0.250000000001, abs=1e-16)
    assert "decimal" not in _plan(total)
    assert values.where("x < 1e-9 AND x > 0").agg(exact_sum(F.col("x"))).first()[0] == pytest.approx(1e-12, rel=1e-5)


def test_one_day_is_read_from_the_runs_that_reach_it(book):
    rows = book.ledger_on(3).collect()
    assert {(r.account, r.quantity) for r in rows} == {("one", 5.0), ("two", 1.0)}
    assert {r.ticker for r in book.held_tickers.collect()} == {"AAA"}


def test_amounts_of_money_keep_their_decimal_total(spark):
    values = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (326.8275,), (1000.01,), (-1000.01,)], "x double")
    assert values.agg(exact_sum("x")).first()[0] == 326.8275
