"""Results hold at any size of values, and each check guards its own column."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from closebook.functions import payload_json
from closebook.functions.columns import exact_sum, snap_dust
from closebook.operators import ledger, performance
from closebook.plans import loads
from closebook.sources.scratch import materialize, mark, release
from closebook.sources.store import csv_sink
from pyspark.sql import functions as F


def _sum(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0]


def test_exact_sum_takes_values_of_any_size(spark):
    assert _sum(spark, [0.1] * 10) == 1.0
    assert _sum(spark, [1e25, 1.0, 2.5e10]) == pytest.approx(1e25)
    assert math.isnan(_sum(spark, [1.0, float("nan")]))
    assert _sum(spark, [None, None]) is None
    assert _sum(spark, [None, -3.0]) == -3.0


@pytest.mark.parametrize("rate", [-0.9895, -0.5, 0.0, 99.8])
def test_rates_near_both_ends_are_found(rate):
    amounts, years = np.array([1000.0]), np.array([1.0])
    assert performance.solve_mwr(amounts, years, 1000.0 * (1 + rate)) == pytest.approx(rate, abs=1e-9)


def test_a_close_pair_of_rates_is_found():
    # (x - 1.2)(x - 1.2001) = x^2 - 2.4001 x + 1.44012 has two roots within 0.0001.
    found = performance.solve_mwr(np.array([1.0, -2.4001]), np.array([2.0, 1.0]), -1.44012)
    assert found == pytest.approx(0.2, abs=1e-6)


def test_dust_grows_with_the_shares_traded(spark):
    rows = spark.createDataFrame([(3e-8, 9e7), (3e-8, 10.0), (2e-6, 1e12)], "shares double, traded double")
    assert [r[0] for r in rows.select(snap_dust(F.col("shares"), F.col("traded"))).collect()] == [0.0, 3e-8, 2e-6]


def test_conflicts_fail_only_the_queries_that_use_the_column(spark):
    day = dt.date(2024, 1, 2)
    prices = spark.createDataFrame([("A", day, 1.0, 0.0, 10.0), ("A", day, 1.0, 0.0, 11.0)],
                                   "ticker string, tradeday date, split double, dividend double, close double")
    days = ledger.ticker_days(prices)
    assert ledger.split_factors(days).first()["factor"] == 1.0
    with pytest.raises(PySparkException, match="conflicting price rows"):
        days.select("close").collect()


# Bodies made up for the test.
@pytest.mark.parametrize("body,valid", [
    ('{"a": 1}', True), ('{"a": 1} trailing', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1}, {"b": 2}', False),
    ("{'a': 1}", False), ("[1]", False), ("", False)])
def test_only_a_single_json_object_is_accepted(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(
        payload_json.top_level(F.col("body")).isNotNull()).first()
    assert row[0] == valid


def test_a_repeated_date_key_counts_once(spark):
    text = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "1"}, "2024-01-02": {"4. close": "2"}}}'
    top = payload_json.top_level(F.lit(text))
    rows = spark.range(1).select(F.inline(payload_json.distinct_days(payload_json.series(top)))).collect()
    assert [(r.key, r.value["4. close"]) for r in rows] == [("2024-01-02", "2")]


def test_csv_reports_keep_blanks(spark, scratch_dir):
    csv_sink(spark.createDataFrame([("ABCDE ",)], "ticker string"), f"{scratch_dir}/report")
    back = spark.read.csv(f"{scratch_dir}/report", header=True, ignoreTrailingWhiteSpace=False)
    assert back.first()["ticker"] == "ABCDE "


def test_a_load_after_compaction_appends_nothing_twice(spark, store):
    # A response made up for the test.
    body = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "1"}}}'
    payloads = spark.createDataFrame([(1, "AAA", dt.datetime(2024, 1, 3), body)],
                                     "payload_id long, ticker string, fetched_at timestamp, body string")
    archive = loads.ArchiveTable(store)
    assert loads.load_payloads(payloads, archive).count() == 1
    loads.compact_price_archive(archive)
    assert loads.load_payloads(payloads, archive).count() == 0
    assert archive.rows().count() == 1


def test_intermediate_tables_can_be_released(spark):
    before = mark()
    table = materialize(spark.range(3))
    assert table.count() == 3
    release(since=before)
    assert mark() == before
