"""Vendor responses: accepted bodies flatten to archive rows, bad ones carry a reason.

Every body below is made up for the test; none is a real vendor response.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from closebook import schemas
from closebook.operators import ingest, universe

T0 = dt.datetime(2024, 6, 24, 18, 0, 0)
T1 = dt.datetime(2024, 6, 25, 18, 0, 0)

FIELDS = {"1. open": "51.0", "2. high": "52.5", "3. low": "50.5", "4. close": "52.0",
          "5. adjusted close": "52.0", "6. volume": "1200", "7. dividend amount": "0.0",
          "8. split coefficient": "2.0"}


def body(series, extra=True):
    doc = {"Time Series (Daily)": series}
    if extra:
        doc = {"Meta Data": {"2. Symbol": "ignored"}, **doc}
    return json.dumps(doc)


GOOD = body({"2019-08-05": FIELDS, "2019-08-02": {**FIELDS, "4. close": "51.5"}})
BARE = '{"Time Series (Daily)": {"2019-08-05": {"1. open": 51, "4. close": 52.25}}}'
MISSING_FIELD = body({"2019-08-05": {k: v for k, v in FIELDS.items() if k != "6. volume"}})

CASES = [
    (1, "AAA", T0, GOOD, None),
    (2, "AAA", T0, GOOD, None),                      # landed twice: loads once
    (3, "BBB", T0, BARE, None),
    (4, "CCC", T0, MISSING_FIELD, None),
    (5, "DDD", T0, "<html><body>502</body></html>", "invalid_json"),
    (6, "DDD", T1, '{"Time Series (Daily)": {"2019-08-05": ', "invalid_json"),
    (7, "EEE", T0, None, "invalid_json"),
    (8, "EEE", T0, '{"Note": "try later"}', "missing_series"),
    (9, "FFF", T0, body({}), "missing_series"),
    (10, "FFF", T0, '{"Time Series (Daily)": "none"}', "missing_series"),
    (11, "GGG", T0, body({"2019-02-30": FIELDS}), "bad_date"),
    (12, "GGG", T0, body({"2019-8-5": FIELDS}), "bad_date"),
    (13, "HHH", T0, body({"2019-08-05": {**FIELDS, "4. close": "n/a"}}), "bad_number"),
    (14, "HHH", T1, body({"2019-08-05": {**FIELDS, "4. close": ""}}), "bad_number"),
    (15, "III", T0, body({"2019-08-05": {**FIELDS, "2. high": None}}), "bad_number"),
    (16, "JJJ", T0, body({"2019-02-30": {**FIELDS, "4. close": "n/a"}}), "bad_date"),
]


def _payloads(spark):
    rows = [(pid, t, at, b) for pid, t, at, b, _ in CASES]
    return spark.createDataFrame(rows, schemas.VENDOR_PAYLOADS)


def test_reasons(spark):
    got = {r.payload_id: r.reason for r in ingest.reject_payloads(_payloads(spark)).collect()}
    want = {pid: reason for pid, _, _, _, reason in CASES if reason}
    assert got == want


def test_accepted_rows(spark):
    rows = ingest.normalize_payloads(_payloads(spark)).collect()
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r.ticker, []).append(r)
    assert sorted(by_ticker) == ["AAA", "BBB", "CCC"]
    assert len(by_ticker["AAA"]) == 2                 # two date keys, one landing
    aaa = {r.tradeday: r for r in by_ticker["AAA"]}
    first = aaa[dt.date(2019, 8, 5)]
    assert (first.open, first.high, first.low, first.close, first.adj, first.volume,
            first.dividend, first.split) == (51.0, 52.5, 50.5, 52.0, 52.0, 1200.0, 0.0, 2.0)
    assert first.modified == T0
    assert aaa[dt.date(2019, 8, 2)].close == 51.5
    bare = by_ticker["BBB"][0]
    assert (bare.open, bare.close, bare.high) == (51.0, 52.25, None)
    assert by_ticker["CCC"][0].volume is None
    assert [f.name for f in ingest.normalize_payloads(_payloads(spark)).schema.fields] == \
        schemas.ARCHIVE_COLUMNS


def test_round_trip_of_archive_rows(spark):
    """Archive rows rendered back into bodies normalize to the same rows."""
    from pyspark.sql import functions as F

    archive = spark.createDataFrame([
        (dt.date(2019, 8, 1), "AAA", 1.0, 2.0, 0.5, 1.5, 1.5, 10.0, 0.0, 1.0, T0),
        (dt.date(2019, 8, 2), "AAA", 1.25, 2.5, 0.75, 2.0, 2.0, 11.0, 0.25, 1.0, T0),
        (dt.date(2019, 8, 2), "BBB", 3.0, 4.0, 2.0, 3.5, 3.5, 12.0, 0.0, 3.0, T1),
    ], schemas.PRICE_ARCHIVE)
    fields = F.create_map(*[x for name, col in [("1. open", "open"), ("2. high", "high"),
                                                ("3. low", "low"), ("4. close", "close"),
                                                ("5. adjusted close", "adj"),
                                                ("6. volume", "volume"),
                                                ("7. dividend amount", "dividend"),
                                                ("8. split coefficient", "split")]
                            for x in (F.lit(name), F.col(col).cast("string"))])
    bodies = (archive.groupBy("ticker", "modified")
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  F.date_format("tradeday", "yyyy-MM-dd"), fields))).alias("series"))
              .select(F.monotonically_increasing_id().alias("payload_id"), "ticker",
                      F.col("modified").alias("fetched_at"),
                      F.to_json(F.create_map(F.lit("Time Series (Daily)"), F.col("series")))
                      .alias("body")))
    back = ingest.normalize_payloads(bodies)
    assert sorted(back.collect()) == sorted(archive.collect())


def test_dates_are_judged_before_values_that_are_no_objects(spark):
    series = {'{"2024-02-30": 5}': "bad_date", '{"2024-02-28": 5}': "bad_number", "5": "missing_series",
              '{"2024-02-28": null}': "bad_number", "{}": "missing_series", '[{"2024-02-28": {}}]': "missing_series"}
    rows = [(i, "AAA", T0, f'{{"Time Series (Daily)": {text}}}') for i, text in enumerate(series)]
    found = ingest.reject_payloads(spark.createDataFrame(rows, schemas.VENDOR_PAYLOADS)).orderBy("payload_id").collect()
    assert [row.reason for row in found] == list(series.values())


def test_long_histories_take_time_in_proportion(spark):
    """Eight times the days take at most ten times as long; a repeated date counts once, as last given."""
    def seconds(days):
        keys = [str(dt.date(1990, 1, 1) + dt.timedelta(k)) for k in range(days)]
        text = ", ".join(f'"{key}": {{"4. close": "{k}"}}' for k, key in enumerate([*keys, keys[3]]))
        payloads = spark.createDataFrame([(1, "AAA", T0, f'{{"Time Series (Daily)": {{{text}}}}}')], schemas.VENDOR_PAYLOADS)
        start = time.monotonic()
        rows = ingest.normalize_payloads(payloads).select("tradeday", "close").collect()
        assert len(rows) == days and dict(rows)[dt.date(1990, 1, 4)] == days
        return time.monotonic() - start

    seconds(1000)
    assert seconds(8000) < 10 * seconds(1000)


def test_pending_tickers(spark):
    payloads = _payloads(spark)
    wanted = spark.createDataFrame([(t,) for t in ["AAA", "DDD", "HHH", "ZZZ", "EEE"]],
                                   "ticker string")
    daily = {r.ticker: r.failed_attempts
             for r in ingest.pending_tickers(wanted, payloads, T0).collect()}
    # DDD and HHH failed at two distinct times; EEE twice at one time (one attempt).
    assert daily == {"DDD": 2, "HHH": 2, "ZZZ": 0, "EEE": 1}
    weekend = {r.ticker for r in ingest.pending_tickers(wanted, payloads, T0, 2).collect()}
    assert weekend == {"ZZZ", "EEE"}
    later = {r.ticker: r.failed_attempts
             for r in ingest.pending_tickers(wanted, payloads, T1).collect()}
    assert later["AAA"] == 0 and later["DDD"] == 1


def test_universes_are_exact_sets(spark):
    trades = spark.createDataFrame([
        (dt.date(2024, 1, 2), "A", "aaa", "BUY", 1.0, 1.0),
        (dt.date(2024, 1, 2), "A", "AAA", "HOLD", 1.0, 1.0),
        (dt.date(2024, 1, 2), "A", "AAA ", "BUY", 1.0, 1.0),
        (dt.date(2024, 1, 2), "A", "SPY", "BUY", 1.0, 1.0),
    ], schemas.TRADE_LOG)
    got = sorted(r.ticker for r in universe.traded_universe(trades).collect())
    assert got == ["AAA", "AAA ", "SPY", "URTH", "aaa"]
