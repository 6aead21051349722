"""Streaming loads: final results equal the batch queries; restarts add nothing."""

from __future__ import annotations

import os
import shutil

from closebook import schemas
from closebook.operators import ingest, prices
from closebook.streaming import ingest as stream_ingest
from closebook.streaming import latest as stream_latest
from conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payload_streams_once_across_restarts(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(src, "vendor_payloads.parquet"), landing)
    archive = os.path.join(scratch_dir, "archive")
    quarantine = os.path.join(scratch_dir, "quarantine")
    for _ in range(2):
        stream = stream_ingest.payload_stream(spark, landing)
        a = stream_ingest.start_archive_stream(stream, archive, os.path.join(scratch_dir, "ck_a"))
        q = stream_ingest.start_quarantine_stream(stream, quarantine,
                                                  os.path.join(scratch_dir, "ck_q"))
        a.awaitTermination()
        q.awaitTermination()
    payloads = spark.read.parquet(os.path.join(src, "vendor_payloads.parquet"))
    got = stream_ingest.read_sink(spark, archive, schemas.PRICE_ARCHIVE)
    assert _rows(got) == _rows(ingest.normalize_payloads(payloads))
    rejected = stream_ingest.read_sink(spark, quarantine, schemas.REJECTED_PAYLOADS)
    assert _rows(rejected) == _rows(ingest.reject_payloads(payloads))


def test_latest_prices_stream_over_two_batches(spark, scratch_dir):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_archive.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    older = src.where("modified IS NULL OR modified < TIMESTAMP '2023-09-01 00:00:00'")
    newer = src.where("modified >= TIMESTAMP '2023-09-01 00:00:00'")
    older.write.parquet(os.path.join(landing, "part1"))
    table = os.path.join(scratch_dir, "latest")
    stage = os.path.join(scratch_dir, "stage")
    ck = os.path.join(scratch_dir, "ck")

    def run():
        stream = stream_latest.archive_stream(spark, os.path.join(landing, "*"))
        stream_latest.start_latest_prices(stream, table, stage, ck, buckets=4).awaitTermination()

    run()
    assert _rows(stream_latest.read_latest(spark, table)) == _rows(prices.latest_prices(older))
    newer.write.parquet(os.path.join(landing, "part2"))
    run()
    run()
    assert _rows(stream_latest.read_latest(spark, table)) == _rows(prices.latest_prices(src))
