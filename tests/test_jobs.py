"""Jobs that write tables: they read back equal, reruns change nothing, and the
incremental jobs end equal to a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from closebook.operators import ingest, prices, universe
from closebook.plans import loads
from closebook.sources.tables import InputTables
from conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark):
    return InputTables(spark, data_dir("sf0.001"))


def test_load_is_exactly_once(spark, inputs, store):
    archive = loads.ArchiveTable(store, inputs.price_archive())
    wanted = universe.traded_universe(inputs.trade_log())
    first = loads.load_payloads(inputs.vendor_payloads(), archive, wanted)
    expected = ingest.in_universe(ingest.normalize_payloads(inputs.vendor_payloads()), wanted)
    assert _rows(first) == _rows(expected)
    again = loads.load_payloads(inputs.vendor_payloads(), archive, wanted)
    assert again.count() == 0
    assert store.read(loads.QUARANTINE).count() == ingest.reject_payloads(
        inputs.vendor_payloads()).count()
    assert archive.rows().count() == inputs.price_archive().count() + first.count()


def test_compaction_keeps_every_price_answer(spark, inputs, store):
    archive = loads.ArchiveTable(store, inputs.price_archive())
    raw = inputs.price_archive()
    compacted = loads.compact_price_archive(archive)
    assert compacted.count() == raw.distinct().count()
    assert _rows(prices.latest_prices(compacted)) == _rows(prices.latest_prices(raw.distinct()))
    assert _rows(archive.rows()) == _rows(compacted)


def test_a_load_during_a_compaction_is_kept(spark, inputs, store, monkeypatch):
    archive = loads.ArchiveTable(store, inputs.price_archive())
    compact = prices.compact_archive

    def load_meanwhile(rows):
        loads.load_payloads(inputs.vendor_payloads(), archive)
        return compact(rows)

    monkeypatch.setattr(prices, "compact_archive", load_meanwhile)
    loads.compact_price_archive(archive)
    landed = ingest.normalize_payloads(inputs.vendor_payloads())
    assert landed.count() > 0
    assert archive.rows().count() == inputs.price_archive().distinct().count() + landed.count()
    monkeypatch.undo()
    loads.compact_price_archive(archive)
    assert loads.load_payloads(inputs.vendor_payloads(), archive).count() == 0


def test_upsert_equals_full_rebuild(spark, inputs, store):
    archive = loads.ArchiveTable(store, inputs.price_archive())
    merged = loads.upsert_eod_price(archive, inputs.pin_rules(), inputs.vendor_payloads(),
                                    store, buckets=4)
    full_archive = inputs.price_archive().unionByName(
        ingest.normalize_payloads(inputs.vendor_payloads()))
    rebuilt = prices.resolve_prices(full_archive, inputs.pin_rules())
    assert _rows(merged) == _rows(rebuilt)
