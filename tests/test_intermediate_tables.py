"""Intermediate tables are removed, whichever ends first: the session or the process."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from closebook.operators import ledger
from closebook.plans import queries, runs
from closebook.sources import scratch
from conftest import data_dir

SCRIPT = """
import sys
from closebook import build_session
from closebook.sources.scratch import materialize
spark = build_session("local[1]", **{"spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1]})
assert materialize(spark.range(5)).count() == 5
spark.stop()
"""


def test_nothing_is_left_after_the_session_is_stopped(tmp_path):
    subprocess.run([sys.executable, "-c", SCRIPT, f"file://{tmp_path}"], check=True, cwd=Path(__file__).parents[1])
    assert not list(tmp_path.glob("**/*.parquet"))


def test_jobs_release_their_own_tables(spark):
    before = scratch.mark()
    built = runs.build_eod_holdings(spark, data_dir("sf0.001"))
    assert scratch.mark() == before and built.count() > 0


def test_sql_runs_over_stored_tables(spark):
    """A second text on the same store writes nothing."""
    book, store = queries.book(spark, data_dir("sf0.001")), runs.run_store(spark, "stored")
    runs.eod.end_of_day_run(book, store)
    written = {name: store.read(name).inputFiles() for name in ("eod_price", "eod_nav", "position_ledger")}
    texts = ("SELECT count(*) AS n FROM eod_nav", "SELECT count(*) AS n FROM trades JOIN eod_price USING (ticker)")
    assert all(runs.warehouse_query(spark, data_dir("sf0.001"), text, store).first().n > 0 for text in texts)
    assert written == {name: store.read(name).inputFiles() for name in written}


def test_held_tickers_are_those_with_holdings(spark):
    b = queries.book(spark, data_dir("sf0.001"))
    held = ledger.held_tickers(b.net_trades, b.ticker_marks, b.calendar, b.bounds)
    assert {r.ticker for r in held.collect()} == {r.ticker for r in b.holdings.select("ticker").distinct().collect()}
