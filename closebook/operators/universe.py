"""Ticker universes the price loads must fetch.

Universes are sets: a benchmark that is also traded is listed once.  Symbols
are compared exactly as stored, so 'ABCDE', 'abcde' and 'ABCDE ' are three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Benchmarks the daily load always fetches and the prices report always keeps.
DEFAULT_BENCHMARKS = ("SPY", "URTH")


def benchmark_frame(spark, benchmarks: Sequence[str]) -> DataFrame:
    """A one-column DataFrame of benchmark tickers (a short literal list)."""
    return spark.createDataFrame([(b,) for b in benchmarks], "ticker string")


def traded_universe(trades: DataFrame, benchmarks: Sequence[str] = DEFAULT_BENCHMARKS) -> DataFrame:
    """Every non-NULL ticker ever traded, whatever the action, plus the benchmarks."""
    traded = trades.select("ticker").where(F.col("ticker").isNotNull())
    return traded.unionByName(benchmark_frame(trades.sparkSession, benchmarks)).distinct()


def index_universe(members: DataFrame) -> DataFrame:
    """Distinct non-NULL index constituents, exactly as stored."""
    return members.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def futures_universe(roster: DataFrame) -> DataFrame:
    """Distinct (code, n_contracts) pairs; a NULL count is a value of its own."""
    return roster.select("code", "n_contracts").distinct()
