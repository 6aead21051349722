"""Turning landed vendor responses into price archive rows.

Parsing happens where the payload rows are read (no shuffle of the large
bodies); only small keys are shuffled to drop responses that landed twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import futures_json, payload_json as pj


def _parsed_once(payloads: DataFrame, series: Callable[[Column], Column],
                 reason: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``series``, ``reason`` (NULL if accepted) and ``body_sha``.

    Exploding a one-element array keeps Spark from repeating the parse at
    each place that uses its result.
    """
    opened = payloads.select("*", F.explode(F.array(pj.top_level(F.col("body")))).alias("_top"))
    parsed = opened.select("*", F.explode(F.array(series(F.col("_top")))).alias("series"))
    return parsed.select(*payloads.columns, "series", reason(F.col("_top"), F.col("series")).alias("reason"),
                         body_digest().alias("body_sha"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``series`` (parsed map), ``reason`` (NULL if accepted) and ``body_sha``."""
    return _parsed_once(payloads, pj.series, pj.rejection_reason)


def reject_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response that cannot be loaded, with its first failing reason."""
    return (parse_payloads(payloads)
            .where(F.col("reason").isNotNull())
            .select("payload_id", "ticker", "fetched_at", "reason"))


def body_digest() -> Column:
    return F.sha2(F.coalesce(F.col("body"), F.lit("")), 256)


def first_landing(payloads: DataFrame) -> DataFrame:
    """Keep one response per (ticker, fetched_at, body): the lowest payload_id.

    Takes raw or parsed responses; for raw ones the digest is computed here.
    """
    digest = F.col("body_sha") if "body_sha" in payloads.columns else body_digest()
    keep = (payloads.groupBy("ticker", "fetched_at", digest.alias("body_sha"))
            .agg(F.min("payload_id").alias("payload_id"))
            .select("payload_id"))
    return payloads.join(keep, "payload_id", "left_semi")


def explode_series(parsed: DataFrame, keep_load_key: bool = False) -> DataFrame:
    """One archive row per date key of each accepted response, ``modified = fetched_at``."""
    rows = parsed.select("ticker", "fetched_at", "body_sha",
                         F.inline(pj.distinct_days(F.col("series"))).alias("_day", "_fields"))
    cols = [F.to_date("_day", "yyyy-MM-dd").alias("tradeday"), F.col("ticker")]
    for vendor_name, column in pj.VENDOR_FIELDS.items():
        cols.append(F.col("_fields")[vendor_name].try_cast("double").alias(column))
    cols.append(F.col("fetched_at").alias("modified"))
    if keep_load_key:
        cols.append(F.col("body_sha"))
    return rows.select(*cols)


def parse_futures(payloads: DataFrame) -> DataFrame:
    """Add ``series`` (column names and rows), ``reason`` (NULL if accepted) and ``body_sha``."""
    return _parsed_once(payloads, futures_json.history, futures_json.rejection_reason)


def explode_futures(parsed: DataFrame, keep_load_key: bool = False) -> DataFrame:
    """One archive row per day of each accepted futures response, ``modified = fetched_at``."""
    names = F.col("series.column_names")
    rows = parsed.select("ticker", "fetched_at", "body_sha", names.alias("names"), F.explode("series.data").alias("row"))

    def value(name: str) -> Column:
        return futures_json.field(F.col("names"), F.col("row"), name)

    return rows.select(
        F.to_date(value(futures_json.DATE_FIELD), "yyyy-MM-dd").alias("tradeday"), "ticker",
        *[value(name).try_cast("double").alias(column) for name, column in futures_json.FUTURES_FIELDS.items()],
        F.col("fetched_at").alias("modified"), *(["body_sha"] if keep_load_key else []))


def accepted_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed responses that pass every check, one per distinct landing; each is parsed once."""
    return parse_payloads(first_landing(payloads)).where(F.col("reason").isNull())


def normalize_payloads(payloads: DataFrame, keep_load_key: bool = False) -> DataFrame:
    """Archive rows of every accepted response; repeats of a landing count once."""
    return explode_series(accepted_payloads(payloads), keep_load_key)


def pending_tickers(universe: DataFrame, payloads: DataFrame, since: dt.datetime,
                    max_attempts: int | None = None) -> DataFrame:
    """Tickers of ``universe`` still lacking an accepted response at or after ``since``.

    ``failed_attempts`` counts distinct fetch times of rejected responses since
    ``since`` (a response landed twice is one attempt).  With ``max_attempts``
    a ticker that failed that often is given up; without it every failure is
    retried, as the daily load does.
    """
    column = universe.columns[0]
    wanted = universe.select(F.col(column).alias("ticker"))
    recent = parse_payloads(payloads.where(F.col("fetched_at") >= F.lit(since)))
    good = recent.where(F.col("reason").isNull()).select("ticker").distinct()
    failures = (recent.where(F.col("reason").isNotNull())
                .groupBy("ticker")
                .agg(F.countDistinct("fetched_at").alias("failed_attempts")))
    pending = (wanted.join(good, "ticker", "left_anti")
               .join(failures, "ticker", "left")
               .withColumn("failed_attempts",
                           F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint")))
    if max_attempts is not None:
        pending = pending.where(F.col("failed_attempts") < F.lit(max_attempts))
    return pending.select("ticker", "failed_attempts")


def in_universe(rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose ticker is in the universe (exact match)."""
    column = universe.columns[0]
    return (rows.join(universe.select(F.col(column).alias("ticker")), "ticker", "left_semi")
            .select(*rows.columns))
