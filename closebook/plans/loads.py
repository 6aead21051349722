"""Price loads and incremental maintenance of the stored tables.

* ``load_payloads`` appends accepted vendor responses to the price archive
  and rejected ones to a quarantine, exactly once: archive rows carry the load
  key (ticker, fetch time, body digest) of their response, and the rows of a
  response are written together, so a rerun after a stop skips what an earlier
  run wrote.
* ``upsert_eod_price`` merges new vintages into ``eod_price``, resolving only
  the partitions of the tickers they touch.
* ``refresh_after_restatement`` revalues only the accounts whose valuation can
  change.
* ``compact_price_archive`` replaces the archive by its distinct rows.

Spark replaces a partition as a whole.  A stop while it does so can lose the
partition; the next run of the same job puts its rows back.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook import schemas
from closebook.operators import ingest, prices
from closebook.operators.calendar import trade_calendar
from closebook.plans import eod
from closebook.plans.book import Book
from closebook.sources.scratch import materialize
from closebook.sources.store import TableStore

ARCHIVE = "price_archive"
QUARANTINE = "payload_quarantine"
LOAD_KEY = ["ticker", "fetched_at", "body_sha"]


def new_id() -> str:
    """A name that sorts by time."""
    return f"{time.strftime('%Y%m%dt%H%M%S')}_{uuid.uuid4().hex[:8]}"


class ArchiveTable:
    """The price archive: an optional read-only base plus what was loaded since.

    Each load is a partition of the table ``<name>_loads``.  A compaction writes
    a table of its own and then points the view ``<name>`` at it and at the
    loads that it does not hold, in one step.
    """

    def __init__(self, store: TableStore, base: DataFrame | None = None, name: str = ARCHIVE):
        self.store, self.base, self.name, self.loads = store, base, name, f"{name}_loads"

    def _parts(self) -> DataFrame:
        """Archive rows with their ``load``, NULL for rows of the base or of a compaction."""
        columns = [*schemas.ARCHIVE_COLUMNS, "load"]
        if self.store.exists(self.name):
            return self.store.read(self.name).select(*columns)
        base = self.base if self.base is not None else self.store.spark.createDataFrame([], schemas.PRICE_ARCHIVE)
        base = base.withColumn("load", F.lit(None).cast("string")).select(*columns)
        return base.unionByName(self.store.read(self.loads).select(*columns)) if self.store.exists(self.loads) else base

    def rows(self) -> DataFrame:
        """Archive rows in archive columns."""
        return self._parts().drop("load")

    def loaded_keys(self) -> DataFrame | None:
        """Load keys of the responses already appended by ``load_payloads``, or None before the first."""
        if not self.store.exists(self.loads):
            return None
        return self.store.read(self.loads).select("ticker", F.col("modified").alias("fetched_at"), "body_sha").distinct()

    def append(self, rows: DataFrame) -> DataFrame:
        """Add the rows of one load and read them back."""
        load = new_id()
        self.store.append(self.loads, rows.withColumn("load", F.lit(load)), partition_by=["load"])
        return self.store.read(self.loads).where(F.col("load") == load).drop("load")

    def compact(self) -> DataFrame:
        """Replace the archive by its distinct rows; a load that arrives meanwhile stays beside them."""
        held = []
        if self.store.exists(self.loads):
            held = [row.load for row in self.store.read(self.loads).select("load").distinct().collect()]
        rows = self._parts().where(F.col("load").isNull() | F.col("load").isin(held)).drop("load")
        compacted = f"{self.name}_{new_id()}"
        self.store.replace(compacted, prices.compact_archive(rows))
        columns = ", ".join(schemas.ARCHIVE_COLUMNS)
        view = f"SELECT {columns}, CAST(NULL AS STRING) AS load FROM {self.store.full_name(compacted)}"
        if not self.store.exists(self.loads):
            self.append(self.store.read(compacted).limit(0).withColumn("body_sha", F.lit(None).cast("string")))
        listed = ", ".join(f"'{load}'" for load in held)
        view += f" UNION ALL SELECT {columns}, load FROM {self.store.full_name(self.loads)}"
        view += f" WHERE load NOT IN ({listed})" if held else ""
        self.store.spark.sql(f"CREATE OR REPLACE VIEW {self.store.full_name(self.name)} AS {view}")
        return self.store.read(compacted)


def load_payloads(payloads: DataFrame, archive: ArchiveTable, universe: DataFrame | None = None,
                  quarantine: str = QUARANTINE, parse: Callable[..., DataFrame] = ingest.parse_payloads,
                  explode: Callable[..., DataFrame] = ingest.explode_series) -> DataFrame:
    """Append accepted responses (of ``universe`` tickers, if given) to the archive.

    Rejected responses go to the quarantine table with their reason.
    ``parse`` and ``explode`` know the vendor's format.  Returns the archive
    rows appended by this run.
    """
    store = archive.store
    # Each body is parsed once, for the rejects and for the archive.
    parsed = materialize(parse(payloads).drop("body"))
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "payload_id", "ticker", "fetched_at", "reason")
    if store.exists(quarantine):
        rejected = materialize(rejected.join(store.read(quarantine).select("payload_id"), "payload_id", "left_anti"))
    store.append(quarantine, rejected)

    fresh = ingest.first_landing(parsed.where(F.col("reason").isNull()))
    if universe is not None:
        fresh = ingest.in_universe(fresh, universe)
    loaded = archive.loaded_keys()
    if loaded is not None:
        fresh = fresh.join(materialize(loaded), LOAD_KEY, "left_anti")
    return archive.append(explode(fresh, keep_load_key=True)).drop("body_sha")


def write_pending(store: TableStore, name: str, pending: DataFrame) -> DataFrame:
    """Replace the list of tickers still to fetch."""
    return store.replace(name, pending)


def upsert_eod_price(archive: ArchiveTable, pins: DataFrame, payloads: DataFrame,
                     store: TableStore, buckets: int = 16) -> DataFrame:
    """Merge newly landed vintages into ``eod_price`` in place.

    ``eod_price`` is partitioned by a ticker hash bucket.  New vintages are
    appended to the archive; the buckets of their tickers are resolved again
    and replaced, the others stay as they are.  Returns the whole merged table,
    equal to a full rebuild.

    The tickers are those of all responses given, also of those that an
    earlier run loaded, so a run after a stop merges what the stopped one only
    appended.
    """
    if not store.exists("eod_price"):
        resolved = prices.resolve_prices(archive.rows(), pins)
        eod._write(store, "eod_price", resolved, buckets, "ticker", ["tradeday", "ticker"])
    load_payloads(payloads, archive)
    landed = payloads.select("ticker", F.col("fetched_at").alias("modified")).distinct()
    merged = store.read(archive.loads).join(landed, ["ticker", "modified"], "left_semi")
    bucket = eod.bucket_of("ticker", buckets)
    touched = [row.bucket for row in merged.select(bucket.alias("bucket")).distinct().collect()]
    redone = prices.resolve_prices(archive.rows().where(bucket.isin(touched)), pins)
    store.replace_partitions("eod_price", redone.withColumn(eod.BUCKET, bucket))
    return store.read("eod_price").select(*schemas.PRICE_COLUMNS)


def compact_price_archive(archive: ArchiveTable) -> DataFrame:
    """Replace the archive by its distinct rows; readers have the old or the new archive.

    Loads stay in their own table, so later ones still skip what was loaded before.
    """
    return archive.compact()


def changed_tickers(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Tickers whose resolved rows differ between two price tables (as multisets)."""
    a = old_prices.select(*schemas.PRICE_COLUMNS)
    b = new_prices.select(*schemas.PRICE_COLUMNS)
    return a.exceptAll(b).unionByName(b.exceptAll(a)).select("ticker").distinct()


def accounts_without_rows(book: Book, store: TableStore) -> DataFrame:
    """Accounts that lack rows in a stored table: new ones, and those that a stopped run lost."""
    traded = book.net_trades.select("account").distinct()
    funded = book.booked_flows.select("account").distinct()
    expected = {"eod_holdings": traded, "eod_pnl": traded, "eod_nav": funded,
                "eod_attr": traded.intersect(funded)}
    return reduce(DataFrame.unionByName, (accounts.subtract(store.read(name).select("account"))
                                          for name, accounts in expected.items()))


def refresh_after_restatement(book: Book, store: TableStore, payloads: DataFrame,
                              buckets: int = 16) -> dict[str, DataFrame]:
    """Bring the account tables up to date after new vintages restate prices.

    ``store`` holds the tables of a previous ``end_of_day_run`` written with
    ``buckets`` account buckets.  The new vintages join the archive and prices
    are resolved again.  If the trading calendar is unchanged, only accounts
    with a position in a ticker whose resolved prices changed are affected;
    a calendar that gains or loses days affects every account.  Accounts are
    valued independently, so only the affected ones are revalued, from their
    own trades and flows; the others keep their rows.  The tables end equal to
    a full rebuild.

    ``eod_price`` is replaced last.  Until then it tells which prices the
    account tables were valued with, so a run after a stop finds the same
    accounts again, and those without any rows.
    """
    spark = book.spark
    archive = ArchiveTable(store, book.price_archive)
    load_payloads(payloads, archive)
    old_prices = store.read("eod_price").select(*schemas.PRICE_COLUMNS)
    new_prices = materialize(prices.resolve_prices(archive.rows(), book.pin_rules))
    old_days = trade_calendar(old_prices).select("tradeday")
    new_days = trade_calendar(new_prices).select("tradeday")
    same_calendar = old_days.exceptAll(new_days).isEmpty() and new_days.exceptAll(old_days).isEmpty()
    probe = Book(spark, trade_log=book.trade_log, cash_flows=book.cash_flows,
                 resolved_prices=new_prices, benchmarks=book.benchmarks)
    if same_calendar:
        moved = changed_tickers(old_prices, new_prices)
        affected = probe.net_trades.join(moved, "ticker", "left_semi").select("account").unionByName(
            accounts_without_rows(probe, store))
    else:
        affected = book.trade_log.select("account").unionByName(book.cash_flows.select("account"))
    affected = materialize(affected.distinct().select(F.col("account").alias("affected")))
    hit = {row.bucket for row in affected.select(eod.bucket_of("affected", buckets).alias("bucket")).distinct().collect()}

    def of_affected(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(affected, df["account"].eqNullSafe(affected["affected"]), how)

    rebuilt = Book(spark, trade_log=of_affected(book.trade_log), cash_flows=of_affected(book.cash_flows),
                   resolved_prices=new_prices, benchmarks=book.benchmarks)
    out = {}
    for name, frame in (("eod_holdings", "holdings"), ("eod_pnl", "pnl"), ("eod_nav", "nav"),
                        ("eod_attr", "attribution_booked")):
        revalued = getattr(rebuilt, frame).withColumn(eod.BUCKET, eod.bucket_of("account", buckets))
        kept = of_affected(store.read(name).where(F.col(eod.BUCKET).isin(hit)), "left_anti")
        before = store.partition_files(name, eod.BUCKET)
        store.replace_partitions(name, revalued.select(*kept.columns).unionByName(kept))
        after = store.partition_files(name, eod.BUCKET)
        # Spark leaves a partition as it was if there are no rows for it.
        for bucket in hit:
            if bucket in before and before[bucket] == after.get(bucket):
                store.drop_partition(name, eod.BUCKET, bucket)
        out[name] = store.read(name).drop(eod.BUCKET)
    out["eod_price"] = eod._write(store, "eod_price", new_prices, buckets, "ticker", ["tradeday", "ticker"])
    return out
