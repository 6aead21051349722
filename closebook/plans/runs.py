"""Named jobs over a directory of input tables that write tables of their own.

Each function takes ``(spark, source_dir)``: it reads the input tables under
``source_dir``, runs the job against a fresh table store and returns the
job's result.  The store is a new database in the session's catalog, with its files
under ``spark.sql.warehouse.dir`` (shared storage on a cluster), so every call
is a complete, independent run that leaves its tables for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook import schemas
from closebook.operators import ingest, universe
from closebook.plans import eod, loads
from closebook.plans.book import Book
from closebook.plans.queries import RUN_START, WEEKEND_MAX_ATTEMPTS
from closebook.session import apply_recommended_conf
from closebook.sources.scratch import releasing
from closebook.sources.store import TableStore
from closebook.sources.tables import InputTables
from closebook.streaming import ingest as stream_ingest
from closebook.streaming import latest as stream_latest

# Account and ticker hash buckets of tables kept for partial rewrites.
LAYOUT_BUCKETS = 16


def run_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a new database, for one run."""
    return TableStore(spark, f"closebook_{label}_{loads.new_id()}")


def _book(spark: SparkSession, source_dir: str) -> Book:
    return Book.from_inputs(InputTables(spark, source_dir))


# -- price loads -----------------------------------------------------------------
@releasing
def ingest_daily_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load: accepted responses of traded and benchmark tickers join the archive."""
    inputs = InputTables(spark, source_dir)
    store = run_store(spark, "ingest_daily_prices")
    archive = loads.ArchiveTable(store, inputs.price_archive())
    wanted = universe.traded_universe(inputs.trade_log())
    rows = loads.load_payloads(inputs.vendor_payloads(), archive, wanted)
    loads.write_pending(store, "pending_tickers",
                        ingest.pending_tickers(wanted, inputs.vendor_payloads(), RUN_START))
    return rows


@releasing
def ingest_weekend_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend load: accepted responses of index constituents join the archive."""
    inputs = InputTables(spark, source_dir)
    store = run_store(spark, "ingest_weekend_prices")
    archive = loads.ArchiveTable(store, inputs.price_archive())
    wanted = universe.index_universe(inputs.index_members())
    rows = loads.load_payloads(inputs.vendor_payloads(), archive, wanted)
    loads.write_pending(store, "pending_tickers",
                        ingest.pending_tickers(wanted, inputs.vendor_payloads(), RUN_START,
                                               WEEKEND_MAX_ATTEMPTS))
    return rows


@releasing
def upsert_eod_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the archive, then merge the landed responses into eod_price in place."""
    inputs = InputTables(spark, source_dir)
    store = run_store(spark, "upsert_eod_price")
    archive = loads.ArchiveTable(store, inputs.price_archive())
    return loads.upsert_eod_price(archive, inputs.pin_rules(), inputs.vendor_payloads(), store,
                                  LAYOUT_BUCKETS)


@releasing
def compact_price_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the archive by its distinct rows."""
    inputs = InputTables(spark, source_dir)
    store = run_store(spark, "compact_price_archive")
    return loads.compact_price_archive(loads.ArchiveTable(store, inputs.price_archive()))


@releasing
def validate_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the trades that cannot be valued where operators can review them."""
    return eod.write_rejected_trades(_book(spark, source_dir), run_store(spark, "validate_trades"))


# -- end of day ------------------------------------------------------------------
@releasing
def build_eod_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return eod.build_eod_price(_book(spark, source_dir), run_store(spark, "build_eod_price"))


@releasing
def build_eod_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    return eod.build_eod_holdings(_book(spark, source_dir), run_store(spark, "build_eod_holdings"))


@releasing
def build_eod_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    return eod.build_eod_pnl(_book(spark, source_dir), run_store(spark, "build_eod_pnl"))


@releasing
def build_eod_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    return eod.build_eod_nav(_book(spark, source_dir), run_store(spark, "build_eod_nav"))


@releasing
def build_eod_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return eod.build_eod_attribution(_book(spark, source_dir),
                                     run_store(spark, "build_eod_attribution"))


@releasing
def end_of_day_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run; returns the attribution table."""
    tables = eod.end_of_day_run(_book(spark, source_dir), run_store(spark, "end_of_day_run"))
    return tables["eod_attr"]


def export_csv_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four CSV reports; returns the NAV report."""
    book = _book(spark, source_dir)
    store = run_store(spark, "export_csv_reports")
    return eod.export_reports(book.attribution_stored_dates, book.nav_totals, book.holdings, book.prices,
                              book.benchmark_frame, f"{store.root}/reports", book.held_tickers)


@releasing
def refresh_after_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the day on the stored archive, then refresh it with the landed responses."""
    book = _book(spark, source_dir)
    store = run_store(spark, "refresh_after_restatement")
    eod.end_of_day_run(book, store, LAYOUT_BUCKETS)
    out = loads.refresh_after_restatement(book, store, book.vendor_payloads, LAYOUT_BUCKETS)
    return out["eod_attr"]


# -- streaming ---------------------------------------------------------------------
def _payload_glob(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/vendor_payloads*.parquet"


def stream_price_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed responses into a streaming archive folder until caught up."""
    store = run_store(spark, "stream_price_ingest")
    stream = stream_ingest.payload_stream(spark, _payload_glob(source_dir))
    archive_q = stream_ingest.start_archive_stream(
        stream, f"{store.root}/stream_archive", f"{store.root}/_checkpoints/archive")
    quarantine_q = stream_ingest.start_quarantine_stream(
        stream, f"{store.root}/stream_quarantine", f"{store.root}/_checkpoints/quarantine")
    archive_q.awaitTermination()
    quarantine_q.awaitTermination()
    return stream_ingest.read_sink(spark, f"{store.root}/stream_archive", schemas.PRICE_ARCHIVE)


def stream_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed responses' rejects into the quarantine until caught up."""
    store = run_store(spark, "stream_payload_quarantine")
    stream = stream_ingest.payload_stream(spark, _payload_glob(source_dir))
    query = stream_ingest.start_quarantine_stream(
        stream, f"{store.root}/stream_quarantine", f"{store.root}/_checkpoints/quarantine")
    query.awaitTermination()
    return stream_ingest.read_sink(spark, f"{store.root}/stream_quarantine",
                                   schemas.REJECTED_PAYLOADS)


def stream_latest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the archive into the newest-rows table until caught up."""
    store = run_store(spark, "stream_latest_prices")
    stream = stream_latest.archive_stream(spark,
                                          f"{source_dir.rstrip('/')}/price_archive*.parquet")
    query = stream_latest.start_latest_prices(stream, f"{store.root}/latest_prices",
                                              f"{store.root}/_stage",
                                              f"{store.root}/_checkpoints/latest",
                                              LAYOUT_BUCKETS)
    query.awaitTermination()
    return stream_latest.read_latest(spark, f"{store.root}/latest_prices")


# -- futures ---------------------------------------------------------------------
@releasing
def futures_price_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed responses of the tracked continuous futures into a futures archive.

    Only contracts on the roster are loaded; rejected responses go to a
    quarantine of their own.  Returns one row per contract, day and response.
    """
    inputs = InputTables(spark, source_dir)
    store = run_store(spark, "futures_price_ingest")
    payloads = inputs.read("futures_payloads").withColumnRenamed("code", "ticker")
    codes = universe.futures_universe(inputs.futures_roster()).select("code").distinct()
    archive = loads.ArchiveTable(store, None, name="futures_archive")
    loaded = loads.load_payloads(payloads, archive, codes, "futures_quarantine", ingest.parse_futures, ingest.explode_futures)
    return loaded.withColumnRenamed("ticker", "code")


# -- analysts' queries -------------------------------------------------------------
# Positions above a quarter of their account's NAV.
LARGE_POSITIONS = """
SELECT p.tradeday, p.account, p.ticker, p.nav, a.nav AS account_nav
FROM eod_nav p
JOIN (SELECT tradeday, account, SUM(nav) AS nav FROM eod_nav GROUP BY tradeday, account) a
  ON p.tradeday = a.tradeday AND p.account = a.account
WHERE p.type = 'equity' AND a.nav > 0 AND p.nav > 0.25 * a.nav
"""


@releasing
def open_warehouse(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> SparkSession:
    """A session in which SQL can read the stored tables by name.

    The names are trades, flows, eod_price_archive, eod_price, eod_holdings,
    eod_pnl, eod_nav and eod_attr; they leave the caller's views alone.
    ``store`` holds the tables of an end-of-day run; without one, the day is
    run first.  However many texts the session then gets, nothing is valued again.
    """
    session = spark.newSession()
    apply_recommended_conf(session)
    book = _book(session, source_dir)
    tables = {"trades": book.trade_log, "flows": book.cash_flows, "eod_price_archive": book.price_archive}
    if store is None:
        tables |= eod.end_of_day_run(book, run_store(session, "warehouse"))
    else:
        tables |= {name: session.table(store.full_name(name)).drop(eod.BUCKET)
                   for name in ("eod_price", *eod.ACCOUNT_TABLES)}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return session


def warehouse_query(spark: SparkSession, source_dir: str, text: str = LARGE_POSITIONS,
                    store: TableStore | None = None) -> DataFrame:
    """Rows of an SQL text over the warehouse's stored tables."""
    return open_warehouse(spark, source_dir, store).sql(text)
