"""The position ledger: one row per position and trading day.

Accounting rules (our specification; kept in this module so they change in
one place).  For one account and ticker on trading day t, with split s
(new shares per old share), dividend per share d, net signed quantity q and
net signed cost c booked that day:

    F[t]   = product of s over the ticker's days <= t      cumulative split factor
    Q[t]   = Q[t-1] * s[t] + q[t] = F[t] * sum(q[u] / F[u] for u <= t)
    mark   = close[u] * F[u] / F[t], u = last day <= t with a close
    MV[t]  = Q[t] * mark[t]; before the ticker's first close, the running cost
    div[t] = Q[t-1] * s[t] * d[t]                           paid in cash
    pnl[t] = MV[t] - MV[t-1] - c[t] + div[t]

* A split applies before that day's trades; a NULL split is 1, a NULL
  dividend 0, and a split <= 0 or two conflicting price rows for one
  (ticker, day) fail the job.  Identical repeated price rows count once.
* All balances start at 0; short positions and fractional shares are kept.

Scale: the ledger grows as positions x days.  Windows and shuffles run over
the net trades and over tickers x days only; the ledger's own rows are
generated last, from the runs between a position's trades, and shuffled only
to be summed by account and day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from closebook.functions.columns import CLOSED_POSITION, fail_when, is_open, snap_dust
from closebook.operators.calendar import CalendarBounds

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def ticker_days(prices: DataFrame) -> DataFrame:
    """One row per (ticker, tradeday) of the resolved prices: split, dividend, close.

    Identical rows collapse; rows that disagree on split, dividend or close,
    and splits <= 0, fail the job.
    """
    s = F.coalesce(F.col("split"), F.lit(1.0))
    d = F.coalesce(F.col("dividend"), F.lit(0.0))
    g = prices.groupBy("ticker", "tradeday").agg(
        F.min(s).alias("split"), F.max(s).alias("_smax"),
        F.min(d).alias("dividend"), F.max(d).alias("_dmax"),
        F.min("close").alias("close"), F.max("close").alias("_cmax"),
        F.count("close").alias("_n_close"), F.count(F.lit(1)).alias("_n"))
    where = F.concat(F.lit(" for "), F.col("ticker"), F.lit(" on "), F.col("tradeday").cast("string"))
    # Each check belongs to its own column, so a query fails only on what it uses.
    split = fail_when(F.col("split") != F.col("_smax"), F.concat(F.lit("conflicting price rows (splits)"), where), F.col("split"))
    split = fail_when(split <= 0, F.concat(F.lit("split <= 0"), where), split)
    dividend = fail_when(F.col("dividend") != F.col("_dmax"), F.concat(F.lit("conflicting price rows (dividends)"), where),
                         F.col("dividend"))
    close = fail_when((F.col("close") != F.col("_cmax")) | F.col("_n_close").between(1, F.col("_n") - 1),
                      F.concat(F.lit("conflicting price rows (closes)"), where), F.col("close"))
    return g.select("ticker", "tradeday", split.alias("split"), dividend.alias("dividend"), close.alias("close"))


def split_factors(days: DataFrame) -> DataFrame:
    """Cumulative split factor of each ticker on each of its price days."""
    w = Window.partitionBy("ticker").orderBy("tradeday").rowsBetween(*_RUNNING)
    return days.select("ticker", "tradeday", "split",
                       F.product("split").over(w).alias("factor"))


def _expand(starts: DataFrame, keys: list[str], calendar: DataFrame,
            bounds: CalendarBounds) -> DataFrame:
    """One row per key and trading day from the key's ``start_day`` to the last day."""
    cal = F.broadcast(calendar)
    with_seq = starts.join(
        cal.select(F.col("tradeday").alias("start_day"), F.col("seq").alias("_start_seq")),
        "start_day")
    grid = with_seq.select(*keys, F.explode(F.sequence(F.col("_start_seq"),
                                                       F.lit(bounds.n_days))).alias("seq"))
    return grid.join(cal, "seq")


def ticker_marks(days: DataFrame, calendar: DataFrame, bounds: CalendarBounds) -> DataFrame:
    """Per ticker and trading day from its first price day: split, dividend, mark.

    ``priced_day`` is the last day <= t with a close and ``mark`` the close
    carried forward and adjusted for later splits; both are NULL until the
    ticker's first close.  The grid is tickers x days, far smaller than the
    position ledger.
    """
    w_factor = Window.partitionBy("ticker").orderBy("tradeday").rowsBetween(*_RUNNING)
    factors = days.withColumn("factor", F.product("split").over(w_factor))
    starts = days.groupBy("ticker").agg(F.min("tradeday").alias("start_day"))
    grid = _expand(starts, ["ticker"], calendar, bounds)
    info = grid.join(factors, ["ticker", "tradeday"], "left")
    w = Window.partitionBy("ticker").orderBy("tradeday").rowsBetween(*_RUNNING)
    has_close = F.col("close").isNotNull()
    out = (info
           .withColumn("_f_t", F.last("factor", ignorenulls=True).over(w))
           .withColumn("priced_day", F.last(F.when(has_close, F.col("tradeday")),
                                            ignorenulls=True).over(w))
           .withColumn("_close_u", F.last("close", ignorenulls=True).over(w))
           .withColumn("_f_u", F.last(F.when(has_close, F.col("factor")),
                                      ignorenulls=True).over(w)))
    mark = F.col("_close_u") * F.col("_f_u") / F.col("_f_t")
    return out.select(
        "ticker", "tradeday", "seq",
        F.coalesce(F.col("split"), F.lit(1.0)).alias("split"),
        F.coalesce(F.col("dividend"), F.lit(0.0)).alias("dividend"),
        F.col("_f_t").alias("factor"), "priced_day", mark.alias("mark"))


def asof_marks(marks: DataFrame) -> DataFrame:
    """Mark of each ticker on every trading day from its first close onward."""
    return (marks.where(F.col("priced_day").isNotNull())
            .select("ticker", "tradeday", "priced_day", "mark"))


def position_calendar(net: DataFrame, calendar: DataFrame, bounds: CalendarBounds) -> DataFrame:
    """One row per traded (account, ticker) and trading day from its first booked day."""
    starts = net.groupBy("account", "ticker").agg(F.min("tradeday").alias("start_day"))
    return _expand(starts, ["account", "ticker"], calendar, bounds).select("account", "ticker", "tradeday", "seq")


def ticker_histories(marks: DataFrame) -> DataFrame:
    """Each ticker's marks as one array in day order, each with the values of the day before.

    Columns: ticker, first_seq and days.  An array has at most one element per
    trading day, however many accounts hold the ticker.
    """
    w = Window.partitionBy("ticker").orderBy("seq")
    before = marks.withColumns({"prev_factor": F.lag("factor").over(w), "prev_mark": F.lag("mark").over(w)})
    day = F.struct("seq", "split", "dividend", "factor", "mark", "priced_day", "prev_factor", "prev_mark")
    return before.groupBy("ticker").agg(F.min("seq").alias("first_seq"),
                                        F.array_sort(F.collect_list(day)).alias("days"))


def position_runs(net: DataFrame, marks: DataFrame, calendar: DataFrame, bounds: CalendarBounds) -> DataFrame:
    """One row per net trade: the balances that hold until the position's next trade.

    Between two trades the split-adjusted units U = sum(q / F) and the running
    cost are constant, so windows run over the net trades only.  The row spans
    the trading days ``seq`` to ``last_seq``.  Trades meet the factor of their
    ticker's day, so a ticker that every account trades is spread over many tasks.
    """
    booked = net.join(F.broadcast(calendar), "tradeday").join(marks.select("ticker", "seq", "factor"), ["ticker", "seq"], "left")
    units = F.col("net_quantity") / F.coalesce("factor", F.lit(1.0))
    traded = booked.select("account", "ticker", "seq", "net_quantity", "net_cost", "n_trades", units.alias("_u"))
    w = Window.partitionBy("account", "ticker").orderBy("seq")
    running = w.rowsBetween(*_RUNNING)
    runs = traded.select(
        "*", F.sum("_u").over(running).alias("units"), F.sum(F.abs("_u")).over(running).alias("traded"),
        F.sum("net_cost").over(running).alias("total_cost"),
        F.coalesce(F.lead("seq").over(w) - 1, F.lit(bounds.n_days)).alias("last_seq"))
    return runs.select("*", *[F.lag(c, 1, 0.0).over(w).alias(f"prev_{c}") for c in ("units", "traded", "total_cost")])


def on_days_of(runs: DataFrame, account_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of the accounts in ``account_days``, each with their values on the run's days.

    ``account_days`` has one row per account and trading day, without gaps from
    the account's first day to the last: tradeday, account and any values.
    ``account_values`` holds one array per value, of the run's days only, so daily
    rows made from a run find their account's values without a join of their own.
    """
    values = [c for c in account_days.columns if c not in ("tradeday", "account")]
    listed = account_days.join(F.broadcast(calendar), "tradeday").groupBy("account").agg(
        F.min("seq").alias("_from"), F.array_sort(F.collect_list(F.struct("seq", *values))).alias("_all"))
    # Arrays of plain numbers take a quarter of the space of arrays of rows.
    plain = listed.select("account", "_from", *[F.col("_all")[name].alias(f"_all_{name}") for name in values])
    own = [F.slice(f"_all_{name}", F.col("seq") - F.col("_from") + 1, F.col("last_seq") - F.col("seq") + 1).alias(name)
           for name in values]
    return runs.join(plain, "account").select(*runs.columns, F.struct(*own).alias("account_values"))


def _shares(factor: Column, units: Column, traded: Column) -> Column:
    """Shares held from split-adjusted units."""
    f = F.coalesce(factor, F.lit(1.0))
    return snap_dust(f * units, f * traded) + 0.0


def held_tickers(net: DataFrame, marks: DataFrame, calendar: DataFrame, bounds: CalendarBounds) -> DataFrame:
    """Tickers that some account held at the end of some day, without making ledger rows.

    A run between trades is mostly open on its first day, where the search ends.
    """
    histories = ticker_histories(marks)
    runs = position_runs(net, marks, calendar, bounds)

    def open_on(seq: Column) -> Column:
        factor = F.when(seq >= F.col("first_seq"), F.get("days", seq - F.col("first_seq"))["factor"])
        return is_open(_shares(factor, F.col("units"), F.col("traded")))

    return runs.join(histories, "ticker", "left").where(F.exists(F.sequence("seq", "last_seq"), open_on)).select("ticker").distinct()


def position_ledger(runs: DataFrame, histories: DataFrame, calendar: DataFrame,
                    wanted: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """Daily shares, market value, trade cost and dividend cash per position.

    Columns: account, ticker, tradeday, seq, quantity, market_value, cost,
    dividend_cash, plus the inputs and lags later operators need
    (prev_quantity, prev_market_value, split, dividend, mark, priced_day,
    n_trades).

    Runs between trades meet their ticker's history in a join on the ticker,
    which adaptive execution splits for popular tickers.  Only then are they
    expanded into days, whose values are plain column arithmetic: the
    positions x days rows are neither shuffled nor sorted.  Only day numbers
    are expanded, which keeps all of it in generated code.  ``wanted`` tells,
    from a day's ``seq``, ``booked`` (trades that day) and ``info`` (the
    ticker's values), whether to keep its row.  Runs with ``account_values``
    (see ``on_days_of``) give each row those of its day.
    """
    kept = ["account", "ticker", "net_cost", "n_trades", "units", "traded", "total_cost", "prev_units", "prev_traded",
            "prev_total_cost"]
    own = []
    if "account_values" in runs.columns:
        own = runs.schema["account_values"].dataType.names
    at = F.col("_seq")
    info = F.when(at >= F.col("first_seq"), F.get("days", at - F.col("first_seq")))
    rows = runs.join(histories, "ticker", "left").select("*", F.explode(F.sequence("seq", "last_seq")).alias("_seq")).select(
        *kept, at.alias("seq"), (at == F.col("seq")).alias("booked"), info.alias("info"),
        *[F.get(F.col("account_values")[name], at - F.col("seq")).alias(name) for name in own])
    if wanted is not None:
        rows = rows.where(wanted(F.col("seq"), F.col("booked"), F.col("info")))

    def worth(quantity: Column, mark: Column, cost: Column) -> Column:
        return F.when(mark.isNotNull(), quantity * mark).otherwise(cost) + 0.0

    def before(name: str) -> Column:
        return F.when(F.col("booked"), F.col(f"prev_{name}")).otherwise(F.col(name))

    valued = rows.select(
        "*", _shares(F.col("info.factor"), F.col("units"), F.col("traded")).alias("quantity"),
        _shares(F.col("info.prev_factor"), before("units"), before("traded")).alias("prev_quantity"),
        F.coalesce("info.split", F.lit(1.0)).alias("split"), F.coalesce("info.dividend", F.lit(0.0)).alias("dividend"))
    return valued.join(F.broadcast(calendar), "seq").select(
        "account", "ticker", "tradeday", "seq", "quantity",
        worth(F.col("quantity"), F.col("info.mark"), F.col("total_cost")).alias("market_value"),
        F.when(F.col("booked"), F.col("net_cost")).otherwise(0.0).alias("cost"),
        (F.col("prev_quantity") * F.col("split") * F.col("dividend") + 0.0).alias("dividend_cash"),
        "prev_quantity",
        worth(F.col("prev_quantity"), F.col("info.prev_mark"), before("total_cost")).alias("prev_market_value"),
        "split", "dividend", F.col("info.mark").alias("mark"), F.col("info.priced_day").alias("priced_day"),
        F.when(F.col("booked"), F.col("n_trades")).otherwise(0).alias("n_trades"), *own)


def holdings(ledger: DataFrame) -> DataFrame:
    """Ledger rows of open positions (|quantity| >= 1e-6)."""
    return ledger.where(F.abs(F.col("quantity")) >= F.lit(CLOSED_POSITION))


def by_account_day(rows: DataFrame) -> GroupedData:
    """Daily position rows grouped by account and trading day, each group in one task.

    The ledger's rows come by ticker, so an account's rows of one day lie in
    many tasks.  Summing there first would merge few of them and hold a large
    buffer for each, so the rows are brought together before they are summed.
    """
    return rows.repartition("account", "tradeday").groupBy("account", "tradeday")
