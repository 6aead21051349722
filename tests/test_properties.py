"""Properties: accounts are valued independently and input order never matters."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebook.plans.book import Book
from closebook.sources.tables import InputTables
from conftest import data_dir


def _rounded(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def test_one_account_alone_equals_its_rows_in_the_book(spark):
    inputs = InputTables(spark, data_dir("sf0.001"))
    trades, flows = inputs.trade_log(), inputs.cash_flows()
    account = flows.groupBy("account").count().orderBy(F.desc("count"), "account").first()[0]
    resolved = Book.from_inputs(inputs).prices
    whole = Book(spark, trade_log=trades, cash_flows=flows, resolved_prices=resolved)
    alone = Book(spark, trade_log=trades.where(F.col("account") == account),
                 cash_flows=flows.where(F.col("account") == account), resolved_prices=resolved)
    cols = ["tradeday", "account", "ticker", "attr"]
    mine = whole.attribution_booked.where(F.col("account") == account)
    assert _rounded(alone.attribution_booked, cols) == _rounded(mine, cols)
    nav_cols = ["tradeday", "account", "nav"]
    assert _rounded(alone.account_nav, nav_cols) == _rounded(
        whole.account_nav.where(F.col("account") == account), nav_cols)


def test_row_order_and_partitioning_do_not_change_results(spark):
    inputs = InputTables(spark, data_dir("sf0.001"))
    base = Book.from_inputs(inputs)
    shuffled = Book(spark,
                    trade_log=inputs.trade_log().orderBy(F.rand(3)).repartition(5),
                    cash_flows=inputs.cash_flows().orderBy(F.rand(4)).repartition(3),
                    price_archive=inputs.price_archive().orderBy(F.rand(5)).repartition(7),
                    pin_rules=inputs.pin_rules())
    cols = ["tradeday", "account", "ticker", "pnl"]
    assert _rounded(base.pnl, cols) == _rounded(shuffled.pnl, cols)
    ret_cols = ["tradeday", "account", "nav", "prev_nav", "flow"]
    assert _rounded(base.returns, ret_cols) == _rounded(shuffled.returns, ret_cols)
