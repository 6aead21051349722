"""End-of-day portfolio analytics on Apache Spark.

The package turns a brokerage book (trades, cash flows and a versioned archive
of vendor price downloads) into resolved prices, split-adjusted holdings,
daily profit and loss, net asset value and each security's contribution to an
account's return.  Every operator is a function from DataFrames to DataFrames,
so Catalyst plans, prunes and distributes the work.

Layout:
    schemas     fixed StructTypes of every input and output table
    sources     reading input tables, the versioned table store, CSV sinks
    functions   column expressions shared by the operators
    operators   the domain operators (prices, ledger, valuation, returns, ...)
    plans       jobs that chain operators and write tables
    streaming   Structured Streaming loads
"""

from closebook.session import build_session

__all__ = ["build_session"]
