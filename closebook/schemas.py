"""Fixed schemas of the input and output tables.

Column names follow the end-of-day warehouse; types are checked whenever an
input table is read, so a drifting upstream schema fails fast instead of
silently changing a valuation.
"""

from __future__ import annotations

from pyspark.sql import types as T

D, S, X, TS = T.DateType(), T.StringType(), T.DoubleType(), T.TimestampType()

# The eight vendor price fields, in archive column order.
PRICE_FIELDS = ["open", "high", "low", "close", "adj", "volume", "dividend", "split"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRADE_LOG = _struct(("tradeday", D), ("account", S), ("ticker", S), ("action", S),
                    ("price", X), ("quantity", X))
CASH_FLOWS = _struct(("tradeday", D), ("account", S), ("amount", X))
PRICE_ARCHIVE = _struct(("tradeday", D), ("ticker", S), *[(f, X) for f in PRICE_FIELDS],
                        ("modified", TS))
EOD_PRICE = _struct(("tradeday", D), ("ticker", S), *[(f, X) for f in PRICE_FIELDS])
VENDOR_PAYLOADS = _struct(("payload_id", T.LongType()), ("ticker", S), ("fetched_at", TS),
                          ("body", S))
INDEX_MEMBERS = _struct(("symbol", S))
FUTURES_ROSTER = _struct(("code", S), ("n_contracts", T.IntegerType()))
PIN_RULES = _struct(("ticker", S), ("through_day", D), ("modified_from", TS),
                    ("modified_to", TS))

EOD_HOLDINGS = _struct(("tradeday", D), ("account", S), ("ticker", S), ("quantity", X))
EOD_PNL = _struct(("tradeday", D), ("account", S), ("ticker", S), ("pnl", X))
EOD_NAV = _struct(("tradeday", D), ("account", S), ("type", S), ("ticker", S), ("nav", X))
EOD_ATTR = _struct(("tradeday", D), ("account", S), ("ticker", S), ("attr", X))
REJECTED_PAYLOADS = _struct(("payload_id", T.LongType()), ("ticker", S), ("fetched_at", TS),
                            ("reason", S))

FUTURES_PAYLOADS = _struct(("payload_id", T.LongType()), ("code", S), ("fetched_at", TS), ("body", S))

INPUT_SCHEMAS = {
    "trade_log": TRADE_LOG,
    "cash_flows": CASH_FLOWS,
    "price_archive": PRICE_ARCHIVE,
    "vendor_payloads": VENDOR_PAYLOADS,
    "index_members": INDEX_MEMBERS,
    "futures_roster": FUTURES_ROSTER,
    "pin_rules": PIN_RULES,
    "benchmark_archive": PRICE_ARCHIVE,
    "futures_payloads": FUTURES_PAYLOADS,
}

ARCHIVE_COLUMNS = [f.name for f in PRICE_ARCHIVE.fields]
PRICE_COLUMNS = [f.name for f in EOD_PRICE.fields]


class SchemaMismatch(ValueError):
    """Raised when a table read does not carry the expected columns and types."""


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Fail unless every expected column is present with the expected type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
