"""Input tables: one Parquet dataset per table under a directory.

Reads are schema-checked against ``closebook.schemas`` and project only the
expected columns, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook import schemas


class InputTables:
    """The warehouse's input tables stored as ``<directory>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.directory = directory.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.directory}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read one table, check its schema and return the expected columns."""
        expected = schemas.INPUT_SCHEMAS[name]
        df = self.spark.read.parquet(self.path(name))
        schemas.check_schema(df.schema, expected, name)
        return df.select(*[f.name for f in expected.fields])

    def trade_log(self) -> DataFrame:
        return self.read("trade_log")

    def cash_flows(self) -> DataFrame:
        return self.read("cash_flows")

    def price_archive(self) -> DataFrame:
        return self.read("price_archive")

    def vendor_payloads(self) -> DataFrame:
        return self.read("vendor_payloads")

    def index_members(self) -> DataFrame:
        return self.read("index_members")

    def futures_roster(self) -> DataFrame:
        return self.read("futures_roster")

    def pin_rules(self) -> DataFrame:
        return self.read("pin_rules")
