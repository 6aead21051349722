"""The engine's own tables, kept in one database of Spark's catalog, and report sinks.

They are ordinary Parquet tables: any Spark session on the same metastore reads
them by name.  On a cluster the warehouse folder lies on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.session import apply_recommended_conf


class TableStore:
    """The tables of one database, which is created if it is missing."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @property
    def root(self) -> str:
        """The database's folder, for reports and streams that are no tables."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def replace(self, name: str, df: DataFrame, sort_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Make ``df`` the whole content of a table and read it back.

        The rows are written under another name first, so readers have the old
        table until the new one is complete, and ``df`` may read the old one.
        """
        following = self.full_name(f"{name}_next")
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.format("parquet").mode("overwrite").saveAsTable(following, partitionBy=partition_by)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")
        self.spark.sql(f"ALTER TABLE {following} RENAME TO {self.full_name(name)}")
        if partition_by:
            # Not every catalog moves the partitions' locations with the table's name.
            self.spark.sql(f"MSCK REPAIR TABLE {self.full_name(name)} SYNC PARTITIONS")
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add rows to a table, which is created if it is missing."""
        df.write.format("parquet").mode("append").saveAsTable(self.full_name(name), partitionBy=partition_by)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for; ``df`` may read the table itself."""
        # Without dynamic overwrite, Spark would empty the whole table.
        apply_recommended_conf(self.spark)
        df.select(*self.read(name).columns).write.insertInto(self.full_name(name), overwrite=True)

    def partition_files(self, name: str, column: str) -> dict[int, set[str]]:
        """The files of each partition of a table partitioned by a whole number."""
        files: dict[int, set[str]] = {}
        for path in self.read(name).inputFiles():
            files.setdefault(int(path.rsplit(f"/{column}=", 1)[1].split("/")[0]), set()).add(path)
        return files

    def drop_partition(self, name: str, column: str, value: int) -> None:
        """Remove the rows of one partition."""
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} DROP IF EXISTS PARTITION ({column} = {value})")


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row; values keep their surrounding blanks."""
    df.write.mode("overwrite").csv(path, header=True, ignoreLeadingWhiteSpace=False,
                                   ignoreTrailingWhiteSpace=False)


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 column_types: str | None = None) -> None:
    """Replace a relational table through JDBC (drop-and-create semantics)."""
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table through JDBC."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def jdbc_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a SQL query pushed down to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
