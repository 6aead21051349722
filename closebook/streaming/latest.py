"""Keeping the newest price version current while vintages stream in.

A vintage can restate any past day, so no day is ever final and no watermark
applies.  Each micro-batch is merged into a table of the current newest rows,
laid out in ticker hash buckets: only the buckets the batch touches are read,
re-ranked and rewritten.  Rows carry the id of the batch that brought them,
so a batch replayed after a failure first drops its own earlier output and
the merge stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook import schemas
from closebook.operators import prices
from closebook.sources.scratch import remove

BUCKET = "layout_bucket"
BATCH = "batch_id"


def archive_stream(spark: SparkSession, source_path: str) -> DataFrame:
    return spark.readStream.schema(schemas.PRICE_ARCHIVE).parquet(source_path)


class LatestPriceMerge:
    """``foreachBatch`` function merging archive rows into the newest-rows table."""

    def __init__(self, table_path: str, stage_path: str, buckets: int = 16):
        self.table_path = table_path.rstrip("/")
        self.stage_path = stage_path.rstrip("/")
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("ticker"), F.lit(self.buckets)).cast("int")

    def _current(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.table_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (prices.latest_rows(batch)
                .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                .withColumn(BUCKET, self._bucket()))
        touched = rows.select(BUCKET).distinct()
        current = self._current(spark)
        if current is not None:
            earlier = (current.join(touched, BUCKET, "left_semi")
                       .where(F.col(BATCH) < F.lit(batch_id)))
            rows = rows.unionByName(earlier)
        merged = prices.latest_rows(rows)
        stage = f"{self.stage_path}/batch={batch_id}"
        merged.write.mode("overwrite").parquet(stage)
        (spark.read.parquet(stage).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
         .parquet(self.table_path))
        remove(spark, stage)


def start_latest_prices(archive: DataFrame, table_path: str, stage_path: str, checkpoint: str,
                        buckets: int = 16, available_now: bool = True) -> StreamingQuery:
    writer = (archive.writeStream.foreachBatch(LatestPriceMerge(table_path, stage_path, buckets))
              .option("checkpointLocation", checkpoint).queryName("latest_prices"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """Current newest rows in eod_price columns."""
    try:
        return spark.read.parquet(table_path).select(*schemas.PRICE_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schemas.EOD_PRICE)
        raise
