"""Incremental loading of landed vendor responses.

Two streaming queries read the landing folder: one appends the archive rows
of accepted responses, one writes the rejected responses with their reason.
Both use Spark's file sink, whose commit log together with the checkpoint
makes every file count exactly once across stops and restarts; a run with
nothing new adds nothing.  Responses landed twice (same ticker, fetch time
and body) are dropped by a stateful deduplication on their load key.  No
watermark is used: a late landing must still load, and the state holds only
the small load keys.

The streaming archive folder is its own table: batch loads never write into
it, since files a batch job adds to a streaming sink's folder are invisible
to readers that follow the sink's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook import schemas
from closebook.operators import ingest


def payload_stream(spark: SparkSession, source_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream; ``source_path`` is a folder or a file glob."""
    reader = spark.readStream.schema(schemas.VENDOR_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _start(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint).queryName(name))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def start_archive_stream(payloads: DataFrame, archive_path: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append the archive rows of every newly landed accepted response."""
    parsed = ingest.parse_payloads(payloads).where(F.col("reason").isNull())
    unique = parsed.dropDuplicates(["ticker", "fetched_at", "body_sha"])
    rows = ingest.explode_series(unique)
    return _start(rows, archive_path, checkpoint, "payload_archive", available_now,
                  processing_time)


def start_quarantine_stream(payloads: DataFrame, quarantine_path: str, checkpoint: str,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Write every newly landed rejected response once, with its first failing reason."""
    rejected = (ingest.parse_payloads(payloads).where(F.col("reason").isNotNull())
                .select("payload_id", "ticker", "fetched_at", "reason"))
    return _start(rejected, quarantine_path, checkpoint, "payload_quarantine", available_now,
                  processing_time)


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a file-sink stream (an empty frame before the first commit)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
