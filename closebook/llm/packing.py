"""Packing by concatenation: all documents form one stream that is cut into fixed windows.

The first pass encodes each document once and writes its ids with their
position in the task's own stream.  Prefix sums over the tasks' token totals
turn that into a global position, from which the second pass cuts the windows
with column arithmetic alone.  Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from closebook.llm.texts import by_bytes, filled
from closebook.llm.word_ids import word_encoder
from closebook.sources.scratch import materialize

# A document's ids are stored in rows of at most so many tokens.
BLOCK_TOKENS = 65_536

BLOCKS = "doc_id long, doc_tokens long, start long, n long, ids binary, task int, at long"


def encoded_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each text and its end id, in blocks, with their position in the task's stream."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, at = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in by_bytes(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder.encode_all(part.column("text").to_pylist())):
                    ids += end
                    for start in range(0, len(ids) // 4, BLOCK_TOKENS):
                        block = ids[4 * start:4 * (start + BLOCK_TOKENS)]
                        rows.append((doc_id, len(ids) // 4, start, len(block) // 4, block, task, at))
                        at += len(block) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int64(),) * 4 + (pa.binary(), pa.int32(), pa.int64()))],
                    ["doc_id", "doc_tokens", "start", "n", "ids", "task", "at"])

    return docs.select(F.col("doc_id").cast("long"), filled("text").alias("text")).mapInArrow(encode, BLOCKS)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens; one row per piece.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens (with the end id),
    sequence_id, offset (in the sequence).  Each id lies in exactly one
    piece, and the pieces of a sequence leave no gap.  A NULL or empty text
    is its end id alone.  Rows that repeat a doc_id are packed each.  Other
    columns are ignored; an empty table gives no pieces.
    """
    blocks = materialize(encoded_blocks(docs, tokenizer, end_id))
    # One row per task of the first pass, so this is small whatever the data.
    totals = blocks.groupBy("task").agg(F.sum("n").alias("total"))
    before = F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("task", F.coalesce(before, F.lit(0)).alias("task_at"))

    position = F.col("at") + F.col("task_at")
    window = F.explode(F.sequence(F.floor(F.col("pos") / length), F.floor((F.col("pos") + F.col("n") - 1) / length)))
    first = F.greatest(F.col("pos"), F.col("sequence_id") * length)
    last = F.least(F.col("pos") + F.col("n"), (F.col("sequence_id") + 1) * length)
    cut = (blocks.join(F.broadcast(offsets), "task").withColumn("pos", position)
           .select("*", window.alias("sequence_id"))
           .withColumns({"first": first, "length": last - first}))
    skipped = F.col("first") - F.col("pos")
    return cut.select(
        "doc_id", (F.col("start") + skipped).alias("start"), "length",
        F.substring("ids", (skipped * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (F.col("first") - F.col("sequence_id") * length).alias("offset"))


def sequences(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Join pieces into sequences: sequence_id, ids, n_tokens, padded_tokens.

    A sequence is padded to ``length`` unless its own length is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.sum("length").alias("n_tokens"))
    n = F.col("n_tokens")
    ids = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    return joined.select("sequence_id", ids.alias("ids"), "n_tokens",
                         F.when(F.bit_count(n) == 1, n).otherwise(F.lit(length).cast("long")).alias("padded_tokens"))
