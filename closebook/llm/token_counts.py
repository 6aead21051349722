"""Token counts of whole texts, without keeping the ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closebook.llm.texts import by_bytes, filled
from closebook.llm.word_ids import word_encoder


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Tokens of each text: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    ``tokenizer`` is the path of a tokenizers file that every executor can
    open.  Only lengths leave the Arrow function; its batches are cut by
    bytes, and long texts where words begin.  A NULL or empty text has no
    tokens.  One row per input row; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in by_bytes(batch):
                lengths = [len(ids) // 4 for ids in encoder.encode_all(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(lengths, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), filled("text").alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
