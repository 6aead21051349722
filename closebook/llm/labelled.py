"""Labelled documents for training text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from closebook.llm.texts import filled


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by the CRC-32 of its doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of up to ``most`` labelled documents that are not held out.

    The sample is the same on every run: the rows with the smallest hashes.
    It is small by its bound, so it is sent to the documents instead of
    shuffling their texts.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & ~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(most).select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("__label")))
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["__id"]).select(
        "doc_id", filled("text").alias("text"), chosen["__label"].alias("label"))
