"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that its predecessor kept and the folder of the other tables, and returns
the documents that stay, with their columns; the last returns the pieces of
the training sequences.  Between steps the documents are written as a table,
so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from closebook.llm import decontamination, exact_dedup, packing, quality, queries, simhash
from closebook.llm.texts import keep_only, unused_name
from closebook.sources.scratch import materialize

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; NULL texts count as empty."""
    model = quality.train_quality(docs, queries.table(spark, sf_dir, "labels"))
    score = unused_name(docs, "quality_score")
    return quality.quality_scores(docs, model, score).filter(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored number for each row, as a doc_id may be missing or repeated, and its name."""
    row = unused_name(docs, "row")
    return materialize(docs.withColumn(row, F.monotonically_increasing_id())), row


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, the one with the largest doc_id.

    NULL texts are equal to empty ones.
    """
    rows, row = with_row_key(docs)
    # A NULL is the smallest value in a struct, so it stays only if the whole group has no doc_id.
    found = exact_dedup.exact_duplicates(rows.select(F.struct("doc_id", row).alias("doc_id"), "text"))
    return keep_only(rows, found.filter("kept").select(F.col("doc_id")[row]), key=row).drop(row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest doc_id.

    Texts without words, NULL included, form one group.
    """
    rows, row = with_row_key(docs)
    found = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, max_bits=2)
    groups = found.select(F.col("doc_id").alias(row), "component_id").join(
        rows.select(row, F.col("doc_id").alias("id")), row)
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col(row).alias("first")))
    return keep_only(rows, groups.groupBy("component_id").agg(first.alias("best")).select("best.first"), key=row).drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; NULL and empty texts hold none."""
    return decontamination.without_benchmark(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; a NULL or empty text is its end id alone."""
    return queries.piece_digests(packing.pack_documents(
        docs, queries.tokenizer("word_bpe_49k.json"), queries.SEQUENCE_TOKENS, queries.END_ID))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
