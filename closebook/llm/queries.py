"""Named jobs over a folder of corpus tables.

Each takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``, works on the
whole table and returns one row per document, page or piece.  The tokenizer
files lie in the folder that TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from closebook.llm import (decontamination, exact_dedup, main_text, packing, personal_data, quality, simhash, token_counts,
                           token_files, toxicity, url_rules)
from closebook.sources.scratch import new_folder

END_ID = 2
SEQUENCE_TOKENS = 4096

# Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, source, "documents"))


def pack_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Training sequences of 4096 tokens: the pieces of documents that each one holds."""
    return piece_digests(packing.pack_documents(
        table(spark, source, "documents"), tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones."""
    docs = table(spark, source, "documents")
    return toxicity.toxicity_scores(docs, toxicity.train_toxicity(docs, table(spark, source, "labels")))


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints of three-word shingles."""
    return simhash.near_duplicates(table(spark, source, "documents"), shingle=3, max_bits=2)


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of each document by votes of its nearest labelled neighbours."""
    docs = table(spark, source, "documents")
    return quality.quality_verdicts(docs, quality.train_quality(docs, table(spark, source, "labels")))


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items that documents hold, edited copies included."""
    return decontamination.benchmark_matches(table(spark, source, "documents"), table(spark, source, "benchmark"))


def write_token_archive(spark: SparkSession, source: str) -> DataFrame:
    """Write all token ids to seekable files and read every document back from them."""
    files = token_files.write_token_files(
        table(spark, source, "documents"), new_folder(spark), tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(files)


def count_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    return token_counts.token_counts(table(spark, source, "documents"), tokenizer("word_bpe_49k.json"), 2048)


def judge_urls(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page may be used, by rules on its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.url_verdicts(table(spark, source, "pages"), rules)


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Main text of each page."""
    return main_text.extract_main_text(table(spark, source, "pages"))


def find_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document, and where they stand."""
    found = personal_data.personal_data(table(spark, source, "documents"))
    counts = [personal_data.number_of("certain", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written("certain"), 256).alias("base_sha256"),
                        personal_data.written("spans").alias("spans"))
