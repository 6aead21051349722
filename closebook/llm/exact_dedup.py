"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its own content says so, and each chunk is named by a
short identifier.  The identifiers are verified: if two different chunks
anywhere share one, the full digests serve as identifiers instead.  Equal
texts then have equal recipes (ordered identifier lists), so only recipes,
about a hundredth of the text, are shuffled and compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from closebook.llm.texts import ascii_lower, filled
from closebook.sources.scratch import materialize

# A chunk ends at the first sentence or line end after 512 characters, or
# after 4096 characters where there is none.
CHUNK = r"(?s).{512,4096}?[.!?\n]|.{1,4096}"


def exact_duplicates(docs: DataFrame, short_id: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which document stays of each group of texts that are equal up to the case of A-Z.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept and text_sha256 (of the lower-cased text).
    A NULL text counts as empty, and all empty texts are equal.  Rows that
    repeat a doc_id with an equal text get the same verdict.  A row with a
    NULL doc_id is never kept.  Other columns of ``docs`` are ignored; an
    empty table gives an empty result.
    """
    text = ascii_lower(filled("text"))
    chunks = F.transform(F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0)),
                         lambda c: F.struct(short_id(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
    recipes = materialize(docs.select("doc_id", text.alias("norm")).select(
        "doc_id", F.sha2("norm", 256).alias("text_sha256"), chunks.alias("chunks")))

    named = recipes.withColumn("recipe", F.col("chunks.digest" if _ambiguous(recipes) else "chunks.id"))
    groups = materialize(named.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # Both sides come from tables, so adaptive execution can split the
    # partition that a very large group of copies fills.
    return named.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def _ambiguous(recipes: DataFrame) -> bool:
    """Whether any short identifier names two different chunks."""
    dictionary = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.*").distinct()
    return not dictionary.groupBy("id").count().filter("count > 1").isEmpty()
