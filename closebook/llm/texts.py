"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bytes of text that a Python task holds as separate words at a time.
BATCH_BYTES = 4_000_000


def filled(text: str | Column) -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def by_bytes(batch: pa.RecordBatch, text: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into slices of about ``limit`` bytes of text each."""
    size, start = 0, 0
    for row, n in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
        size += n or 0
        if size >= limit:
            yield batch.slice(start, row + 1 - start)
            size, start = 0, row + 1
    if start < batch.num_rows:
        yield batch.slice(start)


def keep_only(docs: DataFrame, ids: DataFrame, *, key: str = "doc_id", dropped: bool = False) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is (with ``dropped``: is not) in the one-column ``ids``.

    The ids are the hashed side, so the texts are neither sorted nor held.
    """
    other = ids.toDF("__id")
    how = "left_anti" if dropped else "left_semi"
    return docs.join(other.hint("shuffle_hash"), docs[key] == other["__id"], how).select(
        *[docs[c] for c in docs.columns])

