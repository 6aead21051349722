"""SimHash near-duplicates by segment popcounts.

A fingerprint is embedded as the bit counts of its segments.  The Manhattan
distance of two such vectors never exceeds the number of differing bits, so
fingerprints within two bits lie at most two grid steps apart.  Each
fingerprint is entered in its own grid cell and the cells one step away; two
that are within two steps meet in one of them.  Whoever meets nobody has no
near-duplicate.  The rest are verified exactly: two fingerprints are within
two bits of each other if and only if they share a word that is at most one
bit from both.  Cells and words are hubs, so a group
of n copies costs n rows and no pairs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from closebook.llm.components import components
from closebook.llm.texts import by_bytes, filled
from closebook.sources.scratch import materialize

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
BITS = 64
# Shingles of one text whose bits are counted at a time.
BLOCK = 100_000


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes.

    Shingles are ``shingle`` words in a row (all words, if there are fewer),
    joined by single spaces and hashed by XXH64; no words give zero.
    """
    words = WORDS.findall(text.encode("utf-8").lower())
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingle = min(shingle, len(words))
    starts, ends = starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each text."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch):
                found = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), filled("text").alias("text")).mapInArrow(
        hash_texts, "doc_id long, fingerprint long")


def popcounts(fp: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 segments of two bits, each in its own two bits."""
    pairs = np.uint64(0x5555555555555555)
    return (fp & pairs) + ((fp >> np.uint64(1)) & pairs)


def one_bit_words(fp: np.ndarray) -> np.ndarray:
    """A row for each fingerprint: itself, and itself with each of its bits flipped."""
    flips = np.concatenate(([0], np.uint64(1) << np.arange(BITS, dtype=np.uint64))).astype(np.uint64)
    return fp[:, None] ^ flips


def grid_cells(fp: np.ndarray) -> np.ndarray:
    """A row for each fingerprint: its own cell and those one step away, repeats included."""
    return popcounts(one_bit_words(fp))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most two bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal
    digits) and component_id (the smallest doc_id of the group).  Texts
    without words, NULL included, have fingerprint zero and are linked like
    any other.  Other columns are ignored; an empty table gives an empty
    result.  ``max_bits`` may be 0 (equal fingerprints only) or 2.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    hashed = materialize(fingerprints(docs, shingle))
    # From here on each distinct fingerprint is one row, named by its smallest doc_id.
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = distinct.select("fingerprint", F.col("node").alias("component_id"))
    if max_bits:
        linked = components(_shared_words(distinct)).toDF("node", "label")
        groups = materialize(distinct.join(linked, "node", "left").select(
            "fingerprint", F.coalesce("label", "node").alias("component_id")))
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _shared_words(distinct: DataFrame) -> DataFrame:
    """(node, hub) for each word at most one bit from two or more fingerprints."""
    cells = _entered(distinct, grid_cells)
    candidates = materialize(cells.join(_met(cells), "hub").select("node", "fingerprint").distinct())
    words = _entered(candidates, one_bit_words)
    return words.join(_met(words), "hub").select("node", "hub")


def _entered(fps: DataFrame, places: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(node, fingerprint, hub) for each distinct place of each fingerprint."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(places(batch.column("fingerprint").to_numpy().view(np.uint64)), axis=1)
            new = np.ones(found.shape, dtype=bool)
            new[:, 1:] = found[:, 1:] != found[:, :-1]
            rows = pa.array(np.nonzero(new)[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(rows), batch.column("fingerprint").take(rows),
                 pa.array(found[new].view(np.int64))], ["node", "fingerprint", "hub"])

    return fps.select("node", "fingerprint").mapInArrow(enter, "node long, fingerprint long, hub long")


def _met(entered: DataFrame) -> DataFrame:
    """Hubs that two or more fingerprints entered."""
    ends = entered.groupBy("hub").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    # The entries that meet these hubs are many rows from few fingerprints, so
    # Spark would take them for small; they must never be the broadcast side.
    return ends.filter("a <> b").select("hub").hint("shuffle_hash")
