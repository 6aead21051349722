"""Spelling variants: words one edit apart, each grouped under its usual form.

Two words that differ by one inserted, deleted or replaced character share most
bigrams.  One edit cannot break two bigrams that have no character in common,
so each word names two such bigrams, its pivots, chosen by dynamic programming
among its rarest ones.  Pivots are looked up among the rarest bigrams of the
other words, at most one place further left or right, and only what meets
there is compared letter by letter.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closebook.llm.texts import UPPER, by_bytes, filled
from closebook.sources.scratch import materialize

# A word is a run of Latin letters; a bigram of them is one of at most 8,100 after lower-casing.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(UPPER, UPPER.lower())
# The pivots are among a word's three rarest bigrams; a word needs four letters for as many.
PREFIX = 3
LEAST_LETTERS = PREFIX + 1


def word_counts(docs: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """word and n (occurrences) of the words in all texts.

    Only A-Z is lower-cased.  Words of fewer than ``letters`` letters or
    ``times`` occurrences are left out.  A NULL text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch):
                found: Counter[str] = Counter()
                for text in part.column("text").to_pylist():
                    found.update(RUN.findall(text.translate(LOWER)))
                words = [word for word in found if len(word) >= letters]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                                  "n": pa.array([found[w] for w in words], pa.int64())})

    counted = docs.select(filled("text").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= times)


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """The place of each bigram from the rarest to the most frequent."""
    letters = F.sequence(F.lit(1), F.length("word") - 1)
    counts = words.filter(F.length("word") > 1).select(
        F.explode(F.transform(letters, lambda k: F.substring(F.col("word"), k, F.lit(2)))).alias("gram")).groupBy("gram").count()
    return {row["gram"]: rank for rank, row in enumerate(counts.orderBy("count", "gram").collect())}


def disjoint_grams(grams: list[tuple[int, int]], number: int = 2) -> list[tuple[int, int]]:
    """The ``number`` bigrams of least total rank of which no two share a character.

    ``grams`` are (place, rank) by place.  Row k holds the best choice of 0, 1,
    2 ... of the first k bigrams; each new bigram can join a choice among those
    that end before it.
    """
    places = [at for at, _ in grams]
    rows: list[list[tuple[int, list] | None]] = [[(0, []), *[None] * number]]
    for at, rank in grams:
        before, row = rows[bisect_right(places, at - 2)], list(rows[-1])
        for k in range(1, number + 1):
            if before[k - 1] and (row[k] is None or before[k - 1][0] + rank < row[k][0]):
                row[k] = before[k - 1][0] + rank, [*before[k - 1][1], (at, rank)]
        rows.append(row)
    return rows[-1][number][1]


def signature(word: str, ranks: dict[str, int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """A word's rarest bigrams, repeats of the last one included, and its pivots."""
    grams = [(at, ranks[word[at:at + 2]]) for at in range(len(word) - 1)]
    last = sorted(rank for _, rank in grams)[PREFIX - 1]
    rarest = [(at, rank) for at, rank in grams if rank <= last]
    return rarest, disjoint_grams(rarest)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that are one edit apart, in both orders: word, n, near, near_n.

    Let the rarest bigrams of word a end at a lower rank than those of b, or
    at the same.  One pivot of a survives the edit; it is no rarer than b's
    last one, or it would be among b's rarest, so it is found there.
    """
    if not words.filter(F.length("word") < LEAST_LETTERS).isEmpty():
        raise ValueError(f"words must have {LEAST_LETTERS} letters or more")
    ranks = bigram_ranks(words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                rarest, pivots = signature(word, ranks)
                last = max(rank for _, rank in rarest)
                rows += [(word, n, last, False, rank, at) for at, rank in rarest]
                rows += [(word, n, last, True, rank, at + move) for at, rank in pivots for move in (-1, 0, 1)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SIGNED)], schema=SIGNED)

    signed = materialize(words.select("word", "n").mapInArrow(
        sign, "word string, n long, last int, pivot boolean, gram int, place int"))
    pivots = signed.filter("pivot").select("gram", "place", *[F.col(c).alias(f"a_{c}") for c in ("word", "n", "last")])
    rarest = signed.filter("not pivot").select("gram", "place", *[F.col(c).alias(f"b_{c}") for c in ("word", "n", "last")])
    pairs = pivots.join(rarest, ["gram", "place"]).filter(
        (F.col("a_last") <= F.col("b_last")) & (F.abs(F.length("a_word") - F.length("b_word")) <= 1)
        & (F.levenshtein("a_word", "b_word", 1) == 1))
    both = F.explode(F.array(*[F.struct(F.col(f"{x}_word").alias("word"), F.col(f"{x}_n").alias("n"),
                                        F.col(f"{y}_word").alias("near"), F.col(f"{y}_n").alias("near_n"))
                               for x, y in ("ab", "ba")]))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


SIGNED = pa.schema([("word", pa.string()), ("n", pa.int64()), ("last", pa.int32()), ("pivot", pa.bool_()),
                    ("gram", pa.int32()), ("place", pa.int32())])


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of each word: word, form, root, n, n_near, form_n.

    ``words`` has distinct words of Latin letters and n, their occurrences.  A
    word's form is the most frequent word one edit away (of several, the first
    in code-point order) if it occurs at least ``ratio`` times as often; else
    form and form_n are NULL.  root is reached by following forms to the last
    and is the word itself without one.  n_near counts all words one edit
    away.  An empty table gives an empty result.
    """
    words = materialize(words.select("word", "n"))
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.col("best")["col1"] <= -ratio * F.col("n")
    near = materialize(best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                   F.when(usual, -F.col("best")["col1"]).alias("form_n")))
    roots = last_forms(near.filter("form is not null").select("word", "form"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, where following each word's form ends.

    Forms are ever more frequent, so there are no circles.  Each round doubles
    the steps taken.
    """
    roots = forms.toDF("word", "root")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots
