"""Toxic passages by maximum-scoring segments.

Each word has a log-odds score of toxic against clean documents, with a
Dirichlet prior that comes from its stem, so that rare and inflected words
lean on their relatives.  One linear scan finds every maximal segment of
positive total.  The best segment of a clean text follows an extreme-value
law, which tells how surprising each segment is in a text of its length; the
surprise of all segments together gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from closebook.llm.labelled import held_out, training_texts
from closebook.llm.texts import by_bytes, filled

WORD = re.compile(r"[^\W\d_]+")
STEM_CHARS = 4
# Hash buckets of the two count tables, which bound the model's size.
WORD_BUCKETS, STEM_BUCKETS = 1 << 20, 1 << 17
# Weight of the prior, in documents.
PRIOR = 4.0
# What each word must exceed to add to a segment.
MARGIN = 1.0
# Distinct words whose score a task remembers.
REMEMBERED = 1_000_000


class Segment(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) and their total score."""

    start: int
    end: int
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """All maximal segments of positive total, in one pass.

    Only positive scores can begin or end a segment, so the pass steps over
    these alone.  Each open segment knows its running totals and the nearest
    one to its left that begins at a lower total, the only kind that a later
    score can extend; following these links keeps the pass linear.
    """
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, link
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(total[at]), float(total[at + 1])
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= before:
                k = found[k][4]
            elif found[k][3] >= after:
                break
            else:
                start, before, link = found[k][0], found[k][2], found[k][4]
                del found[k:]
                k = link
        found.append((start, at + 1, before, after, k))
    return [Segment(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word counts, the extreme-value law of clean texts and the final weights."""

    words: np.ndarray  # toxic and clean documents by hash bucket of the word
    stems: np.ndarray
    clean_share: float  # toxic documents over clean ones
    decay: float = 1.0
    level: float = 0.0
    weights: tuple[float, float] = (0.0, 0.0)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_score(self, word: str) -> float:
        """Log-odds of a lower-case word, less the margin."""
        toxic, clean = self.stems[bucket(word[:STEM_CHARS], STEM_BUCKETS)]
        share = (toxic + PRIOR / 2) / (toxic + clean * self.clean_share + PRIOR)
        toxic, clean = self.words[bucket(word, WORD_BUCKETS)]
        share = (toxic + PRIOR * share) / (toxic + clean * self.clean_share + PRIOR)
        return math.log(share / (1 - share)) - MARGIN

    def scan(self, text: str) -> tuple[list[Segment], int]:
        """The maximal segments of a text and its number of words."""
        words = WORD.findall(text.lower())
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.word_score(word)
        scores = np.fromiter(map(known.__getitem__, words), dtype=np.float32, count=len(words))
        if len(known) > REMEMBERED:
            known.clear()
        return maximal_segments(scores), len(words)

    def surprise(self, segments: list[Segment], n: int) -> float:
        """How far all segments exceed what a clean text of ``n`` words has at most."""
        expected = self.level + math.log(n + 1)
        return math.log1p(sum(max(0.0, self.decay * s.score - expected) for s in segments))

    def passages(self, text: str, chance: float = 0.01) -> list[Segment]:
        """Segments that a clean text of the same length has with at most ``chance``."""
        segments, n = self.scan(text)
        limit = self.level + math.log(n + 1) - math.log(-math.log1p(-chance))
        return [s for s in segments if self.decay * s.score > limit]

    def probability(self, text: str) -> float:
        """Probability that the text is toxic; that of the empty text is the lowest."""
        slope, intercept = self.weights
        return 1 / (1 + math.exp(-(slope * self.surprise(*self.scan(text)) + intercept)))


def bucket(word: str, buckets: int) -> int:
    """Spark's ``pmod(xxhash64(word), buckets)``."""
    return xxhash.xxh64_intdigest(word.encode("utf-8"), 42) & (buckets - 1)


def _counted(texts: DataFrame, word: Column, buckets: int) -> np.ndarray:
    """Toxic and clean documents with a word of each hash bucket."""
    words = texts.select("label", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)),
        lambda w: F.pmod(F.xxhash64(word(w)), F.lit(buckets))))).alias("bucket"))
    rows = words.groupBy("bucket").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).toPandas()
    table = np.zeros((buckets, 2), dtype=np.float32)
    table[rows["bucket"]] = np.stack([rows["toxic"], rows["all"] - rows["toxic"]], axis=1)
    return table


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Learn from up to ``most`` labelled documents that are not held out.

    Four fifths of them give the word counts, the rest the extreme-value law
    and the weights.  Without documents of both labels every score is 0.5 or
    less.
    """
    texts = training_texts(docs, labels, "toxic", most)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))
    counting = texts.filter(part > 0).cache()
    number = {row["label"]: row["count"] for row in counting.groupBy("label").count().collect()}
    model = ToxicityModel(_counted(counting, lambda w: w, WORD_BUCKETS),
                          _counted(counting, lambda w: F.left(w, F.lit(STEM_CHARS)), STEM_BUCKETS),
                          number.get(1, 0) / max(1, number.get(0, 0)))
    counting.unpersist()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in by_bytes(batch):
                scanned = [model.scan(t) for t in row.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "label": row.column("label"), "n": pa.array([n for _, n in scanned], pa.int64()),
                    "scores": pa.array([[s.score for s in found] for found, _ in scanned], pa.list_(pa.float64()))})

    held = texts.filter(part == 0).select("text", "label").mapInArrow(
        scan, "label int, n long, scores array<double>").toPandas()
    _calibrate(model, held["label"].to_numpy(), held["n"].to_numpy(), held["scores"].tolist())
    return model


def _calibrate(model: ToxicityModel, label: np.ndarray, n: np.ndarray, scores: list[np.ndarray]) -> None:
    """Fit the extreme-value law to the clean texts, and the weights to all."""
    best = np.array([max(s, default=0.0) for s in scores])
    clean = best[label == 0]
    if len(clean) < 2 or label.min() == label.max():
        return
    # A Gumbel law has the standard deviation pi / (sqrt(6) decay) and its
    # mean 0.5772 / decay above its mode.
    model.decay = math.pi / math.sqrt(6) / max(float(clean.std()), 0.05)
    model.level = float(np.mean(model.decay * clean - np.log(n[label == 0] + 1))) - 0.5772
    x = np.array([model.surprise([Segment(0, 0, v) for v in s], k) for s, k in zip(scores, n)])
    model.weights = fit_logistic(x, label)


def fit_logistic(x: np.ndarray, label: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method."""
    features, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (label - p) - ridge * weights
        step = np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + ridge * np.eye(2), gradient)
        weights += np.clip(step, -5, 5)
    return float(weights[0]), float(weights[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each whole text: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5).

    A NULL text counts as empty; an empty text has the lowest score.  One row
    per input row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch):
                found = [shared.value.probability(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(found, pa.float64())],
                    ["doc_id", "held_out", "score"])

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), filled("text").alias("text")).mapInArrow(
        score, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
