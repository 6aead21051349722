"""Text quality by votes of the nearest labelled documents.

A document's terms describe its form rather than its topic: the shape of each
word, repeated words, function words, and lengths.  Their weights are reduced
to a few latent-semantic dimensions.  The vectors of a bounded labelled
sample are sent to every task, which compares all of them with each document
(exact cosines, in blocks); the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from closebook.llm.labelled import held_out, training_texts
from closebook.llm.texts import by_bytes, filled

TERMS = 4096
DIMENSIONS = 48
NEIGHBOURS = 25
# Documents that are compared with all labelled vectors at a time.
BLOCK = 512
REMEMBERED = 1_000_000
# Characters of a word whose shape is one term; longer words, as in texts without spaces, have several.
PIECE = 40

RUNS = re.compile(r"[A-ZÀ-ÖØ-Þ]+|[a-zß-öø-ÿ]+|\d+|\s+|(.)\1*", re.DOTALL)


def term(name: str) -> int:
    """Hash bucket of a term."""
    return xxhash.xxh32_intdigest(name.encode("utf-8")) % TERMS


def shape(word: str) -> str:
    """A word with each run of capitals, small letters or digits as one sign: ``Ab12!!`` is ``Xx9!``."""
    def sign(run: re.Match) -> str:
        first = run[0][0]
        return "9" if first.isdigit() else first if not first.isalpha() else "X" if first.isupper() else "x"
    return RUNS.sub(sign, word)


def word_terms(word: str) -> tuple[int, int]:
    """The shape of a word's first piece, and the word itself if it is short or else its length."""
    return term(f"shape {shape(word[:PIECE])}"), term(f"word {word.lower()}" if len(word) <= 3 else f"length {len(word) // 4}")


def weights(text: str, known: dict[str, tuple[int, int]]) -> np.ndarray:
    """Relative frequency of each term of a text, damped by the square root."""
    words = text.split()
    found = np.zeros(TERMS, dtype=np.float32)
    if not words:
        found[term("no words")] = 1
        return found
    counts = Counter(words)
    for word in set(counts).difference(known):
        known[word] = word_terms(word)
    places = np.array([known[w] for w in counts])
    number = np.fromiter(counts.values(), dtype=np.float32, count=len(counts))
    for side in (0, 1):
        found += np.bincount(places[:, side], number, TERMS).astype(np.float32)
    if len(known) > REMEMBERED:
        known.clear()
    n = len(words)
    for word in [w for w in counts if len(w) > PIECE]:
        for at in range(PIECE, len(word), PIECE):
            found[term(f"shape {shape(word[at:at + PIECE])}")] += counts[word]
            n += counts[word]
    found[term("repeated")] += sum(map(str.__eq__, words, words[1:]))
    # Long texts repeat common words, so the most frequent word tells more than the distinct ones.
    found[term(f"top {min(9, int(10 * counts.most_common(1)[0][1] / n))}")] += n / 2
    found[term(f"size {min(9, n.bit_length())}")] += n / 20
    return np.sqrt(found / n)


@dataclass
class QualityModel:
    """Labelled vectors and what turns a text into such a vector."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    known: dict[str, tuple[int, int]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def embed(self, texts: list[str]) -> np.ndarray:
        """Latent-semantic unit vectors of some texts."""
        return unit(np.stack([weights(t, self.known) for t in texts]) * self.idf @ self.axes)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        near = vectors @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        similarity = np.clip(np.take_along_axis(near, top, axis=1).astype(np.float64), 1e-6, 1) ** 8
        return np.clip((similarity * self.labels[top]).sum(axis=1) / similarity.sum(axis=1), 0, 1)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text, block by block."""
        parts = [self.vote(self.embed(texts[at:at + BLOCK])) for at in range(0, len(texts), BLOCK)]
        return np.concatenate(parts) if parts else np.zeros(0)


def unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> QualityModel:
    """Learn from up to ``most`` labelled documents that are not held out.

    Without any labelled document every score is 0.5.
    """
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, int]] = {}
        for batch in batches:
            for part in by_bytes(batch):
                rows = [weights(t, known) for t in part.column("text").to_pylist()]
                places = [np.flatnonzero(r).astype(np.int32) for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "label": part.column("label"),
                    "places": pa.array(places, pa.list_(pa.int32())),
                    "values": pa.array([r[p] for r, p in zip(rows, places)], pa.list_(pa.float32()))})

    sample = training_texts(docs, labels, "quality", most).mapInArrow(
        vectorize, "doc_id long, label int, places array<int>, values array<float>").toPandas().sort_values(
        "doc_id", kind="stable")
    if sample.empty:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                            np.zeros((0, 1), np.float32), np.zeros(0))
    matrix = np.zeros((len(sample), TERMS), dtype=np.float32)
    for row, places, values in zip(matrix, sample["places"], sample["values"]):
        row[places] = values
    idf = np.log1p(len(matrix) / (1 + np.count_nonzero(matrix, axis=0))).astype(np.float32)
    axes = latent_axes(unit(matrix * idf))
    return QualityModel(idf, axes, unit(matrix * idf @ axes), sample["label"].to_numpy(np.float64))


def latent_axes(matrix: np.ndarray, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    k = min(DIMENSIONS, *matrix.shape)
    axes = np.random.default_rng(0).standard_normal((matrix.shape[1], k)).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(matrix.T @ (matrix @ axes))
    return axes.astype(np.float32)


def quality_scores(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with the quality (0 to 1, higher is better) of each whole text in ``column``.

    All other columns and rows stay; a column of that name is replaced.  A NULL
    text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch):
                found = shared.value.scores([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())],
                                                 [*part.schema.names, column])

    kept = docs.select(*[docs[c] for c in others])
    return kept.mapInArrow(score, StructType([*kept.schema, StructField(column, DoubleType())]))


def quality_verdicts(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``least``) of each text; other columns are ignored."""
    scored = quality_scores(docs.select(F.col("doc_id").cast("long"), filled("text").alias("text")), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= least).cast("int").alias("predicted"))
