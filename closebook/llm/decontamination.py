"""Removal of documents that hold test items of a benchmark.

Word triples that a document shares with a test item are seeds.  An item's most
common triples are left out, as many as a copy that reaches the wanted score can
spare; the rarer ones join passages of the documents to the items, and a
Smith-Waterman alignment scores each pair.

Documents are read twice whatever the benchmark's size: once to count the items'
triples, once to cut out the passages around rare ones.  Both times a bitmap of
fixed size tells which triples an item may have, and the joins settle it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F, types as T
from xxhash import xxh3_64_intdigest

from closebook.llm.texts import by_bytes, filled
from closebook.sources.scratch import materialize

# Scripts that leave no space between words (Thai, kana, Han): each letter counts as a word.
UNSPACED = "\u0e00-\u0e7f\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
LETTER = re.compile(f"[{UNSPACED}]")
WORD, SPACED_WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+"), re.compile(r"\w+")
# Words whose codes a task remembers.
REMEMBERED = 200_000
# The bitmap of phrases has 2 ** BITMAP bits (8 MB), in blocks of 2 ** BLOCK bits as Spark aggregates them.
BITMAP, BLOCK = 26, 15
# An odd 64-bit number; phrases are numbered by multiplying and adding the codes of their words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """A 64-bit code for each word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = xxh3_64_intdigest(word)
        return code

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text."""
    text = (text or "").lower()
    return (WORD if LETTER.search(text) else SPACED_WORD).findall(text)


def phrases(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every two and of every three words in a row."""
    pairs = codes[:-1] * FACTOR + codes[1:]
    return pairs, pairs[:-1] * FACTOR + codes[2:]


def marked_phrases(bits: np.ndarray, codes: WordCodes, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Places, over the words of all texts laid end to end, and keys of the phrases that the bitmap may hold."""
    ends = np.cumsum([len(words) for words in texts])
    text_end = np.repeat(ends, np.diff(ends, prepend=0))
    found = []
    for length, keys in enumerate(phrases(codes.of(list(chain.from_iterable(texts)))), 2):
        at = marked(bits, keys)
        at = at[at + length <= text_end[at]]
        found.append((at, keys[at]))
    return tuple(map(np.concatenate, zip(*found)))


def spare_triples(size: int, least: float) -> int:
    """How many triples of an item can be left out without losing a copy.

    A changed or missing word takes 2 from the score and breaks at most three
    triples; a word cut off at an end takes 1 and breaks one.  What a copy that
    reaches ``least`` then keeps, less one, can be spared.
    """
    lost = int(size * (1 - least))
    return max(0, size - 2 - (3 * (lost // 2) + lost % 2) - 1)


def benchmark_items(benchmark: DataFrame, least: float) -> DataFrame:
    """Items of two words or more: item (a number for each row), item_id, words, size, spare and phrases."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            for row in batch.to_pylist():
                words = words_of(row["text"])
                if len(words) > 1:
                    pairs, triples = phrases(codes.of(words))
                    yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in (
                        (row["item"], pa.int64()), (row["item_id"], pa.int64()), (" ".join(words), pa.string()),
                        (len(words), pa.int32()), (spare_triples(len(words), least), pa.int32()),
                        ((triples if len(words) > 2 else pairs).view(np.int64), pa.list_(pa.int64())))],
                        ["item", "item_id", "words", "size", "spare", "phrases"])

    return benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long"), "text").mapInArrow(
        read, "item long, item_id long, words string, size int, spare int, phrases array<long>")


def phrase_bitmap(keys: DataFrame) -> Broadcast:
    """A bitmap that has a bit set for the first bits of each ``phrase``."""
    place = F.shiftrightunsigned("phrase", 64 - BITMAP)
    blocks = keys.groupBy(F.shiftright(place, BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(2 ** BLOCK - 1)).alias("bits"))
    bits = np.zeros((2 ** (BITMAP - BLOCK), 2 ** BLOCK // 8), dtype=np.uint8)
    for row in blocks.collect():
        bits[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys that the bitmap may hold."""
    place = (keys >> np.uint64(64 - BITMAP)).astype(np.int64)
    return np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def phrase_counts(texts: DataFrame, bitmap: Broadcast) -> DataFrame:
    """How often each phrase that the bitmap may hold occurs in all texts: phrase, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            for part in by_bytes(batch):
                texts = list(map(words_of, part.column("text").to_pylist()))
                keys, n = np.unique(marked_phrases(bitmap.value, codes, texts)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["phrase", "n"])

    return texts.select("text").mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def seed_passages(texts: DataFrame, bitmap: Broadcast, reach: int) -> DataFrame:
    """Passages with seeds, and ``reach`` words on both sides: document, doc, first, words, at and phrase.

    ``first`` is the place of the passage's first word in its text, ``at`` the
    places of its seeds there.
    """
    schema = texts.select("document", "doc").schema.add("first", "long").add("words", T.ArrayType(T.StringType())).add(
        "at", T.ArrayType(T.LongType())).add("phrase", T.ArrayType(T.LongType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            for part in by_bytes(batch):
                texts = list(map(words_of, part.column("text").to_pylist()))
                at, phrase = marked_phrases(bitmap.value, codes, texts)
                ends = np.cumsum([len(words) for words in texts])
                row = np.searchsorted(ends, at, side="right")
                at = at - (ends - np.diff(ends, prepend=0))[row]
                block = at // (2 * reach)
                order = np.lexsort((block, row))
                cuts = np.flatnonzero(np.diff(row[order]) | np.diff(block[order])) + 1
                for here in np.split(order, cuts) if len(order) else []:
                    text, first = int(row[here[0]]), max(0, (2 * int(block[here[0]]) - 1) * reach)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("document").slice(text, 1), part.column("doc").slice(text, 1), pa.array([first]),
                         pa.array([texts[text][first:(2 * int(block[here[0]]) + 3) * reach]], pa.list_(pa.string())),
                         pa.array([at[here]], pa.list_(pa.int64())),
                         pa.array([phrase[here].view(np.int64)], pa.list_(pa.int64()))], schema.names)

    return texts.mapInArrow(cut, schema).withColumn("passage", F.monotonically_increasing_id())


def smith_waterman(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and where it ends in ``text``.

    A matching word gives 1; a changed, missing or extra word takes 1.
    """
    steps = np.arange(1, len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        moved = np.maximum(row[:-1] + np.where(text == word, 1, -1), np.maximum(row[1:] - 1, 0))
        # An extra word in the text costs 1 for each step from the best cell on the left.
        row = np.concatenate(([0], np.maximum.accumulate(moved + steps) - steps))
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def words_in_common(item: np.ndarray, text: np.ndarray) -> int:
    """How many words of the item the text has, repeats included; no alignment scores more."""
    wanted, needed = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(wanted, text), len(wanted) - 1)
    return int(np.minimum(np.bincount(at[wanted[at] == text], minlength=len(wanted)), needed).sum())


def aligned(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs of an item and the words near it whose alignment reaches ``least`` of the full score.

    Adds score, start_word, end_word and passage to document, doc, item and item_id.
    """
    kept = ["document", "doc", "item", "item_id"]
    schema = pairs.select(*kept).schema.add("score", "double").add("start_word", "long").add("end_word", "long").add(
        "passage", "string")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows, found = [], []
            columns = (batch.column(name) for name in ("words", "near", "near_from"))
            for row, (words, near, start) in enumerate(zip(*columns)):
                near, start = near.as_py().split(" "), start.as_py()
                item, text = codes.of(words.as_py().split(" ")), codes.of(near)
                if words_in_common(item, text) < least * len(item):
                    continue
                score, end = smith_waterman(item, text)
                if score >= least * len(item):
                    _, back = smith_waterman(item[::-1], text[:end][::-1])
                    rows.append(row)
                    found.append((score / len(item), start + end - back, start + end, " ".join(near[end - back:end])))
            if found:
                chosen = batch.select(kept).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*chosen.columns, *map(pa.array, zip(*found))], schema.names)

    return pairs.mapInArrow(align, schema)


def find_items(texts: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """Items found in texts (doc, text): doc, item_id, score, start_word, end_word, passage."""
    texts = texts.withColumn("document", F.monotonically_increasing_id())
    items = materialize(benchmark_items(benchmark, least))
    places = items.select("item", "spare", F.posexplode("phrases").alias("place", "phrase"))
    counts = phrase_counts(texts, phrase_bitmap(places))
    common_first = Window.partitionBy("item").orderBy(F.desc("n"), "phrase", "place")
    seeds = materialize(places.join(counts, "phrase").withColumn("rank", F.row_number().over(common_first))
                        .where("rank > spare").select("phrase", "item", "place"))

    # An item's first word lies at most half its length away from where a seed puts it.
    longest = items.agg(F.max("size")).first()[0] or 2
    passages = materialize(seed_passages(texts, phrase_bitmap(seeds), longest + longest // 2))
    hits = passages.select("passage", "first", F.explode(F.arrays_zip("at", "phrase")).alias("hit")).select(
        "passage", (F.col("hit.at") - F.col("first")).alias("at"), "hit.phrase")
    places = hits.join(seeds, "phrase").select("passage", "item", (F.col("at") - F.col("place")).alias("start")).distinct()
    half = F.floor(F.col("size") / 2)
    low = F.greatest(F.lit(0), F.col("start") - half)
    near = F.slice(F.col("near"), (low + 1).cast("int"), (F.col("start") + F.col("size") + half - low).cast("int"))
    pairs = places.join(items.drop("phrases", "spare"), "item").join(
        passages.select("passage", "document", "doc", "first", F.col("words").alias("near")), "passage").select(
        "document", "doc", "item", "item_id", "words", F.array_join(near, " ").alias("near"),
        (F.col("first") + low).alias("near_from"))
    # The best place of an item in a document; of equal ones, the first.
    best = F.max_by(F.struct("doc", "item_id", "score", "start_word", "end_word", "passage"),
                    F.struct("score", -F.col("start_word"), -F.col("end_word")))
    return aligned(pairs, least).groupBy("document", "item").agg(best.alias("best")).select("best.*")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Test items found in documents: doc_id, item_id, score, start_word, end_word, passage.

    ``score`` is the alignment's share of the item's full score, at least
    ``least``; the best place of each item in a document counts.  Case and
    punctuation do not matter.  Documents without an item have no row.

    Every copy that reaches ``least`` with words changed, missing or cut off is
    found, if three words in a row are unchanged; one with many words put in
    between also needs one of the item's rarer triples.  An item of two words
    must be there as it is.  A single word proves nothing, so an item of one,
    like a NULL or empty text, matches nothing.  In scripts without spaces each
    letter is a word.  Rows that repeat a doc_id or an item_id count each; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), filled("text").alias("text"))
    return find_items(texts, benchmark, least).withColumnRenamed("doc", "doc_id")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no test item; all columns stay.

    Equal texts hold the same items, so rows are told by a digest of their text.
    Spark broadcasts the digests found if they are few.
    """
    digest = F.md5(filled(docs["text"]))
    found = find_items(docs.select(digest.alias("doc"), filled("text").alias("text")), benchmark, least)
    found = materialize(found.select("doc").distinct())
    return docs.join(found, digest == found["doc"], "left_anti")
