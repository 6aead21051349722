"""Token-id files that can be read one document at a time.

A file is a row of independent Zstandard frames followed by a seek table in
the public "seekable format": a skippable frame with each frame's sizes and
checksum.  A reader finds a frame by the table, fetches and decompresses it
alone, and checks it.

A frame holds whole documents, little-endian: their number n (uint32), n
doc_ids (int64), n lengths (uint32), then all ids (uint32).
"""

from __future__ import annotations

import posixpath
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from closebook.llm.texts import by_bytes, filled
from closebook.llm.word_ids import word_encoder
from closebook.sources.scratch import materialize

# A frame is closed once it holds so many tokens.
FRAME_TOKENS = 65_536

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")

# The stored doc_id of a row without one.
NO_ID = -2**63


class Frame(NamedTuple):
    """Place, sizes and checksum of one frame."""

    at: int
    packed: int
    size: int
    checksum: int


def pack_frame(documents: list[tuple[int | None, bytes]]) -> tuple[bytes, bytes]:
    """A compressed frame of (doc_id, ids) and its entry in the seek table."""
    doc_ids = np.array([NO_ID if d is None else d for d, _ in documents], dtype="<i8")
    lengths = np.array([len(ids) // 4 for _, ids in documents], dtype="<u4")
    raw = b"".join([struct.pack("<I", len(documents)), doc_ids.tobytes(), lengths.tobytes(),
                    *(ids for _, ids in documents)])
    packed = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(raw)
    return packed, ENTRY.pack(len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF)


def seek_table(entries: list[bytes]) -> bytes:
    """The skippable frame that ends a file."""
    body = b"".join(entries) + FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[Frame]:
    """The frames of an open file."""
    size = file.size()
    number, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    table = file.read_at(number * ENTRY.size, size - FOOTER.size - number * ENTRY.size)
    frames, at = [], 0
    for packed, raw, checksum in ENTRY.iter_unpack(table):
        frames.append(Frame(at, packed, raw, checksum))
        at += packed
    return frames


def read_frame(file: pa.NativeFile, frame: Frame) -> list[tuple[int | None, bytes]]:
    """The documents of one frame as (doc_id, ids); a damaged frame is an error."""
    raw = zstandard.ZstdDecompressor().decompress(file.read_at(frame.packed, frame.at))
    if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != frame.checksum:
        raise ValueError(f"wrong checksum of the frame at {frame.at}")
    n = struct.unpack_from("<I", raw)[0]
    doc_ids = np.frombuffer(raw, "<i8", n, 4).tolist()
    ends = 4 + 12 * n + 4 * np.cumsum(np.frombuffer(raw, "<u4", n, 4 + 8 * n), dtype=np.int64)
    starts = [4 + 12 * n, *ends[:-1].tolist()]
    return [(None if d == NO_ID else d, raw[a:b]) for d, a, b in zip(doc_ids, starts, ends.tolist())]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all documents into files under ``folder``, in ascending doc_id order.

    Returns the list of files: path, start (ids in all files before it) and
    n_tokens.  ``end_id`` follows every document.  A NULL or empty text is its
    end id alone; a row without doc_id comes first.  Each attempt of a task
    writes a file of its own, and only finished attempts are listed, so a lost
    executor leaves at most an unlisted file.  An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), word_encoder(tokenizer)
        store, base = file_store(folder)
        name = f"{task.partitionId():07d}-{task.taskAttemptId()}.tok"
        end, entries, total = np.array([end_id], dtype="<u4").tobytes(), [], 0
        waiting: list[tuple[int | None, bytes]] = []
        held = 0  # tokens that wait for their frame
        out = None
        for batch in batches:
            for part in by_bytes(batch):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder.encode_all(part.column("text").to_pylist())):
                    waiting.append((doc_id, ids + end))
                    held += len(ids) // 4 + 1
                    if held >= FRAME_TOKENS:
                        out = out or _create(store, base, name)
                        _write_frame(out, waiting, entries)
                        total, held, waiting = total + held, 0, []
        if waiting:
            out = out or _create(store, base, name)
            total += held
            _write_frame(out, waiting, entries)
        if out:
            out.write(seek_table(entries))
            out.close()
            yield pa.RecordBatch.from_pydict({"task": pa.array([task.partitionId()], pa.int32()),
                                              "path": [posixpath.join(folder, name)],
                                              "n_tokens": pa.array([total], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), filled("text").alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(write, "task int, path string, n_tokens long"))
    before = F.sum("n_tokens").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", F.coalesce(before, F.lit(0)).alias("start"), "n_tokens")


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there; s3a is Hadoop's name for s3."""
    return fs.FileSystem.from_uri("s3://" + uri.removeprefix("s3a://") if uri.startswith("s3a://") else uri)


def _create(store: fs.FileSystem, base: str, name: str) -> pa.NativeFile:
    store.create_dir(base, recursive=True)
    return store.open_output_stream(posixpath.join(base, name), compression=None)


def _write_frame(out: pa.NativeFile, documents: list[tuple[int | None, bytes]], entries: list[bytes]) -> None:
    packed, entry = pack_frame(documents)
    out.write(packed)
    entries.append(entry)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; frames are read,
    checked and released one by one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = file_store(path)
                with store.open_input_file(name) as file:
                    for frame in read_seek_table(file):
                        documents = read_frame(file, frame)
                        lengths = np.array([len(ids) // 4 for _, ids in documents], dtype=np.int64)
                        starts = at + np.cumsum(lengths) - lengths
                        at += int(lengths.sum())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([d for d, _ in documents], pa.int64()), pa.array(starts), pa.array(lengths),
                             pa.array([zlib.crc32(ids) for _, ids in documents], pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_document(path: str, doc_id: int) -> bytes | None:
    """Ids of one document of a file, decompressing only the frames that may hold it.

    Documents are in ascending order, so a binary search reads few frames.
    """
    store, name = file_store(path)
    with store.open_input_file(name) as file:
        frames = read_seek_table(file)
        low, high = 0, len(frames)
        while low < high:
            middle = (low + high) // 2
            documents = read_frame(file, frames[middle])
            found = dict(documents)
            if doc_id in found:
                return found[doc_id]
            if documents[0][0] is not None and doc_id < documents[0][0]:
                high = middle
            else:
                low = middle + 1
    return None
