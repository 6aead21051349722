"""Exact token ids of long texts from remembered pieces.

Byte-pair encoders never join characters across the start of a run of white
space, so a text can be cut there, and each distinct piece needs encoding only
once per Python worker.  ``PIECE`` also cuts between a Latin letter and a
following full stop or comma, which every supported split pattern does too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space by Unicode's White_Space property, as the tokenizers see it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
PIECE = re.compile(f"[{SPACE}]*[{LATIN}]+(?=[{SPACE}.,])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

# Characters of one text that are cut into pieces at a time.
SEGMENT_CHARS = 500_000
# Distinct pieces that a worker remembers (about 150 bytes each).  Later ones
# are encoded again whenever they occur; the result is the same.
REMEMBERED = 1_000_000


def segments(text: str, size: int = SEGMENT_CHARS, boundary: re.Pattern = BOUNDARY) -> Iterator[str]:
    """Cut a long text into parts of at least ``size`` characters where words begin."""
    start = 0
    while len(text) - start > size:
        cut = boundary.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class WordEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode(add_special_tokens=False)`` does."""

    boundary = BOUNDARY

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"

    def _pieces(self, text: str) -> list[str]:
        # A tokenizer that lower-cases anyway meets fewer distinct pieces in
        # lower case; special tokens start with "<|" and are case-sensitive.
        if self.folds_case and "<|" not in text:
            text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        return PIECE.findall(text)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        for row, text in enumerate(texts):
            if len(text) > SEGMENT_CHARS:
                found[row] = [b"".join(self._look_up([self._pieces(part)])[0]) for part in segments(text, boundary=self.boundary)]
        short = [row for row, text in enumerate(texts) if len(text) <= SEGMENT_CHARS]
        for row, ids in zip(short, self._look_up([self._pieces(texts[row]) for row in short])):
            found[row] = ids
        return [b"".join(ids) for ids in found]

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _look_up(self, pieces: list[list[str]]) -> list[list[bytes]]:
        known = self.known
        new = list({p for text in pieces for p in text if p not in known})
        if new:
            fresh = {p: np.array(ids, dtype="<u4").tobytes() for p, ids in zip(new, self._encode(new))}
            if len(known) + len(fresh) <= self.remembered:
                known.update(fresh)
            else:
                return [[known[p] if p in known else fresh[p] for p in text] for text in pieces]
        return [list(map(known.__getitem__, text)) for text in pieces]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the worker."""
    return WordEncoder(path)
