"""Texts of an Arrow batch as numpy arrays: bytes, words and 64-bit hashes of any span.

All functions work on many texts at once. Texts are joined with a line break after each, so no
word spans two texts and no text is without bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

UPPER = np.arange(65, 91)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[UPPER] += 32

#: Bytes of words that stand between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def small_pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds ``most`` bytes of text at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch, text: str) -> list[bytes]:
    """The texts as UTF-8, null as empty."""
    column = batch.column(batch.schema.get_field_index(text))
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def _power(which: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2**64."""
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        factors = np.full(max(n, PIECE_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        _powers[which] = np.multiply.accumulate(factors)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Texts:
    """Joined texts with prefix hashes, so that any span's hash takes constant time."""

    def __init__(self, texts: list[bytes], lower: bool = True):
        self.n = len(texts)
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        self.starts = self.ends - [len(t) + 1 for t in texts]
        self._prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power("up", len(self.data)), out=self._prefix[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal bytes give equal hashes in every batch."""
        raw = (self._prefix[ends] - self._prefix[starts]) * _power("down", len(self.data) + 1)[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every maximal run of word bytes."""
        edge = np.diff(word_bytes[self.data].view(np.int8), prepend=np.int8(0))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        return starts, ends, np.searchsorted(self.ends, starts, "right")
