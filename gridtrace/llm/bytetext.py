"""Vectorised byte work on Arrow text columns: documents in blocks, token spans and span hashes.

A block holds whole documents, their UTF-8 bytes laid end to end.  Span hashes
are 64-bit polynomial hashes from prefix sums, so hashing every word or window
of a block costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # arrays of eight bytes per text byte stay in a few megabytes
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One fixed random code per byte value.
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# The same with A-Z coded like a-z.
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = [np.full(size, value, np.uint64) for value in (_BASE, pow(_BASE, -1, 1 << 64))]
    for powers in steps:
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
    return steps[0], steps[1]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of byte codes, starting with 0."""
    up, _ = _powers(1 << max(18, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal bytes give equal hashes anywhere in any block."""
    _, down = _powers(1 << max(18, int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class TextBlock:
    """Whole documents of one batch: rows ``first .. first + len(offsets) - 1``."""

    first: int
    data: np.ndarray      # UTF-8 bytes
    offsets: np.ndarray   # where each document starts, and the end of the last

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes where ``inside`` holds: starts, ends, and how many runs come before each document."""
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        # A run never crosses from one document into the next.
        edges = self.offsets[1:-1]
        first = inside & ~before[:-1]
        first[edges[edges < len(inside)]] |= inside[edges[edges < len(inside)]]
        last = before.copy()
        last[:-1] &= ~inside
        last[edges] |= before[edges]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        return starts, ends, np.searchsorted(starts, self.offsets)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole documents; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield TextBlock(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def word_hashes(block: TextBlock, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the block's words in order, and the number of words before each document."""
    starts, ends, counts = block.spans(_WORD[block.data])
    sums = prefix_sums((LOWER_CODES if lower else CODES)[block.data])
    return span_hashes(sums, starts, ends), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a document, and the number before each document.

    A document with fewer words (but any) has one: its whole sequence.
    """
    n = np.diff(counts)
    own = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    before = np.r_[0, np.cumsum(own)]
    # Position of each shingle's first word.
    first = np.arange(before[-1]) - np.repeat(before[:-1] - counts[:-1], own)
    length = np.repeat(np.minimum(n, size), own)
    total = length.astype(np.uint64)
    for i in range(size):
        word = words[np.minimum(first + i, len(words) - 1)] if len(words) else words
        total = np.where(i < length, mix(total * np.uint64(_BASE) + word), total)
    return total, before
