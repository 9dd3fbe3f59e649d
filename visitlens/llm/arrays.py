"""Hashes of all words of a column of texts, computed on its Arrow buffer, in bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once. A longer text comes alone, and is hashed in
# parts of this size.
SLICE_BYTES = 1 << 20
# Bytes of texts or lists that a step works on at once, a single longer row aside.
PART_BYTES = 12 << 20
BASE = 0x9E3779B97F4A7C15 | 1


def word_bytes(*gaps: tuple[int, int]) -> np.ndarray:
    """A table of the bytes that belong to words: all but the given ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in gaps:
        table[first : last + 1] = False
    return table


# Words between white space.
SPACED = word_bytes((0x20, 0x20), (0x09, 0x0D))
# Words of letters and digits, where all beyond ASCII counts as a letter.
ALPHANUMERIC = word_bytes((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
# A to Z in lower case, every byte one up so that none is zero.
FOLDED = np.array([b + 1 + 32 * (65 <= b <= 90) for b in range(256)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Gives free memory back to the system.

    Python workers wait for their next task beside the JVM. Without this they
    keep most of what their largest arrays took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def releasing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes on what a task yields and releases its memory after the last batch."""
    yield from batches
    release_memory()


def parts(batches: Iterator[pa.RecordBatch], most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts large batches into parts of equally many rows, of about `most` bytes each."""
    for batch in batches:
        rows = max(1, -(-batch.num_rows // max(1, -(-batch.nbytes // most))))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, for each place of a part."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(SLICE_BYTES + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(texts: pa.Array, inside_word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, hashes, bounds) for some rows at a time.

    The words of the i-th of these rows are hashes[bounds[i]:bounds[i + 1]],
    in order. A to Z count as lower case. Null has no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        raw, cuts = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        yield row, *_hash_slice(raw, cuts, inside_word)
        row = end


def _hash_slice(raw: np.ndarray, cuts: np.ndarray, inside_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = inside_word[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = cuts[(cuts > 0) & (cuts < len(raw))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers()
    # The sums before and after each word, and what moves it to place 0.
    before, after, back = (np.empty(len(starts), dtype=np.uint64) for _ in range(3))
    total = np.uint64(0)
    for at in range(0, len(raw), SLICE_BYTES):
        part = raw[at : at + SLICE_BYTES]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(FOLDED[part] * up[: len(part)], out=sums[1:])
        if at:
            sums = sums * np.uint64(pow(BASE, at, 1 << 64)) + total
        opened = slice(*np.searchsorted(starts, (at, at + len(part))))
        closed = slice(*np.searchsorted(ends, (at, at + len(part)), "right"))
        before[opened], after[closed] = sums[starts[opened] - at], sums[ends[closed] - at]
        back[opened] = down[starts[opened] - at] * np.uint64(pow(BASE, -at, 1 << 64))
        total = sums[-1]
    return mixed((after - before) * back), np.searchsorted(starts, cuts)
