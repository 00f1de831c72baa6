"""Whole texts as Arrow and numpy arrays, in slices of bounded size.

A word is a run of characters other than ASCII white space. Texts are never
cut: a slice holds whole texts, and a text longer than the limit is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# Bytes as the n-gram models see them: lower case, and one blank for
# everything in ASCII that is not a letter.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
# The same with digits as part of words.
FOLDED_WITH_DIGITS = np.array([b if 48 <= b <= 57 else FOLDED[b] for b in range(256)], np.uint8)


class Words(NamedTuple):
    """The words of some texts: ``code[i]`` is the position in ``vocabulary``
    of the i-th word; text t owns the words ``start[t]`` to ``start[t + 1]``."""

    code: np.ndarray
    start: np.ndarray
    vocabulary: pa.Array


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` whose ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        end = np.cumsum(size, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            done = end[row - 1] if row else 0
            stop = min(row + rows, max(row + 1, int(np.searchsorted(end, done + limit, side="right"))))
            yield batch.slice(row, stop - row)
            row = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Splits each text into words; ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    real = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))]).astype(np.int64)
    words = flat.filter(real).dictionary_encode()
    return Words(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), kept[bounds.astype(np.int64)], words.dictionary)


def folded_bytes(texts: pa.Array, table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(folded bytes, raw bytes, first byte of each text and the end).

    Every text gets a blank before and after, so that n-grams see where its
    first and last words begin and end."""
    padded = pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " ").cast(pa.large_binary())
    start = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    raw = np.frombuffer(padded.buffers()[2], np.uint8)[start[0] : start[-1]] if start[-1] > start[0] else np.zeros(0, np.uint8)
    return table[raw], raw, start - start[0]


def split_runs(texts: pa.Array, table: np.ndarray = FOLDED) -> Words:
    """The runs of characters that ``table`` does not turn into blanks, in lower
    case; the vocabulary holds their bytes."""
    folded, _, start = folded_bytes(texts, table)
    kept = folded != 32
    # Every text lies between blanks, so no run touches either end.
    edges = np.flatnonzero(kept[1:] != kept[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(folded[kept])]
    words = pa.Array.from_buffers(pa.large_binary(), len(first), buffers).dictionary_encode()
    return Words(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.searchsorted(first, start), words.dictionary)


def gram_codes(folded: np.ndarray, start: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A ``bits``-bit hash of the ``size`` bytes from each byte on (``size`` up
    to 8); n-grams that would reach into the next text get the code ``1 << bits``."""
    codes = np.zeros(len(folded), np.uint64)
    for i in range(min(size, len(folded))):
        codes[: len(folded) - i] |= folded[i:].astype(np.uint64) << np.uint64(8 * i)
    codes *= np.uint64(0x9E3779B97F4A7C15)
    codes >>= np.uint64(64 - bits)
    codes = codes.astype(np.int32)
    for i in range(1, size):
        codes[np.maximum(start[1:] - i, start[:-1])[start[1:] > start[:-1]]] = 1 << bits
    return codes
