"""Quality rules on how much a text repeats itself.

All suffixes of a text's word sequence are sorted by prefix doubling, for
many texts at a time. Neighbours in that order share the longest common
prefixes, whose intervals are the maximal repeated substrings. Their spans
are united; a text goes when they cover too much of it, or when one of them
is too long. Simple counts (characters in words, symbols, repeated lines,
repeated five-word windows) are returned beside that verdict.

An empty or null text has no words, fails the shortest length and goes. A
text can be as long as memory for some 100 bytes a word allows; texts are
dealt with in slices of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bibliolake.llm.text import Words, slices, split_words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """What a text may have at most, but for ``min_words``.

    A repeat counts from ``min_repeat`` words on. Its words also lie in repeated
    windows, so ``repeated_fraction`` only tells below ``window_percent``."""

    min_words: int = 10
    window_percent: int = 20
    min_repeat: int = 10
    repeated_fraction: float = 0.1
    longest_repeat: int = 50


MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("repeated_fraction", T.DoubleType()), T.StructField("longest_repeat", T.LongType())]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
)


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, how many words from it on occur again in the same text.

    ``rank`` orders suffixes by their first 1, 2, 4, ... words; equal ranks
    share that many words. Only suffixes that still share a rank are sorted
    again. The common prefix of two neighbours is then put together from the
    powers of two, the largest first.
    """
    n = len(words.code)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(words.start) - 1), np.diff(words.start))
    end = words.start[1:][text]
    order = np.argsort(text * len(words.vocabulary) + words.code, kind="stable")
    key = (text * len(words.vocabulary) + words.code)[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, width = [rank.copy()], 1
    while True:
        tied = ~(first & np.concatenate([first[1:], [True]]))
        spots = np.flatnonzero(tied)
        if not len(spots):
            break
        suffix = order[spots]
        after = np.where(suffix + width < end[suffix], rank[np.minimum(suffix + width, n - 1)] + 1, 0)
        again = np.lexsort((after, rank[suffix]))
        suffix, after = suffix[again], after[again]
        order[spots] = suffix
        first[spots[1:]] |= (rank[suffix[1:]] != rank[suffix[:-1]]) | (after[1:] != after[:-1])
        rank = rank.copy()
        starts = np.maximum.accumulate(np.where(first[spots], spots, 0))
        rank[suffix] = starts
        levels.append(rank)
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    for level in range(len(levels) - 1, -1, -1):
        a, b = left[live] + common[live], right[live] + common[live]
        inside = (a < end[left[live]]) & (b < end[right[live]])
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
        common[live[inside & (levels[level][a] == levels[level][b])]] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(length: np.ndarray, least: int, start: np.ndarray) -> np.ndarray:
    """Words of each text inside the united spans of repeats of at least ``least`` words."""
    at = np.flatnonzero(length >= least)
    edges = np.zeros(len(length) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length[at], -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return inside[start[1:]] - inside[start[:-1]]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measured(texts: pa.Array, limits: Limits) -> list[pa.Array]:
    """The columns of ``MEASURES`` for some texts."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    n_words = np.diff(words.start)
    length = repeat_lengths(words)
    windows = covered(np.where(length >= WINDOW, WINDOW, 0), WINDOW, words.start)
    fraction = covered(length, limits.min_repeat, words.start) / np.maximum(n_words, 1)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, np.repeat(np.arange(len(texts)), n_words), length)
    chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    count = lambda marks: sum(pc.count_substring(texts, mark).to_numpy(zero_copy_only=False).astype(np.int64) for mark in marks)
    failed = (n_words < limits.min_words) | (100 * windows > limits.window_percent * n_words)
    kept = ~failed & (fraction <= limits.repeated_fraction) & (top <= limits.longest_repeat)
    lines = np.array([repeated_lines(text) for text in texts.to_pylist()], np.int64)
    columns = [n_words, chars - count(BLANKS), count(SYMBOLS), lines, windows, fraction, top, failed, kept]
    return [pa.array(column) for column in columns]


def repetition_measures(docs: DataFrame, key: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """``key`` and the columns of ``MEASURES``, one row for each row of ``docs``."""
    schema = T.StructType([docs.schema[key], *MEASURES.fields])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([batch.column(key), *measured(batch.column(text), limits)], names=schema.names)

    return docs.select(key, text).mapInArrow(measure, schema)


def drop_repetitive(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(measured(batch.column(text), limits)[-1])

    return docs.mapInArrow(keep, docs.schema)
