"""Packs tokenized documents into sequences of a fixed length.

A document's token ids, closed by an end id, are cut into pieces of at most
one sequence. Only the histogram of piece lengths decides how pieces share
sequences: lengths are placed from the longest to the shortest, all pieces of
a length at once, into the patterns with the least content, or into new ones.
Patterns and their counts are then joined back to the pieces by rank within
their length. The histogram has at most one entry for each length, however
many documents there are.

A null or empty text is one piece that holds the end id alone.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.llm.ranks import number_within
from bibliolake.llm.text import slices, split_words
from bibliolake.session import stored

SEQUENCE = 4096
END_ID = 2
# Words whose ids a worker remembers; above, it starts again.
KNOWN_WORDS = 500_000
WORDS_AT_ONCE = 10_000
SLICE_BYTES = 4 << 20
# Punctuation that often ends a word.
MARKS = [",", "."]

PIECE = [
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
]


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins characters across
    white space: every word is encoded once and looked up afterwards."""

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        """Keeps the two marks alone, as the first words."""
        self.known = pa.array([], pa.string())
        self.flat, self.end = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.learn(pa.array(MARKS))

    def learn(self, words: pa.Array) -> None:
        """Encodes ``words`` a few at a time, as an encoding takes far more room than its ids."""
        flat, sizes = [self.flat], []
        for begin in range(0, len(words), WORDS_AT_ONCE):
            coded = self.tokenizer.encode_batch_fast(words.slice(begin, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)
            ids = [x.ids for x in coded]
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            sizes += map(len, ids)
        self.known = pa.concat_arrays([self.known, words])
        self.flat = np.concatenate(flat)
        self.end = np.concatenate([self.end, self.end[-1] + np.cumsum(sizes, dtype=np.int64)])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, first id of each text and the end).

        The tokenizer folds case and sets punctuation apart from letters, so
        "The," is looked up as "the" and ",". Special tokens are left whole.
        """
        words = split_words(texts)
        vocabulary = pc.if_else(pc.match_substring(words.vocabulary, "<|"), words.vocabulary, pc.ascii_lower(words.vocabulary))
        # Each word is its stem and, where there is one, its mark.
        stem = pc.utf8_slice_codeunits(vocabulary, 0, -1)
        mark = pc.index_in(pc.utf8_slice_codeunits(vocabulary, -1), pa.array(MARKS))
        # The small form of this letter is a letter and an accent.
        parted = pc.and_(pc.and_(pc.is_valid(mark), pc.utf8_is_alpha(stem)), pc.invert(pc.match_substring(stem, "\u0130")))
        stems = pc.if_else(parted, stem, vocabulary).dictionary_encode()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place = pc.index_in(stems.dictionary, self.known)
        new = stems.dictionary.filter(pc.is_null(place))
        place = place.to_numpy(zero_copy_only=False)
        place = np.where(np.isnan(place), len(self.known) + np.cumsum(np.isnan(place)) - 1, place).astype(np.int64)
        self.learn(new)
        entry = np.stack([place[stems.indices.to_numpy()], pc.if_else(parted, mark, -1).to_numpy(zero_copy_only=False)], 1).ravel()
        own, end = gathered(self.flat, self.end[entry], np.where(entry < 0, 0, self.end[entry + 1] - self.end[entry]))
        end = end[::2]
        ids, upto = gathered(own, end[words.code], np.diff(end)[words.code])
        return ids, upto[words.start]


def gathered(flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` one after the other, and where each begins."""
    upto = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(begin - upto[:-1], size)
    at += np.arange(upto[-1])
    return flat[at], upto


@cache
def encoder_of(path: str) -> WordEncoder:
    """One encoder for each worker process, which keeps what it has learnt."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``key``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``
    and, if asked for, the ``ids`` themselves. ``tokenizer`` is a file that
    every executor can read."""
    fields = [docs.schema[key], *PIECE] + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    schema = T.StructType(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in slices(batches, text, SLICE_BYTES):
            ids, begin = encoder.ids(batch.column(text))
            rows, pieces, columns = [], [], []
            for row in range(batch.num_rows):
                own = np.append(ids[begin[row] : begin[row + 1]], np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(own), SEQUENCE):
                    piece = own[start : start + SEQUENCE]
                    rows.append(row)
                    pieces.append(piece)
                    columns.append((start, len(piece), zlib.crc32(piece), len(own)))
            arrays = [batch.column(key).take(pa.array(rows, pa.int64())), *[pa.array(c, pa.int64()) for c in zip(*columns)]]
            if with_ids:
                arrays.append(pa.array([piece.astype(np.int32) for piece in pieces], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


class Share(NamedTuple):
    """Ranks ``rank`` to ``rank + count - 1`` of the pieces of one length go to
    the sequences from ``sequence`` on, each at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def pack_lengths(histogram: dict[int, int], room: int = SEQUENCE) -> list[Share]:
    """Places ``histogram[length]`` pieces of each length, longest first.

    The heap holds runs of sequences with equal content as (tokens in each,
    first sequence, number). A run of which only a part takes pieces is
    divided. Where no run has room, as many empty sequences are added as the
    pieces fill.
    """
    shares, heap, sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if not heap or heap[0][0] + length > room:
                added = -(-left // (room // length))
                heapq.heappush(heap, (0, sequences, added))
                sequences += added
            used, first, number = heapq.heappop(heap)
            count = min(left, number)
            if count < number:
                heapq.heappush(heap, (used, first + count, number - count))
            heapq.heappush(heap, (used + length, first, count))
            shares.append(Share(length, rank, count, first, used))
            rank, left = rank + count, left - count
    return shares


def pack(pieces: DataFrame, key: str = "doc_id", room: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    ``pieces`` has ``key``, ``start`` and ``length`` (at most ``room``) and is
    read more than once; pass a stored one."""
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = sorted(pack_lengths(histogram, room))
    ranked = number_within(pieces, "length", [key, "start", "ids_crc32"], "_rank")
    table, kept = np.array(shares, np.int64).reshape(-1, 5), pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    # A piece belongs to the last share of its length that starts at or before its rank.
    firsts = table[:, 0] << 44 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            own = table[np.searchsorted(firsts, length << 44 | rank, side="right") - 1]
            placed = [pa.array(own[:, 3] + rank - own[:, 1]), pa.array(own[:, 4])]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + placed, names=schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenizes, cuts and packs whole documents; one row for each piece."""
    return pack(stored(token_pieces(docs, tokenizer, key, text)), key)


def fill_sequences(packed: DataFrame, room: int = SEQUENCE, padding: int = 0) -> DataFrame:
    """``sequence_id`` and ``ids``: the sequences themselves, from packed pieces with ``ids``.

    Sequences are padded to ``room``, except those whose length is a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
    short = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(room - F.size("ids"))
    return ids.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(padding), short)).alias("ids"))
