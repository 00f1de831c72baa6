"""An n-gram language model in compact, memory-mapped tries.

Training counts words, then word sequences, in Spark. The sequences are dealt
over shards by their first two words; each shard becomes a trie in a folder
that all executors share. Scoring tasks map those files into memory and so
read only the pages they need.

A level of a trie holds the last words of all sequences of one length, sorted
below their context, with a quantised probability. Where a context's words
begin is a monotone sequence, kept in Elias-Fano form. A word is found by a
successor search within its context's range. Contexts above the shard's first
level are positions in the level before.

Smoothing is that of a Dirichlet prior: the counts after a context are
extended by ``PRIOR`` imaginary ones that follow the shorter context, down to
single words with half a count more each. Probabilities over all words and
one unknown word sum to 1, but for the rounding of the quantised parts.

Words are lower-cased in A-Z. Each text is followed by an end, which counts
as a word; a null or empty text is that end alone.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.llm.text import slices, split_words
from bibliolake.session import scratch_path, stored

PRIOR = 10.0
# A line break is never part of a word, so its hash is free for the end of a text.
END_HASH = np.int64(np.uint64(xxhash.xxh64_intdigest(b"\n")).astype(np.int64))
NO_WORD = np.uint32(0xFFFFFFFF)
WORDS_PER_FILE, TOKENS_PER_SHARD = 2_000_000, 4_000_000
# Files that a worker maps at a time; systems usually allow some 65,000 mappings.
MAPPED_FILES = 1 << 15
# Steps of the quantised base-10 logarithms, which reach down to -8.
STEPS_PER_DECADE = 255 / 8


class Model(NamedTuple):
    """What scoring needs to know besides the files in ``folder``."""

    folder: str
    order: int
    firsts: list[int]
    sizes: list[int]
    shards: int
    tokens: int


# Files in the shared folder.


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Writes ``array`` under a name of its own first, so that a task that runs
    twice never leaves half a file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    passing = f"{path}/{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        np.save(out, array)
    store.move(passing, f"{path}/{name}.npy")


@lru_cache(maxsize=MAPPED_FILES)
def load(folder: str, name: str) -> np.ndarray:
    """A memory-mapped array; from a store without local paths, of a copy whose
    space is freed with the array. No file stays open, however many are mapped."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}.npy"
    if isinstance(store, fs.LocalFileSystem):
        return mapped(path)
    with tempfile.TemporaryDirectory() as passing:
        copy = os.path.join(passing, "array.npy")
        fs.copy_files(path, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        return mapped(copy)


def mapped(path: str) -> np.ndarray:
    """The one-dimensional array in an ``npy`` file. Arrow's mapping outlives the
    open file, which numpy's does not."""
    with pa.memory_map(path) as source:
        content = source.read_buffer()
    header = pa.BufferReader(content)
    np.lib.format.read_magic(header)
    _, _, dtype = np.lib.format.read_array_header_1_0(header)
    return np.frombuffer(content, dtype, offset=header.tell())


# Elias-Fano sequences and successor search.


def save_monotone(folder: str, name: str, values: np.ndarray) -> None:
    """The low byte of each value as it is, the rest in unary: value i sets bit
    ``(value >> 8) + i``. ``ranks`` counts the bits before each 64-bit word."""
    places = (values >> 8) + np.arange(len(values))
    bits = np.zeros((int(places[-1]) // 64 + 1) * 64, np.uint8)
    bits[places] = 1
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    save(folder, f"{name}-low", (values & 255).astype(np.uint8))
    save(folder, f"{name}-high", high)
    save(folder, f"{name}-ranks", np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]]).astype(np.uint32))


def monotone_at(folder: str, name: str, i: np.ndarray) -> np.ndarray:
    """The values at the positions ``i``."""
    low, high, ranks = (load(folder, f"{name}-{part}") for part in ("low", "high", "ranks"))
    word = np.searchsorted(ranks, i.astype(np.uint32), side="right") - 1
    left, bits, place = i - ranks[word], high[word], word * 64
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
        further = left >= below
        left = left - below * further
        place = place + width * further
        bits = np.where(further, bits >> np.uint64(width), bits)
    return (place - i << 8) + low[i]


def successor(words: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each range of the sorted ``words``, the first position with at least ``wanted``."""
    low, high = begin.copy(), end.copy()
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) >> 1
        less = words[middle] < wanted[live]
        low[live[less]] = middle[less] + 1
        high[live[~less]] = middle[~less]
        live = live[low[live] < high[live]]
    return low


def quantised(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(np.maximum(share, 1e-9)) * STEPS_PER_DECADE), 255).astype(np.uint8)


SHARES = 10 ** (-np.arange(256) / STEPS_PER_DECADE)


# Words.


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each distinct word and the end, entry of each token, first token
    of each text and the end of the last)."""
    words = split_words(texts, lower=True)
    distinct = [xxhash.xxh64_intdigest(word) for word in words.vocabulary.cast(pa.binary()).to_pylist()]
    hashes = np.append(np.array(distinct, np.uint64).view(np.int64), END_HASH)
    return hashes, np.insert(words.code, words.start[1:], len(distinct)), words.start + np.arange(len(words.start))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``hash`` and ``n`` of every word in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, entry, _ = hashed_words(batch.column(text))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(entry, minlength=len(hashes)))], names=["hash", "n"])

    return docs.select(text).mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 0")


def save_words(counts: DataFrame, folder: str) -> tuple[list[int], list[int]]:
    """Writes the words in order of their hash to some files, and returns the
    first hash and the size of each. A word's number is its place in them."""
    parts = counts.count() // WORDS_PER_FILE + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(batch.num_rows for batch in held):
            table = pa.Table.from_batches(held)
            hashes = table["hash"].to_numpy()
            save(folder, f"words{hashes[0]}", hashes)
            save(folder, f"counts{hashes[0]}", table["n"].to_numpy())
            yield pa.RecordBatch.from_pydict({"first": hashes[:1], "size": np.array([len(hashes)])})

    files = counts.repartitionByRange(parts, "hash").sortWithinPartitions("hash").mapInArrow(write, "first bigint, size bigint")
    rows = sorted((row["first"], row["size"]) for row in files.collect())
    if sum(size for _, size in rows) >= NO_WORD:
        raise OverflowError(f"word numbers have 32 bits, so a model holds fewer than {NO_WORD} distinct words")
    return [first for first, _ in rows], [size for _, size in rows]


def find_words(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, count) of each word; ``NO_WORD`` and 0 for unknown ones."""
    number, count = np.full(len(hashes), NO_WORD), np.zeros(len(hashes), np.int64)
    # In order, searches that follow each other read the same pages.
    order = np.argsort(hashes)
    edges = [*np.searchsorted(hashes, model.firsts, sorter=order), len(hashes)]
    for i, (first, shift) in enumerate(zip(model.firsts, np.cumsum([0, *model.sizes]))):
        own = order[edges[i] : edges[i + 1]]
        words = load(model.folder, f"words{first}")
        at = np.minimum(np.searchsorted(words, hashes[own]), len(words) - 1)
        known = words[at] == hashes[own]
        number[own[known]] = at[known] + shift
        count[own[known]] = load(model.folder, f"counts{first}")[at[known]]
    return number, count


# Word sequences.


def shard_of(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    mixed = (first.astype(np.uint64) << np.uint64(32) | second) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def sequences(numbers: np.ndarray, start: np.ndarray, order: int) -> np.ndarray:
    """``order`` rows: the words from each token on; ``NO_WORD`` after a text's end."""
    end = np.repeat(start[1:], np.diff(start))
    at = np.arange(len(numbers))
    return np.stack([np.where(at + i < end, numbers[np.minimum(at + i, len(numbers) - 1)], NO_WORD) for i in range(order)])


def column_order(rows: np.ndarray) -> np.ndarray:
    """The order that sorts the columns of ``rows``."""
    # Two words at a time are one number, so there is less to sort by.
    pairs = [a.astype(np.uint64) << np.uint64(32) | b for a, b in zip(rows[::2], rows[1::2])]
    keys = pairs + [rows[-1]] * (len(rows) % 2)
    return np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct columns of ``rows`` and their total counts."""
    order = column_order(rows)
    rows, counts = rows[:, order], counts[order]
    new = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)])
    return rows[:, new], np.add.reduceat(counts, np.flatnonzero(new))


def count_sequences(docs: DataFrame, text: str, model: Model) -> DataFrame:
    """``shard`` and ``rows``: sorted sequences with their counts as bytes, a
    column of 32-bit numbers after the other."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, entry, start = hashed_words(batch.column(text))
            rows = sequences(find_words(model, hashes)[0][entry], start, model.order)
            rows = rows[:, rows[1] != NO_WORD]
            if not rows.shape[1]:
                continue
            rows, counts = summed(rows, np.ones(rows.shape[1], np.int64))
            shard = shard_of(rows[0], rows[1], model.shards)
            table = np.concatenate([rows, counts[None].astype(np.uint32)])[:, np.argsort(shard, kind="stable")]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=model.shards))])
            filled = np.flatnonzero(np.diff(bounds))
            blobs = [np.ascontiguousarray(table[:, bounds[s] : bounds[s + 1]]).tobytes() for s in filled]
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(blobs, pa.binary())], names=["shard", "rows"])

    return docs.select(text).mapInArrow(count, "shard bigint, rows binary")


def joined_counts(blobs: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct sequences of several ``rows`` and their total counts."""
    joined = np.concatenate([np.frombuffer(blob.as_buffer(), np.uint32).reshape(order + 1, -1) for blob in blobs], axis=1)
    return summed(joined[:order], joined[order].astype(np.int64))


def save_trie(model: Model, shard: int, rows: np.ndarray, counts: np.ndarray) -> None:
    """Writes a shard's levels. Level 1 lists first words; level k > 1 has the
    k-th words, where each context's words begin, and quantised shares."""
    name = lambda level, part: f"shard{shard}-{level}-{part}"
    new = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
    node = np.cumsum(new) - 1
    roots = rows[0, new]
    save(model.folder, name(1, "words"), roots)
    total = word_counts(model, roots)
    for level in range(2, model.order + 1):
        real = rows[level - 1] != NO_WORD
        rows, counts, node, new = rows[:, real], counts[real], node[real], new[real]
        # What follows a sequence that was cut off still has that sequence's context.
        first = np.concatenate([[True], (node[1:] != node[:-1]) | (rows[level - 1, 1:] != rows[level - 1, :-1])])[: len(node)]
        own = np.add.reduceat(counts, np.flatnonzero(first)) if len(node) else counts
        parent = node[first]
        save(model.folder, name(level, "words"), rows[level - 1, first])
        save(model.folder, name(level, "shares"), quantised(own / (total[parent] + PRIOR)))
        save_monotone(model.folder, name(level, "begins"), np.searchsorted(parent, np.arange(len(total) + 1)))
        node = np.cumsum(first) - 1
        if level < model.order:
            follows = rows[level] != NO_WORD
            total = np.bincount(node[follows], counts[follows], int(first.sum()))
            save(model.folder, name(level, "rests"), quantised(PRIOR / (total + PRIOR)))


def word_counts(model: Model, numbers: np.ndarray) -> np.ndarray:
    """How often the words with these numbers occur."""
    shifts = np.cumsum([0, *model.sizes])
    file, counts = np.searchsorted(shifts, numbers, side="right") - 1, np.zeros(len(numbers), np.int64)
    for i, first in enumerate(model.firsts):
        counts[file == i] = load(model.folder, f"counts{first}")[numbers[file == i] - shifts[i]]
    return counts


def train(docs: DataFrame, order: int = 2, text: str = "text") -> Model:
    """Counts all of ``docs`` and writes the model to the shared checkpoint folder."""
    folder = scratch_path(docs.sparkSession, "ngrams")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    counts = stored(count_words(docs, text))
    tokens = counts.agg(F.sum("n")).first()[0] or 0
    model = Model(folder, order, *save_words(counts, folder), tokens // TOKENS_PER_SHARD + 1, tokens)

    def build(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        save_trie(model, shard, *joined_counts(table["rows"], order))
        return pa.table({"shard": [shard]})

    built = count_sequences(docs, text, model).groupBy("shard").applyInArrow(build, "shard bigint").collect()
    return model._replace(shards=model.shards if built else 0)


def sequence_shares(model: Model, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token and each length k from 2 on: the share of its context's
    counts that its sequence has, and the share left to the shorter context.

    ``rows`` are the sequences from each token on, ``counts`` the tokens' counts."""
    n = rows.shape[1]
    share, rest = np.zeros((model.order + 1, n + model.order)), np.ones((model.order + 1, n + model.order))
    whole = np.flatnonzero(rows[1] != NO_WORD) if model.shards else np.zeros(0, np.int64)
    inside = np.flatnonzero(rows[0] != NO_WORD)
    rest[2, inside + 1] = PRIOR / (counts[inside] + PRIOR)
    whole = whole[rows[0, whole] != NO_WORD]
    shard = shard_of(rows[0, whole], rows[1, whole], max(model.shards, 1))
    whole = whole[np.argsort(shard.astype(np.uint64) << np.uint64(32) | rows[0, whole])]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=model.shards))])
    for s in np.flatnonzero(np.diff(bounds)):
        name = lambda level, part: f"shard{s}-{level}-{part}"
        at = whole[bounds[s] : bounds[s + 1]]
        if not has(model.folder, name(1, "words")):
            continue
        roots = load(model.folder, name(1, "words"))
        node = np.minimum(np.searchsorted(roots, rows[0, at]), len(roots) - 1)
        found = roots[node] == rows[0, at]
        for level in range(2, model.order + 1):
            at, node = at[found], node[found]
            if level > 2:
                rest[level, at + level - 1] = SHARES[load(model.folder, name(level - 1, "rests"))[node]]
            words = load(model.folder, name(level, "words"))
            if not len(at) or not len(words):
                break
            begin, end = (monotone_at(model.folder, name(level, "begins"), node + i) for i in (0, 1))
            wanted = rows[level - 1, at]
            node = np.minimum(successor(words, begin, end, wanted), len(words) - 1)
            found = (words[node] == wanted) & (node < end) & (node >= begin)
            share[level, at[found] + level - 1] = SHARES[load(model.folder, name(level, "shares"))[node[found]]]
    return share[:, :n], rest[:, :n]


@cache
def has(folder: str, name: str) -> bool:
    """Whether a shard was written; one without any sequence was not."""
    store, path = fs.FileSystem.from_uri(folder)
    return store.get_file_info(f"{path}/{name}.npy").type == fs.FileType.File


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``base_score`` (single words alone)
    and ``score``, both base-10 logarithms of the text's probability."""
    fields = [T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known")]
    fields += [T.StructField(name, T.DoubleType()) for name in ("base_score", "score")]
    schema = T.StructType([docs.schema[key], *fields])
    room = model.tokens + 0.5 * (sum(model.sizes) + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, entry, start = hashed_words(batch.column(text))
            number, count = (x[entry] for x in find_words(model, hashes))
            base = (count + 0.5) / room
            share, rest = sequence_shares(model, sequences(number, start, model.order), count)
            chance = base
            first = np.repeat(start[:-1], np.diff(start))
            for level in range(2, model.order + 1):
                inside = np.arange(len(entry)) - first >= level - 1
                chance = np.where(inside, share[level] + rest[level] * chance, chance)
            sums = [np.add.reduceat(x, start[:-1]) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(chance))]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.diff(start)), *map(pa.array, sums)], names=schema.names)

    return docs.select(key, text).mapInArrow(rate, schema)
