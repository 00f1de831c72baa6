"""A vocabulary as minimal acyclic transducers.

A transducer reads a term byte by byte and gives its ordinal, the number of
terms that come before it in binary order. Terms share the states of their
common beginnings and endings, so a vocabulary takes far less room than its
text, and ordinals can stand for terms wherever these are counted or sorted.

A vocabulary of any size is kept in parts of about ``TERMS_PER_PART`` terms
that follow one another in order. Parts lie in files of a shared folder, and
a worker holds a few of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bibliolake.llm.files import load_arrays, save_arrays, shared_folder

TERMS_PER_PART = 250_000
PARTS_IN_MEMORY = 8


class Transducer(NamedTuple):
    """``steps`` holds ``state << 8 | byte`` in order; the step at the same place
    leads to ``target`` and passes over ``skipped`` terms. The last state is the first."""

    steps: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    final: np.ndarray


def build(terms: Sequence[bytes]) -> Transducer:
    """The minimal transducer of distinct ``terms`` in binary order.

    States off the path of the newest term get no further steps, so each is
    replaced by an equal earlier one, if there is any."""
    known: dict[tuple, int] = {}
    path: list[tuple[list, list]] = [([False], [])]
    before = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            (final,), steps = path.pop()
            path[-1][1].append((before[len(path) - 1], known.setdefault((final, tuple(steps)), len(known))))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
        settle(shared)
        path += [([False], []) for _ in term[shared:]]
        path[-1][0][0] = True
        before = term
    settle(0)
    states = [*known, (path[0][0][0], tuple(path[0][1]))]
    size, rows = [], []
    for state, (final, steps) in enumerate(states):
        passed = int(final)
        for byte, target in steps:
            rows.append((state << 8 | byte, target, passed))
            passed += size[target]
        size.append(passed)
    table = np.array(rows, np.int64).reshape(-1, 3).T
    return Transducer(*table, np.array([final for final, _ in states]))


def ordinals(fst: Transducer, words: pa.Array) -> np.ndarray:
    """Each word's ordinal, -1 for words that are no terms. All words advance together."""
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    at, end = bounds[:-1].copy(), bounds[1:]
    state, passed, found = np.full(len(at), len(fst.final) - 1), np.zeros(len(at), np.int64), np.full(len(at), -1)
    live = np.arange(len(at))
    while len(live):
        over = at[live] == end[live]
        ended = live[over]
        found[ended] = np.where(fst.final[state[ended]], passed[ended], -1)
        live = live[~over]
        wanted = state[live] << 8 | text[at[live]]
        step = np.searchsorted(fst.steps, wanted)
        # No step has the number -1.
        there = np.append(fst.steps, -1)[step] == wanted
        live, step = live[there], step[there]
        passed[live] += fst.skipped[step]
        state[live] = fst.target[step]
        at[live] += 1
    return found


def spell(fst: Transducer, ordinal: int) -> bytes:
    """The term with this ordinal."""
    state, term = len(fst.final) - 1, bytearray()
    while ordinal or not fst.final[state]:
        first, last = np.searchsorted(fst.steps, [state << 8, state + 1 << 8])
        step = first + np.searchsorted(fst.skipped[first:last], ordinal, side="right") - 1
        term.append(fst.steps[step] & 255)
        ordinal -= fst.skipped[step]
        state = fst.target[step]
    return bytes(term)


class Part(NamedTuple):
    """``size`` terms of ``group`` from ``first`` on; ``before`` counts the group's terms in earlier parts."""

    group: str
    first: bytes
    size: int
    file: str
    before: int


class Vocabulary(NamedTuple):
    """The terms of each group, in parts."""

    folder: str
    parts: dict[str, list[Part]]

    def size(self, group: str) -> int:
        return sum(part.size for part in self.parts.get(group, []))

    def find(self, group: str, words: pa.Array) -> np.ndarray:
        """The ordinal of each word among all terms of ``group``; -1 for others."""
        parts, found = self.parts.get(group, []), np.full(len(words), -1)
        firsts = np.array([part.first for part in parts], object)
        owner = np.zeros(len(words), np.int64) if len(parts) < 2 else np.searchsorted(firsts, np.array(words.to_pylist(), object), "right") - 1
        for i, part in enumerate(parts):
            own = np.flatnonzero(owner == i)
            if len(own):
                local = ordinals(transducer(self.folder, part.file), words.take(pa.array(own)))
                found[own] = np.where(local < 0, -1, local + part.before)
        return found

    def term(self, group: str, ordinal: int) -> str:
        part = next(part for part in reversed(self.parts[group]) if part.before <= ordinal)
        return spell(transducer(self.folder, part.file), ordinal - part.before).decode()


@lru_cache(maxsize=PARTS_IN_MEMORY)
def transducer(folder: str, file: str) -> Transducer:
    return Transducer(**load_arrays(folder, file))


def save_vocabulary(terms: DataFrame, terms_per_part: int = TERMS_PER_PART) -> Vocabulary:
    """Builds the transducers of ``terms``, distinct rows of ``group`` and ``term``.

    ``terms`` is read twice; pass a stored table. Only a row for each part
    reaches the driver."""
    folder = shared_folder(terms.sparkSession, "vocabulary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([("group", pa.string()), ("term", pa.string())]))
        groups = table["group"].to_numpy()
        edges = [0, *np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)] if len(groups) else []
        for begin, end in zip(edges, edges[1:]):
            own = [term.encode() for term in table["term"][begin:end].to_pylist()]
            file = save_arrays(folder, **build(own)._asdict())
            yield pa.RecordBatch.from_pydict({"group": [groups[begin]], "first": [own[0]], "size": [len(own)], "file": [file]})

    count = terms.count()
    ordered = terms.select("group", "term").repartitionByRange(count // terms_per_part + 1, "group", "term")
    rows = ordered.sortWithinPartitions("group", "term").mapInArrow(write, "`group` string, first binary, size bigint, file string").collect()
    parts: dict[str, list[Part]] = {}
    for group, first, size, file in sorted((row.group, bytes(row.first), row.size, row.file) for row in rows):
        own = parts.setdefault(group, [])
        own.append(Part(group, first, size, file, own[-1].before + own[-1].size if own else 0))
    return Vocabulary(folder, parts)
