"""Licences that documents name or quote.

All notices and phrases become one generalised suffix automaton over words.
A text is read through it once: for every word it yields the longest stretch
up to there that stands in some notice. Long stretches are chained where they
follow one another in both the text and a notice, so a quoted notice is found
with words changed, left out or inserted. Where notices overlap in a text,
the one that is covered best wins.

Words are runs of letters and digits in lower case. A null or empty text has
none.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bibliolake.llm.text import FOLDED_WITH_DIGITS, slices, split_runs

# Phrases of two words or more that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices by licence.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd-2-clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
                     "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
                     "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
                     "distribution."),
    ("bsd-3-clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
                     "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
                     "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
                     "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    *[(f"cc-{kind}", f"Licensed under CC {kind} 4.0.") for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")],
]

# Stretches of at least so many words are chained, over at most GAP words of text between them.
LEAST_MATCH, GAP = 4, 20
# A notice counts as quoted if a chain covers this share of its words.
COVERED = 0.7
# How sure a bare phrase makes of a licence.
PHRASE_SCORE = 0.5


class Automaton(NamedTuple):
    """States of the suffix automaton of some word sequences. ``ends[s]`` lists
    where the words of state s end: (sequence, place of the last word)."""

    words: pa.Array
    pairs: np.ndarray
    steps: list[dict[int, int]]
    link: list[int]
    length: list[int]
    ends: list[set[tuple[int, int]]]
    sizes: list[int]


class Match(NamedTuple):
    """Words ``start`` to ``end`` - 1 of a text are those of a notice from ``place`` on."""

    start: int
    end: int
    place: int


def automaton(texts: Sequence[str]) -> Automaton:
    """The generalised suffix automaton of the words of ``texts``."""
    words = split_runs(pa.array(texts, pa.string()), FOLDED_WITH_DIGITS)
    steps, link, length, ends = [{}], [-1], [0], [set()]

    def state(size: int, to: dict[int, int], above: int) -> int:
        steps.append(to)
        link.append(above)
        length.append(size)
        ends.append(set())
        return len(steps) - 1

    def split(before: int, word: int) -> int:
        """The state of the longest words of ``before`` with ``word`` after them, made apart if it has longer ones."""
        after = steps[before][word]
        if length[after] == length[before] + 1:
            return after
        copy = state(length[before] + 1, dict(steps[after]), link[after])
        link[after] = copy
        while before >= 0 and steps[before].get(word) == after:
            steps[before][word] = copy
            before = link[before]
        return copy

    for sequence, (begin, end) in enumerate(zip(words.start, words.start[1:])):
        last = 0
        for place, word in enumerate(words.code[begin:end].tolist()):
            if word in steps[last]:
                last = split(last, word)
            else:
                before, last = last, state(length[last] + 1, {}, 0)
                while before >= 0 and word not in steps[before]:
                    steps[before][word] = last
                    before = link[before]
                if before >= 0:
                    link[last] = split(before, word)
            ends[last].add((sequence, place))
    for s in sorted(range(1, len(steps)), key=lambda s: -length[s]):
        ends[link[s]] |= ends[s]
    inner = np.setdiff1d(np.arange(1, len(words.code)), words.start)
    pairs = np.unique(words.code[inner - 1] * len(words.vocabulary) + words.code[inner])
    return Automaton(words.vocabulary, pairs, steps, link, length, ends, np.diff(words.start).tolist())


def statistics(machine: Automaton, codes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """For each word: the state and the length of the longest stretch up to it that stands in a sequence."""
    state = size = 0
    for code in codes:
        while state and code not in machine.steps[state]:
            state = machine.link[state]
            size = machine.length[state]
        if code in machine.steps[state]:
            state, size = machine.steps[state][code], size + 1
        yield state, size


def known_runs(machine: Automaton, texts: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, list[int]]]]:
    """(number of words of each text, stretches of text in which every two words
    in a row stand in a sequence as well, as text, first word and codes)."""
    words = split_runs(texts, FOLDED_WITH_DIGITS)
    known = pc.fill_null(pc.index_in(words.vocabulary, value_set=machine.words), -1).to_numpy()
    code = known[words.code].astype(np.int64)
    place = np.flatnonzero((code[:-1] >= 0) & (code[1:] >= 0))
    place = place[np.isin(code[place] * len(machine.words) + code[place + 1], machine.pairs)]
    place = place[~np.isin(place + 1, words.start)]
    edges = np.flatnonzero(np.diff(place) != 1) + 1
    firsts, lasts = place[np.concatenate([[0], edges])] if len(place) else place, place[np.append(edges, len(place)) - 1] if len(place) else place
    owner = np.searchsorted(words.start, firsts, side="right") - 1
    begin = firsts - words.start[owner]
    return np.diff(words.start), [(t, b, code[i : j + 2].tolist()) for t, b, i, j in zip(owner.tolist(), begin.tolist(), firsts, lasts)]


def best_chains(matches: Sequence[Match], size: int) -> list[tuple[float, int, int]]:
    """(share of the notice's ``size`` words, first word, end) of the best chain at each match.

    ``matches`` are in order of their ends. Words that two matches share count once."""
    chains: list[tuple[int, int]] = []
    for i, match in enumerate(matches):
        best = (match.end - match.start, match.start)
        for j in range(i - 1, -1, -1):
            other = matches[j]
            if match.start - other.end > GAP:
                break
            last = other.place + other.end - other.start
            fresh = min(match.end - max(match.start, other.end), match.place + match.end - match.start - max(match.place, last))
            if match.start > other.start and match.place > other.place and fresh > 0:
                best = max(best, (chains[j][0] + fresh, chains[j][1]), key=lambda x: x[0])
        chains.append(best)
    return [(covered / size, start, match.end) for (covered, start), match in zip(chains, matches)]


def apart(spans: list[tuple[float, int, int, str]]) -> list[tuple[int, int, str]]:
    """The best spans that don't overlap, in order: larger shares first, then longer ones."""
    kept: list[tuple[int, int, str]] = []
    for _, start, end, label in sorted(spans, key=lambda x: (-x[0], x[1] - x[2], x[1], x[3])):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, label))
    return kept


def find_licences(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``n_words``, ``phrases`` (label
    and start of each place of a phrase), ``notices`` (label, start and end of
    each quoted notice) and ``score``, the largest share of a notice that is
    covered, at least ``PHRASE_SCORE`` with a phrase. Places count words from
    0, ends are exclusive."""
    names, titles = [*phrases.values(), *[label for label, _ in notices]], len(phrases)
    machine = automaton([*phrases, *[notice for _, notice in notices]])
    # The phrases that the words of each state end with: its own, and those of shorter endings.
    named: list[list[int]] = [[] for _ in machine.ends]
    for state in sorted(range(1, len(named)), key=machine.length.__getitem__):
        above = machine.link[state]
        own = [s for s, place in machine.ends[state] if s < titles and place == machine.sizes[s] - 1]
        named[state] = named[above] + [s for s in own if machine.length[above] < machine.sizes[s] <= machine.length[state]]
    rest = "n_words bigint, phrases array<struct<label:string,start:bigint>>, notices array<struct<label:string,start:bigint,end:bigint>>, score double"
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(rest)])
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            n_words, runs = known_runs(machine, batch.column(text))
            found, matches = [[] for _ in n_words], [{} for _ in n_words]
            for row, begin, codes in runs:
                passed = [*statistics(machine, codes), (0, 0)]
                for at, ((state, size), (_, after)) in enumerate(zip(passed, passed[1:]), begin):
                    found[row] += [(names[s], at + 1 - machine.sizes[s]) for s in named[state] if machine.sizes[s] <= size]
                    if size >= LEAST_MATCH and after <= size:
                        for s, last in sorted(machine.ends[state]):
                            if s >= titles:
                                matches[row].setdefault(s, []).append(Match(at + 1 - size, at + 1, last + 1 - size))
            score, quoted = np.zeros(len(n_words)), []
            for row, own in enumerate(matches):
                chains = [(*chain, names[s]) for s, hits in own.items() for chain in best_chains(hits, machine.sizes[s])]
                score[row] = max([PHRASE_SCORE * bool(found[row]), *[chain[0] for chain in chains]])
                quoted.append(apart([chain for chain in chains if chain[0] >= COVERED]))
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(n_words),
                pa.array([[{"label": a, "start": b} for a, b in row] for row in found], pa.list_(place)),
                pa.array([[{"label": c, "start": a, "end": b} for a, b, c in row] for row in quoted], pa.list_(span)),
                pa.array(np.minimum(score, 1.0)),
            ], names=schema.names)

    return docs.select(key, text).mapInArrow(scan, schema)
