"""How filters of documents interact: what each removes, in every order.

A document's failures are a set of filters, so a table of any size comes down
to one count for each such set. The states of a run are the sets of filters
applied so far; they form a lattice whose steps apply one more filter. Counting
the orders that reach a state, and those that lead from there to the end, gives
the number of orders that take each step. A step's removals, weighted by it,
add up to what a filter removes over all orders (its Shapley value times the
number of orders). The removals of one order are read from the same steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliolake.session import stored


def orders_by_step(filters: int, before: Iterable[tuple[int, int]] = ()) -> np.ndarray:
    """How many orders apply filter f in state s, as element [s, f].

    A state is a number with a bit for each filter applied. ``before`` lists
    pairs of filters of which the first must come first."""
    needs = [sum(1 << a for a, b in set(before) if b == f) for f in range(filters)]
    open_steps = lambda s: [f for f in range(filters) if not s >> f & 1 and s & needs[f] == needs[f]]
    states = 1 << filters
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for s in range(states):
        for f in open_steps(s):
            reaching[s | 1 << f] += reaching[s]
    for s in reversed(range(states - 1)):
        leaving[s] = sum(leaving[s | 1 << f] for f in open_steps(s))
    taken = np.zeros((states, filters), np.int64)
    for s in range(states):
        for f in open_steps(s):
            taken[s, f] = reaching[s] * leaving[s | 1 << f]
    return taken


def removals(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(documents left in each state, documents that each filter removes there);
    ``counts[m]`` documents fail just the filters in the set m."""
    sets = np.arange(len(counts))
    left = (sets[:, None] & sets == 0).astype(np.int64)
    fails = sets[:, None] >> np.arange(len(counts).bit_length() - 1) & 1
    return left @ counts, left @ (counts[:, None] * fails)


def audit_orders(checked: DataFrame, filters: Sequence[str], lost: Sequence[str] = (), before: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Every order of the filters, step by step, for each ``part`` of the documents.

    ``checked`` has a row for each document: ``part``, ``failed`` (bit i is set
    if it fails ``filters[i]``) and the 0/1 columns ``lost``. The result has
    ``part``, ``filter_order`` (names joined), ``step`` (from 1), and for the
    filter of that step: documents ``kept`` after it and ``removed`` by it,
    those that fail it but were removed earlier (``redundant``), those that fail
    no other (``unique_fails``), removed ones with each mark (``<name>_lost``),
    and ``shapley``, its removals summed over all orders. There are n! orders of
    n filters; a table without rows has no parts."""
    n, place = len(filters), {name: i for i, name in enumerate(filters)}
    taken = orders_by_step(n, [(place[a], place[b]) for a, b in before])
    allowed = [order for order in permutations(range(n)) if all(order.index(place[a]) < order.index(place[b]) for a, b in before)]
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(F.col(name).cast("long")).alias(name) for name in lost]]
    counts = checked.groupBy("part", "failed").agg(*sums)
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in lost], "shapley"]

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for name in ("n", *lost):
            by_set = np.zeros(1 << n, np.int64)
            by_set[rows["failed"]] = rows[name]
            tables.append(removals(by_set))
        (left, removed), marked = tables[0], [gone for _, gone in tables[1:]]
        total = (taken * removed).sum(0)
        out = []
        for order in allowed:
            state, name = 0, "".join(filters[f] for f in order)
            for step, f in enumerate(order, 1):
                others = (1 << n) - 1 - (1 << f)
                out.append((
                    key[0], name, step, left[state | 1 << f], removed[state, f], removed[0, f] - removed[state, f],
                    removed[others, f], *[gone[state, f] for gone in marked], total[f],
                ))
                state |= 1 << f
        return pd.DataFrame(out, columns=["part", "filter_order", "step", *numbers])

    schema = "part string, filter_order string, step int, " + ", ".join(f"`{name}` bigint" for name in numbers)
    return counts.groupBy("part").applyInPandas(report, schema)


def check_documents(docs: DataFrame, conditions: Mapping[str, Column], part: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``part`` and ``failed`` for each row of ``docs``, as ``audit_orders`` needs them.

    Each of ``conditions`` is true for a document that fails that filter. One
    more filter comes after them: having the same text as a document with a
    smaller key. Null texts and parts count as empty; a row without a key is
    no copy. Only a digest of the text is shuffled, and rows meet the first
    document of their text by both digest and key, so that no text with very
    many copies fills one task."""
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions.values())]
    whole = F.coalesce(F.col(text), F.lit(""))
    signed = docs.select(
        F.col(key), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(whole, 256)).alias("digest"),
        sum(bits, F.lit(0)).alias("failed"),
    )
    signed = stored(signed)
    firsts = signed.groupBy("digest").agg(F.min(key).alias(key)).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col(key).isNotNull()
    return signed.join(firsts, ["digest", key], "left").select(
        key, "part", (F.col("failed") + F.when(copy, 1 << len(bits)).otherwise(0)).alias("failed")
    )
