"""How the sources of a language differ in their words.

1. A language keeps the terms that occur in enough of its documents. A term
   is a run of letters; A-Z are folded to lower case.
2. The kept terms become transducers, and all texts are read again through
   them. From here on ordinals stand for terms.
3. Each source's share of a term is smoothed and held as a whole number of
   billionths, so sums do not depend on the order of adding. Two sources differ
   by the sum over all terms of the difference of their shares. A source's
   typical terms are those with a larger share than in the whole language.

Sources are compared for some terms at a time, at least as many as there are
sources, so that tasks stay small and return no more than they hold.
than about ``CELLS`` counts. A null text, language or source counts as an
empty one; a source without any kept term has equal shares of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliolake.llm.text import slices, split_runs
from bibliolake.llm.transducer import Vocabulary, save_vocabulary
from bibliolake.operators.relational import top_k_per_group
from bibliolake.session import stored

LEAST_DOCUMENTS = 30
TYPICAL_TERMS = 50
# Every term counts so many times more than it occurs.
EXTRA = 5
CELLS = 20_000


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of each language apart, in slices of bounded size."""
    for batch in slices(batches, "text"):
        for group in batch.column("group").unique():
            yield group.as_py(), batch.filter(pc.equal(batch.column("group"), group))


def document_counts(docs: DataFrame) -> DataFrame:
    """``group``, ``term`` and the number of the group's ``documents`` that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, batch in _by_group(batches):
            words = split_runs(batch.column("text"))
            size = max(len(words.vocabulary), 1)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.start))
            documents = np.bincount(np.unique(row * size + words.code) % size, minlength=len(words.vocabulary))
            terms = words.vocabulary.cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({"group": pa.array([group] * len(terms), pa.string()), "term": terms, "documents": documents[: len(terms)]})

    found = docs.select("group", "text").mapInArrow(count, "`group` string, term string, documents bigint")
    return found.groupBy("group", "term").agg(F.sum("documents").alias("documents"))


def recount(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``group``, ``source``, ``ordinal`` and ``n``, its occurrences there. Every
    source also has a row without an ordinal, whose ``n`` is 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, batch in _by_group(batches):
            words, size = split_runs(batch.column("text")), max(vocabulary.size(group), 1)
            sources = batch.column("source").dictionary_encode()
            ordinal = vocabulary.find(group, words.vocabulary)[words.code]
            source = np.repeat(sources.indices.to_numpy(), np.diff(words.start))
            cell, n = np.unique((source * size + ordinal)[ordinal >= 0], return_counts=True)
            bare = np.arange(len(sources.dictionary))
            yield pa.RecordBatch.from_pydict({
                "group": pa.array([group] * (len(cell) + len(bare)), pa.string()),
                "source": sources.dictionary.take(pa.array(np.concatenate([cell // size, bare]))),
                "ordinal": pa.concat_arrays([pa.array(cell % size, pa.int64()), pa.nulls(len(bare), pa.int64())]),
                "n": np.concatenate([n, 0 * bare]).astype(np.int64),
            })

    found = docs.select("group", "source", "text").mapInArrow(count, "`group` string, source string, ordinal bigint, n bigint")
    return found.groupBy("group", "source", "ordinal").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + the whole part of 1,000,000,000 * (count + EXTRA) / (total + EXTRA * terms).

    Divided three digits at a time, so that nothing outgrows 64 bits."""
    room = totals + EXTRA * terms
    digits, rest = np.divmod(counts + EXTRA, room)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, room)
        digits = digits * 1000 + more
    return digits + 1


def compare(table: pa.Table) -> pa.Table:
    """The sources of one language over some of its terms: what these add to the
    difference of each pair, and each source's most typical ones among them.

    Rows without an ordinal name the sources with their total counts."""
    bare = table.filter(pc.is_null(table["ordinal"])).sort_by("source")
    names, totals, terms = bare["source"], bare["n"].to_numpy(), table["terms"][0].as_py()
    filled = table.filter(pc.is_valid(table["ordinal"]))
    first, width = table["first"][0].as_py(), table["width"][0].as_py()
    counts = np.zeros((len(names), width), np.int64)
    source = pc.index_in(filled["source"], value_set=names.combine_chunks()).to_numpy()
    counts[source, filled["ordinal"].to_numpy() - first] = filled["n"].to_numpy()
    if width:
        own, whole = shares(counts, totals[:, None], terms), shares(counts.sum(0), totals.sum(), terms)
    else:
        own, whole = counts, np.zeros(0, np.int64)
    pairs = np.stack([np.abs(own - row).sum(1) for row in own])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    typical = [np.zeros((0, 3), np.int64)]
    for i, row in enumerate(own - whole):
        place = np.flatnonzero((row > 0) & (counts[i] > 0))
        place = place[np.argsort(-row[place], kind="stable")[:TYPICAL_TERMS]]
        typical.append(np.stack([np.full(len(place), i), place + first, row[place]], 1))
    i, ordinal, excess = np.concatenate(typical).T
    take = lambda at: names.take(pa.array(at))
    return pa.table({
        "group": pa.array([table["group"][0].as_py()] * (len(a) + len(i)), pa.string()),
        "source": pa.chunked_array([*take(a).chunks, *take(i).chunks], pa.string()),
        "other": pa.chunked_array([*take(b).chunks, pa.nulls(len(i), pa.string())], pa.string()),
        "ordinal": pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(ordinal, pa.int64())]),
        "value": np.concatenate([pairs[a, b], excess]),
    })


def source_divergence(
    docs: DataFrame, group: str = "lang", source: str = "source", text: str = "text", least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """``group``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares a source with each other one of its group; part
    ``term`` lists the terms typical of it, up to ``TYPICAL_TERMS``. Values are
    billionths, the largest ranks first, ties in binary order of the item."""
    spark = docs.sparkSession
    plain = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    docs = docs.select(plain(group).alias("group"), plain(source).alias("source"), plain(text).alias("text"))
    vocabulary = save_vocabulary(stored(document_counts(docs).where(F.col("documents") >= least_documents)))
    counts = stored(recount(docs, vocabulary))
    totals = counts.groupBy("group", "source").agg(F.sum("n").alias("n"))
    sizes = spark.createDataFrame([(name, vocabulary.size(name)) for name in vocabulary.parts], "`group` string, terms bigint")
    groups = totals.groupBy("group").agg(F.count(F.lit(1)).alias("sources")).join(sizes, "group", "left")
    groups = groups.select("group", F.coalesce("terms", F.lit(0)).alias("terms"), F.greatest(F.ceil(CELLS / F.col("sources")), "sources").alias("step"))
    groups = stored(groups)
    named = totals.join(groups, "group").withColumn("first", F.explode(F.expr("sequence(0, greatest(terms - 1, 0), step)")))
    found = counts.where("ordinal is not null").join(groups, "group").withColumn("first", F.expr("ordinal - ordinal % step"))
    columns = ["group", "source", "ordinal", "n", "terms", "first", F.expr("least(step, terms - first)").alias("width")]
    rows = named.withColumn("ordinal", F.lit(None).cast("bigint")).select(*columns).union(found.select(*columns))
    schema = "`group` string, source string, other string, ordinal bigint, value bigint"
    compared = stored(rows.groupBy("group", "first").applyInArrow(compare, schema))

    pairs = compared.where("other is not null").groupBy("group", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy("group", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    typical = top_k_per_group(
        compared.where("other is null"), ["group", "source"], [F.desc("value"), F.col("ordinal")], TYPICAL_TERMS, spread=F.col("ordinal")
    )

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [vocabulary.term(*x) for x in zip(batch.column("group").to_pylist(), batch.column("ordinal").to_pylist())]
            yield batch.set_column(batch.schema.get_field_index("ordinal"), "item", pa.array(terms, pa.string()))

    typical = typical.select("group", "source", "ordinal", "value", "rank").mapInArrow(
        spelled, "`group` string, source string, item string, value bigint, rank int"
    )
    both = pairs.withColumn("part", F.lit("pair")).unionByName(typical.withColumn("part", F.lit("term")))
    return both.select(F.col("group").alias(group), F.col("source").alias(source), "part", "item", "value", F.col("rank").cast("int").alias("rank"))
