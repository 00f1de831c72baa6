"""Compiling ordered alias dictionaries into alias tables.

A dictionary is a table of ``(entry_no, <name>, [scope columns], variations)``
where ``entry_no`` is the position in the source file and sets priority.
Compiling collapses repeated names and explodes the spelling lists into one
row per usable alias. Dictionaries are user input of bounded size, so the
single ``groupBy`` here is cheap; its output feeds broadcast joins only after
its size has been checked (see ``matching``).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name column of each shipped dictionary kind, and its scope columns.
NAME_COLUMNS = {"city": "standardized_city", "university": "standardized_uni", "school": "school"}
SCOPE_COLUMNS = {"city": (), "university": (), "school": ("university", "city")}


def write_dictionary_json(df: DataFrame, path: str) -> None:
    """Writes a dictionary to the new folder ``path`` as one JSON array of
    objects in ``entry_no`` order. Dictionaries are small enough for one value."""
    item = F.to_json(F.struct(*[c for c in df.columns if c != "entry_no"]), {"ignoreNullFields": "false"})
    items = F.array_sort(F.collect_list(F.struct("entry_no", item.alias("item"))))
    whole = F.concat(F.lit("[\n"), F.array_join(F.transform(items, lambda x: x["item"]), ",\n"), F.lit("\n]"))
    df.agg(whole.alias("value")).write.text(path)


def read_dictionary_json(spark: SparkSession, path: str, name: str, scope: Sequence[str] = ()) -> DataFrame:
    """Reads a JSON array of ``{name, [scope...], variations}`` objects.

    File order becomes ``entry_no`` (1-based): the whole file is read as one
    value and taken apart with ``posexplode``, which keeps the order in which
    entries were written. A missing field is null, and so are ``variations``
    that are no list; their entry stays.
    """
    items = F.from_json("value", "array<string>")
    entries = spark.read.text(path, wholetext=True).select(F.posexplode(items).alias("pos", "entry"))
    variant = F.try_parse_json("entry")
    text = lambda field: F.try_variant_get(variant, f"$.{field}", "string").alias(field)
    variations = F.try_variant_get(variant, "$.variations", "array<string>")
    return entries.select(
        (F.col("pos") + 1).cast("int").alias("entry_no"), text(name), *[text(s) for s in scope], variations.alias("variations")
    )


def write_dictionary_files(dictionaries: Mapping[str, DataFrame], folder: str) -> None:
    """Writes each dictionary to ``folder/<kind>.json``."""
    for kind, df in dictionaries.items():
        write_dictionary_json(df, os.path.join(folder, f"{kind}.json"))


def read_dictionary_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The dictionaries in ``folder/<kind>.json``, each a file or a folder with one file."""
    read = lambda kind: read_dictionary_json(spark, os.path.join(folder, f"{kind}.json"), NAME_COLUMNS[kind], SCOPE_COLUMNS[kind])
    return {kind: read(kind) for kind in NAME_COLUMNS}


def dictionary_entries(dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """All dictionaries as one table; ``university`` and ``city`` are a school's scope."""
    scope = lambda kind, c: F.col(c) if c in SCOPE_COLUMNS[kind] else F.lit(None).cast("string").alias(c)
    parts = [
        df.select(
            F.lit(kind).alias("dictionary"), "entry_no", F.col(NAME_COLUMNS[kind]).alias("name"),
            scope(kind, "university"), scope(kind, "city"), "variations",
        )
        for kind, df in dictionaries.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def compile_dictionary(df: DataFrame, name: str, scope: Sequence[str] = ()) -> DataFrame:
    """One row per usable alias: ``priority, <name>, [scope...], alias_pos, alias``.

    Rows sharing ``name`` (exact text) form one entry: its priority is the
    smallest ``entry_no`` and its list (and scope) come from the row with the
    largest ``entry_no``. A null list yields no rows, null items are skipped,
    and ``alias_pos`` is the 1-based position in the chosen list.
    """
    latest = F.max_by(F.struct(*[F.col(s) for s in scope], F.col("variations")), F.col("entry_no"))
    entries = (
        df.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.min("entry_no").cast("int").alias("priority"), latest.alias("latest"))
    )
    exploded = entries.select(
        "priority",
        name,
        *[F.col("latest")[s].alias(s) for s in scope],
        F.posexplode(F.col("latest.variations")).alias("alias_pos", "alias"),
    )
    return exploded.where(F.col("alias").isNotNull()).select(
        "priority", name, *scope, (F.col("alias_pos") + 1).cast("int").alias("alias_pos"), "alias"
    )


def compile_kind(df: DataFrame, kind: str) -> DataFrame:
    """``compile_dictionary`` for one of the shipped kinds: city, university, school."""
    return compile_dictionary(df, NAME_COLUMNS[kind], SCOPE_COLUMNS[kind])
