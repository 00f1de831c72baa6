"""Shared views over exported publication lines.

These are the building blocks every warehouse table and analysis starts
from: valid lines with their document id, affiliation mentions, author
entries, keywords, and each document's current line. They are lazy column
expressions and generators; nothing here collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import (
    author_id,
    author_name,
    doc_id,
    keyword_items,
    strip_quotes,
    valid_eid,
)
from bibliolake.operators.relational import without_sort
from bibliolake.session import stored

# The first columns that decide between lines of one document that were
# ingested at the same time from the same file.
TIE_COLUMNS = ["year", "issn", "author_full_names"]


def valid_lines(pubs: DataFrame) -> DataFrame:
    """Lines whose trimmed ``eid`` is the record prefix plus digits, with ``doc_id``."""
    return pubs.where(valid_eid("eid")).withColumn("doc_id", doc_id("eid"))


def mention_items(affiliations: Column | str = "affiliations") -> Column:
    """``affiliations`` split on ``;`` with quotes deleted and items trimmed
    (empty items kept so positions count them)."""
    col = F.col(affiliations) if isinstance(affiliations, str) else affiliations
    return F.transform(F.split(col, ";"), lambda x: F.trim(strip_quotes(x)))


def explode_mentions(df: DataFrame, keep: Sequence[str], text: str = "affiliation") -> DataFrame:
    """One row per non-empty affiliation mention: ``keep`` columns, ``pos``
    (1-based among all items) and the cleaned ``text``.

    Lines with null or empty lists yield no rows.
    """
    exploded = df.select(*keep, F.posexplode(mention_items("affiliations")).alias("_p", text))
    return exploded.where(F.col(text) != "").select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), text
    )


def mention_texts(df: DataFrame) -> Column:
    """The array of cleaned, non-empty mentions of a line (empty, never null)."""
    return F.filter(mention_items(F.coalesce(F.col("affiliations"), F.lit(""))), lambda x: x != "")


def explode_authors(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per non-blank author entry: ``keep``, ``pos``, ``entry``,
    ``author_name`` and ``author_id`` (null when the entry has no id)."""
    exploded = df.select(
        *keep, F.posexplode(F.split("author_full_names", ";")).alias("_p", "_item")
    )
    entry = F.trim("_item")
    return exploded.where(entry != "").select(
        *keep,
        (F.col("_p") + 1).cast("int").alias("pos"),
        entry.alias("entry"),
        author_name(entry).alias("author_name"),
        author_id(entry).alias("author_id"),
    )


def author_id_list(col: Column | str = "author_full_names") -> Column:
    """Author ids of a line's entries in entry order, entries without id skipped."""
    c = F.col(col) if isinstance(col, str) else col
    ids = F.transform(F.split(F.coalesce(c, F.lit("")), ";"), lambda x: author_id(F.trim(x)))
    return F.filter(ids, lambda x: x.isNotNull())


def line_keywords() -> Column:
    """Distinct lower-cased author and index keywords of a line."""
    return keyword_items("author_keywords", "index_keywords")


def line_order(columns: Sequence[str], ties: Sequence[str] = TIE_COLUMNS) -> Column:
    """What a document's lines are ranked by; the smallest is its current line.

    The latest ingested line comes first, then the smallest source file. Lines
    that agree on both go by ``ties`` and then by ``columns``, in binary order,
    nulls last. The struct holds these columns under their own names,
    so the smallest one is all that a report needs of the line."""
    parts = [(-F.unix_micros("ingested_at")).alias("newest"), F.col("source_file")]
    for c in dict.fromkeys([*ties, *columns]):
        parts += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    return F.struct(*parts)


def current_lines(valid: DataFrame, columns: Sequence[str], ties: Sequence[str] = TIE_COLUMNS) -> DataFrame:
    """One row per ``doc_id`` with ``columns`` of its current line, see ``line_order``.

    A ``min`` aggregate rather than a ranked window, so partial aggregation
    runs before the shuffle and a document with very many lines is reduced
    map-side instead of being sorted in one task.
    """
    first = valid.groupBy("doc_id").agg(F.min(line_order(columns, ties)).alias("_line"))
    return first.select("doc_id", *[F.col("_line")[c].alias(c) for c in columns])


# Columns too long to be moved about only to compare lines.
LONG_COLUMNS = ("abstract", "references")


def current_rows(valid: DataFrame, columns: Sequence[str], key: str = "row_id") -> DataFrame:
    """The rows of ``valid`` that are their document's current line, see ``line_order``.

    ``key`` tells rows apart. Lines are compared by the columns before the first
    of ``LONG_COLUMNS`` and a hash of the others; only then are whole rows
    fetched by their key, so long texts are never sorted. Documents whose best
    lines differ in nothing but the other columns have these compared themselves."""
    cut = next((i for i, c in enumerate(columns) if c in LONG_COLUMNS), len(columns))
    order, rest = line_order(columns[:cut]), columns[cut:]
    content = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in rest]) if rest else F.lit(0).cast("long")
    lines = valid.select("doc_id", key, order.alias("order"), content.alias("content"))
    alike = lines.groupBy("doc_id", "order").agg(F.min(key).alias(key), (F.min("content") < F.max("content")).alias("tied"))
    best = alike.groupBy("doc_id").agg(F.min(F.struct("order", key, "tied")).alias("best"))
    best = stored(best.select("doc_id", f"best.{key}", "best.tied"), "current")
    documents, ties = best.agg(F.count(F.lit(1)), F.count(F.when(F.col("tied"), 1))).first()
    if ties:
        tied = valid.join(without_sort(best.where("tied").select("doc_id"), ties), "doc_id", "left_semi")
        first = tied.groupBy("doc_id").agg(F.min(F.struct(line_order(columns), key)).alias("line"))
        best = best.where("not tied").select(key).union(first.select(f"line.{key}"))
    return valid.join(without_sort(best.select(key), documents), key, "left_semi")
