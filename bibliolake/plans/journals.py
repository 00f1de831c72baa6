"""Cleaning the journal ranking into the typed journal dimension.

Order of work: keep rows with a digits-only H index, then keep one row per
distinct ISSN list (smallest numeric source id), then clean text and type
the metrics. The survivor is chosen with a ``min_by`` aggregate, so a list
shared by very many rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import decimal_comma, digits_only, normalize_issn, one_line, strip_chars, to_int

DECIMAL_COLUMNS = ["sjr", "cites_per_doc_2years", "ref_per_doc", "pct_female"]
COUNT_COLUMNS = ["total_docs_2023", "total_docs_3years", "total_refs", "total_cites_3years", "citable_docs_3years"]
TEXT_COLUMNS = ["source_id", "title", "type", "sjr_best_quartile", "overton", "sdg", "country",
                "region", "publisher", "categories", "areas"]
# Output columns of the journal dimension, in order.
JOURNAL_COLUMNS = [
    "source_id", "title", "type", "issn_first", "issns", "sjr", "sjr_best_quartile", "h_index",
    "total_docs_2023", "total_docs_3years", "total_refs", "total_cites_3years", "citable_docs_3years",
    "cites_per_doc_2years", "ref_per_doc", "pct_female", "overton", "sdg", "country", "region",
    "publisher", "categories", "areas",
]


def _numeric_id(c: str = "source_id"):
    return F.when(F.col(c).rlike(r"^[0-9]+$"), F.col(c).try_cast("decimal(38,0)"))


def _listed(issn: str = "issn"):
    """True for rows whose ISSN list takes part in de-duplication."""
    return F.col(issn).isNotNull() & (F.col(issn) != "-")


def surviving_rows(raw: DataFrame) -> DataFrame:
    """Rows with a valid H index, one per distinct ISSN list (smallest numeric
    ``source_id``); rows whose list is ``-`` or null are each kept."""
    valid = raw.where(digits_only("h_index"))
    listed = valid.where(_listed())
    unlisted = valid.where(~_listed())
    row = F.struct(*[F.col(c) for c in raw.columns])
    survivors = (
        listed.groupBy("issn")
        .agg(F.min_by(row, F.struct(_numeric_id().alias("n"), F.col("source_id"))).alias("_r"))
        .select("_r.*")
    )
    return survivors.unionByName(unlisted)


def clean_text(c: str):
    return one_line(strip_chars(c, "|"))


def issn_items(c: str = "issn"):
    """Items of an ISSN list split on commas, trimmed, empties and ``-`` dropped."""
    items = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: (x != "") & (x != "-"))


def type_journals(rows: DataFrame) -> DataFrame:
    """Cleans text, splits ISSNs and types metrics of surviving rows."""
    cleaned = rows.withColumn("_issn_clean", clean_text("issn")).withColumn("issns", issn_items("_issn_clean"))
    cols = {c: clean_text(c).alias(c) for c in TEXT_COLUMNS}
    cols["issns"] = F.col("issns")
    cols["issn_first"] = F.get(F.col("issns"), 0).alias("issn_first")
    cols["h_index"] = to_int("h_index", "int").alias("h_index")
    for c in COUNT_COLUMNS:
        cols[c] = to_int(c, "bigint").alias(c)
    for c in DECIMAL_COLUMNS:
        cols[c] = decimal_comma(c).alias(c)
    return cleaned.select(*[cols[c] for c in JOURNAL_COLUMNS])


def journal_dimension(raw: DataFrame) -> DataFrame:
    """The typed journal dimension, one row per surviving ranking line."""
    return type_journals(surviving_rows(raw))


def journal_rejects(raw: DataFrame) -> DataFrame:
    """Every ranking line the cleaning rejects or collapses, with the reason.

    ``bad_h_index`` for an H index that is null or not digits; otherwise
    ``duplicate_issn`` with the surviving row's ``source_id``.
    """
    base = raw.select("rank", "source_id", "issn", "h_index")
    bad = base.where(~digits_only("h_index")).select(
        "rank", "source_id", "issn", "h_index",
        F.lit("bad_h_index").alias("reason"), F.lit(None).cast("string").alias("kept_source_id"),
    )
    listed = base.where(digits_only("h_index") & _listed())
    keepers = listed.groupBy("issn").agg(
        F.min_by(F.col("source_id"), F.struct(_numeric_id().alias("n"), F.col("source_id"))).alias("kept_source_id")
    )
    dups = (
        listed.join(keepers, "issn")
        .where(F.col("source_id") != F.col("kept_source_id"))
        .select("rank", "source_id", "issn", "h_index", F.lit("duplicate_issn").alias("reason"), "kept_source_id")
    )
    return bad.unionByName(dups)


def issn_index(journals: DataFrame) -> DataFrame:
    """One row per normalised ISSN listed by any journal: the journal with the
    smallest numeric ``source_id`` listing it, its title and areas, and how
    many journals list it."""
    items = journals.select(
        "source_id", "title", "areas", F.explode(F.array_distinct(F.transform("issns", normalize_issn))).alias("issn")
    )
    best = F.min_by(F.struct("source_id", "title", "areas"), F.struct(_numeric_id().alias("n"), F.col("source_id")))
    return (
        items.groupBy("issn")
        .agg(best.alias("_j"), F.count(F.lit(1)).cast("int").alias("n_journals"))
        .select("issn", "_j.source_id", "_j.title", "_j.areas", "n_journals")
    )


def issn_conflicts(raw: DataFrame) -> DataFrame:
    """ISSNs listed by two or more ranking rows (valid or not), with their
    source ids sorted as numbers and whether their titles differ."""
    items = raw.select(
        "source_id", "title",
        F.explode(F.array_distinct(F.transform(issn_items("issn"), normalize_issn))).alias("issn"),
    )
    ids = F.sort_array(F.collect_list(F.struct(_numeric_id().alias("n"), F.col("source_id"))))
    grouped = items.groupBy("issn").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        ids.alias("_ids"),
        (F.count_distinct(F.coalesce(F.col("title"), F.lit("\u0000null"))) > 1).alias("titles_differ"),
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        "issn", "n_rows", F.transform("_ids", lambda x: x["source_id"]).alias("source_ids"), "titles_differ"
    )
