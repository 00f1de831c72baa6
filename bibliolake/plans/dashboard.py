"""One summary table for dashboards, with the totals of every combination."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import normalize_issn, split_items, to_int, year_int
from bibliolake.operators.relational import broadcast_if_small
from bibliolake.plans.analytics import doc_universities, journal_lookup
from bibliolake.plans.publications import current_lines, valid_lines
from bibliolake.session import stored

NO_UNIVERSITY = "none"
DIMENSIONS = ["year", "document_type", "quartile"]
MEASURES = ["publications", "open_access", "citations"]


def document_facts(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    """Per document with a year, by its current line: ``DIMENSIONS``, whether it has
    an open-access label, and its citations."""
    columns = ["year", "issn", "document_type", "open_access", "cited_by"]
    lines = current_lines(valid_lines(pubs), columns, ties=()).withColumn("issn_norm", normalize_issn("issn"))
    journal = journal_lookup(journals).select("issn_norm", F.coalesce(F.trim("sjr_best_quartile"), F.lit("-")).alias("quartile"))
    return lines.join(broadcast_if_small(journal), "issn_norm", "left").select(
        "doc_id", year_int("year").alias("year"), F.coalesce(F.trim("document_type"), F.lit("unknown")).alias("document_type"),
        F.coalesce("quartile", F.lit("unranked")).alias("quartile"), (F.size(split_items("open_access")) > 0).cast("long").alias("open_access"),
        F.coalesce(to_int(F.trim("cited_by"), "bigint"), F.lit(0)).alias("citations"),
    ).where("year is not null")


def _with_totals(facts: DataFrame, always: list[str]) -> DataFrame:
    """``MEASURES`` for every combination of ``DIMENSIONS`` and every total over
    some of them, within each value of ``always``.

    Documents are first summed to the finest combinations, so that only those
    are repeated for the totals."""
    finest = facts.groupBy(*always, *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("publications"), F.sum("open_access").alias("open_access"), F.sum("citations").alias("citations")
    )
    subsets = [[d for i, d in enumerate(DIMENSIONS) if bits >> i & 1] for bits in range(1 << len(DIMENSIONS))]
    sets = [[F.col(c) for c in [*always, *subset]] for subset in subsets]
    return finest.groupingSets(sets, *always, *DIMENSIONS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def dashboard_cube(pubs: DataFrame, journals: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """``MEASURES`` by year, university, document type and journal quartile, null
    standing for a total. A document of several universities counts for each
    of them, but once wherever universities are totalled."""
    facts = stored(document_facts(pubs, journals), "facts")
    universities = doc_universities(valid_lines(pubs), compiled)
    per_university = facts.join(universities, "doc_id", "left").withColumn("university", F.coalesce("university", F.lit(NO_UNIVERSITY)))
    total = _with_totals(facts, []).withColumn("university", F.lit(None).cast("string"))
    # A total over no documents at all is no row.
    both = _with_totals(per_university, ["university"]).unionByName(total).where("publications > 0")
    return both.select("year", "university", "document_type", "quartile", *MEASURES)
