"""Universities that work on the same subjects, against how often they publish together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.operators.graph import weighted_edges
from bibliolake.operators.relational import with_total
from bibliolake.plans.analytics import doc_keywords, doc_universities
from bibliolake.plans.publications import valid_lines
from bibliolake.session import stored


def keyword_profiles(valid: DataFrame, members: DataFrame) -> DataFrame:
    """``university``, ``keyword``, ``weight``: how many of the university's documents
    have the keyword, times the logarithm of how rare it is among all documents.

    Weights are scaled so that the squares of a profile add up to 1. Keywords of
    every document weigh nothing and are left out."""
    keywords = stored(doc_keywords(valid), "keywords")
    rarity = with_total(
        keywords.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")), valid.agg(F.count_distinct("doc_id"))
    ).where("n < total").select("keyword", F.log(F.col("total") / F.col("n")).alias("rarity"))
    counts = keywords.join(members, "doc_id").groupBy("university", "keyword").agg(F.count(F.lit(1)).alias("n"))
    raw = stored(counts.join(rarity, "keyword").select("university", "keyword", (F.col("n") * F.col("rarity")).alias("weight")), "profiles")
    lengths = raw.groupBy("university").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return raw.join(F.broadcast(lengths), "university").select("university", "keyword", (F.col("weight") / F.col("length")).alias("weight"))


def untapped_partnerships(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Every pair of universities with documents: ``similarity`` (cosine of their keyword
    profiles), ``shared_publications`` and ``closeness`` (these over the root of
    the product of their documents).

    Universities come from the dictionary, so their number is bounded and so is
    that of the pairs which one keyword contributes."""
    valid = valid_lines(pubs)
    members = stored(doc_universities(valid, compiled), "members")
    documents = stored(members.groupBy("university").agg(F.count(F.lit(1)).alias("documents")), "universities")
    # One more keyword without weight, which all have, makes every pair meet.
    everyone = documents.select("university", F.lit("").alias("keyword"), F.lit(0.0).alias("weight"))
    profiles = stored(keyword_profiles(valid, members).union(everyone), "profiles")
    sides = [
        profiles.select("keyword", F.col("university").alias(f"university_{s}"), F.col("weight").alias(f"weight_{s}")) for s in "ab"
    ]
    similar = sides[0].join(sides[1], "keyword").where("university_a < university_b").groupBy("university_a", "university_b").agg(
        F.least(F.sum(F.col("weight_a") * F.col("weight_b")), F.lit(1.0)).alias("similarity")
    )
    shared = weighted_edges(members, "doc_id", "university", "university_a", "university_b", "shared")
    for s in "ab":
        sizes = documents.select(F.col("university").alias(f"university_{s}"), F.col("documents").alias(f"documents_{s}"))
        similar = similar.join(F.broadcast(sizes), f"university_{s}")
    shared_publications = F.coalesce("shared", F.lit(0)).cast("long")
    return similar.join(shared, ["university_a", "university_b"], "left").select(
        "university_a", "university_b", "similarity", shared_publications.alias("shared_publications"),
        (shared_publications / F.sqrt(F.col("documents_a") * F.col("documents_b"))).alias("closeness"),
    )
