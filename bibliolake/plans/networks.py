"""Co-authorship network analyses and near-duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.operators.graph import connected_components, pairs_within, team_pagerank
from bibliolake.operators.keys import with_dense_id
from bibliolake.operators.similarity import shingles_of_words, similar_pairs
from bibliolake.plans.analytics import doc_authors
from bibliolake.plans.publications import current_lines, valid_lines
from bibliolake.session import materialize

DUPLICATE_THRESHOLD = 0.8


def author_components(pubs: DataFrame) -> DataFrame:
    """Every author with the smallest author id of its connected group and the group size."""
    memberships = doc_authors(valid_lines(pubs))
    labels = connected_components(memberships, "doc_id", "author_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("author_id", "component", "component_size")


def author_pagerank(pubs: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of authors on the weighted co-authorship network, with rank."""
    memberships = doc_authors(valid_lines(pubs))
    scores = team_pagerank(memberships, "doc_id", "author_id", damping=damping, tolerance=tolerance)
    return with_dense_id(scores, [F.desc("score"), F.asc("author_id")], name="rank")


def near_duplicate_titles(pubs: DataFrame, threshold: float = DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of different documents whose current titles are near copies.

    Each distinct title is compared once, however many documents have it."""
    words = F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    cur = current_lines(valid_lines(pubs), ["title"]).where("title is not null").select("doc_id", words.alias("words"))
    docs = cur.select("doc_id", F.array_join("words", " ").alias("title"), "words")
    docs = materialize(docs.select("doc_id", "title", F.array_sort(shingles_of_words(F.col("words"))).alias("shingles")))
    titles = docs.select("title", "shingles").dropDuplicates(["title"])
    alike = similar_pairs(titles, "title", "shingles", threshold)
    first = docs.select(F.col("title").alias("doc_a"), F.col("doc_id").alias("a"))
    second = docs.select(F.col("title").alias("doc_b"), F.col("doc_id").alias("b"))
    different = alike.join(first, "doc_a").join(second, "doc_b").select(
        F.least("a", "b").alias("doc_a"), F.greatest("a", "b").alias("doc_b"), "similarity"
    )
    same = pairs_within(docs.select("title", "doc_id"), "title", "doc_id", "doc_a", "doc_b")
    return different.unionByName(same.select("doc_a", "doc_b", F.lit(1.0).alias("similarity")))
