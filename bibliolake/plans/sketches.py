"""Approximate summaries with stated error bounds.

* distinct authors per year: HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation, far inside a 5% tolerance;
* most frequent keywords: per-keyword document counts are combined
  map-side before the shuffle, so the counts are exact (zero error) at the
  cost of one shuffle of distinct (keyword, document) pairs;
* team-size quantiles: ``percentile_approx`` with accuracy 10,000, a rank
  error of at most 1/10,000 of the documents of a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import year_int
from bibliolake.operators.relational import top_k
from bibliolake.plans.analytics import doc_keywords, team_sizes
from bibliolake.plans.publications import explode_authors, valid_lines

QUANTILES = (0.5, 0.9, 0.99)
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def distinct_authors_by_year(pubs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    valid = valid_lines(pubs).withColumn("year", year_int("year")).where(F.col("year").isNotNull())
    ids = explode_authors(valid, ["year"]).where(F.col("author_id").isNotNull())
    return ids.groupBy("year").agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_estimate"))


def top_keywords(pubs: DataFrame, k: int = 100) -> DataFrame:
    counts = doc_keywords(valid_lines(pubs)).groupBy("keyword").agg(
        F.count(F.lit(1)).cast("double").alias("publications_estimate")
    )
    ranked = top_k(counts, [F.desc("publications_estimate"), F.asc("keyword")], k)
    return ranked.select("rank", "keyword", "publications_estimate")


def team_size_quantiles(pubs: DataFrame) -> DataFrame:
    sizes = team_sizes(pubs)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = sizes.groupBy("year").agg(
        F.percentile_approx("n_authors", qs, QUANTILE_ACCURACY).alias("_est")
    )
    return est.select(
        "year",
        F.posexplode("_est").alias("_i", "size_estimate"),
    ).select(
        "year",
        F.element_at(qs, F.col("_i") + 1).alias("q"),
        F.col("size_estimate").cast("int").alias("size_estimate"),
    )
