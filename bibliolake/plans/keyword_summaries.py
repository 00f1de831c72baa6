"""Small keyword summaries, one per year, that add up over any span of years.

A year's summary keeps the number of its documents and the counts of its
frequent keywords: those in more than ``ERROR`` of the documents, and in any
case the most frequent ``k``. A document has a limited number of keywords, so
at most (keywords per document / ``ERROR``) + ``k`` are kept, however many
documents there are.

A keyword that a summary lacks is in at most ``ERROR`` of that year's
documents. Added up over a span, a count therefore misses at most ``ERROR`` of
the span's documents and never exceeds the truth. The ``k`` best by these
counts include every keyword that leads the true k-th by more than this, and
none that trails it by more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.functions.text import year_int
from bibliolake.operators.relational import top_k_per_group
from bibliolake.plans.publications import current_lines, line_keywords, valid_lines
from bibliolake.plans.warehouse import write_tables
from bibliolake.session import stored

ERROR = 0.0005


def keyword_counts(pubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents per year, and documents per year and keyword, by current lines.

    Counts are combined before the shuffle, which so moves counts and no documents."""
    lines = current_lines(valid_lines(pubs), ["year", "author_keywords", "index_keywords"], ties=())
    lines = stored(lines.select(year_int("year").alias("year"), line_keywords().alias("keywords")).where("year is not null"), "keywords")
    documents = lines.groupBy("year").agg(F.count(F.lit(1)).alias("documents"))
    counts = lines.select("year", F.explode("keywords").alias("keyword")).groupBy("year", "keyword")
    return documents, counts.agg(F.count(F.lit(1)).alias("publications"))


def write_summaries(pubs: DataFrame, out: str, k: int = 100, error: float = ERROR) -> None:
    """Writes ``years`` (documents per year) and ``keywords`` (the counts kept) to
    the new folder ``out``. Spans can later be asked for up to ``k`` keywords."""
    documents, counts = keyword_counts(pubs)
    documents, counts = stored(documents, "years"), stored(counts, "counts")
    frequent = counts.join(F.broadcast(documents), "year").where(F.col("publications") > error * F.col("documents"))
    order = [F.desc("publications"), F.asc("keyword")]
    best = top_k_per_group(counts, ["year"], order, k, spread=F.col("keyword"))
    kept = frequent.select(*counts.columns).union(best.select(*counts.columns)).distinct()
    write_tables({"years": documents, "keywords": kept}, out)


def top_keywords_by_span(spark: SparkSession, out: str, span: int = 5, k: int = 100) -> DataFrame:
    """The top ``k`` keywords of the ``span`` calendar years up to each year that
    has documents, from the summaries under ``out`` alone."""
    years = spark.read.parquet(os.path.join(out, "years")).select(F.col("year").alias("last_year"))
    counts = spark.read.parquet(os.path.join(out, "keywords"))
    reached = counts.withColumn("last_year", F.explode(F.sequence("year", F.col("year") + span - 1)))
    sums = reached.join(F.broadcast(years), "last_year").groupBy("last_year", "keyword").agg(
        F.sum("publications").cast("double").alias("publications_estimate")
    )
    ranked = top_k_per_group(sums, ["last_year"], [F.desc("publications_estimate"), F.asc("keyword")], k, spread=F.col("keyword"))
    return ranked.select("last_year", "rank", "keyword", "publications_estimate")
