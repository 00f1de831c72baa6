"""Incremental maintenance of the document table by daily batches.

The stored table is merge-on-read: applying batches reduces their lines to
one summary row per (batch, source file, document) (the current line among
them, first and last ingestion time, line count) and appends them under a new
application folder, partitioned by batch. Reading the table keeps, for every
source file of a batch, only its latest application, so several loads of one
day add up and a repeated one changes nothing. It then merges batches per document with associative
aggregates (``min`` for the current line, ``min``/``max``/``sum`` for the
rest), which gives the same result as merging the batches one after another
in order. Nothing is ever deleted. ``compact`` writes the merged table as one snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.plans.publications import line_order, valid_lines
from bibliolake.session import sortable_id

DOCUMENT_FIELDS = ["title", "cited_by", "publication_stage"]


def summarize(lines: DataFrame, batch_col: str | None = None) -> DataFrame:
    """One summary row per (batch, source file, document) of valid lines."""
    valid = valid_lines(lines).withColumn("load_file", F.col("source_file"))
    keys = ([batch_col] if batch_col else []) + ["load_file", "doc_id"]
    return valid.groupBy(*keys).agg(
        F.min(line_order(DOCUMENT_FIELDS)).alias("current"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )


def utc_day(c: str = "ingested_at"):
    return F.date_from_unix_date((F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")).cast("string")


def apply_batches(lines: DataFrame, store: str, batch_col: str = "batch") -> None:
    """Merges the batches present in ``lines[batch_col]`` into ``store`` as a
    new application; earlier applications of other batches stay in effect."""
    (
        summarize(lines, batch_col)
        .withColumnRenamed(batch_col, "batch")
        .write.mode("errorifexists")
        .partitionBy("batch")
        .parquet(os.path.join(store, "deltas", f"application={sortable_id()}"))
    )


def apply_daily_batches(lines: DataFrame, store: str) -> None:
    """Splits lines into batches by UTC day of ``ingested_at`` and merges them."""
    apply_batches(lines.withColumn("batch", utc_day()), store, "batch")


def document_table(spark: SparkSession, store: str) -> DataFrame:
    """The current document table: one row per ``doc_id``."""
    deltas = spark.read.parquet(os.path.join(store, "deltas"))
    latest = deltas.groupBy(F.col("batch").alias("of_batch"), F.col("load_file").alias("of_file")).agg(F.max("application").alias("last"))
    # Lines without a source file count as one file's.
    same_load = F.col("batch").eqNullSafe(F.col("of_batch")) & F.col("load_file").eqNullSafe(F.col("of_file"))
    deltas = deltas.join(latest, same_load & (F.col("application") == F.col("last")), "left_semi")
    merged = deltas.groupBy("doc_id").agg(
        F.min("current").alias("current"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.sum("n_versions").alias("n_versions"),
    )
    return merged.select(
        "doc_id",
        *[F.col("current")[c].alias(c) for c in DOCUMENT_FIELDS],
        "first_ingested_at",
        "last_ingested_at",
        F.col("n_versions").cast("long").alias("n_versions"),
    )


def compact(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Writes the merged table as one snapshot at ``out`` (a new folder) and returns it."""
    document_table(spark, store).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
