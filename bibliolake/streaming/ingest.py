"""Streaming ingestion of uploaded archives and export lines.

Every job here is a Structured Streaming query with a checkpoint, so a
restart from the same checkpoint resumes where it stopped: the file sources
remember which files they have read, the state stores remember which keys
were seen, and the Parquet file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

import sys
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.functions.text import doc_id, valid_eid
from bibliolake.sources.archives import RECORD_SCHEMA, REPORT_SCHEMA, _inspect_batches, _unpack_batches, reported_problems
from bibliolake.sources.uploads import LOG_SCHEMA, SCHEMA, ZippedExports

# Functions of this module run inside Python workers; shipping them by value
# means executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_files(spark: SparkSession, path: str, schema: T.StructType | str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (files are read oldest first)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------- archives

SILVER_SCHEMA = f"{RECORD_SCHEMA}, content_sha256 string"


def _unpack_versions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of each upload with the checksum of its bytes."""
    for batch in batches:
        for i in range(len(batch)):
            upload = batch.iloc[[i]]
            for records in _unpack_batches(iter([upload])):
                yield records.assign(content_sha256=upload["content_sha256"].iloc[0])


def ingest_archives(uploads: DataFrame, out: str, available_now: bool = True) -> list:
    """Appends new uploads to the tables under ``out`` and returns the started queries.

    ``records`` gets the records of every upload whose key and bytes were not
    seen before; ``dropDuplicates`` keeps that state in the checkpoint.
    ``rejects`` names once what cannot be read of each. ``uploads`` logs
    every upload, so that ``latest_records`` knows which version counts.
    """
    signed = uploads.withColumn("content_sha256", F.sha2("content", 256))
    fresh = signed.dropDuplicates(["archive_key", "content_sha256"])
    report = fresh.select("archive_key", "uploaded_at", "content").mapInPandas(_inspect_batches, REPORT_SCHEMA)
    tables = {
        "records": fresh.select("archive_key", "content", "content_sha256").mapInPandas(_unpack_versions, SILVER_SCHEMA),
        "rejects": reported_problems(report),
        "uploads": signed.select("archive_key", "uploaded_at", "content_sha256"),
    }
    return [
        _run(
            table.writeStream.format("parquet")
            .option("path", os.path.join(out, name))
            .option("checkpointLocation", os.path.join(out, "_checkpoint", name))
            .outputMode("append"),
            available_now,
        )
        for name, table in tables.items()
    ]


def latest_records(spark: SparkSession, out: str) -> DataFrame:
    """The stored records of each archive's latest upload; none if that one is unreadable."""
    uploads = spark.read.schema("archive_key string, uploaded_at timestamp, content_sha256 string").parquet(os.path.join(out, "uploads"))
    latest = uploads.groupBy("archive_key").agg(F.max_by("content_sha256", "uploaded_at").alias("content_sha256"))
    records = spark.read.schema(SILVER_SCHEMA).parquet(os.path.join(out, "records"))
    return records.join(latest, ["archive_key", "content_sha256"], "left_semi").drop("content_sha256")


def follow_folder(spark: SparkSession, folder: str, out: str, available_now: bool = True):
    """Appends the records of archives that are new or changed in ``folder`` to
    the silver table under ``out``, and names what cannot be read beside it."""
    spark.dataSource.register(ZippedExports)
    arrivals = spark.readStream.format(ZippedExports.name()).option("path", folder).option("log", os.path.join(out, "versions")).load()
    return _run(
        arrivals.withColumn("readable", F.col("reason").isNull()).writeStream.format("parquet").partitionBy("readable")
        .option("path", os.path.join(out, "silver")).option("checkpointLocation", os.path.join(out, "_checkpoint")),
        available_now,
    )


def _standing(spark: SparkSession, out: str, readable: bool) -> DataFrame:
    """Rows of each archive's last version; one that was replaced no longer counts."""
    versions = spark.read.schema(LOG_SCHEMA).json(os.path.join(out, "versions"))
    last = versions.groupBy("archive_key").agg(F.max("version").alias("version"))
    rows = spark.read.schema(f"{SCHEMA}, readable boolean").parquet(os.path.join(out, "silver"))
    return rows.where(F.col("readable") == readable).join(last, ["archive_key", "version"], "left_semi")


def standing_records(spark: SparkSession, out: str) -> DataFrame:
    """The records that ``follow_folder`` stored of every archive as it last stood."""
    return _standing(spark, out, True).drop("version", "reason", "readable")


def standing_problems(spark: SparkSession, out: str) -> DataFrame:
    """``archive_key``, ``member`` (null for a whole archive) and ``reason`` of what cannot be read."""
    return _standing(spark, out, False).select("archive_key", "member", "reason")


# ---------------------------------------------------------------- first arrivals

FIRST_ARRIVAL_SCHEMA = "doc_id string, ingested_at timestamp, exported_at timestamp, source_file string, eid string"
# What a document's lines are ranked by, nulls last; the smallest is its first arrival.
_ARRIVAL_ORDER = ["ingested_at", "source_file", "exported_at", "eid"]


def _earliest(lines: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The earliest-arriving line of each document."""
    table = pa.Table.from_batches(lines).sort_by([(c, "ascending") for c in ["doc_id", *_ARRIVAL_ORDER]])
    ids = table["doc_id"].combine_chunks()
    begins = pa.concat_arrays([pa.array([True]), pc.not_equal(ids[1:], ids[:-1])])
    return table.filter(begins[: len(ids)]).combine_chunks().to_batches()


def _earliest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As ``_earliest``, over all batches of a partition.

    Lines are reduced whenever they are twice as many as were left the last
    time, so no more are held than that, however often a document is repeated."""
    lines, left = [], 0
    for batch in batches:
        lines.append(batch)
        if sum(map(len, lines)) > 2 * left:
            lines = _earliest(lines)
            left = sum(map(len, lines))
    if lines:
        yield from _earliest(lines)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Streaming: each valid document once, from its earliest-arriving line
    (ties by smallest ``source_file``, then export time and raw id); later
    copies are suppressed by the per-document state however late they come.

    A micro-batch is first reduced to one line for each of its documents,
    so it does not matter which of them ``dropDuplicates`` meets first."""
    valid = lines.where(valid_eid("eid")).select(
        doc_id("eid").alias("doc_id"), "ingested_at", "exported_at", "source_file", "eid"
    )
    return valid.repartition("doc_id").mapInArrow(_earliest_lines, FIRST_ARRIVAL_SCHEMA).dropDuplicates(["doc_id"])


def dedupe_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    return _run(
        first_arrivals(lines).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint).outputMode("append"),
        available_now,
    )


# ---------------------------------------------------------------- daily counts

LATE_TOLERANCE = "90 days"


def daily_counts(lines: DataFrame, lateness: str = LATE_TOLERANCE) -> DataFrame:
    """Streaming per-UTC-day counts of exported lines, event time ``exported_at``.

    Lines up to ``lateness`` behind the latest export time seen still count
    in their day; state for older days is dropped.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("exported_at")
    return (
        lines.withWatermark("exported_at", lateness)
        .groupBy(F.window("exported_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(valid_eid("eid"), F.lit(1))).alias("valid_lines"),
            F.collect_set("source_file").alias("_files"),
            F.max(delay).alias("_max_delay_us"),
        )
        .select(
            F.date_from_unix_date((F.unix_micros("w.start") / F.lit(86_400_000_000)).cast("int")).alias("export_day"),
            "lines",
            "valid_lines",
            F.size("_files").cast("long").alias("files"),
            (F.col("_max_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def write_changelog(updates: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Update-mode sink: each micro-batch's changed rows are appended under
    ``out/batch_id=<n>``. A replayed batch appends the same rows again under
    the same batch id, which ``latest_rows`` reads as one version, so replays
    change nothing and nothing is ever deleted."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return _run(
        updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint),
        available_now,
    )


def latest_rows(spark: SparkSession, changelog: str, key: str) -> DataFrame:
    """The newest version of each ``key`` in a changelog folder."""
    log = spark.read.parquet(changelog)
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    newest = F.max_by(F.struct(*cols), "batch_id").alias("_r")
    return log.groupBy(key).agg(newest).select(key, *[F.col("_r")[c].alias(c) for c in cols])
