"""Publications and citations per university and year, kept up to date by monthly loads.

A document counts by its current line. A load therefore does not recount: it
compares each document that arrived with what the store says the document
counted as, and takes back the old figures while adding the new ones. These
signed changes are stored by load; their sum is the scoreboard.

Each load writes a new folder and then enters it in the ledger ``loads``.
Readers take only folders that the ledger names, so a failed load leaves
nothing behind that anyone reads, and a month is never loaded twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.functions.text import to_int, year_int
from bibliolake.operators.matching import compile_dictionaries, resolve_texts
from bibliolake.plans.monthly import ledger, month_of, within_month
from bibliolake.plans.publications import current_lines, explode_mentions, valid_lines
from bibliolake.plans.warehouse import write_tables
from bibliolake.session import sortable_id, stored

LOADS = "load_month date, load string"
COUNTED = "doc_id string, newest bigint, year int, citations bigint, universities array<string>"
CHANGES = (
    "load_month date, university string, year int, publications_change bigint, citations_change bigint, "
    "publications bigint, citations bigint"
)


def _loaded(spark: SparkSession, out: str, loads: list[str], name: str, schema: str) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(out, load, name) for load in loads])


def counted_documents(lines: DataFrame, universities: Mapping[str, DataFrame]) -> DataFrame:
    """What each document counts as by its current line: ``newest`` (when the line
    arrived), ``year``, ``citations`` and its distinct ``universities``."""
    lines = lines.withColumn("arrived", F.unix_micros("ingested_at"))
    current = stored(current_lines(lines, ["year", "affiliations", "cited_by", "arrived"], ties=()), "current")
    mentions = explode_mentions(current, ["doc_id"])
    resolved = resolve_texts(mentions, "affiliation", universities).where("university is not null")
    found = mentions.join(resolved, "affiliation").groupBy("doc_id").agg(F.collect_set("university").alias("universities"))
    citations = F.coalesce(to_int(F.trim("cited_by"), "bigint"), F.lit(0).cast("bigint"))
    return current.join(found, "doc_id", "left").select(
        "doc_id", F.col("arrived").alias("newest"), year_int("year").alias("year"), citations.alias("citations"),
        F.coalesce("universities", F.array().cast("array<string>")).alias("universities"),
    )


def signed_changes(arrived: DataFrame, counted: DataFrame) -> DataFrame:
    """How the figures of each university and year move when the documents of
    ``arrived`` replace older versions of themselves in ``counted``."""
    values = ["year", "citations", "universities"]
    before = counted.join(arrived.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max(F.struct("newest", *values)).alias("before")
    )
    replaced = arrived.join(before, "doc_id", "left").where("before is null or newest > before.newest")
    versions = F.array(
        F.struct(F.lit(1).alias("sign"), *values),
        F.struct(F.lit(-1).alias("sign"), *[F.col(f"before.{c}").alias(c) for c in values]),
    )
    parts = replaced.select(F.inline(versions)).where("year is not null").select(
        "sign", "year", "citations", F.explode("universities").alias("university")
    )
    changes = parts.groupBy("university", "year").agg(
        F.sum("sign").alias("publications_change"), F.sum(F.col("sign") * F.col("citations")).alias("citations_change")
    )
    return changes.where("publications_change <> 0 or citations_change <> 0")


def totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("university", "year").agg(
        F.sum("publications_change").alias("publications"), F.sum("citations_change").alias("citations")
    )


def load_new_months(spark: SparkSession, pubs: DataFrame, university_aliases: DataFrame, out: str) -> DataFrame:
    """Loads every month of ``pubs`` that ``out`` lacks, oldest first, and returns
    the log: for each load the universities and years whose figures it changed,
    with ``publications`` and ``citations`` after the load.

    A month older than those loaded may come late; only documents without a
    newer line are then counted by it. Lines without a time of ingestion belong
    to no month."""
    universities = {kind: stored(table, kind) for kind, table in compile_dictionaries({"university": university_aliases}).items()}
    entries = ledger(spark, out, schema=LOADS).collect()
    loads, done = [row["load"] for row in entries], {row["load_month"] for row in entries}
    valid = valid_lines(pubs)
    months = valid.select(month_of("ingested_at").alias("month")).where("month is not null").distinct().collect()
    for month in sorted({row["month"] for row in months} - done):
        loads.append(_load(spark, within_month(valid, month), month, universities, out, loads))
    return _loaded(spark, out, loads, "changes", CHANGES).select("load_month", "university", "year", "publications", "citations")


def _load(
    spark: SparkSession, lines: DataFrame, month: dt.date, universities: Mapping[str, DataFrame], out: str, loads: list[str]
) -> str:
    load = f"{month:%Y-%m}-{sortable_id()}"
    arrived = stored(counted_documents(lines, universities), "arrived")
    changes = signed_changes(arrived, _loaded(spark, out, loads, "documents", COUNTED))
    earlier = totals(_loaded(spark, out, loads, "changes", CHANGES))
    after = changes.join(earlier, ["university", "year"], "left").select(
        F.lit(month).alias("load_month"), "university", "year", "publications_change", "citations_change",
        *[(F.coalesce(c, F.lit(0)) + F.col(f"{c}_change")).alias(c) for c in ("publications", "citations")],
    )
    write_tables({"documents": arrived, "changes": after}, os.path.join(out, load))
    spark.createDataFrame([(month, load)], LOADS).coalesce(1).write.mode("append").parquet(os.path.join(out, "loads"))
    return load


def scoreboard(spark: SparkSession, out: str) -> DataFrame:
    """``university``, ``year``, ``publications`` and ``citations`` after the last load."""
    loads = [row["load"] for row in ledger(spark, out, schema=LOADS).collect()]
    return totals(_loaded(spark, out, loads, "changes", CHANGES)).where("publications > 0")
