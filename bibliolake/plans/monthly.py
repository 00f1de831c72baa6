"""The warehouse kept up to date by monthly loads.

A load adds the valid lines that arrived in one UTC month to the stored
tables. Months that are missing at the same time are loaded together: they are
read in one pass, and what each of them added is told by the ids. This writes
new files only, one folder for each table, and then enters them in the ledger
``loads``, a row for each month and table. Readers take the folders that the ledger names, so a
load that fails half-way leaves nothing behind that anyone reads, and a month
that is in the ledger is never loaded again.

``publication`` and the two bridges only grow. ``affiliation`` is also the
registry of affiliation ids: a load resolves and numbers only texts that no
earlier load had. ``author`` holds an id again when a smaller spelling of its name turns up;
readers take the smallest. ``document`` holds the current lines of what was loaded
together, and ``replaced`` names those that a line of a later month took the place of.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.operators.matching import compile_dictionaries, resolve_texts
from bibliolake.operators.relational import without_sort
from bibliolake.plans import warehouse
from bibliolake.plans.publications import explode_authors, explode_mentions, valid_lines
from bibliolake.session import sortable_id, stored

TABLES = [name for name in warehouse.TABLES if name != "journal"]
LEDGER = "load_month date, load string, table_name string, rows_added bigint, row_count bigint"
AFFILIATION = "affiliate_id bigint, affiliation string, university string, school string, city string, country string"
# Bits of an id below the number of its load; months are numbered in the order they were loaded.
PLACE_BITS = 52


def month_of(time: Column | str) -> Column:
    """The first day of a time's UTC month."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def within_month(lines: DataFrame, month: dt.date, last: dt.date | None = None) -> DataFrame:
    """The lines ingested in ``month``, or from then to the end of the month ``last``;
    a plain range, so the scan can skip the others' files."""
    end = ((last or month) + dt.timedelta(days=31)).replace(day=1)
    micros = lambda day: F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000))
    return lines.where((F.col("ingested_at") >= micros(month)) & (F.col("ingested_at") < micros(end)))


def ledger(spark: SparkSession, out: str, name: str = "loads", schema: str = LEDGER) -> DataFrame:
    """What was loaded into ``out``; no rows if nothing was."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(out, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Store:
    """The tables under ``out`` as the loads so far left them."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        self.entries = [row.asDict() for row in ledger(spark, out).collect()]
        self.loads = list(dict.fromkeys(row["load"] for row in self.entries))
        self.months = {row["load_month"] for row in self.entries}

    def added(self, name: str, empty: DataFrame) -> DataFrame:
        """Everything that loads wrote to a table; like ``empty`` before the first one."""
        if not self.loads:
            return empty.limit(0)
        return self.spark.read.schema(empty.schema).parquet(*[os.path.join(self.out, load, name) for load in self.loads])

    def count(self, name: str) -> int:
        return sum(row["rows_added"] for row in self.entries if row["table_name"] == name)


def load_number(row_id: Column | str) -> Column:
    """The number of the load that gave an id."""
    return F.shiftright(row_id, PLACE_BITS)


def load_months(store: Store, months: Iterable[dt.date], lines: DataFrame, compiled: Mapping[str, DataFrame]) -> None:
    """Adds the valid ``lines`` of those ``months`` to the tables that are not there already."""
    months = sorted(set(months) - store.months)
    if not months:
        return
    spark, load = store.spark, f"{months[-1]:%Y-%m}-{sortable_id()}"
    lines = valid_lines(within_month(lines, months[0], months[-1])).withColumn("load_month", month_of("ingested_at"))
    place = F.array_position(F.array(*[F.lit(month) for month in months]), F.col("load_month"))
    first_id = F.shiftleft(place - 1 + len(store.months), PLACE_BITS)
    lines = lines.where(place > 0).select("doc_id", "load_month", *warehouse.WAREHOUSE_COLUMNS, first_id.alias("first_id"))
    lines = stored(lines.withColumn("row_id", F.col("first_id") + F.monotonically_increasing_id()).drop("first_id"), "months")
    first_row = F.min("row_id").alias("first_row")

    mentions = explode_mentions(lines, ["row_id"])
    known = store.added("affiliation", spark.createDataFrame([], AFFILIATION))
    texts = stored(mentions.groupBy("affiliation").agg(first_row).join(known, "affiliation", "left_anti"), "texts")
    new = resolve_texts(texts, "affiliation", compiled).join(texts, "affiliation")
    first_id = F.shiftleft(load_number("first_row"), PLACE_BITS)
    new = stored(new.withColumn("affiliate_id", first_id + F.monotonically_increasing_id()).select(*known.columns), "affiliations")

    entries = explode_authors(lines, ["row_id"])
    authors = warehouse.author_dimension(entries, first_row)
    spelled = store.added("author", authors.drop("first_row")).groupBy("author_id").agg(F.min("author_name").alias("stored_name"))
    authors = stored(authors.join(spelled, "author_id", "left").where("stored_name is null or author_name < stored_name"), "authors")

    arrived = lines.groupBy("doc_id").agg(F.max("load_month").alias("load_month"), first_row)
    versions = current_versions(store, arrived).withColumnRenamed("load_month", "stored_month")
    arrived = stored(arrived.join(versions, "doc_id", "left"), "arrived")
    replaced = arrived.where("stored_month is not null").select("doc_id", F.least("load_month", "stored_month").alias("load_month"))

    paths = warehouse.write_tables(
        {
            "affiliation": new,
            "publication_affiliation": warehouse.affiliation_bridge(mentions, known.unionByName(new)),
            "author": authors.select("author_id", "author_name"),
            "publication_author": warehouse.author_bridge(entries),
            "document": warehouse.document_dimension(lines, ["load_month"]),
            "publication": warehouse.publication_fact(lines),
            "replaced": replaced,
        },
        os.path.join(store.out, load),
    )
    ids = {"affiliation": "affiliate_id", "publication_affiliation": "row_id", "publication_author": "row_id", "publication": "row_id"}
    counts = warehouse.table_counts(spark, {name: paths[name] for name in ids}, parts={name: load_number(key) for name, key in ids.items()})
    for name, rows in (("author", authors.where("stored_name is null")), ("document", arrived.where("stored_month is null"))):
        added = rows.groupBy(load_number("first_row").alias("part")).agg(F.count(F.lit(1)).alias("row_count"))
        counts = counts.unionByName(added.withColumn("table_name", F.lit(name)))
    added = {(row["table_name"], row["part"]): row["row_count"] for row in counts.collect()}
    totals, rows = {name: store.count(name) for name in TABLES}, []
    for number, month in enumerate(months, len(store.months)):
        for name in TABLES:
            totals[name] += added.get((name, number), 0)
            rows.append((month, load, name, added.get((name, number), 0), totals[name]))
    spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(os.path.join(store.out, "loads"))


def current_versions(store: Store, like: DataFrame) -> DataFrame:
    """``doc_id`` and the month that its stored row is from."""
    versions, replaced = (store.added(name, like.select("doc_id", "load_month")) for name in ("document", "replaced"))
    return versions.join(replaced, ["doc_id", "load_month"], "left_anti")


def load_new_months(spark: SparkSession, pubs: DataFrame, raw_dictionaries: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Loads every month of ``pubs`` that ``out`` lacks, and returns the
    ledger: ``load_month``, ``table_name``, ``rows_added`` and ``row_count`` after the load.

    Lines without a time of ingestion belong to no month."""
    store, compiled = Store(spark, out), compile_dictionaries(raw_dictionaries)
    compiled = {kind: stored(table, kind) for kind, table in compiled.items()}
    months = valid_lines(pubs).select(month_of("ingested_at").alias("month")).where("month is not null").distinct().collect()
    load_months(store, [row["month"] for row in months], pubs, compiled)
    return ledger(spark, out).drop("load")


def warehouse_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One of ``TABLES`` as it stands after the last load."""
    store = Store(spark, out)
    folders = [os.path.join(out, load, name) for load in store.loads]
    table = spark.read.parquet(*folders)
    if name == "author":
        return table.groupBy("author_id").agg(F.min("author_name").alias("author_name"))
    if name == "document":
        replaced = spark.read.parquet(*[os.path.join(out, load, "replaced") for load in store.loads])
        return table.join(without_sort(replaced), ["doc_id", "load_month"], "left_anti").drop("load_month")
    return table
