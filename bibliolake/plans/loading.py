"""Loading unpacked export records into the warehouse.

Records become lines like those of the export table: the upload time is their
ingestion time and their place in the archive stands for the source file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.functions.text import normalize_issn
from bibliolake.operators.relational import broadcast_if_small
from bibliolake.plans import warehouse
from bibliolake.plans.journals import issn_index
from bibliolake.plans.quality import eid_quarantine


def load_records(
    spark: SparkSession,
    records: DataFrame,
    unreadable: DataFrame,
    journals_raw: DataFrame,
    raw_dictionaries: Mapping[str, DataFrame],
    out: str,
) -> DataFrame:
    """Builds the seven tables from ``records`` as a new version under ``out``
    and returns ``record_links`` of it.

    Three more tables are written with them: ``record`` tells which record each
    publication row is, ``unreadable_archive`` and ``invalid_record`` what was
    left out and why."""
    tables = warehouse.build_warehouse(records, journals_raw, raw_dictionaries, keep_lines="record")
    tables |= {"unreadable_archive": unreadable, "invalid_record": eid_quarantine(records)}
    paths = warehouse.write_version(spark, tables, out)
    return record_links({name: spark.read.parquet(path) for name, path in paths.items()})


def record_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each loaded record: its document, year, number of authors
    and affiliations, universities, and the journal of its document."""
    place = F.split("source_file", "\u0000")
    records = tables["record"].select(
        "row_id", place[0].alias("archive_key"), place[1].alias("member"), place[2].cast("int").alias("line_no")
    )
    authors = tables["publication_author"].groupBy("row_id").agg(F.count(F.lit(1)).cast("int").alias("n_authors"))
    names = tables["affiliation"].select("affiliate_id", "university")
    affiliations = tables["publication_affiliation"].join(names, "affiliate_id").groupBy("row_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_affiliations"), F.array_sort(F.collect_set("university")).alias("universities")
    )
    index = broadcast_if_small(issn_index(tables["journal"]).select("issn", "source_id"))
    sources = tables["document"].select("doc_id", normalize_issn("issn").alias("issn")).join(index, "issn").drop("issn")
    rows = tables["publication"].select("row_id", "doc_id", "year").join(records, "row_id")
    rows = rows.join(authors, "row_id", "left").join(affiliations, "row_id", "left").join(sources, "doc_id", "left")
    return rows.select(
        "archive_key", "member", "line_no", "doc_id", "year",
        F.coalesce("n_authors", F.lit(0)).alias("n_authors"),
        F.coalesce("n_affiliations", F.lit(0)).alias("n_affiliations"),
        F.coalesce("universities", F.array().cast("array<string>")).alias("universities"),
        "source_id",
    )
