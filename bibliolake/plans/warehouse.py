"""Building the seven warehouse tables from exports, ranking and dictionaries.

Star schema::

    author --author_id-- publication_author --row_id--+
                                                      +-- publication --doc_id-- document
    affiliation --affiliate_id-- publication_affiliation --row_id--+

plus the journal dimension, joined to documents by ISSN. Each builder is a
DataFrame; ``build_warehouse`` numbers the input lines once and derives every
table from that one keyed input, so the ids agree across tables and reruns.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.functions.text import strip_quotes, year_int
from bibliolake.operators.keys import with_dense_id, with_row_id
from bibliolake.operators.matching import compile_dictionaries, resolve_texts
from bibliolake.plans.journals import journal_dimension
from bibliolake.plans.publications import current_rows, explode_authors, explode_mentions, valid_lines
from bibliolake.session import sortable_id
from bibliolake.sources.csv_io import flat_values, write_delimited

# Columns of the curated staging table, in order, after the line id.
CURATED_COLUMNS = [
    "authors", "author_full_names", "author_ids", "title", "year", "source_title", "volume", "issue",
    "art_no", "page_start", "page_end", "page_count", "doi", "link", "abstract", "author_keywords",
    "index_keywords", "references", "issn", "language", "document_type", "publication_stage",
    "open_access", "source", "eid",
]
# Descriptive columns of the document dimension, in order, after doc_id.
DOCUMENT_COLUMNS = [
    "doi", "title", "document_type", "volume", "issue", "art_no", "page_start", "page_end",
    "page_count", "link", "abstract", "issn", "language", "author_keywords", "references",
]
# Columns of the publication fact after row_id, doc_id and year.
FACT_COLUMNS = ["source_title", "index_keywords", "publication_stage", "open_access", "source"]
AUTHOR_COLUMNS = ["authors", "author_full_names", "author_ids"]
# Columns of the export that the seven tables are made from.
WAREHOUSE_COLUMNS = sorted(
    {*DOCUMENT_COLUMNS, *FACT_COLUMNS, "year", "eid", "affiliations", "author_full_names", "source_file", "ingested_at"}
)
# Table writes submitted to Spark at the same time.
MAX_CONCURRENT_WRITES = 8

# Versions of the warehouse under one folder, a row for each table.
VERSIONS = "version string, name string"

TABLES = [
    "affiliation", "publication_affiliation", "author", "publication_author",
    "document", "publication", "journal",
]


def number_lines(pubs: DataFrame, columns: Sequence[str] | None = None, name: str = "row_id") -> DataFrame:
    """Every line with a stable unique bigint ``name``, stored.

    All jobs number all lines, valid or not, so a line has the same id in
    each. ``columns`` names those to keep, for only they are then stored."""
    return with_row_id(pubs, name, columns)


# ---------------------------------------------------------------- affiliations


def affiliation_dimension(mentions: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct mention text: ``affiliate_id`` 1..N in binary order
    of the text, and its resolved school, university, city and country."""
    resolved = resolve_texts(mentions.select("affiliation"), "affiliation", compiled)
    numbered = with_dense_id(resolved, ["affiliation"], name="affiliate_id")
    return numbered.select("affiliate_id", "affiliation", "university", "school", "city", "country")


def affiliation_bridge(mentions: DataFrame, dimension: DataFrame, line_key: str = "row_id") -> DataFrame:
    """Distinct (line, affiliate_id) pairs."""
    keys = dimension.select("affiliation", "affiliate_id")
    return mentions.select(line_key, "affiliation").join(keys, "affiliation").select(line_key, "affiliate_id").distinct()


def curate_publications(lines: DataFrame, line_key: str = "row_id") -> DataFrame:
    """Staging table: one row per line with the kept columns, every ``"`` deleted."""
    return lines.select(
        F.col(line_key).cast("long").alias("line_id"),
        *[strip_quotes(c).alias(c) for c in CURATED_COLUMNS],
    )


# ---------------------------------------------------------------- authors


def author_dimension(entries: DataFrame, *others: Column) -> DataFrame:
    """One row per author id with one of the spellings seen with it (the
    smallest, so reruns agree), and with ``others``, aggregates of its entries."""
    return (
        entries.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.min("author_name").alias("author_name"), *others)
    )


def author_bridge(entries: DataFrame, line_key: str = "row_id") -> DataFrame:
    """Distinct (line, author_id) pairs: every authorship is kept."""
    return entries.where(F.col("author_id").isNotNull()).select(line_key, "author_id").distinct()


def detach_authors(lines: DataFrame) -> DataFrame:
    """Staging table without the three author columns."""
    return lines.drop(*AUTHOR_COLUMNS)


# ---------------------------------------------------------------- documents


def document_dimension(valid: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """One row per ``doc_id`` from its latest-ingested line (ties by smallest
    ``source_file``), descriptive columns with ``"`` deleted, and ``others`` as
    they are. Lines are numbered."""
    current = current_rows(valid, DOCUMENT_COLUMNS)
    return current.select("doc_id", *[strip_quotes(c).alias(c) for c in DOCUMENT_COLUMNS], *others)


def publication_fact(valid: DataFrame, line_key: str = "row_id") -> DataFrame:
    """One row per valid line (repeats kept): line id, doc_id, typed year and
    the remaining publication columns, ``"`` deleted."""
    return valid.select(
        F.col(line_key).alias("row_id"),
        "doc_id",
        year_int("year").alias("year"),
        *[strip_quotes(c).alias(c) for c in FACT_COLUMNS],
    )


# ---------------------------------------------------------------- the whole run


def build_warehouse(
    pubs: DataFrame,
    journals_raw: DataFrame,
    raw_dictionaries: Mapping[str, DataFrame],
    keep_lines: str | None = None,
) -> dict[str, DataFrame]:
    """All seven tables from valid lines, with run-wide line ids.

    ``keep_lines`` names an eighth table that tells the source file of each line.

    EIDs are validated before any table is built, so bridges only refer to
    publications that exist in the fact table.
    """
    lines = valid_lines(number_lines(pubs, WAREHOUSE_COLUMNS))
    compiled = compile_dictionaries(raw_dictionaries)
    mentions = explode_mentions(lines, ["row_id"])
    affiliation = affiliation_dimension(mentions, compiled)
    entries = explode_authors(lines, ["row_id"])
    sources = {keep_lines: lines.select("row_id", "source_file")} if keep_lines else {}
    return sources | {
        "affiliation": affiliation,
        "publication_affiliation": affiliation_bridge(mentions, affiliation),
        "author": author_dimension(entries),
        "publication_author": author_bridge(entries),
        "document": document_dimension(lines),
        "publication": publication_fact(lines),
        "journal": journal_dimension(journals_raw),
    }


def write_tables(
    tables: Mapping[str, DataFrame], out: str, fmt: str = "parquet", replace: bool = False
) -> dict[str, str]:
    """Writes each table to ``out/<name>``. An existing folder is an error
    unless ``replace`` asks to replace its contents. The format ``csv`` is
    pipe-delimited text with a header, lists joined by commas."""
    paths = {name: os.path.join(out, name) for name in tables}
    mode = "overwrite" if replace else "errorifexists"

    def write(name: str) -> None:
        if fmt == "csv":
            write_delimited(flat_values(tables[name]), paths[name], replace=replace)
        else:
            tables[name].write.mode(mode).format(fmt).save(paths[name])

    # The tables are independent, so their write jobs are submitted together
    # and share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), MAX_CONCURRENT_WRITES))) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    return paths


def table_counts(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet", parts: Mapping[str, Column] | None = None
) -> DataFrame:
    """``(table_name, row_count)`` of written tables (counts come from the
    files just written, so the lineage is not recomputed). With ``parts``, a
    column for each table, rows are counted for each of its values, ``part``."""
    frames = [
        spark.read.format(fmt).load(p).groupBy(*([parts[n].alias("part")] if parts else []))
        .agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n))
        for n, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", *(["part"] if parts else []), "row_count")


def write_version(
    spark: SparkSession, tables: Mapping[str, DataFrame], out: str, fmt: str = "parquet"
) -> dict[str, str]:
    """Writes the tables to a new folder under ``out`` and makes it the current version.

    The version counts only once all tables are written, so readers of
    ``current_version`` never see a mixture, nor anything of a run that
    failed. Earlier versions stay until their owner removes them."""
    version = sortable_id()
    paths = write_tables(tables, os.path.join(out, version), fmt)
    spark.createDataFrame([(version, name) for name in tables], VERSIONS).coalesce(1).write.mode("append").parquet(
        os.path.join(out, "versions")
    )
    return paths


def current_version(spark: SparkSession, out: str) -> dict[str, str]:
    """Paths of the tables that the last complete ``write_version`` wrote to ``out``."""
    versions = spark.read.schema(VERSIONS).parquet(os.path.join(out, "versions"))
    last = versions.groupBy("name").agg(F.max("version").alias("version")).collect()
    newest = max(row["version"] for row in last)
    return {row["name"]: os.path.join(out, newest, row["name"]) for row in last if row["version"] == newest}


def publish_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    database: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Registers written tables as catalog tables over their folders,
    replacing earlier ones, and reports ``table_name, row_count, column_count``
    as SQL sees them."""
    db = database or spark.catalog.currentDatabase()
    rows = []
    for name, path in paths.items():
        qualified = f"`{db}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{db}.{name}", path=path, source=fmt)
        frame = spark.sql(f"SELECT COUNT(*) AS row_count FROM {qualified}")
        ncols = len(spark.table(f"{db}.{name}").columns)
        rows.append(frame.select(F.lit(name).alias("table_name"), "row_count", F.lit(ncols).alias("column_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
