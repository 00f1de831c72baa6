"""Loading the raw input tables of the warehouse from a folder of Parquet files.

Each table lives in ``<root>/<name>.parquet``. Reading is lazy: column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

# The raw tables a warehouse run reads.
PUBLICATIONS = "pub_export"
JOURNALS = "journal_rank"
CITIES = "city_aliases"
UNIVERSITIES = "university_aliases"
SCHOOLS = "school_aliases"
LISTING = "bucket_listing"
ARCHIVES = "bronze_archives"

# The 32 export columns of a publication record, in export order.
EXPORT_COLUMNS = [
    "authors", "author_full_names", "author_ids", "title", "year", "source_title",
    "volume", "issue", "art_no", "page_start", "page_end", "page_count", "cited_by",
    "doi", "link", "affiliations", "authors_with_affiliations", "abstract",
    "author_keywords", "index_keywords", "references", "correspondence_address",
    "publisher", "issn", "isbn", "language", "abbreviated_source_title",
    "document_type", "publication_stage", "open_access", "source", "eid",
]

# Export headings whose column names do not follow the general rule.
HEADING_EXCEPTIONS = {
    "Author(s) ID": "author_ids",
    "Language of Original Document": "language",
}


def column_name(heading: str) -> str:
    """Export heading to column name: lower case, each run of other
    characters one ``_``, ends trimmed; a few headings are renamed."""
    if heading in HEADING_EXCEPTIONS:
        return HEADING_EXCEPTIONS[heading]
    return re.sub(r"[^a-z0-9]+", "_", heading.lower()).strip("_")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A pattern that matches the table alone, be it one file or a folder.

    File streams take a plain path for a folder and fail on a file."""
    return os.path.join(root, f"{name}.parque[t]")


def publications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PUBLICATIONS)


def journals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JOURNALS)


def dictionaries(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three alias dictionaries, keyed ``city``, ``university``, ``school``."""
    return {
        "city": read_table(spark, root, CITIES),
        "university": read_table(spark, root, UNIVERSITIES),
        "school": read_table(spark, root, SCHOOLS),
    }
