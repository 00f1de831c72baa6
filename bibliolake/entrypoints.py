"""Runnable jobs and reports: each function takes a session and the folder
holding the raw tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that write tables take an optional ``out`` folder; when it is omitted a
fresh folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.operators.dictionaries import dictionary_entries, read_dictionary_files, write_dictionary_files
from bibliolake.operators.matching import compile_dictionaries, resolve_texts, resolve_whole_words
from bibliolake.plans import (
    analytics, areas, dashboard, journals, keyword_summaries, loading, monthly, networks, partnerships, quality, scoreboard, sketches,
    themes, warehouse,
)
from bibliolake.plans.publications import explode_authors, explode_mentions, valid_lines
from bibliolake.session import scratch_path, sortable_id, stored
from bibliolake.sources import archives, csv_io
from bibliolake.sources import tables as T
from bibliolake.streaming import ingest, upsert


def _dictionaries(spark: SparkSession, root: str, files: str | None = None) -> dict[str, DataFrame]:
    """The dictionaries, from the folder ``files`` of JSON files if it is given."""
    return read_dictionary_files(spark, files) if files else T.dictionaries(spark, root)


def _compiled(spark: SparkSession, root: str, kinds=("city", "university", "school"), files: str | None = None):
    raw = _dictionaries(spark, root, files)
    return compile_dictionaries({k: raw[k] for k in kinds})


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or scratch_path(spark, label)


# ---------------------------------------------------------------- warehouse jobs


def affiliation_job(
    spark: SparkSession, root: str, out: str | None = None, dictionary_files: str | None = None
) -> DataFrame:
    """Affiliation dimension, its publication bridge and the curated staging
    table, written under ``out``; returns the dimension as written."""
    out = _out(spark, out, "affiliation_job")
    lines = warehouse.number_lines(T.publications(spark, root), [*warehouse.CURATED_COLUMNS, "affiliations"])
    mentions = explode_mentions(lines, ["row_id"])
    dim = warehouse.affiliation_dimension(mentions, _compiled(spark, root, files=dictionary_files))
    paths = warehouse.write_tables(
        {
            "affiliation": dim,
            "publication_affiliation": warehouse.affiliation_bridge(mentions, dim),
            "curated_publication": warehouse.curate_publications(lines),
        },
        out,
    )
    return spark.read.parquet(paths["affiliation"])


def author_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Author dimension, the bridge keeping every authorship, and the staging
    table without author columns; returns the dimension as written."""
    out = _out(spark, out, "author_job")
    lines = warehouse.number_lines(T.publications(spark, root))
    entries = explode_authors(lines, ["row_id"])
    paths = warehouse.write_tables(
        {
            "author": warehouse.author_dimension(entries),
            "publication_author": warehouse.author_bridge(entries),
            "publication_staging": warehouse.detach_authors(lines),
        },
        out,
    )
    return spark.read.parquet(paths["author"])


def document_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Document dimension and publication fact of valid lines; returns the dimension."""
    out = _out(spark, out, "document_job")
    columns = [c for c in warehouse.WAREHOUSE_COLUMNS if c != "affiliations"]
    valid = valid_lines(warehouse.number_lines(T.publications(spark, root), columns))
    paths = warehouse.write_tables(
        {"document": warehouse.document_dimension(valid), "publication": warehouse.publication_fact(valid)}, out
    )
    return spark.read.parquet(paths["document"])


def journal_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed journal dimension; returns it as written."""
    out = _out(spark, out, "journal_job")
    paths = warehouse.write_tables({"journal": journals.journal_dimension(T.journals(spark, root))}, out)
    return spark.read.parquet(paths["journal"])


def _warehouse(spark: SparkSession, root: str, dictionary_files: str | None) -> dict[str, DataFrame]:
    return warehouse.build_warehouse(
        T.publications(spark, root), T.journals(spark, root), _dictionaries(spark, root, dictionary_files)
    )


def warehouse_refresh(
    spark: SparkSession, root: str, out: str | None = None, dictionary_files: str | None = None
) -> DataFrame:
    """All seven tables rebuilt as the new current version under ``out``; one
    row count per table."""
    out = _out(spark, out, "warehouse")
    return warehouse.table_counts(spark, warehouse.write_version(spark, _warehouse(spark, root, dictionary_files), out))


def warehouse_monthly_load(
    spark: SparkSession, root: str, out: str | None = None, dictionary_files: str | None = None
) -> DataFrame:
    """Adds the months that ``out`` lacks to the tables stored there; what each
    load added. ``monthly.warehouse_table`` reads the tables."""
    out = _out(spark, out, "monthly")
    return monthly.load_new_months(spark, T.publications(spark, root), _dictionaries(spark, root, dictionary_files), out)


def catalog_publish(spark: SparkSession, root: str, out: str | None = None, database: str | None = None) -> DataFrame:
    """Rebuilds the warehouse and registers its seven tables for SQL, in place
    of those published before."""
    out = _out(spark, out, "catalog")
    return warehouse.publish_tables(spark, warehouse.write_version(spark, _warehouse(spark, root, None), out), database)


def warehouse_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The seven tables as a new version of pipe-delimited text with headers;
    returns the document table as read back."""
    out = _out(spark, out, "warehouse_text")
    tables = _warehouse(spark, root, None)
    paths = warehouse.write_version(spark, tables, out, fmt="csv")
    return csv_io.read_delimited(spark, paths["document"], tables["document"].columns)


def archive_warehouse_load(
    spark: SparkSession, root: str, out: str | None = None, dictionary_files: str | None = None
) -> DataFrame:
    """Loads the uploaded archives into the seven tables and returns how each
    valid record is linked in them.

    The dictionaries are read from the JSON files in ``dictionary_files``;
    without that folder they are first written there from the tables. Unreadable
    archives and records without a valid id are written beside the tables."""
    out = _out(spark, out, "archive_warehouse")
    if dictionary_files is None:
        dictionary_files = os.path.join(out, "dictionaries", sortable_id())
        write_dictionary_files(T.dictionaries(spark, root), dictionary_files)
    uploads = T.read_table(spark, root, T.ARCHIVES)
    records = stored(archives.dated_records(uploads), "records")
    return loading.load_records(
        spark, records, archives.unreadable_parts(uploads), T.journals(spark, root),
        _dictionaries(spark, root, dictionary_files), out,
    )


def dictionary_json_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the three dictionaries as JSON files and returns what the files hold."""
    out = _out(spark, out, "dictionary_json")
    write_dictionary_files(T.dictionaries(spark, root), out)
    return dictionary_entries(read_dictionary_files(spark, out))


def curate_publications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "curated")
    lines = warehouse.number_lines(T.publications(spark, root), warehouse.CURATED_COLUMNS)
    paths = warehouse.write_tables({"curated_publication": warehouse.curate_publications(lines)}, out)
    return spark.read.parquet(paths["curated_publication"])


def publication_row_ids(spark: SparkSession, root: str) -> DataFrame:
    columns = ["eid", "source_file", "ingested_at"]
    return warehouse.number_lines(T.publications(spark, root), columns).select("row_id", *columns)


# ---------------------------------------------------------------- mentions and matching


def affiliation_mentions(spark: SparkSession, root: str) -> DataFrame:
    return explode_mentions(T.publications(spark, root), ["eid", "source_file", "ingested_at"])


def author_mentions(spark: SparkSession, root: str) -> DataFrame:
    return explode_authors(T.publications(spark, root), ["eid", "source_file"])


def _distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    return affiliation_mentions(spark, root).select("affiliation").distinct()


def city_matching(spark: SparkSession, root: str) -> DataFrame:
    out = resolve_texts(_distinct_texts(spark, root), "affiliation", _compiled(spark, root, ("city",)))
    return out.select("affiliation", "city")


def university_matching(spark: SparkSession, root: str) -> DataFrame:
    out = resolve_texts(_distinct_texts(spark, root), "affiliation", _compiled(spark, root, ("university",)))
    return out.select("affiliation", "university")


def school_matching(spark: SparkSession, root: str) -> DataFrame:
    out = resolve_texts(_distinct_texts(spark, root), "affiliation", _compiled(spark, root))
    return out.select("affiliation", "city", "university", "school")


def country_tagging(spark: SparkSession, root: str) -> DataFrame:
    out = resolve_texts(_distinct_texts(spark, root), "affiliation", {})
    return out.select("affiliation", "country")


def whole_word_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Affiliations resolved by whole words, beside the university that ``university_matching`` gives."""
    texts = stored(_distinct_texts(spark, root), "texts")
    default = resolve_texts(texts, "affiliation", _compiled(spark, root, ("university",)))
    found = resolve_whole_words(texts, "affiliation", T.dictionaries(spark, root))
    return found.join(default.select("affiliation", F.col("university").alias("default_university")), "affiliation")


def affiliation_resolution(spark: SparkSession, root: str) -> DataFrame:
    mentions = affiliation_mentions(spark, root)
    resolved = resolve_texts(mentions.select("affiliation"), "affiliation", _compiled(spark, root))
    return mentions.join(resolved, "affiliation").select(
        "eid", "source_file", "ingested_at", "pos", "affiliation", "school", "university", "city", "country"
    )


def _dictionary(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return compile_dictionaries({kind: T.dictionaries(spark, root)[kind]})[kind]


def city_dictionary_compile(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root, "city")


def university_dictionary_compile(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root, "university")


def school_dictionary_compile(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root, "school")


# ---------------------------------------------------------------- analyses


def institution_output(spark: SparkSession, root: str) -> DataFrame:
    """Publications per year for each resolved university (the flagship report)."""
    return analytics.institution_output(T.publications(spark, root), _compiled(spark, root, ("university",)))


def school_output(spark: SparkSession, root: str) -> DataFrame:
    return analytics.institution_output(T.publications(spark, root), _compiled(spark, root), level="school")


def city_output(spark: SparkSession, root: str) -> DataFrame:
    return analytics.institution_output(T.publications(spark, root), _compiled(spark, root, ("city",)), level="city")


def top_authors(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return analytics.top_authors(T.publications(spark, root), k)


def author_collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    return analytics.author_collaboration_edges(T.publications(spark, root))


def university_collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    return analytics.university_collaboration_edges(T.publications(spark, root), _compiled(spark, root))


def international_collaboration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.international_collaboration(T.publications(spark, root))


def language_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.language_distribution(T.publications(spark, root))


def keyword_trends(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.keyword_trends(T.publications(spark, root), k)


def research_area_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.research_area_activity(T.publications(spark, root), _journal_dim(spark, root))


def _journal_dim(spark: SparkSession, root: str) -> DataFrame:
    return journals.journal_dimension(T.journals(spark, root))


def document_journal_match(spark: SparkSession, root: str) -> DataFrame:
    return analytics.document_journal_match(T.publications(spark, root), _journal_dim(spark, root))


def open_access_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_access_share(T.publications(spark, root))


def document_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.document_type_mix(T.publications(spark, root))


def journal_quartile_output(spark: SparkSession, root: str) -> DataFrame:
    return analytics.journal_quartile_output(T.publications(spark, root), _journal_dim(spark, root))


def top_journals(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return analytics.top_journals(T.publications(spark, root), _journal_dim(spark, root), k)


def team_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_size_distribution(T.publications(spark, root))


def author_h_index(spark: SparkSession, root: str) -> DataFrame:
    """Per author: publications, citations and h-index."""
    return analytics.author_h_index(T.publications(spark, root))


def institution_citation_impact(spark: SparkSession, root: str) -> DataFrame:
    """Citations of each university against the average of the same years."""
    return analytics.institution_citation_impact(T.publications(spark, root), _compiled(spark, root, ("university",)))


def institution_output_by_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Where institutions publish: output per year and journal quartile."""
    return analytics.institution_output_by_quartile(
        T.publications(spark, root), _compiled(spark, root, ("university",)), _journal_dim(spark, root)
    )


def university_specialisation(spark: SparkSession, root: str) -> DataFrame:
    """Subject areas that take a larger share at a university than elsewhere."""
    return analytics.university_specialisation(
        T.publications(spark, root), _compiled(spark, root, ("university",)), _journal_dim(spark, root)
    )


def partner_countries(spark: SparkSession, root: str) -> DataFrame:
    """Foreign countries that home institutions publish with, by year."""
    return analytics.partner_countries(T.publications(spark, root), T.journals(spark, root))


def keyword_emergence(spark: SparkSession, root: str, window: int = 5, k: int = 10) -> DataFrame:
    """Keywords on the rise, by year."""
    return analytics.keyword_emergence(T.publications(spark, root), window, k)


def author_affiliation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the table that links authors to their own affiliations and returns it."""
    out = _out(spark, out, "author_affiliation")
    links = analytics.author_affiliations(T.publications(spark, root), _compiled(spark, root))
    paths = warehouse.write_tables({"author_affiliation": links}, out)
    return spark.read.parquet(paths["author_affiliation"])


def coauthor_degree(spark: SparkSession, root: str) -> DataFrame:
    return analytics.coauthor_degree(T.publications(spark, root))


def unresolved_affiliations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unresolved_affiliations(T.publications(spark, root), _compiled(spark, root))


def alias_suggestions(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Spellings that the university dictionary seems to lack."""
    universities = _compiled(spark, root, ("university",))
    unresolved = analytics.unresolved_affiliations(T.publications(spark, root), universities)
    return quality.alias_suggestions(unresolved, universities["university"], max_distance)


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dictionary_coverage(T.publications(spark, root), _compiled(spark, root))


def duplicate_eid_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_eid_report(T.publications(spark, root), T.EXPORT_COLUMNS)


def author_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return analytics.author_name_variants(T.publications(spark, root))


def keyword_cooccurrence(spark: SparkSession, root: str, min_docs: int = 2) -> DataFrame:
    return analytics.keyword_cooccurrence(T.publications(spark, root), min_docs)


def publication_wide_view(spark: SparkSession, root: str) -> DataFrame:
    return analytics.publication_wide_view(T.publications(spark, root), _compiled(spark, root), _journal_dim(spark, root))


def language_by_university(spark: SparkSession, root: str) -> DataFrame:
    return analytics.language_by_university(T.publications(spark, root), _compiled(spark, root))


def university_international_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.university_international_share(T.publications(spark, root), _compiled(spark, root))


def publication_affiliation_lists(spark: SparkSession, root: str) -> DataFrame:
    pubs = T.publications(spark, root)
    mentions = explode_mentions(pubs, [])
    dim = warehouse.affiliation_dimension(mentions, _compiled(spark, root))
    return analytics.publication_affiliation_lists(pubs, dim)


def publication_author_lists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.publication_author_lists(T.publications(spark, root))


# ---------------------------------------------------------------- journals


def journal_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "journal_quarantine")
    paths = warehouse.write_tables({"journal_quarantine": journals.journal_rejects(T.journals(spark, root))}, out)
    return spark.read.parquet(paths["journal_quarantine"])


def journal_issn_index(spark: SparkSession, root: str) -> DataFrame:
    return journals.issn_index(_journal_dim(spark, root))


def journal_issn_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return journals.issn_conflicts(T.journals(spark, root))


def eid_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "eid_quarantine")
    paths = warehouse.write_tables({"eid_quarantine": quality.eid_quarantine(T.publications(spark, root))}, out)
    return spark.read.parquet(paths["eid_quarantine"])


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.alias_conflicts(_compiled(spark, root))


def cleanup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labels every key of the bucket listing keep or delete; deletes nothing."""
    out = _out(spark, out, "cleanup_plan")
    plan = quality.retention_plan(T.read_table(spark, root, T.LISTING))
    paths = warehouse.write_tables({"cleanup_plan": plan}, out)
    return spark.read.parquet(paths["cleanup_plan"])


# ---------------------------------------------------------------- text files


def export_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the export table as pipe-delimited text with a header and reads it back."""
    out = _out(spark, out, "export_csv")
    columns = T.EXPORT_COLUMNS + ["source_file", "exported_at", "ingested_at"]
    pubs = T.publications(spark, root).select(*columns)
    csv_io.write_delimited(pubs, out, sep="|")
    return csv_io.read_delimited(spark, out, columns, sep="|", timestamps=("exported_at", "ingested_at"))


def journal_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the journal ranking as quoted comma text and reads it back as text."""
    out = _out(spark, out, "journal_csv")
    raw = T.journals(spark, root)
    csv_io.write_quoted_csv(raw, out)
    return csv_io.read_quoted_csv(spark, out, raw.columns)


def unquoted_journal_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exports the journal dimension as unquoted pipe-delimited text and reads it back."""
    out = _out(spark, out, "journal_unquoted")
    dim = _journal_dim(spark, root)
    csv_io.write_unquoted(dim, out)
    return csv_io.read_unquoted(spark, out, dim.columns)


# ---------------------------------------------------------------- archives and streams


def archive_unpack(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Records of every archive key's latest upload, columns aligned by header.

    Archives and members that cannot be read are written to the new folder
    ``rejects`` with the reason."""
    uploads = T.read_table(spark, root, T.ARCHIVES)
    archives.unreadable_parts(uploads).write.parquet(_out(spark, rejects, "unreadable_archives"))
    return archives.read_zipped_exports(uploads)


def archive_member_report(spark: SparkSession, root: str) -> DataFrame:
    return archives.archive_report(T.read_table(spark, root, T.ARCHIVES)).drop("problems")


def archive_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams the uploads into an append-only silver table; returns the records
    of each archive's latest upload."""
    out = _out(spark, out, "silver")
    schema = T.read_table(spark, root, T.ARCHIVES).schema
    ingest.ingest_archives(ingest.stream_files(spark, T.stream_path(root, T.ARCHIVES), schema), out)
    return ingest.latest_records(spark, out)


def archive_folder_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads the archives that came to ``folder`` since the last call with the same
    ``out``; returns the records of every archive as it last stood."""
    out = _out(spark, out, "followed")
    ingest.follow_folder(spark, folder, out)
    return ingest.standing_records(spark, out)


def stream_eid_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams export lines and keeps each document's first arrival; returns the output table."""
    out = _out(spark, out, "first_arrivals")
    schema = T.publications(spark, root).schema
    lines = ingest.stream_files(spark, T.stream_path(root, T.PUBLICATIONS), schema)
    ingest.dedupe_stream(lines, os.path.join(out, "documents"), os.path.join(out, "_checkpoint"))
    return spark.read.parquet(os.path.join(out, "documents"))


def stream_ingest_daily_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams export lines into per-day counts with a 90-day lateness bound."""
    out = _out(spark, out, "daily_counts")
    schema = T.publications(spark, root).schema
    lines = ingest.stream_files(spark, T.stream_path(root, T.PUBLICATIONS), schema)
    ingest.write_changelog(ingest.daily_counts(lines), os.path.join(out, "changelog"), os.path.join(out, "_checkpoint"))
    return ingest.latest_rows(spark, os.path.join(out, "changelog"), "export_day")


def document_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges the export lines into a stored document table by daily batches."""
    out = _out(spark, out, "document_store")
    upsert.apply_daily_batches(T.publications(spark, root), out)
    return upsert.document_table(spark, out)


# ---------------------------------------------------------------- networks and sketches


def author_components(spark: SparkSession, root: str) -> DataFrame:
    return networks.author_components(T.publications(spark, root))


def author_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return networks.author_pagerank(T.publications(spark, root))


def approx_distinct_authors_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_authors_by_year(T.publications(spark, root))


def approx_top_keywords(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return sketches.top_keywords(T.publications(spark, root), k)


def approx_team_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.team_size_quantiles(T.publications(spark, root))


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return networks.near_duplicate_titles(T.publications(spark, root))


def subject_area_classifier(spark: SparkSession, root: str) -> DataFrame:
    return areas.predict_areas(T.publications(spark, root), _journal_dim(spark, root))


def institution_scoreboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Adds the months that the scoreboard under ``out`` lacks; how each load moved
    each university's publications and citations. ``scoreboard.scoreboard`` reads
    the figures as they stand."""
    aliases = T.dictionaries(spark, root)["university"]
    return scoreboard.load_new_months(spark, T.publications(spark, root), aliases, _out(spark, out, "scoreboard"))


def keyword_period_summaries(
    spark: SparkSession, root: str, out: str | None = None, span: int = 5, k: int = 100
) -> DataFrame:
    """Writes a keyword summary per year to ``out``; the top keywords of each span
    of years, read from these summaries."""
    out = _out(spark, out, "keyword_summaries")
    keyword_summaries.write_summaries(T.publications(spark, root), out, k)
    return keyword_summaries.top_keywords_by_span(spark, out, span, k)


def dashboard_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dashboard's summary table, written to ``out`` and read back."""
    cube = dashboard.dashboard_cube(T.publications(spark, root), _journal_dim(spark, root), _compiled(spark, root, ("university",)))
    return spark.read.parquet(warehouse.write_tables({"dashboard": cube}, _out(spark, out, "dashboard"))["dashboard"])


def untapped_partnerships(spark: SparkSession, root: str) -> DataFrame:
    return partnerships.untapped_partnerships(T.publications(spark, root), _compiled(spark, root, ("university",)))


def research_themes(spark: SparkSession, root: str, out: str | None = None, k: int = themes.THEMES) -> DataFrame:
    """Each document's research theme. ``out`` gets the tables ``document_theme`` and
    ``theme_words``, which says what each theme is on."""
    found, words = themes.find_themes(T.publications(spark, root), k)
    paths = warehouse.write_tables({"document_theme": found, "theme_words": words}, _out(spark, out, "themes"))
    return spark.read.parquet(paths["document_theme"])


def flagship(spark: SparkSession, root: str) -> DataFrame:
    return institution_output(spark, root).orderBy(F.col("university"), F.col("year"))
