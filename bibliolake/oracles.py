"""DuckDB SQL for the reports whose result it can state exactly, keyed by
report name. Each statement reads the raw tables registered as views under
their table names."""

from __future__ import annotations

from bibliolake.plans import duckdb_sql as S

ORACLES = {
    "affiliation_job": S.AFFILIATION_DIMENSION_SQL,
    "author_job": S.AUTHOR_DIMENSION_SQL,
    "document_job": S.DOCUMENT_DIMENSION_SQL,
    "journal_job": S.JOURNAL_JOB_SQL,
    "cleanup_job": S.CLEANUP_SQL,
    "warehouse_refresh": S.ROW_COUNTS_SQL,
    "institution_output": S.INSTITUTION_OUTPUT_SQL,
    "school_output": S.SCHOOL_OUTPUT_SQL,
    "city_output": S.CITY_OUTPUT_SQL,
    "top_authors": S.TOP_AUTHORS_SQL,
    "author_collaboration_edges": S.AUTHOR_EDGES_SQL,
    "university_collaboration_edges": S.UNIVERSITY_EDGES_SQL,
    "international_collaboration": S.INTERNATIONAL_SQL,
    "language_distribution": S.LANGUAGE_DISTRIBUTION_SQL,
    "keyword_trends": S.KEYWORD_TRENDS_SQL,
    "research_area_activity": S.RESEARCH_AREA_SQL,
    "city_dictionary_compile": S.CITY_DICTIONARY_SQL,
    "university_dictionary_compile": S.UNIVERSITY_DICTIONARY_SQL,
    "school_dictionary_compile": S.SCHOOL_DICTIONARY_SQL,
    "affiliation_mentions": S.AFFILIATION_MENTIONS_SQL,
    "author_mentions": S.AUTHOR_MENTIONS_SQL,
    "city_matching": S.CITY_MATCHING_SQL,
    "university_matching": S.UNIVERSITY_MATCHING_SQL,
    "school_matching": S.SCHOOL_MATCHING_SQL,
    "country_tagging": S.COUNTRY_TAGGING_SQL,
    "affiliation_resolution": S.AFFILIATION_RESOLUTION_SQL,
    "eid_quarantine": S.EID_QUARANTINE_SQL,
    "journal_quarantine": S.JOURNAL_QUARANTINE_SQL,
    "publication_author_lists": S.PUBLICATION_AUTHOR_LISTS_SQL,
    "journal_issn_index": S.JOURNAL_ISSN_INDEX_SQL,
    "document_journal_match": S.DOCUMENT_JOURNAL_MATCH_SQL,
    "document_upsert": S.DOCUMENT_UPSERT_SQL,
    "stream_eid_dedupe": S.FIRST_ARRIVAL_SQL,
    "stream_ingest_daily_counts": S.DAILY_COUNTS_SQL,
    "open_access_share": S.OPEN_ACCESS_SQL,
    "document_type_mix": S.DOCUMENT_TYPE_SQL,
    "journal_quartile_output": S.QUARTILE_SQL,
    "top_journals": S.TOP_JOURNALS_SQL,
    "team_size_distribution": S.TEAM_SIZE_SQL,
    "coauthor_degree": S.COAUTHOR_DEGREE_SQL,
    "author_h_index": S.AUTHOR_H_INDEX_SQL,
    "unresolved_affiliations": S.UNRESOLVED_SQL,
    "dictionary_coverage": S.DICTIONARY_COVERAGE_SQL,
    "duplicate_eid_report": S.DUPLICATE_EID_SQL,
    "author_name_variants": S.AUTHOR_NAME_VARIANTS_SQL,
    "journal_issn_conflicts": S.JOURNAL_ISSN_CONFLICTS_SQL,
    "keyword_cooccurrence": S.KEYWORD_COOCCURRENCE_SQL,
    "language_by_university": S.LANGUAGE_BY_UNIVERSITY_SQL,
    "university_international_share": S.UNIVERSITY_INTERNATIONAL_SQL,
    "institution_output_by_quartile": S.UNIVERSITY_QUARTILE_SQL,
    "institution_citation_impact": S.CITATION_IMPACT_SQL,
    "university_specialisation": S.SPECIALISATION_SQL,
    "partner_countries": S.PARTNER_COUNTRIES_SQL,
    "keyword_emergence": S.KEYWORD_EMERGENCE_SQL,
    "author_affiliation_job": S.AUTHOR_AFFILIATION_SQL,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLES)
