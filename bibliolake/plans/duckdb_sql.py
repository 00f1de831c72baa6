"""DuckDB SQL stating what reports return, for checking the Spark plans.

Each ``*_SQL`` constant runs in DuckDB over the raw tables registered as
views under their table names (``pub_export``, ``journal_rank``,
``city_aliases``, ...). They are written for clarity, not speed: the alias
matching here is a plain nested-loop join. Shared building blocks are the
``WITH`` fragments below.
"""

from __future__ import annotations

from bibliolake.plans.warehouse import DOCUMENT_COLUMNS

VALID = r"""
valid AS (
  SELECT *,
         regexp_extract(trim(eid), '^2-s2\.0-([0-9]+)$', 1) AS doc_id,
         CASE WHEN regexp_matches(trim(year), '^[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS year_int
  FROM pub_export
  WHERE regexp_matches(trim(eid), '^2-s2\.0-[0-9]+$')
)"""


def current(*columns: str) -> str:
    """Latest-ingested valid line per document, ties by the smallest source
    file, then year, ISSN, authors and ``columns``, nulls last."""
    ties = ", ".join(f'"{c}" ASC NULLS LAST' for c in ("year", "issn", "author_full_names", *columns))
    return rf"""
current_line AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC, source_file ASC, {ties}) AS rn
    FROM valid) WHERE rn = 1
)"""


def mentions(src: str, keep: str, name: str = "mentions") -> str:
    """Cleaned non-empty mentions of ``src`` with 1-based positions."""
    return rf"""
{name} AS (
  SELECT {keep}, pos, affiliation FROM (
    SELECT {keep}, pos, trim(replace(item, '"', '')) AS affiliation FROM (
      SELECT {keep}, unnest(string_split(affiliations, ';')) AS item,
             generate_subscripts(string_split(affiliations, ';'), 1) AS pos
      FROM {src} WHERE affiliations IS NOT NULL))
  WHERE affiliation <> ''
)"""


def dictionary(table: str, name: str, extra: str = "", alias_name: str | None = None) -> str:
    """Compiled dictionary ``<alias_name>(priority, name, [extra], alias_pos, alias)``."""
    alias_name = alias_name or f"{table}_compiled"
    extra_sel = "".join(f", e.s.{c} AS {c}" for c in extra.split(",") if c)
    extra_pack = "".join(f", {c} := {c}" for c in extra.split(",") if c)
    extra_out = "".join(f", {c}" for c in extra.split(",") if c)
    return rf"""
{alias_name}_entries AS (
  SELECT {name} AS name, min(entry_no) AS priority,
         arg_max(struct_pack(v := variations{extra_pack}), entry_no) AS s
  FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}
),
{alias_name} AS (
  SELECT priority, name{extra_out}, alias_pos, alias FROM (
    SELECT e.priority, e.name{extra_sel}, unnest(e.s.v) AS alias, generate_subscripts(e.s.v, 1) AS alias_pos
    FROM {alias_name}_entries e WHERE e.s.v IS NOT NULL)
  WHERE alias IS NOT NULL
)"""


def resolution(texts: str, levels=("city", "university", "school")) -> str:
    """``resolved(affiliation, city, university, school, country)`` for the
    distinct texts of relation ``texts``."""
    parts = [
        dictionary("city_aliases", "standardized_city", alias_name="city_dict"),
        dictionary("university_aliases", "standardized_uni", alias_name="uni_dict"),
        dictionary("school_aliases", "school", "university,city", alias_name="school_dict"),
        rf"""
norm AS (
  SELECT DISTINCT affiliation,
         lower(trim(regexp_replace(affiliation, '[^\p{{L}}\p{{N}}_]+', ' ', 'g'))) AS n,
         ' ' || lower(trim(regexp_replace(affiliation, '[,\s]+', ' ', 'g'))) || ' ' AS padded
  FROM {texts}
),
city_hit AS (
  SELECT t.affiliation, arg_min(d.name, d.priority) AS city
  FROM norm t JOIN city_dict d ON contains(t.n, lower(d.alias)) GROUP BY t.affiliation
),
uni_hit AS (
  SELECT t.affiliation, arg_min(d.name, d.priority) AS university
  FROM norm t JOIN uni_dict d ON contains(t.n, lower(d.alias)) GROUP BY t.affiliation
),
cu AS (
  SELECT t.affiliation, t.padded,
         {"c.city" if "city" in levels else "NULL"} AS city,
         {"u.university" if "university" in levels else "NULL"} AS university
  FROM norm t LEFT JOIN city_hit c USING (affiliation) LEFT JOIN uni_hit u USING (affiliation)
),
school_hit AS (
  SELECT r.affiliation, arg_min(d.name, d.priority) AS school
  FROM cu r JOIN school_dict d
    ON lower(d.city) = lower(r.city) AND lower(d.university) = lower(r.university)
   AND contains(r.padded, ' ' || lower(d.alias) || ' ')
  GROUP BY r.affiliation
),
resolved AS (
  SELECT cu.affiliation, cu.city, cu.university,
         {"s.school" if "school" in levels else "NULL"} AS school,
         CASE WHEN contains(lower(cu.affiliation), 'morocco') OR contains(lower(cu.affiliation), 'maroc')
              THEN 'Morocco' END AS country
  FROM cu LEFT JOIN school_hit s USING (affiliation)
)""",
    ]
    return ",".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


AFFILIATION_MENTIONS_SQL = _with(mentions("pub_export", "eid, source_file, ingested_at")) + (
    "SELECT eid, source_file, ingested_at, pos, affiliation FROM mentions"
)

CITY_MATCHING_SQL = _with(mentions("pub_export", "eid"), resolution("mentions", ("city",))) + (
    "SELECT affiliation, city FROM resolved"
)
UNIVERSITY_MATCHING_SQL = _with(mentions("pub_export", "eid"), resolution("mentions", ("university",))) + (
    "SELECT affiliation, university FROM resolved"
)
SCHOOL_MATCHING_SQL = _with(mentions("pub_export", "eid"), resolution("mentions")) + (
    "SELECT affiliation, city, university, school FROM resolved"
)
COUNTRY_TAGGING_SQL = _with(mentions("pub_export", "eid"), resolution("mentions", ())) + (
    "SELECT affiliation, country FROM resolved"
)
AFFILIATION_RESOLUTION_SQL = _with(mentions("pub_export", "eid, source_file, ingested_at"), resolution("mentions")) + (
    "SELECT m.eid, m.source_file, m.ingested_at, m.pos, m.affiliation, r.school, r.university, r.city, r.country "
    "FROM mentions m JOIN resolved r USING (affiliation)"
)
AFFILIATION_DIMENSION_SQL = _with(mentions("pub_export", "eid"), resolution("mentions")) + (
    "SELECT row_number() OVER (ORDER BY affiliation COLLATE \"binary\")::BIGINT AS affiliate_id, affiliation, "
    "university, school, city, country FROM resolved"
)

CITY_DICTIONARY_SQL = _with(dictionary("city_aliases", "standardized_city", alias_name="d")) + (
    "SELECT priority::INTEGER AS priority, name AS standardized_city, alias_pos::INTEGER AS alias_pos, alias FROM d"
)
UNIVERSITY_DICTIONARY_SQL = _with(dictionary("university_aliases", "standardized_uni", alias_name="d")) + (
    "SELECT priority::INTEGER AS priority, name AS standardized_uni, alias_pos::INTEGER AS alias_pos, alias FROM d"
)
SCHOOL_DICTIONARY_SQL = _with(dictionary("school_aliases", "school", "university,city", alias_name="d")) + (
    "SELECT priority::INTEGER AS priority, name AS school, university, city, alias_pos::INTEGER AS alias_pos, alias FROM d"
)


def _output(level: str, levels) -> str:
    return _with(VALID, mentions("valid", "doc_id, year_int"), resolution("mentions", levels)) + (
        f"SELECT r.{level}, m.year_int AS year, count(DISTINCT m.doc_id) AS publications "
        f"FROM mentions m JOIN resolved r USING (affiliation) "
        f"WHERE m.year_int IS NOT NULL AND r.{level} IS NOT NULL GROUP BY 1, 2"
    )


INSTITUTION_OUTPUT_SQL = _output("university", ("university",))
SCHOOL_OUTPUT_SQL = _output("school", ("city", "university", "school"))
CITY_OUTPUT_SQL = _output("city", ("city",))

AUTHOR_ENTRIES = r"""
entries AS (
  SELECT *, CASE WHEN regexp_matches(entry, '\(([0-9]+)\)$') THEN regexp_extract(entry, '\(([0-9]+)\)$', 1) END AS author_id,
         trim(regexp_replace(replace(regexp_replace(entry, '\(([0-9]+)\)$', ''), ',', ''), '\s+', ' ', 'g')) AS author_name
  FROM (
    SELECT * EXCLUDE (item), trim(item) AS entry FROM (
      SELECT *, unnest(string_split(author_full_names, ';')) AS item,
             generate_subscripts(string_split(author_full_names, ';'), 1) AS pos
      FROM {src} WHERE author_full_names IS NOT NULL))
  WHERE entry <> ''
)"""


def entries(src: str) -> str:
    return AUTHOR_ENTRIES.replace("{src}", src)


AUTHOR_MENTIONS_SQL = _with(entries("pub_export")) + (
    "SELECT eid, source_file, pos::INTEGER AS pos, entry, author_name, author_id FROM entries"
)

TOP_AUTHORS_SQL = _with(VALID, entries("valid")) + r"""
, per_author AS (
  SELECT author_id, min(author_name) AS author_name, count(DISTINCT doc_id) AS publications,
         min(year_int) AS first_year, max(year_int) AS last_year
  FROM entries WHERE author_id IS NOT NULL GROUP BY author_id
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY publications DESC, author_id)::INTEGER AS rank,
         author_id, author_name, publications, first_year, last_year FROM per_author)
WHERE rank <= 100"""

AUTHOR_DIMENSION_SQL = _with(entries("pub_export")) + (
    "SELECT author_id, min(author_name) AS author_name FROM entries WHERE author_id IS NOT NULL GROUP BY author_id"
)

DOC_AUTHORS = r"""
doc_authors AS (SELECT DISTINCT doc_id, author_id FROM entries WHERE author_id IS NOT NULL)"""

AUTHOR_EDGES_SQL = _with(VALID, entries("valid"), DOC_AUTHORS) + r"""
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS weight
FROM doc_authors a JOIN doc_authors b ON a.doc_id = b.doc_id AND a.author_id < b.author_id
GROUP BY 1, 2"""

COAUTHOR_DEGREE_SQL = _with(VALID, entries("valid"), DOC_AUTHORS) + r"""
, pairs AS (
  SELECT DISTINCT a.author_id AS x, b.author_id AS y
  FROM doc_authors a JOIN doc_authors b ON a.doc_id = b.doc_id AND a.author_id <> b.author_id
)
SELECT d.author_id, count(DISTINCT d.doc_id) AS publications,
       coalesce((SELECT count(*) FROM pairs p WHERE p.x = d.author_id), 0) AS coauthors
FROM doc_authors d GROUP BY d.author_id"""

UNIVERSITY_EDGES_SQL = _with(VALID, mentions("valid", "doc_id"), resolution("mentions", ("university",))) + r"""
, du AS (SELECT DISTINCT m.doc_id, r.university FROM mentions m JOIN resolved r USING (affiliation)
         WHERE r.university IS NOT NULL)
SELECT a.university AS university_a, b.university AS university_b, count(*) AS weight
FROM du a JOIN du b ON a.doc_id = b.doc_id AND a.university < b.university
GROUP BY 1, 2"""

INTERNATIONAL_SQL = _with(VALID, mentions("valid", "doc_id")) + r"""
, docs AS (SELECT doc_id, min(year_int) AS year FROM valid GROUP BY doc_id),
per_doc AS (
  SELECT d.doc_id, d.year,
         count(m.affiliation) AS n,
         count(CASE WHEN contains(lower(m.affiliation), 'morocco') OR contains(lower(m.affiliation), 'maroc') THEN 1 END) AS dom
  FROM docs d LEFT JOIN mentions m USING (doc_id) GROUP BY d.doc_id, d.year
),
kinds AS (
  SELECT year, CASE WHEN n = 0 THEN 'none' WHEN dom = n THEN 'domestic' WHEN dom = 0 THEN 'foreign' ELSE 'mixed' END AS kind
  FROM per_doc WHERE year IS NOT NULL
)
SELECT year, kind, count(*) AS publications,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year) AS share
FROM kinds GROUP BY year, kind"""

DOC_LANGUAGES = r"""
langs AS (
  SELECT DISTINCT doc_id, lang AS language FROM (
    SELECT doc_id, trim(unnest(string_split(language, ';'))) AS lang FROM valid WHERE language IS NOT NULL)
  WHERE lang <> ''
)"""

LANGUAGE_DISTRIBUTION_SQL = _with(VALID, DOC_LANGUAGES) + r"""
SELECT language, count(*) AS publications,
       count(*)::DOUBLE / (SELECT count(DISTINCT doc_id) FROM langs) AS share
FROM langs GROUP BY language"""

KEYWORDS = r"""
kw AS (
  SELECT DISTINCT doc_id, year_int AS year, k AS keyword FROM (
    SELECT doc_id, year_int, lower(trim(unnest(string_split(coalesce(author_keywords, '') || ';' || coalesce(index_keywords, ''), ';')))) AS k
    FROM valid)
  WHERE k <> ''
)"""

KEYWORD_TRENDS_SQL = _with(VALID, KEYWORDS) + r"""
, counts AS (SELECT year, keyword, count(*) AS publications FROM kw WHERE year IS NOT NULL GROUP BY 1, 2),
changed AS (
  SELECT c.year, c.keyword, c.publications, c.publications - coalesce(p.publications, 0) AS change
  FROM counts c LEFT JOIN counts p ON p.keyword = c.keyword AND p.year = c.year - 1
)
SELECT year, rank, keyword, publications, change FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY publications DESC, keyword)::INTEGER AS rank FROM changed)
WHERE rank <= 10"""

KEYWORD_COOCCURRENCE_SQL = _with(VALID, KEYWORDS) + r"""
, dk AS (SELECT DISTINCT doc_id, keyword FROM kw)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS publications
FROM dk a JOIN dk b ON a.doc_id = b.doc_id AND a.keyword < b.keyword
GROUP BY 1, 2 HAVING count(*) >= 2"""

JOURNAL_DIM = r"""
jvalid AS (SELECT * FROM journal_rank WHERE regexp_matches(h_index, '^[0-9]+$')),
jkeep AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY issn ORDER BY TRY_CAST(source_id AS DECIMAL(38,0)), source_id) AS rn
    FROM jvalid WHERE issn IS NOT NULL AND issn <> '-')
  WHERE rn = 1
  UNION ALL
  SELECT * FROM jvalid WHERE issn IS NULL OR issn = '-'
),
journal AS (
  SELECT
    replace(replace(replace(source_id, '|', ''), chr(13), ' '), chr(10), ' ') AS source_id,
    replace(replace(replace(title, '|', ''), chr(13), ' '), chr(10), ' ') AS title,
    replace(replace(replace(type, '|', ''), chr(13), ' '), chr(10), ' ') AS type,
    list_filter(list_transform(string_split(coalesce(replace(replace(replace(issn, '|', ''), chr(13), ' '), chr(10), ' '), ''), ','), lambda x: trim(x)), lambda x: x <> '' AND x <> '-') AS issns,
    TRY_CAST(replace(sjr, ',', '.') AS DECIMAL(18,3)) AS sjr,
    replace(replace(replace(sjr_best_quartile, '|', ''), chr(13), ' '), chr(10), ' ') AS sjr_best_quartile,
    TRY_CAST(h_index AS INTEGER) AS h_index,
    CASE WHEN regexp_matches(total_docs_2023, '^[0-9]+$') THEN TRY_CAST(total_docs_2023 AS BIGINT) END AS total_docs_2023,
    CASE WHEN regexp_matches(total_docs_3years, '^[0-9]+$') THEN TRY_CAST(total_docs_3years AS BIGINT) END AS total_docs_3years,
    CASE WHEN regexp_matches(total_refs, '^[0-9]+$') THEN TRY_CAST(total_refs AS BIGINT) END AS total_refs,
    CASE WHEN regexp_matches(total_cites_3years, '^[0-9]+$') THEN TRY_CAST(total_cites_3years AS BIGINT) END AS total_cites_3years,
    CASE WHEN regexp_matches(citable_docs_3years, '^[0-9]+$') THEN TRY_CAST(citable_docs_3years AS BIGINT) END AS citable_docs_3years,
    TRY_CAST(replace(cites_per_doc_2years, ',', '.') AS DECIMAL(18,3)) AS cites_per_doc_2years,
    TRY_CAST(replace(ref_per_doc, ',', '.') AS DECIMAL(18,3)) AS ref_per_doc,
    TRY_CAST(replace(pct_female, ',', '.') AS DECIMAL(18,3)) AS pct_female,
    replace(replace(replace(overton, '|', ''), chr(13), ' '), chr(10), ' ') AS overton,
    replace(replace(replace(sdg, '|', ''), chr(13), ' '), chr(10), ' ') AS sdg,
    replace(replace(replace(country, '|', ''), chr(13), ' '), chr(10), ' ') AS country,
    replace(replace(replace(region, '|', ''), chr(13), ' '), chr(10), ' ') AS region,
    replace(replace(replace(publisher, '|', ''), chr(13), ' '), chr(10), ' ') AS publisher,
    replace(replace(replace(categories, '|', ''), chr(13), ' '), chr(10), ' ') AS categories,
    replace(replace(replace(areas, '|', ''), chr(13), ' '), chr(10), ' ') AS areas
  FROM jkeep
)"""

JOURNAL_JOB_SQL = _with(JOURNAL_DIM) + r"""
SELECT source_id, title, type, issns[1] AS issn_first, issns, sjr, sjr_best_quartile, h_index,
       total_docs_2023, total_docs_3years, total_refs, total_cites_3years, citable_docs_3years,
       cites_per_doc_2years, ref_per_doc, pct_female, overton, sdg, country, region, publisher, categories, areas
FROM journal"""

ISSN_INDEX = r"""
issn_items AS (
  SELECT DISTINCT source_id, title, areas, upper(replace(replace(i, '-', ''), ' ', '')) AS issn
  FROM (SELECT source_id, title, areas, unnest(issns) AS i FROM journal)
),
issn_index AS (
  SELECT issn, arg_min(source_id, TRY_CAST(source_id AS DECIMAL(38,0))) AS source_id,
         arg_min(title, TRY_CAST(source_id AS DECIMAL(38,0))) AS title,
         arg_min(areas, TRY_CAST(source_id AS DECIMAL(38,0))) AS areas,
         count(*)::INTEGER AS n_journals
  FROM issn_items GROUP BY issn
)"""

JOURNAL_ISSN_INDEX_SQL = _with(JOURNAL_DIM, ISSN_INDEX) + "SELECT issn, source_id, title, areas, n_journals FROM issn_index"

JOURNAL_QUARANTINE_SQL = r"""
WITH keepers AS (
  SELECT issn, arg_min(source_id, TRY_CAST(source_id AS DECIMAL(38,0))) AS kept
  FROM journal_rank WHERE regexp_matches(h_index, '^[0-9]+$') AND issn IS NOT NULL AND issn <> '-'
  GROUP BY issn
)
SELECT rank, source_id, issn, h_index, 'bad_h_index' AS reason, NULL::VARCHAR AS kept_source_id
FROM journal_rank WHERE h_index IS NULL OR NOT regexp_matches(h_index, '^[0-9]+$')
UNION ALL
SELECT j.rank, j.source_id, j.issn, j.h_index, 'duplicate_issn', k.kept
FROM journal_rank j JOIN keepers k USING (issn)
WHERE regexp_matches(j.h_index, '^[0-9]+$') AND j.source_id <> k.kept"""

JOURNAL_ISSN_CONFLICTS_SQL = r"""
WITH items AS (
  SELECT DISTINCT source_id, title, upper(replace(replace(i, '-', ''), ' ', '')) AS issn FROM (
    SELECT source_id, title, trim(unnest(string_split(coalesce(issn, ''), ','))) AS i FROM journal_rank)
  WHERE i <> '' AND i <> '-'
)
SELECT issn, count(*)::INTEGER AS n_rows,
       list(source_id ORDER BY TRY_CAST(source_id AS DECIMAL(38,0))) AS source_ids,
       count(DISTINCT coalesce(title, chr(0))) > 1 AS titles_differ
FROM items GROUP BY issn HAVING count(*) >= 2"""

DOCUMENT_MATCH = r"""
doc_match AS (
  SELECT c.doc_id, c.issn, upper(replace(replace(c.issn, '-', ''), ' ', '')) AS issn_norm, x.source_id, x.title AS journal_title
  FROM current_line c LEFT JOIN issn_index x ON x.issn = upper(replace(replace(c.issn, '-', ''), ' ', ''))
)"""

DOCUMENT_JOURNAL_MATCH_SQL = _with(VALID, current("issn"), JOURNAL_DIM, ISSN_INDEX, DOCUMENT_MATCH) + (
    "SELECT doc_id, issn, issn_norm, source_id, journal_title FROM doc_match"
)

RESEARCH_AREA_SQL = _with(VALID, JOURNAL_DIM, ISSN_INDEX) + r"""
, matched AS (
  SELECT DISTINCT v.doc_id, v.year_int AS year, trim(a) AS area
  FROM valid v JOIN issn_index x ON x.issn = upper(replace(replace(v.issn, '-', ''), ' ', ''))
  CROSS JOIN unnest(string_split(coalesce(x.areas, ''), ';')) AS t(a)
  WHERE v.year_int IS NOT NULL
)
SELECT area, year, count(*) AS publications FROM matched WHERE area <> '' GROUP BY 1, 2"""

OPEN_ACCESS_SQL = _with(VALID, current("year", "open_access")) + r"""
, cur AS (SELECT doc_id, year_int AS year, open_access FROM current_line WHERE year_int IS NOT NULL),
labels AS (
  SELECT DISTINCT doc_id, year, l AS label FROM (
    SELECT doc_id, year, trim(unnest(string_split(coalesce(open_access, ''), ';'))) AS l FROM cur) WHERE l <> ''
),
all_labels AS (
  SELECT * FROM labels
  UNION ALL SELECT doc_id, year, 'none' FROM cur WHERE doc_id NOT IN (SELECT doc_id FROM labels)
)
SELECT a.year, a.label, count(*) AS publications,
       count(*)::DOUBLE / (SELECT count(*) FROM cur c WHERE c.year = a.year) AS share
FROM all_labels a GROUP BY a.year, a.label"""

DOCUMENT_TYPE_SQL = _with(VALID, current("year", "document_type")) + r"""
, cur AS (SELECT doc_id, year_int AS year, coalesce(trim(document_type), 'unknown') AS document_type
          FROM current_line WHERE year_int IS NOT NULL)
SELECT year, document_type, count(*) AS publications,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year) AS share
FROM cur GROUP BY 1, 2"""

QUARTILE_SQL = _with(VALID, current("year", "issn"), JOURNAL_DIM, ISSN_INDEX, DOCUMENT_MATCH) + r"""
, cur AS (
  SELECT c.doc_id, c.year_int AS year,
         CASE WHEN m.source_id IS NULL THEN 'unranked' ELSE coalesce(trim(j.sjr_best_quartile), '-') END AS quartile
  FROM current_line c JOIN doc_match m USING (doc_id) LEFT JOIN journal j ON j.source_id = m.source_id
  WHERE c.year_int IS NOT NULL
)
SELECT year, quartile, count(*) AS publications,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year) AS share
FROM cur GROUP BY 1, 2"""

TOP_JOURNALS_SQL = _with(VALID, current("issn"), JOURNAL_DIM, ISSN_INDEX, DOCUMENT_MATCH) + r"""
, per AS (SELECT source_id, count(*) AS publications FROM doc_match WHERE source_id IS NOT NULL GROUP BY 1)
SELECT rank, p.source_id, j.title, p.publications, j.sjr, j.h_index FROM (
  SELECT *, row_number() OVER (ORDER BY publications DESC, source_id)::INTEGER AS rank FROM per) p
JOIN journal j ON j.source_id = p.source_id
WHERE rank <= 50"""

TEAM_SIZE_SQL = _with(VALID, current("year", "author_full_names")) + r"""
, ids AS (
  SELECT doc_id, year_int AS year,
         list_filter(list_transform(string_split(coalesce(author_full_names, ''), ';'),
           lambda x: CASE WHEN regexp_matches(trim(x), '\(([0-9]+)\)$') THEN regexp_extract(trim(x), '\(([0-9]+)\)$', 1) END),
           lambda x: x IS NOT NULL) AS ids
  FROM current_line WHERE year_int IS NOT NULL
)
SELECT year, length(list_distinct(ids))::INTEGER AS n_authors, count(*) AS publications FROM ids GROUP BY 1, 2"""

ELIGIBLE_MENTIONS = _with(VALID, mentions("valid", "doc_id"), resolution("mentions"))

UNRESOLVED_SQL = ELIGIBLE_MENTIONS + r"""
SELECT m.affiliation, count(*) AS mentions, count(DISTINCT m.doc_id) AS publications,
       bool_or(coalesce(r.country = 'Morocco', false)) AS tagged_home, any_value(r.city) AS city
FROM mentions m JOIN resolved r USING (affiliation)
WHERE r.university IS NULL GROUP BY m.affiliation"""

DICTIONARY_COVERAGE_SQL = ELIGIBLE_MENTIONS + r"""
, rows AS (SELECT m.affiliation, r.city, r.university, r.school, r.country FROM mentions m JOIN resolved r USING (affiliation)),
levels AS (
  SELECT 'city' AS level, affiliation, city AS v, country FROM rows
  UNION ALL SELECT 'university', affiliation, university, country FROM rows
  UNION ALL SELECT 'school', affiliation, school, country FROM rows
  UNION ALL SELECT 'country', affiliation, country, country FROM rows
),
scoped AS (
  SELECT level, 'all' AS scope, affiliation, v FROM levels
  UNION ALL SELECT level, 'home', affiliation, v FROM levels WHERE country = 'Morocco'
)
SELECT l.level, s.scope,
       count(x.affiliation) AS mentions, count(x.v) AS resolved,
       count(DISTINCT x.affiliation) AS distinct_texts,
       count(DISTINCT CASE WHEN x.v IS NOT NULL THEN x.affiliation END) AS resolved_texts,
       CASE WHEN count(x.affiliation) > 0 THEN count(x.v)::DOUBLE / count(x.affiliation) END AS ratio
FROM (VALUES ('city'), ('university'), ('school'), ('country')) l(level)
CROSS JOIN (VALUES ('all'), ('home')) s(scope)
LEFT JOIN scoped x ON x.level = l.level AND x.scope = s.scope
GROUP BY l.level, s.scope"""

LANGUAGE_BY_UNIVERSITY_SQL = _with(VALID, mentions("valid", "doc_id"), resolution("mentions", ("university",)), DOC_LANGUAGES) + r"""
, du AS (SELECT DISTINCT m.doc_id, r.university FROM mentions m JOIN resolved r USING (affiliation) WHERE r.university IS NOT NULL)
SELECT du.university, l.language, count(*) AS publications FROM du JOIN langs l USING (doc_id) GROUP BY 1, 2"""

UNIVERSITY_INTERNATIONAL_SQL = ELIGIBLE_MENTIONS + r"""
, rows AS (SELECT m.doc_id, r.university, r.country FROM mentions m JOIN resolved r USING (affiliation)),
foreign_docs AS (SELECT DISTINCT doc_id FROM rows WHERE country IS NULL),
du AS (SELECT DISTINCT doc_id, university FROM rows WHERE university IS NOT NULL)
SELECT university, count(*) AS publications,
       count(CASE WHEN doc_id IN (SELECT doc_id FROM foreign_docs) THEN 1 END) AS with_foreign,
       count(CASE WHEN doc_id IN (SELECT doc_id FROM foreign_docs) THEN 1 END)::DOUBLE / count(*) AS share
FROM du GROUP BY university"""

CLEANUP_SQL = r"""
SELECT key,
  CASE WHEN starts_with(key, 'gold/') AND (suffix(key, '.csv') OR suffix(key, '.metadata'))
         THEN CASE WHEN position('/' IN substr(key, 6)) = 0 THEN 'delete' ELSE 'keep' END
       WHEN contains(key, '_$folder$') THEN 'delete'
       WHEN starts_with(key, 'OutputAnalysis/') THEN 'delete'
       ELSE 'keep' END AS action,
  CASE WHEN starts_with(key, 'gold/') AND (suffix(key, '.csv') OR suffix(key, '.metadata')) THEN 1
       WHEN contains(key, '_$folder$') THEN 2
       WHEN starts_with(key, 'OutputAnalysis/') THEN 3 ELSE 0 END::INTEGER AS rule
FROM bucket_listing"""

EID_QUARANTINE_SQL = r"""
SELECT eid, source_file, ingested_at,
  CASE WHEN eid IS NULL THEN 'null'
       WHEN NOT starts_with(trim(eid), '2-s2.0-') THEN 'bad_prefix'
       ELSE 'non_digit' END AS reason
FROM pub_export
WHERE eid IS NULL OR NOT regexp_matches(trim(eid), '^2-s2\.0-[0-9]+$')"""

DOCUMENT_DIMENSION_SQL = _with(VALID, current(*DOCUMENT_COLUMNS)) + r"""
SELECT doc_id, replace(doi, '"', '') AS doi, replace(title, '"', '') AS title,
       replace(document_type, '"', '') AS document_type, replace(volume, '"', '') AS volume,
       replace(issue, '"', '') AS issue, replace(art_no, '"', '') AS art_no,
       replace(page_start, '"', '') AS page_start, replace(page_end, '"', '') AS page_end,
       replace(page_count, '"', '') AS page_count, replace(link, '"', '') AS link,
       replace(abstract, '"', '') AS abstract, replace(issn, '"', '') AS issn,
       replace(language, '"', '') AS language, replace(author_keywords, '"', '') AS author_keywords,
       replace("references", '"', '') AS "references"
FROM current_line"""

DUPLICATE_EID_SQL = _with(VALID) + r"""
SELECT doc_id, count(*) AS lines,
       count(DISTINCT (authors, author_full_names, author_ids, title, year, source_title, volume, issue, art_no,
         page_start, page_end, page_count, cited_by, doi, link, affiliations, authors_with_affiliations, abstract,
         author_keywords, index_keywords, "references", correspondence_address, publisher, issn, isbn, language,
         abbreviated_source_title, document_type, publication_stage, open_access, source, eid)) AS distinct_versions,
       count(*) - count(DISTINCT (authors, author_full_names, author_ids, title, year, source_title, volume, issue, art_no,
         page_start, page_end, page_count, cited_by, doi, link, affiliations, authors_with_affiliations, abstract,
         author_keywords, index_keywords, "references", correspondence_address, publisher, issn, isbn, language,
         abbreviated_source_title, document_type, publication_stage, open_access, source, eid)) AS exact_repeats,
       count(DISTINCT coalesce(cited_by, chr(0))) > 1 AS cited_by_changed,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM valid GROUP BY doc_id HAVING count(*) > 1"""

AUTHOR_NAME_VARIANTS_SQL = _with(entries("pub_export")) + r"""
, pairs AS (SELECT author_id, author_name, count(*) AS occurrences FROM entries WHERE author_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM pairs WHERE author_id IN (SELECT author_id FROM pairs GROUP BY author_id HAVING count(*) >= 2)"""

PUBLICATION_AUTHOR_LISTS_SQL = _with(VALID, current("author_full_names"), entries("current_line")) + r"""
, lists AS (
  SELECT doc_id, list(author_id ORDER BY pos) AS author_ids, list(author_name ORDER BY pos) AS author_names
  FROM entries WHERE author_id IS NOT NULL GROUP BY doc_id
)
SELECT c.doc_id, coalesce(l.author_ids, []::VARCHAR[]) AS author_ids,
       coalesce(l.author_names, []::VARCHAR[]) AS author_names,
       coalesce(length(l.author_ids), 0)::INTEGER AS n_authors
FROM current_line c LEFT JOIN lists l USING (doc_id)"""

DOCUMENT_UPSERT_SQL = _with(VALID, current("title", "cited_by", "publication_stage")) + r"""
, agg AS (SELECT doc_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
                 count(*) AS n_versions FROM valid GROUP BY doc_id)
SELECT c.doc_id, c.title, c.cited_by, c.publication_stage, a.first_ingested_at, a.last_ingested_at, a.n_versions
FROM current_line c JOIN agg a USING (doc_id)"""

FIRST_ARRIVAL_SQL = _with(VALID) + r"""
SELECT doc_id, ingested_at, exported_at, source_file, eid FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at, source_file, exported_at, eid) AS rn FROM valid)
WHERE rn = 1"""

DAILY_COUNTS_SQL = r"""
SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_day, count(*) AS lines,
       count(CASE WHEN regexp_matches(trim(eid), '^2-s2\.0-[0-9]+$') THEN 1 END) AS valid_lines,
       count(DISTINCT source_file) AS files,
       max(trunc((epoch_us(ingested_at) - epoch_us(exported_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM pub_export GROUP BY 1"""

NUMBERED = """
numbered AS (SELECT *, row_number() OVER () AS row_id FROM valid)"""

ROW_COUNTS_SQL = _with(
    VALID, NUMBERED, mentions("numbered", "row_id"), resolution("mentions", ()), entries("numbered"), JOURNAL_DIM
) + r"""
SELECT 'affiliation' AS table_name, count(*) AS row_count FROM resolved
UNION ALL SELECT 'publication_affiliation', count(*) FROM (SELECT DISTINCT row_id, affiliation FROM mentions)
UNION ALL SELECT 'author', count(DISTINCT author_id) FROM entries WHERE author_id IS NOT NULL
UNION ALL SELECT 'publication_author', count(*) FROM (SELECT DISTINCT row_id, author_id FROM entries WHERE author_id IS NOT NULL)
UNION ALL SELECT 'document', count(DISTINCT doc_id) FROM valid
UNION ALL SELECT 'publication', count(*) FROM valid
UNION ALL SELECT 'journal', count(*) FROM journal"""

AUTHOR_H_INDEX_SQL = _with(VALID, entries("valid"), DOC_AUTHORS, current("cited_by")) + r"""
, cited AS (
  SELECT doc_id, greatest(coalesce(TRY_CAST(cited_by AS BIGINT), 0), 0) AS cited FROM current_line
),
ranked AS (
  SELECT d.author_id, c.cited,
         row_number() OVER (PARTITION BY d.author_id ORDER BY c.cited DESC, d.doc_id) AS i
  FROM doc_authors d JOIN cited c USING (doc_id)
)
SELECT author_id, count(*) AS publications, sum(cited)::BIGINT AS citations,
       coalesce(max(CASE WHEN cited >= i THEN i END), 0)::INTEGER AS h_index
FROM ranked GROUP BY author_id"""


UNIVERSITIES_OF_DOCUMENTS = r"""
du AS (SELECT DISTINCT doc_id, university FROM mentions JOIN resolved USING (affiliation) WHERE university IS NOT NULL)"""

UNIVERSITY_QUARTILE_SQL = _with(
    VALID, current("year", "issn"), JOURNAL_DIM, ISSN_INDEX, DOCUMENT_MATCH, mentions("valid", "doc_id"),
    resolution("mentions", ("university",)), UNIVERSITIES_OF_DOCUMENTS,
) + r"""
SELECT university, c.year_int AS year,
       CASE WHEN m.source_id IS NULL THEN 'unranked' ELSE coalesce(trim(j.sjr_best_quartile), '-') END AS quartile,
       count(*) AS publications
FROM du JOIN current_line c USING (doc_id) JOIN doc_match m USING (doc_id) LEFT JOIN journal j ON j.source_id = m.source_id
WHERE c.year_int IS NOT NULL GROUP BY ALL"""

CITATION_IMPACT_SQL = _with(
    VALID, mentions("valid", "doc_id"), resolution("mentions", ("university",)), UNIVERSITIES_OF_DOCUMENTS
) + r"""
, docs AS (
  SELECT doc_id, min(year_int) AS year,
         coalesce(max(CASE WHEN regexp_matches(trim(cited_by), '^[0-9]+$') THEN trim(cited_by)::BIGINT END), 0) AS cited
  FROM valid GROUP BY doc_id HAVING min(year_int) IS NOT NULL
),
expected AS (SELECT *, avg(cited) OVER (PARTITION BY year) AS usual FROM docs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY university ORDER BY cited DESC) AS place FROM du JOIN expected USING (doc_id)
)
SELECT university, count(*) AS publications, sum(cited)::BIGINT AS citations, sum(usual) AS expected_citations,
       CASE WHEN sum(usual) > 0 THEN sum(cited) / sum(usual) END AS relative_impact,
       count(CASE WHEN cited >= place THEN 1 END)::INTEGER AS h_index
FROM ranked GROUP BY university"""

SPECIALISATION_SQL = _with(
    VALID, JOURNAL_DIM, ISSN_INDEX, mentions("valid", "doc_id"), resolution("mentions", ("university",)),
    UNIVERSITIES_OF_DOCUMENTS,
) + r"""
, da AS (
  SELECT DISTINCT doc_id, trim(a) AS area
  FROM valid v JOIN issn_index x ON x.issn = upper(replace(replace(v.issn, '-', ''), ' ', ''))
  CROSS JOIN unnest(string_split(coalesce(x.areas, ''), ';')) AS t(a) WHERE trim(a) <> ''
),
usual AS (SELECT area, count(*)::DOUBLE / (SELECT count(DISTINCT doc_id) FROM da) AS usual FROM da GROUP BY area),
sizes AS (SELECT university, count(*) AS size FROM du WHERE doc_id IN (SELECT doc_id FROM da) GROUP BY university)
SELECT university, area, count(*) AS publications, count(*)::DOUBLE / any_value(size) AS share,
       count(*)::DOUBLE / any_value(size) / any_value(usual) AS specialisation
FROM du JOIN da USING (doc_id) JOIN sizes USING (university) JOIN usual USING (area) GROUP BY university, area"""

PARTNER_COUNTRIES_SQL = _with(VALID, mentions("valid", "doc_id")) + r"""
, names AS (SELECT lower(trim(country)) AS name, min(trim(country)) AS country FROM journal_rank WHERE trim(country) <> '' GROUP BY 1),
placed AS (
  SELECT doc_id, contains(lower(affiliation), 'morocco') OR contains(lower(affiliation), 'maroc') AS home,
         lower(trim(regexp_replace(regexp_extract(affiliation, '[^,]*$'), '[.\s]+$', ''))) AS name
  FROM mentions
),
docs AS (
  SELECT doc_id, min(year_int) AS year FROM valid
  WHERE doc_id IN (SELECT doc_id FROM placed WHERE home) GROUP BY doc_id HAVING min(year_int) IS NOT NULL
),
shared AS (SELECT DISTINCT doc_id, country FROM placed JOIN names USING (name) WHERE NOT home)
SELECT country, year, count(*) AS publications,
       count(*)::DOUBLE / (SELECT count(*) FROM docs d WHERE d.year = docs.year) AS share
FROM shared JOIN docs USING (doc_id) GROUP BY country, year"""

KEYWORD_EMERGENCE_SQL = _with(VALID, KEYWORDS) + r"""
, counts AS (SELECT year, keyword, count(*) AS n FROM kw WHERE year IS NOT NULL GROUP BY 1, 2),
slopes AS (
  SELECT c.year, c.keyword, c.n AS publications,
         2 * c.n + coalesce(sum(CASE c.year - p.year WHEN 1 THEN p.n WHEN 3 THEN -p.n WHEN 4 THEN -2 * p.n END), 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.keyword = c.keyword AND p.year BETWEEN c.year - 4 AND c.year - 1
  GROUP BY c.year, c.keyword, c.n
)
SELECT year, rank, keyword, publications, rise / 10 AS growth FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY rise DESC, keyword)::INTEGER AS rank
  FROM slopes WHERE rise > 0 AND year - 4 >= (SELECT min(year_int) FROM valid))
WHERE rank <= 10"""

AUTHOR_AFFILIATION_SQL = _with(
    VALID,
    r"""
zipped AS (
  SELECT doc_id, trim(unnest(string_split(author_full_names, ';'))) AS name, unnest(string_split(authors_with_affiliations, ';')) AS place
  FROM valid WHERE len(string_split(author_full_names, ';')) = len(string_split(authors_with_affiliations, ';'))
)""",
    r"""
links AS (
  SELECT DISTINCT doc_id, regexp_extract(name, '\(([0-9]+)\)$', 1) AS author_id,
         trim(replace(substr(place, position(',' IN place) + 1), '"', '')) AS affiliation
  FROM zipped WHERE contains(place, ',') AND regexp_matches(name, '\([0-9]+\)$')
)""",
    resolution("links"),
) + r"""
SELECT doc_id, author_id, affiliation, school, university, city, country
FROM links JOIN resolved USING (affiliation) WHERE affiliation <> ''"""
