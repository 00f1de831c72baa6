"""Reports on a few export lines made up for the test, with results worked out by hand."""

import random
import tempfile

import pytest

from bibliolake import entrypoints
from bibliolake.operators.matching import compile_dictionaries
from bibliolake.plans.quality import alias_conflicts, alias_suggestions
from tests.made_up import write_exports, write_lookup_tables

HOME = "Rabat Uni, Rabat, Morocco"

LINES = [
    # Document 1: an old line, and two that tie on time and file; the smaller year is current.
    {"eid": "2-s2.0-1", "hour": "1", "source_file": "a", "year": "2018", "issn": "1234-5678", "cited_by": "9", "title": "old"},
    {"eid": "2-s2.0-1", "hour": "5", "source_file": "b", "year": "2021", "issn": "0000-0001", "title": "a", "affiliations": "Elsewhere"},
    {"eid": " 2-s2.0-1 ", "hour": "5", "source_file": "b", "year": "2020", "issn": "1234-5678", "title": 'The "big" one',
     "affiliations": f'"{HOME}"; Lab, Lyon, France.;; {HOME}', "author_full_names": "Doe, A. (11); Roe, B.; Doe, Al (11)",
     "authors_with_affiliations": f"Doe A., {HOME}; Roe B., Lyon; Doe A."},
    {"eid": "2-s2.0-2", "hour": "2", "source_file": "a", "year": "2018", "cited_by": "3", "affiliations": "Rabat uni", "title": "two"},
    {"eid": "2-s2.0-3", "hour": "2", "source_file": "a", "year": "no", "cited_by": "50", "affiliations": HOME, "title": "three"},
    {"eid": "2-s2.0-x", "hour": "2", "source_file": "a", "year": "2018", "cited_by": "99", "affiliations": HOME, "title": "bad"},
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="root-")
    write_lookup_tables(spark, folder)
    write_exports(spark, folder, LINES)
    return folder


def _rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_reports_agree_on_the_current_line(spark, root):
    documents = {r["doc_id"]: r for r in entrypoints.document_job(spark, root).collect()}
    assert (documents["1"]["title"], documents["1"]["issn"]) == ("The big one", "1234-5678")
    matches = {r["doc_id"]: r["source_id"] for r in entrypoints.document_journal_match(spark, root).collect()}
    assert matches == {"1": "7", "2": None, "3": None}
    assert _rows(entrypoints.journal_quartile_output(spark, root), "year", "quartile", "publications") == [
        (2018, "unranked", 1), (2020, "Q1", 1)
    ]


def test_wide_view(spark, root):
    view = {r["doc_id"]: r for r in entrypoints.publication_wide_view(spark, root).collect()}
    one = view["1"]
    assert (one["year"], one["title"], one["journal_title"], one["universities"]) == (2020, 'The "big" one', "J", ["UR"])
    assert (one["author_ids"], one["n_affiliations"], one["home"]) == (["11"], 3, True)
    assert (view["3"]["year"], view["3"]["author_ids"]) == (None, [])


def test_affiliation_lists_follow_the_dimension(spark, root):
    ids = {r["affiliation"]: r["affiliate_id"] for r in entrypoints.affiliation_job(spark, root).collect()}
    lists = {r["doc_id"]: r["affiliate_ids"] for r in entrypoints.publication_affiliation_lists(spark, root).collect()}
    assert lists["1"] == [ids[HOME], ids["Lab, Lyon, France."], ids[HOME]]


def test_curated_lines_keep_every_line(spark, root):
    curated = entrypoints.curate_publications(spark, root).collect()
    assert len(curated) == len({r["line_id"] for r in curated}) == len(LINES)
    assert {r["title"] for r in curated} >= {"The big one", "bad"}
    assert " 2-s2.0-1 " in {r["eid"] for r in curated}


def test_output_and_impact(spark, root):
    assert _rows(entrypoints.institution_output(spark, root), "university", "year", "publications") == [("UR", 2018, 1), ("UR", 2020, 1)]
    # Document 1 has 9 citations and counts for 2018, its smallest year; 2018 has 6 on average.
    impact = entrypoints.institution_citation_impact(spark, root)
    assert _rows(impact, *impact.columns) == [("UR", 2, 12, 12.0, 1.0, 2)]
    quartiles = entrypoints.institution_output_by_quartile(spark, root)
    assert _rows(quartiles, *quartiles.columns) == [("UR", 2018, "unranked", 1), ("UR", 2020, "Q1", 1)]


def test_areas_and_partners(spark, root):
    # Only document 1 has areas, Law from both journals and Art from one.
    areas = entrypoints.university_specialisation(spark, root)
    assert _rows(areas, *areas.columns) == [("UR", "Art", 1, 1.0, 1.0), ("UR", "Law", 1, 1.0, 1.0)]
    partners = entrypoints.partner_countries(spark, root)
    assert _rows(partners, *partners.columns) == [("FRANCE", 2018, 1, 1.0)]


def test_author_affiliations_need_lists_of_one_length(spark, root):
    links = entrypoints.author_affiliation_job(spark, root)
    assert _rows(links, "doc_id", "author_id", "affiliation", "university") == [("1", "11", HOME, "UR")]


def test_keyword_growth(spark):
    root = tempfile.mkdtemp(prefix="root-")
    years = {"Rising": [2004, 2004, 2003], "falling": [2000, 2000, 2004], "even": [2002, 2004, 2000], "early": [2003]}
    lines = [
        {"eid": f"2-s2.0-{i}", "hour": "1", "source_file": "a", "year": str(year), "author_keywords": word}
        for i, (word, year) in enumerate((word, year) for word, when in years.items() for year in when)
    ]
    write_exports(spark, root, lines)
    assert _rows(entrypoints.keyword_emergence(spark, root), "year", "rank", "keyword", "publications", "growth") == [
        (2004, 1, "rising", 2, 0.5)
    ]


def test_alias_conflicts(spark):
    cities = [(1, "A", ["fes", "x-y"]), (2, "B", ["Fes", "new fes"]), (3, "C", ["oujda"])]
    raw = spark.createDataFrame(cities, "entry_no int, standardized_city string, variations array<string>")
    found = alias_conflicts(compile_dictionaries({"city": raw}))
    assert _rows(found, "name", "alias", "problem") == [
        ("A", "fes", "duplicate"), ("A", "x-y", "unmatchable"), ("B", "Fes", "duplicate"), ("B", "Fes", "shadowed"),
        ("B", "new fes", "shadowed"),
    ]


def test_identical_titles_pair_up(spark):
    root = tempfile.mkdtemp(prefix="root-")
    titles = ["Editorial"] * 3 + ["a b c d e f g h i j k l", "A b c d e f g h i j k m", "one of a kind"]
    write_exports(spark, root, [{"eid": f"2-s2.0-{i}", "hour": "1", "source_file": "a", "title": t} for i, t in enumerate(titles)])
    assert _rows(entrypoints.near_duplicate_titles(spark, root), "doc_a", "doc_b", "similarity") == [
        ("0", "1", 1.0), ("0", "2", 1.0), ("1", "2", 1.0), ("3", "4", 9 / 11)
    ]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alias_suggestions_find_every_close_spelling(spark):
    """Compared with all pairs, over spellings made by random edits."""
    rng = random.Random(5)
    names = ["".join(rng.choice("abé ") for _ in range(rng.randint(6, 14))).strip() for _ in range(40)]
    texts = set()
    for name in names * 6:
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "b"])
        texts.add(" ".join("".join(letters).split()))
    texts = sorted(texts - {""})
    dictionary = [(i, f"U{i % 20}", [name for name in names[i % 20 :: 20]]) for i in range(20)]
    raw = spark.createDataFrame(dictionary, "entry_no int, standardized_uni string, variations array<string>")
    unresolved = spark.createDataFrame([(f"{t}, {t.upper()}", 2) for t in texts], "affiliation string, mentions bigint")
    found = alias_suggestions(unresolved, compile_dictionaries({"university": raw})["university"])
    expected = []
    for text in texts:
        for _, university, aliases in dictionary:
            near = min(((_edits(text, alias), alias) for alias in aliases if len(alias) >= 8), default=(9, ""))
            if near[0] <= 2:
                expected.append((text, university, near[1], near[0], 2))
    assert len(expected) > 50
    assert _rows(found, *found.columns) == sorted(expected)


def test_publishing_again_replaces_the_tables(spark):
    out = tempfile.mkdtemp(prefix="catalog-")
    spark.sql("CREATE DATABASE IF NOT EXISTS twice")
    for lines, valid in ((LINES[:3], 3), (LINES, 5)):
        root = tempfile.mkdtemp(prefix="root-")
        write_lookup_tables(spark, root)
        write_exports(spark, root, lines)
        report = {r["table_name"]: r["row_count"] for r in entrypoints.catalog_publish(spark, root, out, "twice").collect()}
        assert spark.sql("SELECT count(*) FROM twice.publication").first()[0] == report["publication"] == valid
