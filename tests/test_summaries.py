"""Stored summaries against plain recounts: the scoreboard after every load, the
keyword summaries, the dashboard's totals and the comparison of universities."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from bibliolake import entrypoints
from bibliolake.plans import keyword_summaries, monthly, scoreboard
from bibliolake.sources import tables as T

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _digits(value):
    return int(value.strip(" ")) if value is not None and re.fullmatch("[0-9]+", value.strip(" ")) else None


def _items(value):
    return [item.strip(" ") for item in (value or "").split(";") if item.strip(" ")]


@pytest.fixture(scope="module")
def lines(root):
    """Valid lines as dictionaries."""
    table = pd.read_parquet(f"{root}/pub_export.parquet").astype(object)
    rows = table.where(table.notna(), None).to_dict("records")
    ids = [re.fullmatch(r"2-s2\.0-([0-9]+)", (row["eid"] or "").strip(" ")) for row in rows]
    return [row | {"doc_id": found[1]} for row, found in zip(rows, ids) if found]


@pytest.fixture(scope="module")
def universities(spark, root):
    """University of each affiliation text."""
    return {row["affiliation"]: row["university"] for row in entrypoints.university_matching(spark, root).collect()}


def _universities_of(row, universities):
    texts = [item.replace('"', "").strip(" ") for item in (row["affiliations"] or "").split(";")]
    return {universities[text] for text in texts if text and universities[text]}


def _current(lines, *columns):
    """The current line of each document; ``columns`` settle ties."""
    order = lambda row: (-row["ingested_at"].value, row["source_file"], *[(row[c] is None, (row[c] or "").encode()) for c in columns])
    best = {}
    for row in lines:
        if row["doc_id"] not in best or order(row) < order(best[row["doc_id"]]):
            best[row["doc_id"]] = row
    return best


def _board(lines, universities):
    figures = defaultdict(lambda: [0, 0])
    for row in _current(lines, "year", "affiliations", "cited_by").values():
        if _digits(row["year"]) is not None:
            for university in _universities_of(row, universities):
                pair = figures[university, _digits(row["year"])]
                pair[0] += 1
                pair[1] += _digits(row["cited_by"]) or 0
    return {key: tuple(pair) for key, pair in figures.items()}


def test_scoreboard_follows_every_load(spark, root, lines, universities, tmp_path):
    out = str(tmp_path / "board")
    log = entrypoints.institution_scoreboard_refresh(spark, root, out).collect()
    month = lambda row: row["ingested_at"].date().replace(day=1)
    before, expected = {}, set()
    for load in sorted({month(row) for row in lines}):
        after = _board([row for row in lines if month(row) <= load], universities)
        moved = {key for key in before.keys() | after.keys() if before.get(key, (0, 0)) != after.get(key, (0, 0))}
        expected |= {(load, *key, *after.get(key, (0, 0))) for key in moved}
        before = after
    assert {tuple(row) for row in log} == expected and len(log) == len(expected)
    assert {(row[0], row[1]): (row[2], row[3]) for row in scoreboard.scoreboard(spark, out).collect()} == before
    again = entrypoints.institution_scoreboard_refresh(spark, root, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, log))


def test_a_late_month_takes_nothing_back_from_newer_lines(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "late")
    pubs, aliases = T.publications(spark, root), T.dictionaries(spark, root)["university"]
    months = sorted(row[0] for row in pubs.select(monthly.month_of("ingested_at")).distinct().collect())
    late = months[len(months) // 2]
    scoreboard.load_new_months(spark, pubs.where(monthly.month_of("ingested_at") != late), aliases, out)
    scoreboard.load_new_months(spark, pubs, aliases, out)
    entrypoints.institution_scoreboard_refresh(spark, root, str(tmp_path / "full"))
    full = scoreboard.scoreboard(spark, str(tmp_path / "full"))
    assert sorted(scoreboard.scoreboard(spark, out).collect()) == sorted(full.collect())


@pytest.mark.parametrize("error, k", [(keyword_summaries.ERROR, 100), (0.01, 5)])
def test_keyword_summaries_keep_their_bound(spark, root, lines, tmp_path, error, k):
    out = str(tmp_path / "keywords")
    keyword_summaries.write_summaries(T.publications(spark, root), out, k, error)
    listed = defaultdict(dict)
    for row in keyword_summaries.top_keywords_by_span(spark, out, 5, k).collect():
        listed[row["last_year"]][row["keyword"]] = row["publications_estimate"], row["rank"]
    documents, counts = Counter(), defaultdict(Counter)
    for row in _current(lines, "year", "author_keywords", "index_keywords").values():
        year = _digits(row["year"])
        if year is not None:
            documents[year] += 1
            counts[year].update({item.lower() for item in _items(row["author_keywords"]) + _items(row["index_keywords"])})
    span = lambda table, last: [table[year] for year in range(last - 4, last + 1) if year in table]
    for last in documents:
        true, allowed = sum(span(counts, last), Counter()), error * sum(span(documents, last))
        top = listed[last]
        assert len(top) == min(k, len(true))
        if not true:
            continue
        kth = sorted(true.values(), reverse=True)[len(top) - 1]
        assert all(true[word] - allowed <= estimate <= true[word] for word, (estimate, _) in top.items())
        assert all(word in top for word, n in true.items() if n > kth + allowed)
        assert all(true[word] >= kth - allowed for word in top)
        assert sorted(top, key=lambda word: top[word][1]) == sorted(top, key=lambda word: (-top[word][0], word.encode()))


def test_dashboard_totals(spark, root, lines, universities, tmp_path):
    found = defaultdict(set)
    for row in lines:
        found[row["doc_id"]] |= _universities_of(row, universities)
    matched = {row["doc_id"]: row["source_id"] for row in entrypoints.document_journal_match(spark, root).collect()}
    quartiles = {row["source_id"]: row["sjr_best_quartile"] for row in entrypoints.journal_job(spark, root).collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for doc, row in _current(lines, "year", "issn", "document_type", "open_access", "cited_by").items():
        year = _digits(row["year"])
        if year is None:
            continue
        quartile = (quartiles[matched[doc]] or "-").strip(" ") if matched.get(doc) is not None else "unranked"
        own = year, row["document_type"].strip(" "), quartile
        for keep in itertools.product([True, False], repeat=3):
            kept = tuple(value if k else None for value, k in zip(own, keep))
            for university in [None, *(found[doc] or {"none"})]:
                cell = expected[university, kept]
                cell[0] += 1
                cell[1] += bool(_items(row["open_access"]))
                cell[2] += _digits(row["cited_by"]) or 0
    rows = entrypoints.dashboard_cube(spark, root, str(tmp_path / "cube")).collect()
    got = {(row["university"], (row["year"], row["document_type"], row["quartile"])): list(row)[4:] for row in rows}
    assert len(rows) == len(got) and got == dict(expected)


def test_partnerships_against_plain_cosines(spark, root, lines, universities):
    found, words = defaultdict(set), defaultdict(set)
    for row in lines:
        found[row["doc_id"]] |= _universities_of(row, universities)
        words[row["doc_id"]] |= {item.lower() for item in _items(row["author_keywords"]) + _items(row["index_keywords"])}
    total = Counter(word for own in words.values() for word in own)
    profile, members = defaultdict(Counter), defaultdict(set)
    for doc, own in found.items():
        for university in own:
            members[university].add(doc)
            profile[university].update(words[doc])
    vectors = {u: {w: n * math.log(len(found) / total[w]) for w, n in profile[u].items()} for u in members}
    length = {u: math.sqrt(sum(x * x for x in v.values())) for u, v in vectors.items()}
    rows = {(row[0], row[1]): tuple(row)[2:] for row in entrypoints.untapped_partnerships(spark, root).collect()}
    assert rows.keys() == set(itertools.combinations(sorted(members, key=str.encode), 2))
    for (a, b), (similarity, shared, closeness) in rows.items():
        dot = sum(x * vectors[b].get(word, 0) for word, x in vectors[a].items())
        assert similarity == pytest.approx(dot / (length[a] * length[b]) if length[a] * length[b] else 0, abs=1e-9)
        assert shared == len(members[a] & members[b])
        assert closeness == pytest.approx(shared / math.sqrt(len(members[a]) * len(members[b])))
