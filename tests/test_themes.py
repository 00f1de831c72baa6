"""Research themes against the subject areas of ranked journals, which they never see."""

from collections import Counter, defaultdict

import pytest

from bibliolake import entrypoints
from bibliolake.plans import themes
from bibliolake.plans.areas import labelled_documents
from bibliolake.plans.journals import journal_dimension
from bibliolake.sources import tables as T
from tests.made_up import write_exports


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_themes_tell_subject_areas_apart(spark, data_dir, tmp_path, scale):
    root, out = f"{data_dir}/{scale}", str(tmp_path / "themes")
    theme = dict(map(tuple, entrypoints.research_themes(spark, root, out).collect()))
    labelled = labelled_documents(T.publications(spark, root), journal_dimension(T.journals(spark, root))).collect()
    assert theme.keys() == {row.doc_id for row in labelled} and set(theme.values()) <= set(range(1, themes.THEMES + 1))
    areas, tested = defaultdict(Counter), [row for row in labelled if row.held_out]
    for row in labelled:
        if row.label is not None and not row.held_out:
            areas[theme[row.doc_id]][row.label] += 1
    best = {number: counts.most_common(1)[0][0] for number, counts in areas.items()}
    right = sum(best.get(theme[row.doc_id]) == row.label for row in tested) / len(tested)
    usual = Counter(row.label for row in tested).most_common(1)[0][1] / len(tested)
    assert right > usual + 0.3
    words = spark.read.parquet(f"{out}/theme_words").groupBy("theme").count().collect()
    assert {row["theme"] for row in words} == set(theme.values()) and all(row["count"] == themes.WORDS_PER_THEME for row in words)


@pytest.mark.parametrize("rows", [
    [],
    [{"eid": "2-s2.0-1"}],
    [{"eid": "2-s2.0-1"}, {"eid": "2-s2.0-2", "title": "only here"}],
    [{"eid": f"2-s2.0-{i}", "title": "same words", "author_keywords": "law; art"} for i in range(3)] + [{"eid": "2-s2.0-9", "title": "law"}],
])
def test_few_or_empty_texts(spark, tmp_path, rows):
    """Made-up lines: no document, none with a text, copies."""
    write_exports(spark, str(tmp_path), [row | {"hour": "1", "source_file": "a"} for row in rows])
    found = dict(map(tuple, entrypoints.research_themes(spark, str(tmp_path)).collect()))
    assert len(found) == len(rows)
    assert len({found[str(i)] for i in range(3) if str(i) in found and len(rows) == 4}) <= 1
