"""Licence scans, source comparison and filter audits against plain programs."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from bibliolake.llm import divergence, interactions, licences, queries, transducer

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with nulls, copies and symbols; all texts are made up."""
    draw = random.Random(5)
    words = ["The", "the", "été", "Zug", "zu", "a", "b", "ab", "MIT", "License", "Apache", "license,", "general", "public", "1", "x1", "日本", "#", "~"]
    texts = [None, "", " \n"] + [" ".join(draw.choices(words, k=draw.randrange(90))) for _ in range(150)]
    texts += draw.choices(texts, k=60)
    rows = [(i, text, draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s3", "", None])) for i, text in enumerate(texts)]
    rows += [(900, None, "de", "s1"), (901, "lonely", "it", None)]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root), rows, {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}


# Licences


def test_phrases_are_found_wherever_they_stand(spark, folder):
    root, rows, _ = folder
    found = {row.doc_id: row for row in queries.licence_notices(spark, root).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        got, starts = found[doc_id], [i for i, _ in places]
        assert (got.n_words, got.n_base, got.first_word, got.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert got.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(got.base_labels.split(",")) - {""} <= set(got.labels.split(",")) and 0 <= got.score <= 1


def test_matching_statistics_are_the_longest_known_stretches():
    draw = random.Random(1)
    known = [" ".join(draw.choices("abc", k=draw.randrange(2, 12))) for _ in range(6)]
    machine = licences.automaton(known)
    number = {word.decode(): i for i, word in enumerate(machine.words.to_pylist())}
    text = draw.choices("abc", k=300)
    inside = lambda run: any(f" {' '.join(run)} " in f" {line} " for line in known)
    for i, (state, size) in enumerate(licences.statistics(machine, [number[word] for word in text]), 1):
        assert size == max(n for n in range(i + 1) if inside(text[i - n : i]))
        places = {(s, e) for s, line in enumerate(known) for e in range(len(line.split())) if size and line.split()[max(e + 1 - size, 0) : e + 1] == text[i - size : i]}
        assert not size or machine.ends[state] == places


def test_changed_notices_are_found_and_similar_ones_told_apart(spark):
    notice = {label: text for label, text in licences.NOTICES}
    changed = notice["isc"].replace("any purpose", "whatever purpose you like").replace("hereby ", "")
    cases = {
        1: ("isc", f"Some words first. {changed} More words."),
        2: ("bsd-2-clause", notice["bsd-2-clause"]),
        3: ("bsd-3-clause", notice["bsd-3-clause"]),
        4: ("lgpl", notice["lgpl"]),
        5: ("cc-by-nc", "All of it is licensed under CC BY-NC 4.0."),
        6: ("", "The above text says that these words are not under any terms, with or without a fee, in all copies."),
        7: ("", notice["mpl"][:40]),
    }
    got = licences.find_licences(spark.createDataFrame([(i, text) for i, (_, text) in cases.items()], "doc_id long, text string"))
    assert {row.doc_id: ",".join(x.label for x in row.notices) for row in got.collect()} == {i: label for i, (label, _) in cases.items()}


# Vocabulary and sources


def test_transducer_numbers_terms_in_order_with_the_fewest_states():
    draw = random.Random(3)
    terms = sorted({"".join(draw.choices("abé", k=draw.randrange(1, 7))).encode() for _ in range(300)})
    fst = transducer.build(terms)
    asked = terms + [b"", b"abx", b"zz", terms[0] + b"\xff"]
    expected = [terms.index(word) if word in terms else -1 for word in asked]
    assert transducer.ordinals(fst, pa.array(asked, pa.large_binary())).tolist() == expected
    assert [transducer.spell(fst, i) for i in range(len(terms))] == terms
    endings = defaultdict(set)
    for term in terms:
        for i in range(len(term) + 1):
            endings[term[:i]].add(term[i:])
    assert len(fst.final) == len({frozenset(x) for x in endings.values()})


def test_vocabulary_in_parts(spark):
    terms = [(group, f"{group}{i}") for group in ("x", "y") for i in range(500)]
    vocabulary = transducer.save_vocabulary(spark.createDataFrame(terms, "`group` string, term string"), terms_per_part=90)
    assert len(vocabulary.parts["x"]) > 2
    for group in ("x", "y"):
        own = sorted(term for g, term in terms if g == group)
        assert vocabulary.find(group, pa.array([*(t.encode() for t in own), b"x", b"~"], pa.large_binary())).tolist() == [*range(500), -1, -1]
        assert [vocabulary.term(group, i) for i in (0, 250, 499)] == [own[0], own[250], own[499]]
    assert vocabulary.find("z", pa.array([b"x"], pa.large_binary())).tolist() == [-1]


def plain_divergence(rows, least):
    """All rows of the comparison, by Python's whole numbers."""
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source in rows:
        documents[lang or ""].update(set(terms(text)))
        counts[lang or ""][source or ""].update(terms(text))
    for lang, sources in counts.items():
        kept = sorted((t for t, n in documents[lang].items() if n >= least), key=str.encode)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        own = {source: shares(count) for source, count in sources.items()}
        for source in sources:
            pairs = [(sum(abs(own[source][t] - own[other][t]) for t in kept), other) for other in sources if other != source]
            typical = [(own[source][t] - whole[t], t) for t in kept if sources[source][t] and own[source][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", typical, 50)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize("least, cells", [(1, 1_000_000), (12, 7), (1000, 7)])
def test_divergence_matches_plain_arithmetic(spark, folder, monkeypatch, least, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    _, rows, _ = folder
    got = divergence.source_divergence(spark.createDataFrame(rows, DOCS), least_documents=least).collect()
    assert sorted(map(tuple, got)) == sorted(plain_divergence(rows, least))


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    counts, total = [0, 7, 10**14 + 1], 3 * 10**14 + 7
    assert divergence.shares(np.array(counts), np.array(total), 3).tolist() == [1 + 10**9 * (c + 5) // (total + 15) for c in counts]


# Filters


def test_audit_matches_applying_every_order(spark, folder):
    root, rows, labels = folder
    smallest, fails, parts = {}, {}, defaultdict(list)
    for doc_id, text, _, source in rows:
        smallest.setdefault(text or "", doc_id)
        parts[source or ""].append(doc_id)
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)), smallest[text] < doc_id,
        ]
        fails[doc_id] = {name for name, failed in zip("ABCDE", checks) if failed}
    expected = []
    for part, docs in parts.items():
        total = Counter()
        runs = []
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                total[name] += len(gone)
                failing = sum(name in fails[d] for d in docs)
                lost = [sum(labels.get(d, (False, False))[i] for d in gone) for i in (0, 1)]
                runs.append((name, part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(fails[d] == {name} for d in docs), *lost))
        expected += [(*run[1:], total[run[0]]) for run in runs]
    assert sorted(map(tuple, queries.filter_interactions(spark, root).collect())) == sorted(expected)


def test_orders_that_keep_a_filter_first(spark):
    checked = spark.createDataFrame([("p", 0b11), ("p", 0b10), ("p", 0b101)], "part string, failed int")
    got = interactions.audit_orders(checked, "XYZ", before=[("Y", "X")]).where("filter_order like '%X%'").collect()
    assert {row.filter_order for row in got} == {"YXZ", "YZX", "ZYX"}
    removed = Counter()
    for row in got:
        removed[row.filter_order[row.step - 1]] += row.removed
    assert all(row.shapley == removed[row.filter_order[row.step - 1]] for row in got)
