"""Reports without a SQL statement, checked against brute force in pandas:
connected components, PageRank, near-duplicate titles, sketches and the
subject-area classifier."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from bibliolake import entrypoints
from bibliolake.operators import graph
from bibliolake.session import materialize

VALID = re.compile(r"^2-s2\.0-([0-9]+)$")
ID = re.compile(r"\(([0-9]+)\)$")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def lines(root):
    df = pd.read_parquet(f"{root}/pub_export.parquet")
    df["doc_id"] = df["eid"].map(lambda e: (VALID.match(e.strip()) or [None, None])[1] if e is not None else None)
    return df[df["doc_id"].notna()].copy()


def _ids(names):
    if names is None:
        return []
    out = []
    for item in names.split(";"):
        m = ID.search(item.strip())
        if m and item.strip().endswith(")"):
            out.append(m.group(1))
    return out


@pytest.fixture(scope="module")
def doc_authors(lines):
    pairs = set()
    for d, names in zip(lines["doc_id"], lines["author_full_names"]):
        for a in _ids(names):
            pairs.add((d, a))
    return pairs


def test_components_match_union_find(spark, root, doc_authors):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = defaultdict(list)
    for d, a in doc_authors:
        by_doc[d].append(a)
        find(a)
    for authors in by_doc.values():
        for a in authors[1:]:
            ra, rb = find(authors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r["author_id"]: (r["component"], r["component_size"])
           for r in entrypoints.author_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, root, doc_authors):
    nodes = sorted({a for _, a in doc_authors})
    index = {a: i for i, a in enumerate(nodes)}
    by_doc = defaultdict(set)
    for d, a in doc_authors:
        by_doc[d].add(a)
    w = np.zeros((len(nodes), len(nodes)))
    for authors in by_doc.values():
        for a, b in itertools.permutations(sorted(authors), 2):
            w[index[a], index[b]] += 1
    n = len(nodes)
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        nxt = (1 - 0.85) / n + 0.85 * (w.T @ share + dangling / n)
        done = np.abs(nxt - r).sum() < 1e-12
        r = nxt
        if done:
            break
    got = {row["author_id"]: (row["score"], row["rank"]) for row in entrypoints.author_pagerank(spark, root).collect()}
    assert abs(sum(s for s, _ in got.values()) - 1.0) < 1e-9
    for a, i in index.items():
        assert abs(got[a][0] - r[i]) < 1e-9
    ranks = sorted(got.items(), key=lambda kv: (-kv[1][0], kv[0]))
    assert [v[1] for _, v in ranks] == list(range(1, n + 1))


def test_pagerank_steps_broadcast_no_scores(spark, monkeypatch):
    plans = []

    def recorded(df):
        df.write.format("noop").mode("overwrite").save()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", recorded)
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (2, "c"), (3, "d")]
    scores = graph.team_pagerank(spark.createDataFrame(rows, "team long, person string"), "team", "person", tolerance=1e-3)
    got = {row.person: row.score for row in scores.collect()}
    assert abs(sum(got.values()) - 1) < 1e-9 and abs(got["a"] - got["c"]) < 1e-9 and got["b"] > got["a"] > got["d"]
    assert plans and not any("Broadcast" in plan for plan in plans)


def _shingles(title):
    words = [w for w in re.split(r"[^\w]+|_", title.lower()) if w]
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _current(lines):
    ordered = lines.sort_values(["doc_id", "ingested_at", "source_file"], ascending=[True, False, True])
    return ordered.drop_duplicates("doc_id")


def test_near_duplicates_recall_and_exactness(spark, root, lines):
    cur = _current(lines)
    sh = {d: _shingles(t) for d, t in zip(cur["doc_id"], cur["title"])}
    expected = {}
    for a, b in itertools.combinations(sorted(sh), 2):
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        if j >= 0.8:
            expected[(a, b)] = j
    got = {(r["doc_a"], r["doc_b"]): r["similarity"] for r in entrypoints.near_duplicate_titles(spark, root).collect()}
    for pair, sim in got.items():
        assert pair in expected and abs(expected[pair] - sim) < 1e-12
    assert len(set(got) & set(expected)) >= 0.95 * len(expected)


def test_sketch_bounds(spark, root, lines):
    lines = lines.copy()
    lines["y"] = lines["year"].map(lambda y: int(y.strip()) if y is not None and y.strip().isdigit() else None)
    exact = defaultdict(set)
    for y, names in zip(lines["y"], lines["author_full_names"]):
        if y is not None and not pd.isna(y):
            exact[int(y)].update(_ids(names))
    est = {r["year"]: r["authors_estimate"] for r in entrypoints.approx_distinct_authors_by_year(spark, root).collect()}
    assert set(est) == {y for y, s in exact.items() if s}
    for y, e in est.items():
        assert abs(e - len(exact[y])) <= 0.05 * len(exact[y])

    kw = defaultdict(set)
    for d, a, b in zip(lines["doc_id"], lines["author_keywords"], lines["index_keywords"]):
        for col in (a, b):
            for k in (col or "").split(";"):
                if k.strip():
                    kw[k.strip().lower()].add(d)
    f = {k: len(v) for k, v in kw.items()}
    n_docs = lines["doc_id"].nunique()
    top = entrypoints.approx_top_keywords(spark, root).collect()
    kth = sorted(f.values(), reverse=True)[min(100, len(f)) - 1]
    assert len(top) == min(100, len(f))
    for r in top:
        assert abs(r["publications_estimate"] - f[r["keyword"]]) <= 0.001 * n_docs
        assert f[r["keyword"]] >= kth - 0.001 * n_docs
    listed = {r["keyword"] for r in top}
    assert all(k in listed for k, v in f.items() if v > kth + 0.001 * n_docs)

    cur = _current(lines)
    cur = cur[cur["y"].notna()]
    sizes = defaultdict(list)
    for y, names in zip(cur["y"], cur["author_full_names"]):
        sizes[int(y)].append(len(set(_ids(names))))
    for r in entrypoints.approx_team_size_quantiles(spark, root).collect():
        s = sorted(sizes[r["year"]])
        n = len(s)
        lo = s.index(r["size_estimate"]) + 1
        hi = n - s[::-1].index(r["size_estimate"])
        # The value covers cumulative ranks (lo - 1, hi]; that interval must
        # meet the window q*n +/- 0.01*n.
        target, slack = r["q"] * n, 0.01 * n
        assert lo - 1 <= target + slack + 1e-9 and hi >= target - slack - 1e-9


def test_classifier_beats_majority(spark, root):
    from bibliolake.plans.areas import labelled_documents, train_and_predict
    from bibliolake.plans.journals import journal_dimension
    from bibliolake.sources import tables as T

    pubs = T.publications(spark, root)
    docs = labelled_documents(pubs, journal_dimension(T.journals(spark, root)))
    scored = train_and_predict(docs).toPandas()
    train = scored[scored["label"].notna() & ~scored["held_out"]]
    test = scored[scored["held_out"]]
    majority = train["label"].value_counts(normalize=True).iloc[0]
    accuracy = (test["label"] == test["predicted_area"]).mean()
    assert set(scored["predicted_area"]) <= set(train["label"])
    assert scored["doc_id"].is_unique
    assert accuracy >= majority + 0.1, (accuracy, majority)
