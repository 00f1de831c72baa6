"""Affiliation resolution: worked edge cases and a randomised check against
a plain-Python statement of the matching rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bibliolake import entrypoints
from bibliolake.operators.dictionaries import NAME_COLUMNS, SCOPE_COLUMNS, compile_dictionary, compile_kind
from bibliolake.operators.matching import resolve_texts, resolve_whole_words
from bibliolake.sources import tables as T

# Invented dictionaries, in priority order.
CITIES = [(1, "Port Azur", ["port-azur"]), (2, "Beni Lac", ["béni lac", "beni lac"]), (3, "Valmont", ["valmont"])]
UNIVERSITIES = [
    (1, "Coastal University", ["UCA"]),
    (2, "Atlas V University", ["Atlas V"]),
    (3, "Atlas VI Polytechnic", ["Atlas VI"]),
    (4, "Strait University", ["Détroit"]),
]
SCHOOLS = [
    (1, "Science Faculty", "Atlas V University", "Valmont", ["Faculty of Sciences"]),
    (2, "Technology Faculty", "Atlas V University", "valmont", ["Faculty of Sciences and Techniques"]),
    (3, "Engineering School", "Strait University", "Beni Lac", ["ENX"]),
]

CASES = [
    ("Faculty of Sciences, Atlas V University, Valmont, Morocco",
     ("Science Faculty", "Atlas V University", "Valmont", "Morocco")),
    ("Faculty of Sciences and Techniques, Atlas V University, VALMONT, Maroc",
     ("Science Faculty", "Atlas V University", "Valmont", "Morocco")),
    ("Atlas VI Polytechnic, Port-Azur", (None, "Atlas V University", None, None)),
    ("Board of Education, Béni Lac", (None, "Coastal University", "Beni Lac", None)),
    ("Lab (ENX), Université du Détroit, Béni Lac", (None, "Strait University", "Beni Lac", None)),
    ("ENX, Béni Lac", (None, None, "Beni Lac", None)),
    ("ENX, Université du Détroit, Beni Lac", ("Engineering School", "Strait University", "Beni Lac", None)),
    ("Valmont and Beni Lac", (None, None, "Beni Lac", None)),
    ("", (None, None, None, None)),
]


@pytest.fixture(scope="module")
def compiled(spark):
    cities = spark.createDataFrame(CITIES, "entry_no int, standardized_city string, variations array<string>")
    unis = spark.createDataFrame(UNIVERSITIES, "entry_no int, standardized_uni string, variations array<string>")
    schools = spark.createDataFrame(
        SCHOOLS, "entry_no int, school string, university string, city string, variations array<string>"
    )
    return {"city": compile_kind(cities, "city"), "university": compile_kind(unis, "university"),
            "school": compile_kind(schools, "school")}


def test_worked_cases(spark, compiled):
    texts = spark.createDataFrame([(t,) for t, _ in CASES], "affiliation string")
    got = {r["affiliation"]: (r["school"], r["university"], r["city"], r["country"])
           for r in resolve_texts(texts, "affiliation", compiled).collect()}
    for text, expected in CASES:
        assert got[text] == expected, text


def test_repeated_names_keep_first_position_and_last_list(spark):
    # A repeated name keeps its first entry number and takes the later list;
    # a null list gives no aliases and null items are skipped.
    rows = [(1, "A", ["a1", None]), (2, "B", ["b1"]), (3, "A", ["a2", "a3"]), (4, "C", None)]
    df = spark.createDataFrame(rows, "entry_no int, name string, variations array<string>")
    out = sorted(tuple(r) for r in compile_dictionary(df, "name").collect())
    assert out == [(1, "A", 1, "a2"), (1, "A", 2, "a3"), (2, "B", 1, "b1")]


def _normalize(text):
    return re.sub(r"[^\w]+", " ", text).strip().lower()


def _model(text, cities, unis):
    """Plain-Python statement of the substring rule."""
    n = _normalize(text)

    def first(entries):
        for _, name, aliases in entries:
            if any(a is not None and a.lower() in n for a in aliases):
                return name
        return None

    return first(cities), first(unis)


def test_randomised_against_model(spark):
    rng = random.Random(7)
    syllables = ["ka", "ri", "mo", "ben", "lu", "a", "é", "-", " ", ",", "x_"]

    def word(k):
        return "".join(rng.choice(syllables) for _ in range(k))

    cities = [(i + 1, f"C{i}", [word(rng.randint(0, 3)) for _ in range(rng.randint(1, 3))]) for i in range(12)]
    unis = [(i + 1, f"U{i}", [word(rng.randint(1, 4)).upper() for _ in range(rng.randint(1, 3))]) for i in range(12)]
    texts = list({word(rng.randint(0, 12)) for _ in range(300)})
    c_df = spark.createDataFrame(cities, "entry_no int, standardized_city string, variations array<string>")
    u_df = spark.createDataFrame(unis, "entry_no int, standardized_uni string, variations array<string>")
    compiled = {"city": compile_kind(c_df, "city"), "university": compile_kind(u_df, "university")}
    t_df = spark.createDataFrame([(t,) for t in texts], "affiliation string")
    got = {r["affiliation"]: (r["city"], r["university"])
           for r in resolve_texts(t_df, "affiliation", compiled).collect()}
    for t in texts:
        assert got[t] == _model(t, cities, unis), t


def test_no_python_in_matching_plan(spark, compiled):
    texts = spark.createDataFrame([(t,) for t, _ in CASES], "affiliation string")
    plan = resolve_texts(texts, "affiliation", compiled)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_same_text_resolves_alike_across_lines(spark, data_dir):
    from bibliolake import entrypoints

    root = f"{data_dir}/sf0.001"
    res = entrypoints.affiliation_resolution(spark, root)
    per_text = res.groupBy("affiliation").agg(
        F.count_distinct(F.struct("school", "university", "city", "country")).alias("n")
    )
    assert per_text.where("n > 1").count() == 0


def _plain_whole_words(text, rows):
    """The name of the row with the longest alias in ``text``, word by word."""
    words = lambda t: re.sub(r"[^\w]+", " ", t).strip(" ").lower().split(" ")
    inside, best = words(text), None
    for entry_no, name, aliases in rows:
        for alias in aliases or []:
            own = words(alias or "")
            if own != [""] and any(inside[i : i + len(own)] == own for i in range(len(inside))):
                best = max(best or (0, 0, ""), (len(" ".join(own)), -entry_no, name))
    return best and best[2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_words_match_a_plain_search(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = {
        kind: [(r["entry_no"], r[NAME_COLUMNS[kind]], r["variations"], *[r[c].lower() for c in SCOPE_COLUMNS[kind]]) for r in df.collect()]
        for kind, df in T.dictionaries(spark, root).items()
    }
    got = entrypoints.whole_word_resolution(spark, root).collect()
    assert len(got) == len({r["affiliation"] for r in got}) > 50
    for r in got:
        university, city = (_plain_whole_words(r["affiliation"], [x[:3] for x in rows[kind]]) for kind in ("university", "city"))
        scope = ((university or "").lower(), (city or "").lower())
        school = _plain_whole_words(r["affiliation"], [x[:3] for x in rows["school"] if x[3:] == scope])
        assert (r["university"], r["city"], r["school"]) == (university, city, school), r["affiliation"]


def test_acronyms_no_longer_match_inside_words(spark):
    """The names are made up for the test."""
    table = lambda name, rows: spark.createDataFrame(rows, f"entry_no int, {name} string, variations array<string>")
    raw = {
        "university": table("standardized_uni", [(1, "U", ["uca"]), (2, "V", ["Univ. of V", None, " - "]), (3, "W", ["of v-west"])]),
        "city": table("standardized_city", [(1, "C", ["c"])]),
        "school": table("school", [(1, "S", ["s"])]).select("*", F.lit("v").alias("university"), F.lit("C").alias("city")),
    }
    texts = spark.createDataFrame([("School of education",), ("(UCA)",), ("univ, of V / West; C; S",)], "t string")
    got = {r["t"]: (r["university"], r["school"]) for r in resolve_whole_words(texts, "t", raw).collect()}
    assert got == {"School of education": (None, None), "(UCA)": ("U", None), "univ, of V / West; C; S": ("V", "S")}
