"""Generic column operators on small invented tables."""

import pytest
from pyspark.sql import Row

from bibliolake.operators.columns import (
    attach_key, drop_columns, explode_list, filter_digits, filter_numeric, flatten_struct,
    normalize_headers, select_present, select_renamed, split_columns,
)
from bibliolake.operators.dictionaries import read_dictionary_json
from bibliolake.operators.relational import collapse_children, dedupe_by_key, renest


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(
        [("1", "a; b;;b", "x"), ("2", None, "y"), ("3.5", " c", "z")], ["Art. No.", "Affiliations", "%Female"]
    )


def test_projections(raw):
    assert select_renamed(raw, {"%Female": "pct_female", "Art. No.": "art_no"}).columns == ["pct_female", "art_no"]
    with pytest.raises(KeyError):
        select_renamed(raw, {"missing": "x"})
    assert drop_columns(raw, ["%Female", "nope"]).columns == ["Art. No.", "Affiliations"]
    assert normalize_headers(raw).columns == ["art_no", "affiliations", "female"]
    assert normalize_headers(raw, "lower").columns == ["art. no.", "affiliations", "%female"]
    assert select_present(raw, ["%Female", "nope", "Art. No."]).columns == ["%Female", "Art. No."]
    key, rest = split_columns(raw, "Art. No.", ["%Female"])
    assert key.columns == ["Art. No.", "%Female"] and rest.columns == ["Art. No.", "Affiliations"]


def test_filters(spark):
    df = spark.createDataFrame([("12",), ("1e5",), ("-1.5",), (" 3",), (None,), ("NaN",)], ["v"])
    assert [r.v for r in filter_numeric(df, "v").collect()] == ["12", "1e5", "-1.5", " 3", "NaN"]
    assert [r.v for r in filter_digits(df, "v").collect()] == ["12"]


def test_explode_list(raw):
    plain = [(r["Art. No."], r.item, r.pos) for r in explode_list(raw, "Affiliations").collect()]
    assert plain == [("1", "a", 1), ("1", " b", 2), ("1", "", 3), ("1", "b", 4), ("3.5", " c", 1)]
    trimmed = [(r.item, r.pos) for r in explode_list(raw, "Affiliations", trim=True, outer=True).collect()]
    assert trimmed == [("a", 1), ("b", 2), ("b", 4), (None, None), ("c", 1)]


def test_struct_and_keys(spark):
    df = spark.createDataFrame([Row(t="a", s=Row(x=1, y="u")), Row(t="b", s=Row(x=2, y="v"))])
    assert flatten_struct(df, "s").columns == ["t", "x", "y"]
    dim = spark.createDataFrame([("a", 10)], ["t", "k"])
    assert sorted((r.t, r.k) for r in attach_key(df, dim, "t", "k").collect()) == [("a", 10), ("b", None)]


def test_dedupe_and_renest(spark):
    df = spark.createDataFrame([(1, "x", 2, "late"), (1, "x", 1, "early"), (2, None, 5, "only")],
                               "k int, g string, o int, v string")
    from pyspark.sql import functions as F

    got = sorted(tuple(r) for r in dedupe_by_key(df, ["k"], [F.col("o")]).collect())
    assert got == [(1, "x", 1, "early"), (2, None, 5, "only")]
    lists = {r.k: r.vs for r in renest(df, "k", "v", "o").collect()}
    assert lists == {1: ["early", "late"], 2: ["only"]}
    wide = {r.k: (r.vs, r.os) for r in collapse_children(df.select("k", "g", "v", "o").withColumn("p", F.col("o")),
                                                          ["v", "o"], "p").collect()}
    assert wide[1] == (["early", "late"], [1, 2])


def test_read_dictionary_json(spark, tmp_path):
    # Invented dictionary file; the repeated name and the mistyped list are deliberate.
    path = tmp_path / "city.json"
    path.write_text('[{"standardized_city": "A", "variations": ["a"]},\n'
                    ' {"standardized_city": "B", "variations": "b"},\n'
                    ' {"standardized_city": "A", "variations": ["a2"]}]', encoding="utf-8")
    rows = [tuple(r) for r in read_dictionary_json(spark, str(path), "standardized_city").collect()]
    assert rows == [(1, "A", ["a"]), (2, "B", None), (3, "A", ["a2"])]
