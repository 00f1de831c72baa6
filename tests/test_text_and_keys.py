"""Column functions, retention rules and identifier numbering."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bibliolake.functions.text import author_id, author_name, decimal_comma, digits_only, doc_id, eid_problem, to_int, valid_eid, year_int
from bibliolake.operators import keys
from bibliolake.operators.keys import with_dense_id, with_row_id
from bibliolake.plans.journals import journal_dimension
from bibliolake.plans.quality import retention_plan
from bibliolake.sources import tables as T


def test_author_entries(spark):
    # Invented author entries.
    rows = [("Doe, Sam (12)",), (" Doe, Sam (12)",), ("Doe, Sam (12) ",), ("Study Group X",), ("Roe,  A.  B. (7)",)]
    df = spark.createDataFrame(rows, "raw string").select(F.trim("raw").alias("e"))
    got = [(r[0], r[1]) for r in df.select(author_name("e"), author_id("e")).collect()]
    assert got == [("Doe Sam", "12"), ("Doe Sam", "12"), ("Doe Sam", "12"), ("Study Group X", None), ("Roe A. B.", "7")]


def test_eids(spark):
    rows = [("2-s2.0-0034",), ("2-s2.0-1e5",), ("bad-7",), (None,), (" 2-s2.0-42 ",), ("2-s2.0-",), ("2-s2.0--1",)]
    df = spark.createDataFrame(rows, "eid string")
    got = [(r[0], r[1]) for r in df.select(doc_id("eid"), eid_problem("eid")).collect()]
    assert got == [("0034", None), (None, "non_digit"), (None, "bad_prefix"), (None, "null"), ("42", None),
                   (None, "non_digit"), (None, "non_digit")]


def test_year_and_decimals(spark):
    df = spark.createDataFrame([(" 2021", "1,250"), ("20x1", None), (None, "abc"), ("99999999999", "12,3456")],
                               "y string, d string")
    got = [(r[0], r[1]) for r in df.select(year_int("y"), decimal_comma("d")).collect()]
    assert [g[0] for g in got] == [2021, None, None, None]
    assert [None if g[1] is None else str(g[1]) for g in got] == ["1.250", None, None, "12.346"]


def test_retention_rules(spark):
    keys = [("gold/a.csv", "delete", 1), ("gold/a.csv.metadata", "delete", 1), ("gold/t/part-0.csv", "keep", 1),
            ("gold/t_$folder$/part-0.csv", "keep", 1), ("gold/t_$folder$", "delete", 2),
            ("OutputAnalysis_$folder$", "delete", 2), ("OutputAnalysis/q/1.txt", "delete", 3),
            ("silver/a.csv", "keep", 0), ("gold/a.json", "keep", 0), ("gold/A.CSV", "keep", 0)]
    df = spark.createDataFrame([(k,) for k, _, _ in keys], "key string")
    got = {r["key"]: (r["action"], r["rule"]) for r in retention_plan(df).collect()}
    assert got == {k: (a, r) for k, a, r in keys}


def test_journal_cleaning(spark):
    raw = spark.createDataFrame(
        [("1", "5", "A|b", "00001111, 2222333X", "1,250", "3"), ("2", "3", "B", "00001111, 2222333X", "2,0", "4"),
         ("3", "9", "C", "-", None, "n/a"), ("4", "10", "D\nE", "-", "0,5", "12"), ("5", "11", "F", None, "x", " 12")],
        "rank string, source_id string, title string, issn string, sjr string, h_index string",
    )
    for c in ["type", "sjr_best_quartile", "total_docs_2023", "total_docs_3years", "total_refs",
              "total_cites_3years", "citable_docs_3years", "cites_per_doc_2years", "ref_per_doc", "pct_female",
              "overton", "sdg", "country", "region", "publisher", "coverage", "categories", "areas"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    out = {r["source_id"]: r for r in journal_dimension(raw).collect()}
    assert set(out) == {"3", "10"}
    assert out["3"]["issns"] == ["00001111", "2222333X"] and out["3"]["issn_first"] == "00001111"
    assert str(out["3"]["sjr"]) == "2.000" and out["3"]["h_index"] == 4
    assert out["10"]["title"] == "D E" and out["10"]["issns"] == [] and out["10"]["issn_first"] is None


def test_dense_id_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("v"))
    dense = with_dense_id(df, ["k", "v"], name="rid", num_partitions=7)
    expected = df.withColumn("rid", F.row_number().over(Window.orderBy("k", "v")).cast("long"))
    assert sorted(dense.collect()) == sorted(expected.select("k", "v", "rid").collect())


def test_row_ids_do_not_depend_on_partitioning(spark, data_dir):
    pubs = T.publications(spark, f"{data_dir}/sf0.001")
    pubs = pubs.unionByName(pubs.limit(5)).unionByName(pubs.limit(5))
    cols = ["eid", "source_file", "ingested_at", "title", "row_id"]
    a = with_row_id(pubs.repartition(3)).select(*cols).collect()
    b = with_row_id(pubs.repartition(11, "title").sortWithinPartitions("abstract")).select(*cols).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    assert len({r["row_id"] for r in a}) == len(a) == pubs.count()


def test_lines_whose_hashes_collide_get_ids_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(keys, "line_hashes", lambda df: [F.lit(8).cast("long"), F.xxhash64("v")])
    got = with_row_id(spark.range(50).select(F.col("id").alias("v"))).collect()
    assert len({r["row_id"] for r in got}) == 50


def test_digits_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("2-s2.0-7\n",)], "v string")
    assert [tuple(r) for r in df.select(digits_only("v"), valid_eid("v"), to_int("v")).collect()] == [
        (False, False, None), (True, False, 12), (False, False, None)
    ]
