"""From uploads, dictionary files and exports to stored tables and back."""

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bibliolake import entrypoints
from bibliolake.operators.dictionaries import read_dictionary_json
from bibliolake.plans import warehouse
from bibliolake.sources import csv_io
from bibliolake.sources import tables as T
from bibliolake.streaming import ingest
from tests.compare import normalize
from tests.made_up import write_lookup_tables


def _zip(members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return data.getvalue()


def _rows(df):
    return normalize([tuple(row) for row in df.collect()])


@pytest.fixture(scope="module")
def small_root(spark):
    """Tables made up for the test: two archives, two journals, one alias each."""
    root = tempfile.mkdtemp(prefix="root-")
    save = lambda df, name: df.write.parquet(T.table_path(root, name))
    first = 'Affiliations|EID|Year|ISSN|Author full names\n'
    first += '"Rabat Uni, Rabat, Morocco; Elsewhere"|2-s2.0-1|2020|1234-5678|"Doe, A. (11); Roe, B. (12)"\n'
    first += "Elsewhere|bad-2|2020||\n"
    second = 'Year|EID|Title|ISSN\r\nsoon|2-s2.0-1|"late | ""one"""|0000-0001\r\n2021|2-s2.0-3||12345678\r\n'
    uploads = [
        ("a.zip", dt.datetime(2024, 1, 1), _zip({"x.csv": first, "notes.txt": "none"})),
        ("b.zip", dt.datetime(2024, 1, 2), _zip({"y.CSV": second})),
        ("c.zip", dt.datetime(2024, 1, 3), b"no archive"),
    ]
    uploads = spark.createDataFrame(uploads, "archive_key string, uploaded_at timestamp, content binary")
    save(uploads.withColumn("size_bytes", F.length("content").cast("long")), T.ARCHIVES)
    write_lookup_tables(spark, root)
    return root


def test_archives_load_into_linked_tables(spark, small_root):
    out = tempfile.mkdtemp(prefix="load-")
    got = {(r["archive_key"], r["line_no"]): r for r in entrypoints.archive_warehouse_load(spark, small_root, out).collect()}
    assert sorted(got) == [("a.zip", 1), ("b.zip", 1), ("b.zip", 2)]
    old, late, other = got["a.zip", 1], got["b.zip", 1], got["b.zip", 2]
    assert (old["doc_id"], old["year"], old["n_authors"], old["n_affiliations"], old["universities"]) == ("1", 2020, 2, 2, ["UR"])
    assert old["source_id"] == late["source_id"] == "8"  # the document is its latest record
    assert (late["year"], late["n_authors"], late["universities"]) == (None, 0, [])
    assert (other["doc_id"], other["source_id"]) == ("3", "7")
    tables = {name: spark.read.parquet(path) for name, path in warehouse.current_version(spark, out).items()}
    assert set(warehouse.TABLES) <= set(tables)
    assert [r["archive_key"] for r in tables["unreadable_archive"].collect()] == ["c.zip"]
    assert [r["eid"] for r in tables["invalid_record"].collect()] == ["bad-2"]
    assert tables["document"].where("doc_id = 1").first()["title"] == "late | one"


def test_dictionary_files_keep_every_entry(spark, tmp_path):
    """The entries, some of them wrong on purpose, are made up for the test."""
    entries = [{"standardized_city": "B", "variations": ["x", None, " X "]}, {"standardized_city": "A", "variations": "no list"},
               {"variations": []}, {"standardized_city": "B", "variations": None}, {"standardized_city": "C", "variations": {"a": 1}}]
    path = tmp_path / "city.json"
    path.write_text(json.dumps(entries, indent=2))
    got = [tuple(r) for r in read_dictionary_json(spark, str(path), "standardized_city").orderBy("entry_no").collect()]
    assert got == [(1, "B", ["x", None, " X "]), (2, "A", None), (3, None, []), (4, "B", None), (5, "C", None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dictionary_files_hold_the_tables(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = entrypoints.dictionary_json_load(spark, root)
    for kind, table in T.dictionaries(spark, root).items():
        name = {"city": "standardized_city", "university": "standardized_uni", "school": "school"}[kind]
        place = F.row_number().over(Window.orderBy("entry_no"))
        assert _rows(got.where(F.col("dictionary") == kind).select("entry_no", "name", "variations")) == _rows(
            table.select(place.alias("entry_no"), name, "variations")
        )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_export_loses_nothing(spark, data_dir, scale):
    root, out = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="text-")
    assert _rows(entrypoints.warehouse_text_export(spark, root, out)) == _rows(entrypoints.document_job(spark, root))
    journals = entrypoints.journal_job(spark, root)
    back = csv_io.read_delimited(spark, warehouse.current_version(spark, out)["journal"], journals.columns)
    text = csv_io.flat_values(journals).select(*[F.col(c).cast("string") for c in journals.columns])
    assert _rows(back) == _rows(text)


def test_a_failed_run_leaves_the_last_version(spark):
    out = tempfile.mkdtemp(prefix="versions-")
    for n in (3, 5):
        warehouse.write_version(spark, {"t": spark.range(n)}, out)
    with pytest.raises(Exception):
        warehouse.write_version(spark, {"t": spark.range(9), "u": spark.range(1).select(F.raise_error(F.lit("stop")).alias("x"))}, out)
    assert spark.read.parquet(warehouse.current_version(spark, out)["t"]).count() == 5


def test_latest_upload_counts_in_the_stream(spark):
    """An archive changes, changes back and is then replaced by a damaged one."""
    source, out = tempfile.mkdtemp(prefix="uploads-"), tempfile.mkdtemp(prefix="silver-")
    one, two = _zip({"x.csv": "EID\n2-s2.0-1\n"}), _zip({"x.csv": "EID\n2-s2.0-1\n2-s2.0-2\n"})
    schema = "archive_key string, uploaded_at timestamp, content binary"
    counts = []
    for day, content in enumerate((one, two, one, b"no archive"), start=1):
        upload = spark.createDataFrame([("k", dt.datetime(2024, 1, day), content)], schema)
        upload.coalesce(1).write.parquet(os.path.join(source, str(day)))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(source)
        ingest.ingest_archives(stream, out)
        counts.append(ingest.latest_records(spark, out).count())
    assert counts == [1, 2, 1, 0]
    assert spark.read.parquet(os.path.join(out, "records")).count() == 3


def test_columns_are_found_by_heading(spark, tmp_path):
    (tmp_path / "x.csv").write_text('Year|Author(s) ID|EID\n2020|"1;2"|\n')
    got = csv_io.read_delimited(spark, str(tmp_path), ["eid", "author_ids", "year"])
    assert [tuple(r) for r in got.collect()] == [(None, "1;2", "2020")]
