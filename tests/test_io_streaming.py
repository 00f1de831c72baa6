"""Round trips, archives built by the test, and streams stopped and restarted."""

import datetime as dt
import io
import os
import shutil
import tempfile
import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bibliolake import entrypoints
from bibliolake.plans import duckdb_sql
from bibliolake.sources import archives, csv_io
from bibliolake.sources import tables as T
from bibliolake.streaming import ingest, upsert
from tests.compare import duckdb_rows, normalize, spark_rows


def _multiset(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_round_trip_is_lossless(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    back = entrypoints.export_csv_roundtrip(spark, root, out=tempfile.mkdtemp(prefix="rt-") + "/o")
    pubs = T.publications(spark, root).select(*back.columns)
    assert back.columns == T.EXPORT_COLUMNS + ["source_file", "exported_at", "ingested_at"]
    assert _multiset(back) == _multiset(pubs)


def test_journal_round_trip_is_lossless(spark, data_dir):
    root = f"{data_dir}/odd"
    back = entrypoints.journal_csv_roundtrip(spark, root, out=tempfile.mkdtemp(prefix="rt-") + "/o")
    assert _multiset(back) == _multiset(T.journals(spark, root))


def test_unquoted_export_splits_cleanly(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="unq-") + "/o"
    back = entrypoints.unquoted_journal_export(spark, root, out=out)
    dim = entrypoints.journal_job(spark, root)
    assert back.count() == dim.count()
    for f in os.listdir(out):
        if f.endswith(".csv"):
            with open(os.path.join(out, f), encoding="utf-8", newline="") as fh:
                for line in fh.read().split("\n"):
                    if line:
                        assert line.count("|") == 22
    row = {r["source_id"]: r for r in back.collect()}
    for r in dim.collect():
        got = row[r["source_id"]]
        assert got["issns"] == (",".join(r["issns"]) or None)
        assert got["sjr"] == (None if r["sjr"] is None else f"{r['sjr']:.3f}")
        assert got["h_index"] == (None if r["h_index"] is None else str(r["h_index"]))


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


# Invented export members: columns in different orders, a missing column,
# quoted values holding the delimiter and quotes, CRLF line ends, a readme.
MEMBER_A = 'Title|EID|Author(s) ID|Year\n"A | b"|2-s2.0-1|x|2020\n"say ""hi"""|2-s2.0-2||2021\n'
MEMBER_B = "Year|Language of Original Document|EID|Art. No.\r\n 1999|French|2-s2.0-3|7\r\n"


def _archives(spark):
    good = _zip([("m/a.csv", MEMBER_A), ("b.CSV", MEMBER_B), ("readme.txt", "notes")])
    broken = good[: len(good) // 2]
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)
    rows = [("k1.zip", t1, len(good), good), ("k1.zip", t2, len(good), good), ("k2.zip", t1, len(broken), broken)]
    return spark.createDataFrame(rows, "archive_key string, uploaded_at timestamp, size_bytes bigint, content binary")


def test_archive_unpack_aligns_by_header(spark):
    recs = archives.read_zipped_exports(_archives(spark))
    got = sorted((r["member"], r["line_no"], r["title"], r["eid"], r["author_ids"], r["year"], r["language"], r["art_no"])
                 for r in recs.collect())
    assert got == [
        ("b.CSV", 1, None, "2-s2.0-3", None, " 1999", "French", "7"),
        ("m/a.csv", 1, "A | b", "2-s2.0-1", "x", "2020", None, None),
        ("m/a.csv", 2, 'say "hi"', "2-s2.0-2", None, "2021", None, None),
    ]
    report = {(r["archive_key"], r["uploaded_at"]): r for r in archives.archive_report(_archives(spark)).collect()}
    ok = report[("k1.zip", dt.datetime(2024, 1, 1))]
    assert (ok["status"], ok["csv_members"], ok["other_members"], ok["data_lines"]) == ("ok", 2, 1, 3)
    assert "title" in ok["missing_columns"] and "isbn" in ok["missing_columns"]
    assert report[("k2.zip", dt.datetime(2024, 1, 1))]["status"] == "unreadable"


def test_archive_stream_restarts_without_loss_or_repeats(spark):
    src = tempfile.mkdtemp(prefix="uploads-")
    out = tempfile.mkdtemp(prefix="silver-")
    uploads = _archives(spark).toPandas()
    schema = _archives(spark).schema

    def upload(i):
        spark.createDataFrame(uploads.iloc[[i]], schema).coalesce(1).write.parquet(os.path.join(src, f"u{i}"))

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
        ingest.ingest_archives(stream, out)

    upload(0)
    run()
    assert spark.read.parquet(f"{out}/records").count() == 3
    upload(1)  # the same key and bytes again: appends nothing
    upload(2)  # an archive that cannot be opened: recorded once
    run()
    run()
    assert spark.read.parquet(f"{out}/records").count() == 3
    assert spark.read.parquet(f"{out}/rejects").count() == 1


def _split_by_day(spark, root, target):
    pubs = T.publications(spark, root).withColumn("_day", F.to_date("ingested_at"))
    days = sorted(r["_day"] for r in pubs.select("_day").distinct().collect())
    for i, d in enumerate(days):
        pubs.where(F.col("_day") == d).drop("_day").coalesce(1).write.parquet(os.path.join(target, f"{i:04d}"))
        mtime = 1_700_000_000 + i
        for f in os.listdir(os.path.join(target, f"{i:04d}")):
            os.utime(os.path.join(target, f"{i:04d}", f), (mtime, mtime))
    return len(days)


def test_first_arrival_stream_survives_restart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    staged = tempfile.mkdtemp(prefix="lines-")
    _split_by_day(spark, root, staged)
    out = tempfile.mkdtemp(prefix="first-")
    schema = T.publications(spark, root).schema
    parts = sorted(os.listdir(staged))
    src = tempfile.mkdtemp(prefix="src-")
    half = len(parts) // 2
    for p in parts[:half]:
        shutil.copytree(os.path.join(staged, p), os.path.join(src, p))

    def run():
        lines = spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(src)
        ingest.dedupe_stream(lines, f"{out}/docs", f"{out}/ckpt")

    run()
    for p in parts[half:]:
        shutil.copytree(os.path.join(staged, p), os.path.join(src, p))
    run()
    got = spark.read.parquet(f"{out}/docs")
    cols, expected = duckdb_rows(root, duckdb_sql.FIRST_ARRIVAL_SQL)
    assert normalize(spark_rows(got, cols)) == normalize(expected)


def test_first_arrivals_of_repeated_and_incomplete_lines(spark):
    """Lines made up for the test; missing values come last, and Python gets few lines at a time."""
    source, out = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="first-")
    schema = "eid string, source_file string, exported_at timestamp, ingested_at timestamp"
    day = lambda n: n and dt.datetime(2024, 3, n)

    def arrive(*lines):
        rows = [(eid, file, day(exported), day(ingested)) for eid, file, exported, ingested in lines]
        spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(source)
        ingest.dedupe_stream(ingest.stream_files(spark, source, schema), f"{out}/docs", f"{out}/ckpt")
        return sorted((r["doc_id"], r["eid"], r["source_file"], r["exported_at"], r["ingested_at"]) for r in spark.read.parquet(f"{out}/docs").collect())

    often = [("2-s2.0-1", "b", 1, 5)] * 50
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        first = arrive(
            *often, ("2-s2.0-1", "a", 2, 5), ("2-s2.0-1", "a", None, 5), (" 2-s2.0-1", "a", 2, 5), ("2-s2.0-1", "a", 1, None),
            ("2-s2.0-2", None, 1, 3), ("2-s2.0-2", "z", None, 3), ("2-s2.0-3", None, None, None), (None, "a", 1, 1), ("2-s2.0-x", "a", 1, 1),
        )
        assert first == [("1", " 2-s2.0-1", "a", day(2), day(5)), ("2", "2-s2.0-2", "z", None, day(3)), ("3", "2-s2.0-3", None, None, None)]
        assert arrive(*often, ("2-s2.0-1", "a", 1, 1), ("2-s2.0-4", "a", 1, 1)) == [*first, ("4", "2-s2.0-4", "a", day(1), day(1))]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    plan = ingest.first_arrivals(ingest.stream_files(spark, source, schema))._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "FlatMapGroups" not in plan  # Python is not called for each document


def test_daily_counts_match_batch_answer(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = entrypoints.stream_ingest_daily_counts(spark, root)
    cols, expected = duckdb_rows(root, duckdb_sql.DAILY_COUNTS_SQL)
    assert normalize(spark_rows(got, cols)) == normalize(expected)


def test_upsert_by_day_is_idempotent_and_order_free(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pubs = T.publications(spark, root).withColumn("batch", upsert.utc_day())
    days = sorted(r["batch"] for r in pubs.select("batch").distinct().collect())
    store = tempfile.mkdtemp(prefix="store-")
    for d in days:
        upsert.apply_batches(pubs.where(F.col("batch") == d), store)
    upsert.apply_batches(pubs.where(F.col("batch") == days[0]), store)  # applied twice
    one_by_one = upsert.document_table(spark, store)
    cols, expected = duckdb_rows(root, duckdb_sql.DOCUMENT_UPSERT_SQL)
    assert normalize(spark_rows(one_by_one, cols)) == normalize(expected)


def test_publish_replaces_and_sql_counts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = {r["table_name"]: r for r in entrypoints.catalog_publish(spark, root).collect()}
    again = {r["table_name"]: r for r in entrypoints.catalog_publish(spark, root).collect()}
    assert set(first) == {"affiliation", "publication_affiliation", "author", "publication_author",
                          "document", "publication", "journal"}
    for name, r in again.items():
        assert spark.sql(f"SELECT COUNT(*) FROM {name}").first()[0] == r["row_count"] == first[name]["row_count"]


def test_warehouse_has_no_orphans(spark, data_dir):
    from bibliolake.plans import warehouse

    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="wh-")
    paths = warehouse.write_tables(
        warehouse.build_warehouse(T.publications(spark, root), T.journals(spark, root), T.dictionaries(spark, root)), out
    )
    t = {n: spark.read.parquet(p) for n, p in paths.items()}
    assert t["publication_affiliation"].join(t["publication"], "row_id", "left_anti").count() == 0
    assert t["publication_affiliation"].join(t["affiliation"], "affiliate_id", "left_anti").count() == 0
    assert t["publication_author"].join(t["publication"], "row_id", "left_anti").count() == 0
    assert t["publication_author"].join(t["author"], "author_id", "left_anti").count() == 0
    assert t["publication"].join(t["document"], "doc_id", "left_anti").count() == 0
    ids = t["affiliation"].select("affiliate_id").collect()
    assert sorted(r[0] for r in ids) == list(range(1, len(ids) + 1))
    assert t["publication"].select("row_id").distinct().count() == t["publication"].count()


def test_writers_never_replace_existing_folders_unasked(spark):
    from bibliolake.plans import warehouse

    out = tempfile.mkdtemp(prefix="keep-")
    df = spark.range(3)
    warehouse.write_tables({"t": df}, out)
    with pytest.raises(Exception):
        warehouse.write_tables({"t": df}, out)
    with pytest.raises(Exception):
        csv_io.write_delimited(df, os.path.join(out, "t"))
    warehouse.write_tables({"t": spark.range(5)}, out, replace=True)
    assert spark.read.parquet(os.path.join(out, "t")).count() == 5


def _lines(spark, rows):
    """Export lines made up for the test: (eid, source_file, hour of 1 March 2024)."""
    columns = {f.name: f for f in spark.createDataFrame([], ", ".join(f"`{c}` string" for c in T.EXPORT_COLUMNS)).schema}
    made = spark.createDataFrame(rows, "eid string, source_file string, hour int")
    at = F.make_timestamp(F.lit(2024), F.lit(3), F.lit(1), F.col("hour"), F.lit(0), F.lit(0))
    others = [F.lit(None).cast("string").alias(c) for c in columns if c != "eid"]
    return made.select("eid", *others, "source_file", at.alias("exported_at"), at.alias("ingested_at"))


def test_two_loads_of_one_day_add_up(spark):
    store = tempfile.mkdtemp(prefix="store-")
    first, second = _lines(spark, [("2-s2.0-1", "a.csv", 1)]), _lines(spark, [("2-s2.0-2", "b.csv", 2)])
    for load in (first, second, first):
        upsert.apply_daily_batches(load, store)
    got = {r["doc_id"]: r["n_versions"] for r in upsert.document_table(spark, store).collect()}
    assert got == {"1": 1, "2": 1}


def test_lines_without_a_source_file_are_kept(spark):
    store = tempfile.mkdtemp(prefix="store-")
    load = _lines(spark, [("2-s2.0-1", None, 1), ("2-s2.0-2", "b.csv", 2)])
    for _ in range(2):
        upsert.apply_daily_batches(load, store)
    got = {r["doc_id"]: r["n_versions"] for r in upsert.document_table(spark, store).collect()}
    assert got == {"1": 1, "2": 1}


def _damaged_archive():
    """An archive, two members of which are made unreadable on purpose, made up for the test."""
    lines = "EID|Title\n" + "".join(f"2-s2.0-{i}|{i * 7919}\n" for i in range(5000))
    data = bytearray(_zip([("broken.csv", lines), ("good.csv", "EID|Abstract\n2-s2.0-1|" + "y" * 1_000_000 + "\n"),
                           ("latin.csv", "EID|Title\n2-s2.0-3|café\n".encode("latin-1")), ("late.CSV", "Title|EID\n|2-s2.0-2\n")]))
    data[2000:2100] = b"\xff" * 100
    return bytes(data)


def test_good_members_of_a_damaged_archive_load(spark):
    at = dt.datetime(2024, 3, 1)
    rows = [(key, at, len(data), data) for key, data in (("mixed", _damaged_archive()), ("none", b"no archive"))]
    uploads = spark.createDataFrame(rows, "archive_key string, uploaded_at timestamp, size_bytes bigint, content binary")
    expected = [("mixed", "good.csv", "2-s2.0-1"), ("mixed", "late.CSV", "2-s2.0-2")]
    bad = [("mixed", "broken.csv"), ("mixed", "latin.csv"), ("none", None)]
    key = lambda df: sorted((r["archive_key"], r["member"], r["eid"]) for r in df.collect())
    assert key(archives.read_zipped_exports(uploads)) == expected
    problems = archives.unreadable_parts(uploads).collect()
    assert sorted(((r["archive_key"], r["member"]) for r in problems), key=str) == bad and all(r["reason"] for r in problems)
    report = {r["archive_key"]: (r["status"], r["csv_members"], r["data_lines"]) for r in archives.archive_report(uploads).collect()}
    assert report == {"mixed": ("ok", 4, 2), "none": ("unreadable", 0, 0)}

    root, out = tempfile.mkdtemp(prefix="uploads-"), tempfile.mkdtemp(prefix="silver-")
    uploads.write.parquet(f"{root}/t.parquet")
    ingest.ingest_archives(ingest.stream_files(spark, f"{root}/t.parquet", uploads.schema), out)
    assert key(ingest.latest_records(spark, out)) == expected
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(((r["archive_key"], r["member"]) for r in rejects), key=str) == bad


def test_folder_of_archives_is_followed(spark, monkeypatch):
    """The archives are made up for the test; all members count as large ones."""
    monkeypatch.setattr(archives, "IN_MEMORY", 10)
    folder, out = tempfile.mkdtemp(prefix="uploads-"), tempfile.mkdtemp(prefix="followed-")
    rows = lambda n, word: "EID|Title\r\n" + "".join(f'2-s2.0-{i}|"{word} | é"\r\n' for i in range(n))

    def put(key, data):
        path = os.path.join(folder, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)

    def standing():
        got = entrypoints.archive_folder_ingest(spark, folder, out).collect()
        return Counter((r["archive_key"], r["member"], r["title"]) for r in got)

    put("bronze/a/x.zip", _zip([("1.csv", rows(4500, "old")), ("2.csv", rows(2, "old"))]))
    put("bronze/mixed.zip", _damaged_archive())
    put("bronze/readme.txt", b"no archive")
    put("silver/y.zip", _zip([("1.csv", rows(1, "elsewhere"))]))
    mixed = {("bronze/mixed.zip", "good.csv", None): 1, ("bronze/mixed.zip", "late.CSV", None): 1}
    old = {("bronze/a/x.zip", "1.csv", "old | é"): 4500, ("bronze/a/x.zip", "2.csv", "old | é"): 2}
    assert standing() == mixed | old
    assert standing() == mixed | old
    put("bronze/a/x.zip", _zip([("1.csv", rows(3, "new"))]))
    put("bronze/b.zip", b"no archive")
    new = {("bronze/a/x.zip", "1.csv", "new | é"): 3}
    assert standing() == mixed | new
    problems = {(r["archive_key"], r["member"]) for r in ingest.standing_problems(spark, out).collect()}
    assert problems == {("bronze/mixed.zip", "broken.csv"), ("bronze/mixed.zip", "latin.csv"), ("bronze/b.zip", None)}
    batch = spark.read.format("zipped_exports").option("path", folder).load()
    columns = ["archive_key", "member", "line_no", "eid", "title"]
    assert sorted(batch.where("reason is null").select(*columns).collect()) == sorted(ingest.standing_records(spark, out).select(*columns).collect())


def test_streams_read_tables_stored_as_folders(spark, data_dir):
    root, folders = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="folders-")
    for name in (T.PUBLICATIONS, T.ARCHIVES):
        T.read_table(spark, root, name).repartition(3).write.parquet(f"{folders}/{name}.parquet")
    for job in (entrypoints.stream_eid_dedupe, entrypoints.stream_ingest_daily_counts, entrypoints.archive_stream_ingest):
        one, many = job(spark, root), job(spark, folders)
        assert one.count() == many.count() > 0


def test_jobs_give_a_line_the_same_id(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="jobs-")
    entrypoints.document_job(spark, root, f"{out}/d")
    entrypoints.affiliation_job(spark, root, f"{out}/a")
    facts = spark.read.parquet(f"{out}/d/publication").select("row_id", "doc_id")
    staged = spark.read.parquet(f"{out}/a/curated_publication").select(F.col("line_id").alias("row_id"), "eid")
    joined = facts.join(staged, "row_id")
    assert joined.count() == facts.count()
    assert joined.where(~F.col("eid").endswith(F.col("doc_id"))).count() == 0
