"""Monthly loads against a full rebuild."""

from pyspark.sql import functions as F

from bibliolake import entrypoints
from bibliolake.plans import monthly, warehouse
from bibliolake.sources import tables as T
from tests.compare import normalize


def _rows(df):
    return normalize([tuple(row) for row in df.collect()])


def _without_ids(tables):
    """The tables with the lines' and affiliations' content in place of their ids."""
    lines = tables("publication").withColumn("line", F.xxhash64("doc_id", "year", "source_title", "index_keywords"))
    texts = tables("affiliation").select("affiliate_id", "affiliation")
    keyed = lines.select("row_id", "line")
    return {
        "affiliation": tables("affiliation").drop("affiliate_id"),
        "author": tables("author"),
        "document": tables("document"),
        "publication": tables("publication").drop("row_id"),
        "publication_affiliation": tables("publication_affiliation").join(keyed, "row_id").join(texts, "affiliate_id").select("line", "affiliation"),
        "publication_author": tables("publication_author").join(keyed, "row_id").select("line", "author_id"),
    }


def test_loads_add_up_to_a_full_rebuild(spark, data_dir, tmp_path):
    root, out, full = f"{data_dir}/sf0.001", str(tmp_path / "monthly"), str(tmp_path / "full")
    pubs, dictionaries = T.publications(spark, root), T.dictionaries(spark, root)
    months = sorted(row[0] for row in pubs.select(monthly.month_of("ingested_at")).distinct().collect())
    early = pubs.where(monthly.month_of("ingested_at") <= F.lit(months[len(months) // 2]))
    monthly.load_new_months(spark, early, dictionaries, out)
    before = _rows(monthly.warehouse_table(spark, out, "affiliation"))

    log = entrypoints.warehouse_monthly_load(spark, root, out)
    entrypoints.warehouse_refresh(spark, root, full)
    paths = warehouse.current_version(spark, full)
    stored = _without_ids(lambda name: monthly.warehouse_table(spark, out, name))
    rebuilt = _without_ids(lambda name: spark.read.parquet(paths[name]))
    for name in monthly.TABLES:
        assert _rows(stored[name].select(rebuilt[name].columns)) == _rows(rebuilt[name]), name
    for key, table in (("affiliate_id", "affiliation"), ("row_id", "publication")):
        ids = monthly.warehouse_table(spark, out, table).select(key)
        assert ids.distinct().count() == ids.count()
    assert set(before) <= set(_rows(monthly.warehouse_table(spark, out, "affiliation")))

    last = {row["table_name"]: row["row_count"] for row in log.where(F.col("load_month") == F.lit(months[-1])).collect()}
    assert last == {name: rebuilt[name].count() for name in monthly.TABLES}
    assert log.count() == len(months) * len(monthly.TABLES)
    logged = _rows(log)
    assert _rows(entrypoints.warehouse_monthly_load(spark, root, out)) == logged
    assert _rows(monthly.warehouse_table(spark, out, "publication").drop("row_id")) == _rows(rebuilt["publication"])


def test_months_are_loaded_together(spark, data_dir, tmp_path):
    """One pass adds the same as a call for each month, also around a month stored before."""
    root, month = f"{data_dir}/sf0.001", monthly.month_of("ingested_at")
    pubs, dictionaries = T.publications(spark, root), T.dictionaries(spark, root)
    months = sorted(row[0] for row in pubs.select(month).distinct().collect())[:3]
    load = lambda out, *some: _rows(monthly.load_new_months(spark, pubs.where(month.isin(*some)), dictionaries, str(tmp_path / out)))

    together = load("together", *months)
    assert monthly.ledger(spark, str(tmp_path / "together")).select("load").distinct().count() == 1
    for n in range(3):
        apart = load("apart", *months[: n + 1])
    assert apart == together
    load("around", months[1])
    load("around", *months)
    for out in ("apart", "around"):
        tables = [_without_ids(lambda name: monthly.warehouse_table(spark, str(tmp_path / x), name)) for x in ("together", out)]
        for name in monthly.TABLES:
            assert _rows(tables[0][name]) == _rows(tables[1][name]), (out, name)
