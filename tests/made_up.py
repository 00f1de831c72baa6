"""Small tables made up for the tests."""

from pyspark.sql import functions as F

from bibliolake.sources import tables as T

JOURNAL_COLUMNS = [
    "rank", "source_id", "title", "type", "issn", "sjr", "sjr_best_quartile", "h_index", "total_docs_2023", "total_docs_3years",
    "total_refs", "total_cites_3years", "citable_docs_3years", "cites_per_doc_2years", "ref_per_doc", "pct_female", "overton",
    "sdg", "country", "region", "publisher", "coverage", "categories", "areas",
]


def text_table(spark, columns, rows):
    """A table of text columns from dictionaries; what a row lacks is null."""
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], ", ".join(f"`{c}` string" for c in columns))


def write_lookup_tables(spark, root):
    """Two journals, one city, one university and one school without an alias."""
    save = lambda df, name: df.write.parquet(T.table_path(root, name))
    save(text_table(spark, JOURNAL_COLUMNS, [
        {"source_id": "7", "title": "J", "issn": "12345678, 99999999", "h_index": "3", "sjr_best_quartile": "Q1",
         "areas": "Law; Art", "country": "France"},
        {"source_id": "8", "title": "K", "issn": "00000001", "h_index": "4", "areas": "Law", "country": "FRANCE"},
    ]), T.JOURNALS)
    variations = "variations array<string>"
    save(spark.createDataFrame([(1, "Rabat", ["rabat"])], f"entry_no int, standardized_city string, {variations}"), T.CITIES)
    save(spark.createDataFrame([(1, "UR", ["rabat uni"])], f"entry_no int, standardized_uni string, {variations}"), T.UNIVERSITIES)
    save(spark.createDataFrame([(1, "S", "UR", "Rabat", None)], f"entry_no int, school string, university string, city string, {variations}"), T.SCHOOLS)


def write_exports(spark, root, rows):
    """Export lines; ``hour`` (text) is the hour of 1 March 2024 at which a line arrived."""
    lines = text_table(spark, [*T.EXPORT_COLUMNS, "source_file", "hour"], rows)
    at = F.make_timestamp(F.lit(2024), F.lit(3), F.lit(1), F.col("hour").cast("int"), F.lit(0), F.lit(0))
    lines.select(*T.EXPORT_COLUMNS, "source_file", at.alias("exported_at"), at.alias("ingested_at")).write.parquet(
        T.table_path(root, T.PUBLICATIONS)
    )
