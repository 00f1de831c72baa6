"""Predicting journal subject areas for documents no ranked journal matches.

Labels come from the first subject area of each matched document's
journal. Features are words of the document's own title, abstract and
keywords only (never its ISSN, source title or journal data). The model is
Spark ML's multinomial naive Bayes over hashed TF-IDF word counts: training
is one distributed aggregation pass and scoring is a per-row map, so both
scale with the number of documents.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import split_items
from bibliolake.plans.analytics import document_journal_match, journal_lookup
from bibliolake.plans.publications import current_lines, valid_lines
from bibliolake.session import materialize

TEXT_COLUMNS = ["title", "abstract", "author_keywords", "index_keywords"]
HASH_FEATURES = 1 << 16


def labelled_documents(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    """Every valid document with its feature text and, when its journal is
    ranked, the label (first subject area) and whether it is held out."""
    docs = current_lines(valid_lines(pubs), TEXT_COLUMNS).select(
        "doc_id", F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in TEXT_COLUMNS]).alias("text")
    )
    match = document_journal_match(pubs, journals).select("doc_id", "source_id")
    areas = journal_lookup(journals).select("source_id", "areas").distinct()
    labels = match.join(areas, "source_id").select("doc_id", F.get(split_items("areas"), 0).alias("label"))
    return docs.join(labels, "doc_id", "left").withColumn(
        "held_out", F.col("label").isNotNull() & F.substring("doc_id", -1, 1).isin("0", "1")
    )


def train_and_predict(docs: DataFrame) -> DataFrame:
    """Fits on labelled, not held-out documents; predicts an area for every document."""
    train = docs.where(F.col("label").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(train)
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[tokens, tf, idf, nb]).fit(indexer.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="predicted_area", labels=indexer.labels)
    return back.transform(model.transform(docs)).select("doc_id", "predicted_area", "label", "held_out")


def predict_areas(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    """Every valid document with a predicted area. The labelled document
    table is checkpointed once because fitting reads it several times."""
    docs = materialize(labelled_documents(pubs, journals))
    return train_and_predict(docs).select("doc_id", "predicted_area")
