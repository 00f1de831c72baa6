"""Research themes found in the publications' own words.

Keywords, as whole phrases, say most about what a document is on; the words of
its title and abstract count a fifth as much. These TF-IDF weights are
projected on their main directions (truncated singular value decomposition),
where documents on one subject lie close together even if they share no
keyword, and then split into themes by k-means.

All steps run over all documents in Spark. The driver holds one number per term
and direction, for at most ``VOCABULARY`` terms of each kind.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.operators.relational import top_k_per_group
from bibliolake.plans.areas import TEXT_COLUMNS
from bibliolake.plans.publications import current_lines, line_keywords, valid_lines
from bibliolake.session import stored

THEMES, DIRECTIONS = 20, 20
VOCABULARY = 1 << 15
# A term of one document alone says nothing about what documents have in common.
MIN_DOCUMENTS = 2
WORD_WEIGHT = 0.2
WORDS_PER_THEME = 10
SEED = 1


def document_terms(pubs: DataFrame) -> DataFrame:
    """``doc_id``, its ``keywords`` and the ``words`` of its title and abstract, by
    its current line.

    Every list also holds an empty term. Being in all documents it weighs
    nothing, but it keeps the vocabularies from being empty."""
    words = F.split(F.lower(F.concat_ws(" ", F.lit(""), "title", "abstract")), r"[^\p{L}\p{N}]+")
    return current_lines(valid_lines(pubs), TEXT_COLUMNS).select(
        "doc_id", F.array_append(line_keywords(), F.lit("")).alias("keywords"), words.alias("words")
    )


def weigh_terms(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """(``doc_id`` with a vector ``features`` of its terms' weights, the terms by position)."""
    vocabulary, enough = [], min(MIN_DOCUMENTS, documents.count())
    for kind, scale in (("keywords", 1.0), ("words", WORD_WEIGHT)):
        counts = CountVectorizer(inputCol=kind, outputCol="counts", vocabSize=VOCABULARY, minDF=enough)
        weigh = [counts, IDF(inputCol="counts", outputCol="rarity"), Normalizer(inputCol="rarity", outputCol="unit")]
        model = Pipeline(stages=weigh).fit(documents)
        terms = model.stages[0].vocabulary
        scaled = ElementwiseProduct(inputCol="unit", outputCol=f"{kind}_weights", scalingVec=Vectors.dense([scale] * len(terms)))
        documents = scaled.transform(model.transform(documents)).drop("counts", "rarity", "unit")
        vocabulary += terms
    joined = VectorAssembler(inputCols=["keywords_weights", "words_weights"], outputCol="features").transform(documents)
    return stored(joined.select("doc_id", "features"), "features"), vocabulary


def term_rows(features: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` and ``weight`` of every term that weighs anything."""
    vector = F.unwrap_udt("features")
    # Vectors with few zeros list no positions.
    positions = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    pairs = F.arrays_zip(positions.alias("position"), vector["values"].alias("weight"))
    return features.select("doc_id", F.inline(pairs).alias("position", "weight")).where("weight <> 0")


def project(features: DataFrame, terms: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and its place ``point`` along the main directions of ``features``."""
    rows = MLUtils.convertVectorColumnsFromML(features.select("features"), "features").persist()
    directions = RowMatrix(rows).computeSVD(min(DIRECTIONS, size)).V.toArray()
    rows.unpersist()
    loads = features.sparkSession.createDataFrame(
        [(position, row.tolist()) for position, row in enumerate(directions)], "position int, loads array<double>"
    )
    along = [F.sum(F.col("weight") * F.col("loads")[i]).alias(f"d{i}") for i in range(directions.shape[1])]
    places = terms.join(F.broadcast(loads), "position").groupBy("doc_id").agg(*along)
    point = array_to_vector(F.array(*[F.coalesce(f"d{i}", F.lit(0.0)) for i in range(directions.shape[1])]))
    return features.select("doc_id").join(places, "doc_id", "left").select("doc_id", point.alias("place"))


def find_themes(pubs: DataFrame, k: int = THEMES) -> tuple[DataFrame, DataFrame]:
    """(``doc_id`` and its ``theme``, from 1 to ``k``; ``theme``, ``rank`` and ``term`` of
    the terms that set each theme apart most).

    Documents without any shared term form no theme of their own; they join the
    one nearest to nothing. Fewer than ``k`` themes come out if fewer documents differ."""
    spark = pubs.sparkSession
    documents = stored(document_terms(pubs), "terms")
    if documents.isEmpty():
        return spark.createDataFrame([], "doc_id string, theme int"), spark.createDataFrame([], "theme int, rank int, term string")
    features, vocabulary = weigh_terms(documents)
    terms = term_rows(features)
    if terms.isEmpty():
        return documents.select("doc_id", F.lit(1).alias("theme")), spark.createDataFrame([], "theme int, rank int, term string")
    points = stored(Normalizer(inputCol="place", outputCol="point").transform(project(features, terms, len(vocabulary))), "points")
    model = KMeans(featuresCol="point", predictionCol="cluster", k=k, maxIter=50, seed=SEED).fit(points)
    themes = stored(model.transform(points).select("doc_id", (F.col("cluster") + 1).alias("theme")), "themes")
    return themes, theme_words(themes, terms, vocabulary)


def theme_words(themes: DataFrame, terms: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The terms whose mean weight in a theme exceeds that in all documents most."""
    sizes = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("size"))
    sums = stored(terms.join(themes, "doc_id").groupBy("theme", "position").agg(F.sum("weight").alias("weight")), "weights")
    everywhere = sums.groupBy("position").agg((F.sum("weight") / themes.count()).alias("usual"))
    names = themes.sparkSession.createDataFrame(list(enumerate(vocabulary)), "position int, term string")
    lead = sums.join(F.broadcast(sizes), "theme").join(everywhere, "position").join(names, "position").select(
        "theme", "term", (F.col("weight") / F.col("size") - F.col("usual")).alias("lead")
    )
    # A word may be a keyword, too; it is listed once.
    lead = lead.groupBy("theme", "term").agg(F.max("lead").alias("lead"))
    return top_k_per_group(lead, ["theme"], [F.desc("lead"), F.asc("term")], WORDS_PER_THEME).select("theme", "rank", "term")
