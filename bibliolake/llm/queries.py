"""The operators of this package applied to whole tables.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``benchmark`` as Parquet. Models learn from one part of the
documents and are judged on the rest: ``held_out`` marks the rows that a
model has not seen, picked by a checksum of the id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm import (
    decontamination, divergence, interactions, language, licences, ngram_model, packing, pii, repetition, sharding, simhash, toxicity,
)
from bibliolake.sources.tables import read_table

SHARDS = 8
BASE_KINDS = ("email", "ip", "card", "phone")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, from 0 to ``folds`` - 1."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def tokenizer_file() -> str:
    """The tokenizer for packing, from the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in each document.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` is a digest
    of the list of e-mail and IP addresses, card and phone numbers alone."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return pii.find_personal_data(documents(spark, root)).select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """How much each document repeats itself, and whether it is good enough to keep."""
    return repetition.repetition_measures(documents(spark, root))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and place there; shards have nearly equal bytes
    and equal texts share one. ``grown_shard`` is null: adding a shard would
    deal all documents anew."""
    dealt = sharding.assign_shards(documents(spark, root), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, and the sentences that make it so."""
    docs, held_out = documents(spark, root), fold(5) == 0
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is to a model of the other documents,
    which sees each word after the two before it."""
    docs, held_out = documents(spark, root), fold(5) == 1
    model = ngram_model.train(docs.where(~held_out), order=3)
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of each piece of each tokenized document."""
    return packing.pack_documents(documents(spark, root), tokenizer_file())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, predicted from its text."""
    docs, held_out = documents(spark, root), fold(4) == 2
    found = language.predict(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontamination.find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents name or quote, and where.

    ``n_base``, ``first_word`` and ``last_word`` tell of the places that name
    one of ``licences.PHRASES``; ``spans`` lists quoted notices as
    label:first word:last word."""
    found = licences.find_licences(documents(spark, root))
    places = F.transform("phrases", lambda x: x["start"])
    labels = lambda *parts: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(p, lambda x: x["label"]) for p in parts]))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"), "score",
        F.array_join(F.transform("notices", lambda x: F.concat_ws(":", x["label"], x["start"], x["end"])), ",").alias("spans"),
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ, and the words typical of each."""
    return divergence.source_divergence(documents(spark, root))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, alone and together, in every order.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals;
    D: symbols; E: copy of a document with a smaller id."""
    text = F.coalesce("text", F.lit(""))
    split = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    docs = documents(spark, root).select("doc_id", "source", text.alias("text"), split.alias("words"))
    docs = docs.withColumn("n_words", F.size("words")).withColumn("n_distinct", F.size(F.array_distinct("words")))
    conditions = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    marks = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    checked = interactions.check_documents(docs, conditions, "source").join(marks, "doc_id", "left")
    return interactions.audit_orders(checked.fillna(0, ["good", "toxic"]), [*conditions, "E"], ["good", "toxic"])
