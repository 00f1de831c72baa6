"""Every operator on tables with nulls, repeats, clashing columns and no rows."""

import os

import pytest
from pyspark.sql import functions as F

from bibliolake.llm import (
    decontamination, divergence, interactions, language, licences, ngram_model, packing, pii, repetition, sharding, simhash, toxicity,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Texts made up for the test: null, empty, blank, one word, very long, and repeats.
TEXTS = [None, "", " \t\n", "word", "nine words are in this text but no more.", "x" * 300_000, "a b c " * 20_000, "same text", "same text"]
DOCS = "doc_id long, text string, lang string, toxic int, item_id long"
# Names that operators use inside or return.
CLASHING = ["spans", "kept", "score", "start", "length", "size", "shard", "slot", "first", "bucket", "fingerprint", "rank", "_part", "n"]

OPERATORS = {
    "personal data": pii.find_personal_data,
    "masking": pii.redact_personal_data,
    "repetition": repetition.repetition_measures,
    "repetition filter": repetition.drop_repetitive,
    "shards": lambda docs: sharding.assign_shards(docs, 3),
    "toxicity": lambda docs: toxicity.score(docs, toxicity.train(docs, docs)),
    "languages": lambda docs: language.predict(docs, language.train(docs)),
    "n-grams": lambda docs: ngram_model.score(docs, ngram_model.train(docs, 3)),
    "packing": lambda docs: packing.pack_documents(docs, TOKENIZER),
    "leaks": lambda docs: decontamination.find_leaks(docs, docs),
    "leak filter": lambda docs: decontamination.drop_contaminated(docs, docs),
    "near duplicates": simhash.near_duplicates,
    "near duplicate filter": simhash.drop_near_duplicates,
    "licences": licences.find_licences,
    "divergence": lambda docs: divergence.source_divergence(docs, source="toxic", least_documents=1),
    "filter checks": lambda docs: interactions.check_documents(docs, {"short": F.length("text") < 5}, "lang"),
    "filter audit": lambda docs: interactions.audit_orders(interactions.check_documents(docs, {"short": F.length("text") < 5}, "lang"), "SC"),
}
ONE_ROW_EACH = {"personal data", "masking", "repetition", "shards", "toxicity", "languages", "n-grams", "near duplicates", "licences", "filter checks"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, text, "en" if i % 2 else None, i % 2 or None, i) for i, text in enumerate(TEXTS)]
    odd = spark.createDataFrame(rows + rows[-2:], DOCS)
    return odd.select("*", *[F.lit("other").alias(name) for name in CLASHING])


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_columns(docs, name):
    got = OPERATORS[name](docs).collect()
    if name in ONE_ROW_EACH:
        assert len(got) == len(TEXTS) + 2


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).collect() == []


def test_filters_keep_all_columns_and_clean_rows(docs):
    for keep in (repetition.drop_repetitive, simhash.drop_near_duplicates, pii.redact_personal_data):
        assert sorted(keep(docs).columns) == sorted(docs.columns)
    kept = simhash.drop_near_duplicates(docs.where("text = 'same text'")).select("doc_id").distinct().collect()
    assert [row.doc_id for row in kept] == [7]
