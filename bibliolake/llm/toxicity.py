"""Toxic documents and the sentences that make them so.

Labels say only whether a document is toxic, so the model learns from bags of
sentences: a sentence's score is a logistic function of its hashed byte
n-grams, and a document is as likely to be toxic as at least one of its
sentences is (noisy-or). Fitting the documents' labels moves the blame to the
sentences whose n-grams occur in toxic documents only.

Training reads a bounded sample of labelled documents in one task; scoring
reads every text whole. A null or empty text is one empty sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.llm.ranks import chosen
from bibliolake.llm.text import folded_bytes, gram_codes, slices

GRAM, BITS = 5, 20
# About as many labelled documents are read for training.
TRAINING_DOCUMENTS = 8000
# An n-gram is a feature if it is in so many toxic documents, and so many
# standard deviations more often there than in others.
LEAST_DOCUMENTS, LEAST_EXCESS = 3, 4.0
STEPS, RATE, SHRINK = 400, 0.5, 1e-4
SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)


class Model(NamedTuple):
    """Weights by n-gram code, and the score of a sentence without any."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """n-gram codes of some texts; sentence s starts at byte ``start[s]`` and
    belongs to text ``text[s]``, whose padded bytes start at ``origin``."""

    codes: np.ndarray
    start: np.ndarray
    text: np.ndarray
    origin: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    folded, raw, begin = folded_bytes(texts)
    ends = np.flatnonzero(np.isin(raw, SENTENCE_ENDS)) + 1
    start = np.union1d(begin[:-1], ends[~np.isin(ends, begin)])
    text = np.searchsorted(begin, start, side="right") - 1
    return Sentences(gram_codes(folded, begin, GRAM, BITS), start, text, begin)


def features_of(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Codes that mark toxic documents; ``counts[label, code]`` counts documents."""
    share = counts.sum(0) / max(documents.sum(), 1)
    expected = share * documents[1]
    excess = (counts[1] - expected) / np.sqrt(np.maximum(expected * (1 - share), 0.25))
    return np.flatnonzero((counts[1] >= LEAST_DOCUMENTS) & (excess >= LEAST_EXCESS))


def fit(bag: np.ndarray, sentence: np.ndarray, feature: np.ndarray, labels: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient ascent on the likelihood of the labels.

    ``bag[s]`` is the document of sentence s; the pairs (``sentence``,
    ``feature``) say which features a sentence has."""
    weights, bias = np.zeros(n_features), -5.0
    speed, bias_speed = np.full(n_features, 1e-8), 1e-8
    for _ in range(STEPS):
        score = bias + np.bincount(sentence, weights[feature], len(bag))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = np.exp(np.bincount(bag, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(labels)))
        blame = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[bag] * chance
        slope = np.bincount(feature, blame[sentence], n_features) - SHRINK * len(labels) * weights
        speed, bias_speed = speed + slope**2, bias_speed + blame.sum() ** 2
        weights += RATE * slope / np.sqrt(speed)
        bias += RATE * blame.sum() / np.sqrt(bias_speed)
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> Model:
    """Fits on a sample of the documents that ``labels`` (``key``, ``label``) covers."""
    known = labels.where(F.col(label).isNotNull()).select(key, label)
    picked, left = F.lit(False), TRAINING_DOCUMENTS
    # The rarer label first, so that a rare one is not lost in the sample.
    sizes = sorted((n, value) for value, n in known.groupBy(label).count().collect())
    for i, (n, value) in enumerate(sizes):
        wanted = min(n, left // (len(sizes) - i))
        picked, left = picked | ((F.col(label) == value) & chosen(F.col(key), n, wanted)), left - wanted
    sample = known.where(picked)
    sample = docs.select(key, text).join(F.broadcast(sample), key).select(text, label).repartition(1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in slices(batches, text)]
        counts, documents = np.zeros((2, (1 << BITS) + 1), np.int32), np.zeros(2, np.int64)
        for batch in held:
            parts, toxic = split_sentences(batch.column(text)), batch.column(label).to_numpy()
            for row, (a, b) in enumerate(zip(parts.origin[:-1], parts.origin[1:])):
                counts[toxic[row], np.unique(parts.codes[a:b])] += 1
            documents += np.bincount(toxic, minlength=2)
        codes = features_of(counts[:, :-1], documents)
        bags, pairs, truth = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
        sentences = 0
        for batch in held:
            parts = split_sentences(batch.column(text))
            at = np.flatnonzero(np.isin(parts.codes, codes))
            own = np.searchsorted(parts.start, at, side="right") - 1 + sentences
            pairs.append(np.unique(np.stack([own, np.searchsorted(codes, parts.codes[at])], 1), axis=0))
            bags.append(parts.text + sum(map(len, truth)))
            truth.append(batch.column(label).to_numpy().astype(np.int64))
            sentences += len(parts.start)
        pairs = np.concatenate(pairs)
        weights, bias = fit(np.concatenate(bags), pairs[:, 0], pairs[:, 1], np.concatenate(truth), len(codes))
        yield pa.RecordBatch.from_pydict({"codes": [codes.tolist()], "weights": [weights.tolist()], "bias": [float(bias)]})

    row = sample.mapInArrow(learn, "codes array<bigint>, weights array<double>, bias double").first()
    return Model(np.array(row.codes, np.int64), np.array(row.weights), row.bias) if row else Model(np.zeros(0, np.int64), np.zeros(0), -5.0)


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray, Sentences]:
    """(each text's score, each sentence's score, the sentences)."""
    parts = split_sentences(texts)
    # A feature counts once in a sentence, as in training.
    at = np.flatnonzero(table[parts.codes])
    own = np.searchsorted(parts.start, at, side="right") - 1
    pairs = np.unique(np.stack([own, parts.codes[at]], 1), axis=0)
    score = bias + np.bincount(pairs[:, 0], table[pairs[:, 1]], len(parts.start))
    chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    clean = np.bincount(parts.text, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts))
    return 1 - np.exp(clean), chance, parts


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``sentences``, one row for each row of ``docs``.

    ``sentences`` holds what offends: the sentences that are rather toxic than not."""
    schema = T.StructType(
        [docs.schema[key], T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(T.StringType()))]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[model.codes] = model.weights
        for batch in slices(batches, text):
            whole, chance, parts = score_texts(batch.column(text), table, model.bias)
            found: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for s in np.flatnonzero(chance >= 0.5):
                row = parts.text[s]
                stop = parts.start[s + 1] if s + 1 < len(parts.start) else parts.origin[-1]
                own = slice(max(parts.start[s] - parts.origin[row] - 1, 0), min(stop, parts.origin[row + 1] - 1) - parts.origin[row] - 1)
                found[row].append((batch.column(text)[row].as_py() or "").encode()[own].decode().strip())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(whole), pa.array(found, pa.list_(pa.string()))], names=schema.names)

    return docs.select(key, text).mapInArrow(judge, schema)
