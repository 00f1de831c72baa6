"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit there is a linear
classifier over hashed byte trigrams that says whether a text's language has
it. Decoding weighs each classifier's loss by how reliable it was in training
and takes the language with the smallest sum, so a few wrong bits do no harm.
When the runner-up is close, the text is flagged as ambiguous.

Training reads a bounded sample of labelled texts; prediction reads every
text whole. Null texts and texts without a letter are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.llm.ranks import chosen
from bibliolake.llm.text import folded_bytes, gram_codes, slices

UNKNOWN = "und"
GRAM, BITS = 3, 13
# About as many labelled texts are read for training, evenly over the languages.
TRAINING_TEXTS = 3000
STEPS, RATE = 120, 4.0
AMBIGUOUS_BELOW = 0.6
# Texts whose trigrams are counted at a time; each takes 64 KB.
ROWS = 500


class Model(NamedTuple):
    """``weights`` has a row for each trigram code and a column for each bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class: all distinct two-way splits for up
    to five classes, else the most separated of some random codes."""
    if classes <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(splits or [(1,)], np.float32).T
    draw = np.random.default_rng(0)
    codes = [draw.choice(np.array([-1, 1], np.float32), (classes, 10 * int(np.ceil(np.log2(classes))))) for _ in range(100)]
    return min(codes, key=lambda code: (code @ code.T - 1e9 * np.eye(classes)).max())


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """Unit vectors of the square roots of trigram counts, a row for each text."""
    folded, _, start = folded_bytes(texts)
    codes = gram_codes(folded, start, GRAM, BITS)
    size = (1 << BITS) + 1
    rows = np.stack([np.bincount(codes[a:b], minlength=size) for a, b in zip(start[:-1], start[1:])])
    roots = np.sqrt(rows[:, : size - 1]).astype(np.float32)
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-6)


def fit(features: np.ndarray, labels: list[str]) -> Model:
    """Logistic regression for all bits at once, by gradient descent."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    wanted = codes[np.searchsorted(languages, labels)]
    weights = np.zeros((features.shape[1], codes.shape[1]), np.float32)
    for _ in range(STEPS):
        pull = wanted / (1 + np.exp(np.clip(wanted * (features @ weights) * 10, -30, 30)))
        weights += RATE * (features.T @ pull) / len(labels)
    right = ((features @ weights) * wanted > 0).mean(0)
    return Model(languages, codes, weights * 10, np.maximum(right - 0.5, 1e-3))


def train(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text") -> Model | None:
    """Fits on a sample of ``docs`` with a label and a text; None if there are none."""
    known = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = {row[label]: row["n"] for row in known.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    picked = [(F.col(label) == name) & chosen(F.col(key), n, TRAINING_TEXTS // len(sizes)) for name, n in sizes.items()]
    sample = known.where(_any(picked)).select(label, text).repartition(1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in slices(batches, text, rows=ROWS):
            features.append(trigram_shares(batch.column(text)))
            labels += batch.column(label).to_pylist()
        if labels:
            model = fit(np.concatenate(features), labels)
            yield pa.RecordBatch.from_pydict(
                {"languages": [model.languages], "weights": [model.weights.tobytes()], "trust": [model.trust.tolist()]}
            )

    row = sample.mapInArrow(learn, "languages array<string>, weights binary, trust array<double>").first()
    if row is None:
        return None
    codes = codewords(len(row.languages))
    return Model(row.languages, codes, np.frombuffer(row.weights, np.float32).reshape(-1, codes.shape[1]), np.array(row.trust))


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the nearest codeword, its share of belief) for each row of margins."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]) @ (model.trust / model.trust.sum())
    belief = np.exp(-(loss - loss.min(1, keepdims=True)) * model.codewords.shape[1])
    return loss.argmin(1), belief.max(1) / belief.sum(1)


def predict(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, one row for each row of ``docs``."""
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    schema = T.StructType([docs.schema[key], *fields])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, rows=ROWS):
            texts = pc.fill_null(batch.column(text), "")
            spoken = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (model is not None)
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if spoken.any():
                best, belief = decode(model, trigram_shares(texts.filter(pa.array(spoken))) @ model.weights)
                names[spoken], score[spoken] = np.array(model.languages, object)[best], belief
            columns = [batch.column(key), pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(label, schema)
