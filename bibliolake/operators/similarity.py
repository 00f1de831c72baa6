"""Near-duplicate search over short texts with banded MinHash.

Signatures are computed with column expressions (``xxhash64`` seeded by the
hash index, minimised over a document's shingles), so no Python runs per
row. Documents sharing a band bucket become candidates; candidate pairs are
then verified with the exact Jaccard similarity of their shingle sets, so
every reported pair qualifies and similarities are exact. With ``ROWS``
hashes per band and ``BANDS`` bands a pair at similarity 0.8 becomes a
candidate with probability 1 - (1 - 0.8^5)^20 > 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliolake.operators.graph import pairs_within
from bibliolake.session import materialize

BANDS = 20
ROWS = 5


def word_shingles(text: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive lower-cased words (the whole
    text as one shingle when it has fewer words)."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return shingles_of_words(words, size)


def shingles_of_words(words: Column, size: int = 3) -> Column:
    n = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - (size - 1), F.lit(1))),
        lambda i: F.array_join(F.slice(words, i, size), " "),
    )
    return F.array_distinct(F.when(n < size, F.array(F.array_join(words, " "))).otherwise(runs))


def minhash(shingles: Column, n_hashes: int = BANDS * ROWS) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_hashes - 1)),
        lambda i: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, i))),
    )


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(docs: DataFrame, key: str, shingles: str, threshold: float) -> DataFrame:
    """``(doc_a, doc_b, similarity)`` for pairs of different keys whose
    shingle sets have Jaccard similarity at least ``threshold``, doc_a < doc_b."""
    docs = materialize(docs.select(key, shingles))
    sig = docs.select(key, minhash(F.col(shingles)).alias("_sig"))
    bands = sig.select(
        key,
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda j: F.xxhash64(F.slice("_sig", j * ROWS + 1, ROWS)))
        ).alias("_band", "_bucket"),
    ).select(key, F.struct("_band", "_bucket").alias("_group"))
    candidates = pairs_within(bands, "_group", key, "doc_a", "doc_b").select("doc_a", "doc_b").distinct()
    left = docs.select(F.col(key).alias("doc_a"), F.col(shingles).alias("_sa"))
    right = docs.select(F.col(key).alias("doc_b"), F.col(shingles).alias("_sb"))
    scored = candidates.join(left, "doc_a").join(right, "doc_b").select(
        "doc_a", "doc_b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity")
    )
    return scored.where(F.col("similarity") >= threshold)
