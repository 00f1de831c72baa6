"""Benchmark items that occur in documents.

1. Words are runs of letters and digits in lower case, shingles are five
   words in a row. A document gets a window for each item that it may hold:
   as long as the item, and laid where most of its shingles are the item's.
   Only items of which a rare enough shingle occurs are looked at.
2. Each window gets a SimHash fingerprint over its shingles, weighted by how
   often they occur. A fingerprint is cut into four blocks of 16 bits. Two
   within ``RADIUS`` bits differ by three at most in one of the blocks, so
   items are listed under all values that near to their own, and an equality
   join finds every such pair of windows and items of one length. Some leaks
   differ in more bits; those are candidates if the window was laid for the item.
3. Candidates are verified by the exact weighted similarity: the sum of the
   smaller weights over the sum of the larger.

All steps are DataFrame operations. A text of fewer than five words is one
shingle as a whole: such an item is found where it is all that a document
says, for within longer texts it could not be told from ordinary words. Null
and empty texts match nothing, and neither do documents without a key.
Documents and items may share keys; each text is compared by itself.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliolake.operators.relational import broadcast_if_small
from bibliolake.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two windows of similarity 0.8 differ in about 10 of 64 bits, one or two in a hundred in over 15.
RADIUS = 15
BLOCK_BITS, BLOCKS = 16, 4
# All changes of at most RADIUS // BLOCKS bits of a block.
CHANGES = [sum(1 << bit for bit in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def shingles(text: Column) -> Column:
    """64-bit hashes of a text's shingles, in order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    run = lambda words: F.transform(
        F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1),
        lambda i: F.xxhash64(*[F.element_at(words, i + j) for j in range(SHINGLE_WORDS)]),
    )
    # One element, so that the words are split off once and not for each shingle.
    none, whole = F.array().cast("array<bigint>"), lambda w: F.array(F.xxhash64(F.array_join(w, " ")))
    runs = F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, run(w)).when(F.size(w) > 0, whole(w)).otherwise(none))
    return runs[0]


def weighted(df: DataFrame, key: str) -> DataFrame:
    """``key``, ``shingle`` and ``weight``, its number in the array ``shingles``."""
    return df.select(key, F.explode("shingles").alias("shingle")).groupBy(key, "shingle").agg(F.count(F.lit(1)).alias("weight"))


def signed(weights: DataFrame, key: str) -> DataFrame:
    """``key``, ``size`` (sum of weights) and the SimHash ``fingerprint``."""
    bit = lambda i: F.shiftright("shingle", i).bitwiseAND(1)
    sums = weights.groupBy(key).agg(F.sum("weight").alias("size"), *[F.sum(F.col("weight") * bit(i)).alias(f"b{i}") for i in range(64)])
    bits = [F.when(2 * F.col(f"b{i}") > F.col("size"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(64)]
    return sums.select(key, "size", reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _blocks(signs: DataFrame, fingerprint: str) -> DataFrame:
    """One row for each block; ``block`` joins its number and its bits."""
    block = lambda i: F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1) + (i << BLOCK_BITS)
    return signs.withColumn("block", F.explode(F.array(*[block(i) for i in range(BLOCKS)])))


def marked(weights: DataFrame) -> DataFrame:
    """``weights`` of items with their ``size`` and whether a shingle is ``rare``.

    A similar window has at least ``SIMILARITY`` of an item's shingles. So it has one
    of the item's rarest, if those make up more than the rest of its size."""
    holders = weights.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    item = Window.partitionBy("item")
    before = F.sum("weight").over(item.orderBy("holders", "shingle").rowsBetween(Window.unboundedPreceding, -1))
    sized = weights.join(holders, "shingle").select("item", "shingle", "weight", F.sum("weight").over(item).alias("size"), before.alias("before"))
    return sized.withColumn("rare", F.coalesce("before", F.lit(0)) < (1 - SIMILARITY) * F.col("size") + 1).drop("before")


def best_places(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc``, ``item``, ``size`` and ``start``: where in a document (``doc``, its
    ``text``) the window begins that shares most shingles with the item.

    With an item that has a shingle n times, a window shares an occurrence if fewer than
    n earlier ones lie in it, too. That holds for a range of starts. Counting the ranges
    that begin and end at each start gives what all windows share in one pass."""
    marks = stored(marked(weights))
    # The outer form, as Spark would otherwise build all shingles once more to filter by their number.
    seen = docs.select("doc", shingles(F.col("text")).alias("shingles")).withColumn("length", F.size("shingles"))
    seen = seen.select("doc", "length", F.posexplode_outer("shingles").alias("at", "shingle"))
    hits = seen.join(broadcast_if_small(stored(marks.select("shingle").distinct())), "shingle")
    hits = stored(hits.groupBy("doc", "length", "shingle").agg(F.array_sort(F.collect_set("at")).alias("places")))
    rare = stored(marks.where("rare").select("item", "size", "shingle"))
    pairs = hits.join(broadcast_if_small(rare), "shingle").select("doc", "item", "size").distinct()
    shared = pairs.join(marks.select("item", "shingle", "weight"), "item").join(hits, ["doc", "shingle"])
    nth_before = lambda i: F.coalesce(F.get("places", i - F.col("weight").cast("int")), F.lit(-1))
    first = lambda at, i: F.greatest(at - F.col("size") + 1, nth_before(i) + 1, F.lit(0))
    after = lambda at: F.least(at, F.greatest(F.col("length") - F.col("size"), F.lit(0))) + 1
    ranges = F.transform("places", lambda at, i: F.struct(first(at, i).alias("first"), after(at).alias("after")))
    ranges = shared.select("doc", "item", "size", F.explode(ranges).alias("range")).where("range.first < range.after")
    change = lambda start, n: F.struct(F.col(start).alias("start"), F.lit(n).alias("n"))
    changes = ranges.select("doc", "item", "size", F.explode(F.array(change("range.first", 1), change("range.after", -1))).alias("change"))
    changes = changes.groupBy("doc", "item", "size", "change.start").agg(F.sum("change.n").alias("n"))
    in_order = Window.partitionBy("doc", "item", "size").orderBy("start")
    so_far = F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("shared")
    # Of windows that share as much in a row, the last: it begins with a shared shingle.
    counted = changes.select("doc", "item", "size", so_far, (F.lead("start").over(in_order) - 1).alias("start"))
    best = counted.groupBy("doc", "item", "size").agg(F.max(F.struct("shared", (-F.col("start")).alias("back"))).alias("best"))
    return best.where(F.col("best.shared") >= SIMILARITY * F.col("size")).select("doc", "item", "size", (-F.col("best.back")).alias("start"))


def aligned_windows(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc``, ``start`` (shingle number), ``shingles``, ``item`` that it is laid
    for and ``item_size``, that item's number of shingles, of each window to look at."""
    spot = F.struct("start", "size", "item").alias("spot")
    spots = stored(best_places(docs, weights).select("doc", spot).groupBy("doc").agg(F.collect_list("spot").alias("spots")))
    found = docs.join(broadcast_if_small(spots), "doc").select("doc", shingles(F.col("text")).alias("shingles"), "spots")
    found = found.select("doc", "shingles", F.explode("spots").alias("spot"))
    window = F.slice("shingles", F.col("spot.start").cast("int") + 1, F.col("spot.size").cast("int")).alias("shingles")
    return found.select("doc", "spot.start", window, "spot.item", F.col("spot.size").alias("item_size"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row for each document and item that it holds: ``key``, ``item``,
    ``start`` (number of the first word), ``similarity`` and ``differing_bits``
    of the most similar window. ``text`` names the texts of both tables."""
    named = benchmark.select(F.col(item).alias("name"), shingles(F.col(text)).alias("shingles")).where(F.size("shingles") > 0)
    named = stored(named.withColumn("item", F.xxhash64("shingles")))
    item_weights = stored(weighted(named.dropDuplicates(["item"]), "item"))
    # A key that several texts share is no document's own, so the text is part of it.
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("print")).alias("doc")
    docs = docs.where(F.col(key).isNotNull()).select(doc, F.col(text).alias("text"))
    windows = stored(aligned_windows(docs, item_weights).withColumn("window", F.xxhash64("shingles", "item_size")))
    texts = windows.dropDuplicates(["window"])
    window_weights = stored(weighted(texts, "window"))
    item_prints = stored(signed(item_weights, "item")).select("item", F.col("size").alias("item_size"), F.col("fingerprint").alias("item_print"))
    near = F.explode(F.transform(F.lit(CHANGES), lambda change: F.col("block").bitwiseXOR(change))).alias("block")
    item_blocks = _blocks(item_prints, "item_print").select("item", "item_size", "item_print", near)
    window_signs = stored(signed(window_weights, "window").join(texts.select("window", "item_size"), "window"))
    bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))).alias("differing_bits")
    pairs = _blocks(window_signs, "fingerprint").join(item_blocks, ["item_size", "block"]).select("window", "item", "size", "item_size", bits)
    aligned = windows.select("window", "item").distinct().join(window_signs, "window").join(item_prints, ["item", "item_size"])
    aligned = aligned.select("window", "item", "size", "item_size", bits)
    pairs = pairs.where(F.col("differing_bits") <= RADIUS).distinct()
    pairs = stored(pairs.union(aligned.where(F.col("differing_bits") > RADIUS)))
    common = pairs.join(window_weights, "window").join(item_weights.withColumnRenamed("weight", "item_weight"), ["item", "shingle"])
    common = common.groupBy("window", "item", "size", "item_size", "differing_bits").agg(F.sum(F.least("weight", "item_weight")).alias("both"))
    similarity = F.col("both") / (F.col("size") + F.col("item_size") - F.col("both"))
    alike = common.select("window", "item", "differing_bits", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    leaks = windows.select("doc", "start", "window").join(alike, "window").join(named.select("item", "name"), "item")
    best = F.max_by(F.struct("start", "similarity", "differing_bits"), F.struct("similarity", -F.col("start"))).alias("best")
    return leaks.groupBy(F.col("doc.key").alias(key), F.col("name").alias(item)).agg(best).select(key, item, "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without a key stay."""
    return docs.join(find_leaks(docs, benchmark, key, text, item).select(key).distinct(), key, "left_anti")
