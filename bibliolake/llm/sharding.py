"""Shards of nearly equal size in which equal texts stay together.

Groups of equal texts are sorted by size, and each goes to the shard with the
least load so far, which a heap yields. Only groups above a set share of all
bytes take part alone; there can be at most ``PIECES`` of them for each
shard. The others are first tied by hash into ``PIECES`` bundles for each
shard, so the heap sees a bounded list, whatever the number of documents.

A null text counts as an empty one. A document's size is its length in UTF-8
plus one, so that empty documents are spread, too.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.llm.ranks import number_within
from bibliolake.session import stored

PIECES = 2000


def least_loaded(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each piece: the largest first, to the shard with the least load."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for piece, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[piece] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and
    ``slot``, the place in the shard, for each row of ``docs``."""
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = stored(
        docs.select(
            key,
            (F.octet_length(whole) + 1).cast("long").alias("size"),
            F.crc32(whole.cast("binary")).alias("text_crc32"),
            F.xxhash64(whole, F.md5(whole.cast("binary"))).alias("copies"),
        )
    )
    groups = stored(sized.groupBy("copies").agg(F.sum("size").alias("bytes")))
    share = (groups.agg(F.sum("bytes")).first()[0] or 0) / (shards * PIECES)
    # Negative numbers are bundles, so they never meet the hash of a large group.
    piece = F.when(F.col("bytes") > share, F.shiftrightunsigned("copies", 1)).otherwise(-1 - F.pmod("copies", F.lit(shards * PIECES)))
    pieces = groups.withColumn("piece", piece).groupBy("piece").agg(F.sum("bytes").alias("bytes"))
    placed = least_loaded({row.piece: row.bytes for row in pieces.collect()}, shards)
    table = F.broadcast(spark.createDataFrame(list(placed.items()), "piece long, shard int"))
    large = table.where("piece >= 0").withColumnRenamed("shard", "own")
    bundles = table.where("piece < 0").withColumnRenamed("shard", "tied")
    dealt = (
        sized.join(F.broadcast(large), F.shiftrightunsigned("copies", 1) == large["piece"], "left").drop("piece")
        .join(F.broadcast(bundles), -1 - F.pmod("copies", F.lit(shards * PIECES)) == bundles["piece"], "left")
        .select(key, "size", "text_crc32", F.coalesce("own", "tied").alias("shard"))
    )
    return number_within(stored(dealt), "shard", [key, "text_crc32", "size"], "slot")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes ``docs`` to the new folder ``path`` with a subfolder for each shard.

    Every row is written once, also those without a key or with a shared one.
    Rows are dealt by shard and a hash, so that a shard is written by several
    tasks. Returns the assignment."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    assigned = stored(assign_shards(rows, shards, "_row", text))
    spread = F.pmod(F.xxhash64("_row"), F.lit(16))
    rows.join(assigned.select("_row", "shard"), "_row").repartition("shard", spread).drop("_row").write.partitionBy("shard").parquet(path)
    return rows.select("_row", key).join(assigned, "_row").drop("_row")
