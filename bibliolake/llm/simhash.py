"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 positions: 1 if more than half of the
hashes of the text's word shingles have it. Documents link when their
fingerprints differ in at most ``radius`` bits.

Search: a fingerprint is cut into ``radius + 1`` blocks. Two fingerprints
within the radius agree in a block at least, so only those that share a
block's value are compared. Equal fingerprints are one row, with the smallest
document id; buckets above ``BUCKET_ROWS`` are dealt over several tasks.

Comparison: 64 fingerprints form a tile, stored as 64 bit planes of one
machine word each. A fingerprint meets a whole tile at once: plane by plane,
the differing bits are added to 64 counters that are themselves stored
vertically, with carries as in binary addition. A counter that runs over
stays so, and tiles in which all have run over are left.

Links within a task are reduced to one link from each fingerprint to a
representative, so a large group costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.llm.text import slices
from bibliolake.operators.graph import linked_components
from bibliolake.session import stored

HASH_SEED = 42
BUCKET_ROWS = 4096
PLANES_PER_LOOK = 8
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: bytes | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, A-Z folded; of all words if fewer."""
    words = (text or b"").lower().split()
    if not words:
        return []
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    return [xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs]


def majority_bits(hashes: list[int]) -> int:
    """The fingerprint as a signed number; 0 without hashes."""
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (long), one row for each row of ``docs``; an empty or null text has 0."""
    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(text).cast(pa.binary())
            signs = pa.array([majority_bits(shingle_hashes(t.as_py(), size)) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(key), signs], names=schema.names)

    return docs.select(key, text).mapInArrow(sign, schema)


def close_pairs(prints: np.ndarray, end: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j of fingerprints within ``radius`` bits, in portions.

    All j below ``end[i]`` are compared, and those in the same tile."""
    tiles = -(-len(prints) // 64)
    padded = np.zeros(tiles * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(tiles, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    own = np.arange(len(prints)) // 64
    visits = (end - 1) // 64 - own + 1
    upto = np.cumsum(visits)
    for low in range(0, int(upto[-1]), 1 << 16):
        visit = np.arange(low, min(low + (1 << 16), int(upto[-1])))
        row = np.searchsorted(upto, visit, side="right")
        tile = own[row] + visit - (upto[row] - visits[row])
        lane = (row % 64).astype(np.uint64)
        over = np.where(tile == own[row], FULL >> (np.uint64(63) - lane), np.uint64(0))
        room = (1 << radius.bit_length()) - 1 - radius
        counters = [np.full(len(row), FULL if room >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
        for plane in range(64):
            carry = planes[plane][tile] ^ (np.uint64(0) - (prints[row] >> np.uint64(plane) & np.uint64(1)))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if plane % PLANES_PER_LOOK == PLANES_PER_LOOK - 1:
                live = np.flatnonzero(over != FULL)
                row, tile, over, counters = row[live], tile[live], over[live], [c[live] for c in counters]
        within = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(within)
        other = tile[at] * 64 + lane
        real = other < len(prints)
        yield row[at[real]], other[real]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each position's representative) after linking ``a`` with ``b``."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]


def _whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no cell is divided between two tables."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            cell = table["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut:
                yield table.slice(0, cut)
            held, count = table.slice(cut).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a`` - ``b`` that connect all rows of ``prints`` (``fingerprint``,
    ``first``) whose fingerprints are within ``radius`` bits, directly or in steps."""
    width = 64 // (radius + 1)
    block = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << (64 - radius * width if i == radius else width)) - 1)
    keys = F.array(*[F.xxhash64(F.lit(i), block(i)) for i in range(radius + 1)])
    keyed = prints.select("fingerprint", "first", F.explode(keys).alias("bucket"))
    large = keyed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("parts")).where("parts > 1")
    # A large bucket has a cell for every two of its parts; each row joins the cells of its own part.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pair = lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other))
    cells = F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), pair))
    dealt = keyed.join(large, "bucket", "left").select("fingerprint", "first", F.explode(cells).alias("cell"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            cell, first = table["cell"].to_numpy(), table["first"].combine_chunks()
            root = np.arange(len(cell))
            for a, b in close_pairs(table["fingerprint"].to_numpy().view(np.uint64), np.searchsorted(cell, cell, side="right"), radius):
                root = joined(root, a, b)
            links = pa.RecordBatch.from_arrays([first, pc.take(first, pa.array(root))], names=["a", "b"])
            yield links.filter(pc.not_equal(links["a"], links["b"]))

    kind = prints.schema["first"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, schema)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, radius: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable over links.

    One row for each row of ``docs``. Rows without a key are compared like
    others and get the component of their fingerprint, null if no row with a
    key has it.
    """
    signed = stored(fingerprints(docs, key, text, size))
    groups = stored(signed.groupBy("fingerprint").agg(F.min(key).alias("first")))
    found = linked_components(close_links(groups.where("first is not null"), radius), "a", "b", node="first", component="component_id")
    labels = groups.join(found, "first", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(stored(labels), "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without those that a document with a smaller key stands for.

    Rows with the same key are one document and stay together; rows without a key stay."""
    others = near_duplicates(docs, key, text, size, radius).where(F.col(key) != F.col("component_id"))
    return docs.join(others.select(key).distinct(), key, "left_anti")
