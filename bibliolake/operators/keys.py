"""Dense and row identifiers computed without a single-partition window.

``with_row_id`` derives ids from the lines' own content; see there.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
``with_dense_id`` instead range-partitions on the sort key, sorts inside each
partition, and numbers rows from per-partition offsets:

1. ``repartitionByRange`` spreads the keys over many partitions in key order
   (equal keys land in the same partition, so hot keys stay together but are
   never split across the order);
2. each row records its partition id and ``monotonically_increasing_id``,
   whose low 33 bits are the row's position inside its partition;
3. the result is checkpointed to the shared folder so that later reads see
   the same partitions and positions even after an executor loss;
4. per-partition row counts (one row per partition, a proven small table,
   collected to the driver) give cumulative offsets, broadcast back on the
   partition id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliolake.operators.relational import without_sort
from bibliolake.session import materialize, stored

_LOW_BITS = 33
# Bits for counting the lines whose hashes begin alike.
_COUNT_BITS = 50


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_dense_id(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: 1..N in ascending ``order_by`` order (ties broken arbitrarily).

    Equal to ``row_number().over(Window.orderBy(*order_by))`` but computed in
    parallel. The returned DataFrame is backed by a checkpoint.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _partitions(df, num_partitions)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    counts = sorted(tuple(r) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    running, rows = 0, []
    for pid, n_rows in counts:
        rows.append((pid, running))
        running += n_rows
    offsets = df.sparkSession.createDataFrame(rows, "_pid int, _offset long")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _LOW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )


def line_hashes(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """Two independent hashes of a whole line (96 bits together).

    Spark's hashes skip null inputs, so ``('a', null)`` and ``(null, 'a')``
    would collide; a mask of which columns are null is hashed as well.
    """
    cols = [F.col(f"`{c}`") for c in (columns or df.columns)]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [F.xxhash64(mask, *cols), F.hash(mask, *cols)]


def with_row_id(df: DataFrame, name: str = "row_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Gives every line, exact repeats included, a unique, stable ``name``.

    A line's id is a 62-bit hash of all its columns. Lines that share it, which
    are nearly always exact repeats, get numbers above ``1 << 62`` instead. So
    ids don't depend on how the input is split into files or partitions; only
    exact repeats may swap theirs. Lines are neither shuffled nor sorted to be
    numbered, but for the hashes of repeated ones. The result is read from
    stored files and has ``columns`` (all by default).
    """
    kept = list(columns or df.columns)
    first, second = line_hashes(df)
    lines = stored(df.select(
        *kept, F.shiftrightunsigned(first, 2).alias("_line"), second.alias("_rest"), F.monotonically_increasing_id().alias("_place")
    ), "lines")
    numbers = stored(_shared_numbers(lines.select("_line", "_rest", "_place")), "repeats")
    return lines.join(without_sort(numbers), "_place", "left").select(*kept, F.coalesce("_number", "_line").alias(name))


def _shared_numbers(lines: DataFrame) -> DataFrame:
    """``_place`` and ``_number`` of the lines that share ``_line`` with others.

    The number joins the first 12 bits of the hash to a count within them. Very
    many equal lines are counted by the partition they come from, so no task
    sorts them all."""
    shared = lines.groupBy("_line").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_line")
    part = ["_line", "_rest", "_part"]
    repeats = lines.join(shared, "_line").withColumn("_part", F.shiftright("_place", _LOW_BITS))
    start = F.shiftright("_line", _COUNT_BITS)
    before = Window.partitionBy(start).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = repeats.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*part).orderBy("_place"))
    number = F.lit(1 << 62) + F.shiftleft(start, _COUNT_BITS) + F.col("_before") + F.col("_own")
    return repeats.withColumn("_own", own).join(sizes, part).select("_place", number.alias("_number"))
