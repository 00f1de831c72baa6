"""Gapless numbers within groups of any size, and bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts at a time when a group is numbered.
ROWS_PER_PART = 2000


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each value of ``group``.

    Large groups are dealt by a hash over parts of about ``ROWS_PER_PART``
    rows. Parts are numbered apart and shifted by the sizes of the parts
    before them, so no task sorts a whole group. ``group`` may have some
    thousands of values, for their sizes are broadcast. ``df`` is read more
    than once; pass one that is stored.
    """
    parts = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).alias("_parts"))
    dealt = df.join(F.broadcast(parts), group).withColumn("_part", F.pmod(F.xxhash64(*order), F.col("_parts")))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    shifts = shifts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    own = Window.partitionBy(group, "_part").orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(own) - 1)
    return numbered.join(shifts, [group, "_part"]).withColumn(name, F.col(name) + F.col("_shift")).drop("_parts", "_part", "_shift")


def chosen(key: Column, rows: int, limit: int) -> Column:
    """True for about ``limit`` of ``rows`` rows, picked by a hash of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, limit / max(rows, 1)))
