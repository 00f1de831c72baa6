"""Generic relational operators: de-duplication, re-nesting, top-k, totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows above which a lookup table is joined by shuffle rather than broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Buckets used to spread a large group's top-k candidates over tasks.
TOPK_BUCKETS = 64


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` hinted for broadcast only when its counted size is within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def without_sort(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df``, a table of keys, hinted so that a join never sorts the wide rows it
    meets: broadcast within ``limit`` rows, above it hashed partition by partition.
    It is counted unless ``rows`` tells its size."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= limit else df.hint("shuffle_hash")


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order_by`` (null keys form one group).

    Computed with ``min_by`` so rows are reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def renest(df: DataFrame, key: str, collect: str, order_by: str, name: str | None = None) -> DataFrame:
    """Undoes an explode: per ``key`` the list of ``collect`` in ``order_by`` order."""
    name = name or f"{collect}s"
    items = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(collect).alias("v"))))
    return df.groupBy(key).agg(F.transform(items, lambda x: x["v"]).alias(name))


def collapse_children(df: DataFrame, children: Sequence[str], order_by: str) -> DataFrame:
    """Groups by every other column and collects each child into aligned lists."""
    rest = [c for c in df.columns if c not in children and c != order_by]
    items = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in children])))
    out = df.groupBy(*rest).agg(items.alias("_items"))
    return out.select(*rest, *[F.transform("_items", _field(c)).alias(f"{c}s") for c in children])


def _field(name: str):
    """A one-argument lambda extracting ``name`` from a struct element."""
    return lambda x: x[name]


def with_total(df: DataFrame, total: DataFrame, name: str = "total") -> DataFrame:
    """Attaches a one-row, one-column aggregate as literal column ``name``.

    The aggregate runs once (partial counts merged into a single value) and
    the value is inlined, so no join is needed."""
    value = total.first()[0]
    return df.withColumn(name, F.lit(value))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    spread: Column | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with ``rank`` 1..k.

    First ranks within (group, hash bucket of ``spread``), keeping ``k`` per
    bucket, then ranks the at most ``k * TOPK_BUCKETS`` survivors per group,
    so a group with very many rows is sorted by many tasks, not one.
    ``order`` must be a total order for the result to be deterministic.
    """
    gcols = [F.col(g) for g in groups]
    if spread is not None:
        bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(TOPK_BUCKETS)))
        w1 = Window.partitionBy(*gcols, F.col("_bucket")).orderBy(*order)
        df = bucketed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*gcols).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k merged on one
    task, which holds at most ``k`` rows per partition.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
