"""Generic column-level operators used by the table builders.

All are single projections or filters (no shuffles), so Catalyst prunes
unused columns down to the scan and keeps the work inside generated code.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import digits_only


def quoted(name: str) -> Column:
    """A column reference that tolerates dots, spaces and other punctuation."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Selects, orders and renames columns (``{source: target}``); a missing
    source column is an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[quoted(src).alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drops a deny-list of columns; names that are absent are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def snake_case(name: str) -> str:
    """Lower case, each run of other characters one ``_``, ends trimmed."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def normalize_headers(df: DataFrame, style: str = "snake") -> DataFrame:
    """Renames every column to lower case (``style="lower"``) or snake case;
    raises when two columns would get the same name."""
    new = [c.lower() if style == "lower" else snake_case(c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"header normalisation collides: {new}")
    return df.toDF(*new)


def select_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keeps the allow-listed columns that exist, in list order."""
    return df.select(*[quoted(n) for n in names if n in df.columns])


def split_columns(df: DataFrame, key: str, detail: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Splits a table vertically: (key + detail columns, key + all other columns)."""
    rest = [c for c in df.columns if c != key and c not in detail]
    return df.select(quoted(key), *[quoted(c) for c in detail]), df.select(quoted(key), *[quoted(c) for c in rest])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promotes a struct column's fields to top-level columns and drops the struct."""
    others = [quoted(c) for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def filter_numeric(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows whose value casts to a double; the value itself is unchanged."""
    return df.where(quoted(column).try_cast("double").isNotNull())


def filter_digits(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows whose untrimmed value is one or more ASCII digits."""
    return df.where(digits_only(quoted(column)))


def explode_list(
    df: DataFrame,
    column: str,
    sep: str = ";",
    trim: bool = False,
    outer: bool = False,
    item: str = "item",
    pos: str = "pos",
) -> DataFrame:
    """One row per item of a ``sep``-separated list, with its 1-based position.

    By default spaces, empty items and repeats stay and a null list drops
    the row; ``trim`` trims items and drops empty ones, ``outer`` keeps rows
    whose list is null (with null item and position).
    """
    parts = F.split(quoted(column), re.escape(sep))
    gen = F.posexplode_outer(parts) if outer else F.posexplode(parts)
    out = df.select("*", gen.alias("_p", item))
    if trim:
        out = out.withColumn(item, F.trim(item)).where(F.col(item).isNull() | (F.col(item) != ""))
    return out.withColumn(pos, (F.col("_p") + 1).cast("int")).drop("_p")


def attach_key(df: DataFrame, dim: DataFrame, on: str, key: str) -> DataFrame:
    """Left equi-join that adds the dimension's surrogate ``key`` for ``on``;
    the row count never changes when ``on`` is unique in ``dim``."""
    return df.join(dim.select(on, key), on, "left")
