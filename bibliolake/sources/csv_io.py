"""Delimited text sources and sinks.

Spark's CSV writer trims values by default and its reader turns both an
empty field and ``""`` into null. The options below make a round trip
lossless: writing keeps spaces and writes ``""`` for an empty string and
nothing for null; reading maps an unquoted empty field to null (through a
NUL ``nullValue`` that no text value equals) and ``""`` to the empty string.
Files are read with ``multiLine`` so quoted line breaks survive, and with
``enforceSchema=False`` so a file whose header differs from that of the
others fails loudly instead of being silently misaligned.
Columns are never inferred, so ISSNs keep leading zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.sources.tables import column_name

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_NULL_MARK = "\u0000"


def _write_options(sep: str) -> dict:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def _read_options(sep: str) -> dict:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "header": True,
        "multiLine": True,
        "nullValue": _NULL_MARK,
        "emptyValue": "",
        "enforceSchema": False,
        "recursiveFileLookup": True,
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def text_schema(columns: Sequence[str], timestamps: Sequence[str] = ()) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.TimestampType() if c in timestamps else T.StringType()) for c in columns]
    )


def write_delimited(
    df: DataFrame, path: str, sep: str = "|", single_file: bool = False, replace: bool = False
) -> None:
    """Writes delimited text files with a header to ``path`` (an existing
    folder is an error unless ``replace`` asks to replace it).

    Files are written in parallel, one per partition; ``single_file`` moves
    everything through one task and is meant for small tables only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite" if replace else "errorifexists").options(**_write_options(sep)).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = "|",
    timestamps: Sequence[str] = (),
) -> DataFrame:
    """Reads every delimited file under ``path`` recursively; all columns
    are text except ``timestamps``.

    Columns are found by their names in the header, or by the headings that
    exports use for them, in any order; others are left out. All files of a
    folder must have the same header."""
    reader = spark.read.options(**_read_options(sep))
    header = reader.csv(path).columns
    named = {column_name(heading): heading for heading in header} | {heading: heading for heading in header}
    schema = text_schema(header, [named[c] for c in timestamps])
    return reader.schema(schema).csv(path).select(*[F.col(f"`{named[c]}`").alias(c) for c in columns])


def flat_values(df: DataFrame) -> DataFrame:
    """``df`` with lists joined by commas, for text formats."""
    flat = lambda f: F.array_join(f"`{f.name}`", ",").alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`")
    return df.select(*[flat(f) for f in df.schema.fields])


def write_quoted_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Comma-delimited text; fields with commas, quotes or line breaks are quoted."""
    write_delimited(df, path, sep=",", replace=replace)


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return read_delimited(spark, path, columns, sep=",")


def unquoted_values(df: DataFrame, sep: str = "|") -> DataFrame:
    """Every value as text that needs no quoting: ``sep`` removed, CR and LF
    turned into spaces, arrays joined by commas."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, ",")
        else:
            c = c.cast("string")
        cols.append(F.translate(F.translate(c, sep, ""), "\r\n", "  ").alias(f.name))
    return df.select(*cols)


def write_unquoted(df: DataFrame, path: str, sep: str = "|", replace: bool = False) -> None:
    """Writes text with ``sep`` between fields and no quoting at all, so any
    reader that splits on ``sep`` gets the fields back. Null is an empty field."""
    clean = unquoted_values(df, sep)
    (
        clean.write.mode("overwrite" if replace else "errorifexists")
        .options(
            sep=sep,
            quote="",
            escape="",
            escapeQuotes=False,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue="",
            emptyValue="",
        )
        .csv(path)
    )


def read_unquoted(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """Reads unquoted delimited text as strings; empty fields become null."""
    return (
        spark.read.options(
            sep=sep, quote="", escape="", header=True, enforceSchema=False, recursiveFileLookup=True
        )
        .schema(text_schema(columns))
        .csv(path)
    )
