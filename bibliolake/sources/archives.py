"""Zipped export archives: unpacking and inspection on the executors.

Each archive holds pipe-delimited CSV members whose header line carries the
export's own headings in any order; other members are not read. Columns are
aligned by header name, a missing column is null and an empty field is null.
Fields may have any length. Every CSV member is judged by itself: one that is
damaged or no UTF-8 yields no records and is reported with the reason, and
the others of its archive still load. ``uploads`` reads archives from a folder.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.sources import tables
from bibliolake.sources.tables import EXPORT_COLUMNS, column_name

# Functions of this module run inside Python workers; shipping them by value
# means executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(tables)

# Errors that a damaged or wrongly encoded archive can raise.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, ValueError, KeyError, RuntimeError, NotImplementedError)
# Members up to this size are decompressed once and held while they are parsed.
IN_MEMORY = 64 << 20
# Records handed to Spark at a time.
BATCH_RECORDS = 2000
RECORD_KEYS = ["archive_key", "member", "line_no"]
RECORD_SCHEMA = ", ".join(
    ["archive_key string", "member string", "line_no int"] + [f"`{c}` string" for c in EXPORT_COLUMNS]
)
REPORT_SCHEMA = (
    "archive_key string, uploaded_at timestamp, status string, csv_members int, "
    "other_members int, data_lines bigint, missing_columns array<string>, problems array<struct<member:string,reason:string>>"
)


def _text(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> io.TextIOBase:
    """The text of a member that was read through and found whole. Large members
    are read twice rather than held."""
    if info.file_size <= IN_MEMORY:
        return io.StringIO(archive.read(info).decode("utf-8-sig"), newline="")
    with archive.open(info) as data:
        decoder = codecs.getincrementaldecoder("utf-8")()
        while chunk := data.read(1 << 20):
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    return io.TextIOWrapper(archive.open(info), encoding="utf-8-sig", newline="")


def csv_members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """The CSV members by name; of several with one name the last counts."""
    return {info.filename: info for info in archive.infolist() if info.filename.lower().endswith(".csv")}


def _rows(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[list[str]]:
    """The header of a member and then its lines. A member that cannot be read
    raises one of ``UNREADABLE`` here, before its first line."""
    csv.field_size_limit(sys.maxsize)
    return (row for row in csv.reader(_text(archive, info), delimiter="|", quotechar='"', doublequote=True) if row)


def member_records(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple]:
    """``line_no`` and the export columns of each line."""
    rows = _rows(archive, info)
    place = {column_name(heading): i for i, heading in enumerate(next(rows, []))}
    places = [place.get(column, sys.maxsize) for column in EXPORT_COLUMNS]
    return ((line_no, *[row[i] or None if i < len(row) else None for i in places]) for line_no, row in enumerate(rows, start=1))


def problem(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _inspect_one(content: bytes) -> dict:
    """What an archive holds, and what of it cannot be read and why."""
    missing, lines, problems = set(), 0, []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE as error:
        return {"status": "unreadable", "csv_members": 0, "other_members": 0, "data_lines": 0,
                "missing_columns": [], "problems": [{"member": None, "reason": problem(error)}]}
    with archive:
        members = csv_members(archive)
        files = {info.filename for info in archive.infolist() if not info.is_dir()}
        for name, info in members.items():
            try:
                rows = _rows(archive, info)
            except UNREADABLE as error:
                problems.append({"member": name, "reason": problem(error)})
                continue
            missing |= set(EXPORT_COLUMNS) - {column_name(heading) for heading in next(rows, [])}
            lines += sum(1 for _ in rows)
    return {"status": "ok", "csv_members": len(members), "other_members": len(files) - len(members),
            "data_lines": lines, "missing_columns": sorted(missing), "problems": problems}


def _unpack_one(key: str, content: bytes) -> Iterator[tuple]:
    """One tuple of keys and export columns for each record that can be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE:
        return
    with archive:
        for name, info in csv_members(archive).items():
            try:
                records = member_records(archive, info)
            except UNREADABLE:
                continue
            yield from ((key, name, *record) for record in records)


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, content in zip(batch["archive_key"], batch["content"]):
            records = _unpack_one(key, content)
            while part := list(islice(records, BATCH_RECORDS)):
                yield pd.DataFrame(part, columns=RECORD_KEYS + EXPORT_COLUMNS).astype({"line_no": "int32"})


def _inspect_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        recs = []
        for key, ts, content in zip(batch["archive_key"], batch["uploaded_at"], batch["content"]):
            recs.append({"archive_key": key, "uploaded_at": ts, **_inspect_one(content)})
        if recs:
            yield pd.DataFrame.from_records(recs).astype(
                {"csv_members": "int32", "other_members": "int32", "data_lines": "int64"}
            )


def latest_uploads(archives: DataFrame) -> DataFrame:
    """One row per ``archive_key``: its latest upload. ``max_by`` reduces
    repeated uploads before the shuffle, so archive bytes move at most once."""
    return archives.groupBy("archive_key").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.max_by("content", "uploaded_at").alias("content"),
    )


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Export records of the given archives (no de-duplication):
    ``archive_key, member, line_no`` and the 32 export columns."""
    return archives.select("archive_key", "content").mapInPandas(_unpack_batches, RECORD_SCHEMA)


def read_zipped_exports(archives: DataFrame) -> DataFrame:
    """Records of every archive key, read once from its latest upload."""
    return unpack_archives(latest_uploads(archives))


def dated_records(archives: DataFrame) -> DataFrame:
    """``read_zipped_exports`` as lines that the warehouse can be built from.

    ``ingested_at`` is the upload time. ``source_file`` names the record's
    place so that places sort by archive, member and line."""
    times = archives.groupBy("archive_key").agg(F.max("uploaded_at").alias("ingested_at"))
    place = F.concat_ws("\u0000", "archive_key", "member", F.lpad(F.col("line_no").cast("string"), 10, "0"))
    return read_zipped_exports(archives).join(times, "archive_key").withColumn("source_file", place)


def archive_report(archives: DataFrame) -> DataFrame:
    """Per upload: whether it opened, its members, data lines, the export columns
    that some readable CSV member lacks, and ``problems``."""
    return archives.select("archive_key", "uploaded_at", "content").mapInPandas(_inspect_batches, REPORT_SCHEMA)


def reported_problems(report: DataFrame) -> DataFrame:
    """``archive_key``, ``uploaded_at``, ``member`` and ``reason`` of everything
    that gives no records; ``member`` is null for an archive that does not open."""
    return report.select("archive_key", "uploaded_at", F.inline("problems"))


def unreadable_parts(archives: DataFrame) -> DataFrame:
    """``reported_problems`` of the given uploads."""
    return reported_problems(archive_report(archives))
