"""Zipped exports read from the folder where users upload them.

``ZippedExports`` is a Spark data source, for batches and streams alike. Each
CSV member of each archive is a partition and is read as a stream, so neither
members nor archives need to fit in memory, and no archive is ever shuffled.

As a stream it keeps a log of the archives seen. Each version of a file (its
time of change and size) gets an entry once; an offset is a number of log
files. Spark stores the offsets and repeats or skips nothing after a stop.
"""

from __future__ import annotations

import json
import sys
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from bibliolake.sources.archives import BATCH_RECORDS, RECORD_SCHEMA, UNREADABLE, csv_members, member_records, problem
from bibliolake.sources.tables import EXPORT_COLUMNS

# Executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``reason`` tells why a member, or an archive without a member, gives no records.
SCHEMA = f"{RECORD_SCHEMA}, version bigint, reason string"
LOG_SCHEMA = "archive_key string, version bigint, stamp string"
# Archives whose lists of members are read at the same time.
OPENED_AT_ONCE = 32


@dataclass
class Member(InputPartition):
    """A member to read, or the reason why its archive has none."""

    archive_key: str
    version: int
    member: str | None
    reason: str | None = None


class Folder:
    """The archives below ``bronze`` in a folder; their keys are paths from the folder."""

    def __init__(self, options: dict[str, str]):
        self.address, self.below = options["path"], options.get("below", "bronze")

    def store(self) -> tuple[fs.FileSystem, str]:
        store, path = fs.FileSystem.from_uri(self.address if "://" in self.address else "file://" + self.address.removeprefix("file:"))
        return store, path.rstrip("/")

    def stamps(self) -> dict[str, str]:
        """Each archive with what tells its versions apart."""
        store, path = self.store()
        files = store.get_file_info(fs.FileSelector(f"{path}/{self.below}", allow_not_found=True, recursive=True))
        return {f.path[len(path) + 1 :]: f"{f.mtime_ns}-{f.size}" for f in files if f.is_file and f.path.endswith(".zip")}

    def open(self, key: str) -> zipfile.ZipFile:
        store, path = self.store()
        return zipfile.ZipFile(store.open_input_file(f"{path}/{key}"))

    def members(self, versions: list[tuple[str, int]]) -> list[Member]:
        def of_one(item: tuple[str, int]) -> list[Member]:
            try:
                with self.open(item[0]) as archive:
                    return [Member(*item, name) for name in csv_members(archive)]
            except UNREADABLE as error:
                return [Member(*item, None, problem(error))]

        with ThreadPoolExecutor(OPENED_AT_ONCE) as pool:
            return [member for found in pool.map(of_one, versions) for member in found]

    def records(self, part: Member) -> Iterator[pa.RecordBatch]:
        keys = [part.archive_key, part.member]
        try:
            if part.reason:
                raise zipfile.BadZipFile(part.reason)
            with self.open(part.archive_key) as archive:
                records = member_records(archive, csv_members(archive)[part.member])
                while rows := list(islice(records, BATCH_RECORDS)):
                    yield batch([(*keys, *row, part.version, None) for row in rows])
        except UNREADABLE as error:
            yield batch([(*keys, None, *[None] * len(EXPORT_COLUMNS), part.version, part.reason or problem(error))])


def batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int32(), *[pa.string()] * len(EXPORT_COLUMNS), pa.int64(), pa.string()]
    names = ["archive_key", "member", "line_no", *EXPORT_COLUMNS, "version", "reason"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


class ZippedExports(DataSource):
    """Options: ``path``, the folder; ``below``, where in it archives lie
    (``bronze``); for streams ``log``, a folder of the stream's own."""

    @classmethod
    def name(cls) -> str:
        return "zipped_exports"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FolderStream(self.options)


class FolderReader(DataSourceReader):
    """All archives as they are now, as version 0."""

    def __init__(self, options: dict[str, str]):
        self.folder = Folder(options)

    def partitions(self) -> list[Member]:
        return self.folder.members([(key, 0) for key in sorted(self.folder.stamps())])

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        return self.folder.records(partition)


class FolderStream(DataSourceStreamReader):
    """New and changed archives since an offset ``{"versions": number of log files}``."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.log = Folder(options), Folder({"path": options["log"]})

    def entries(self, first: int = 0) -> list[dict]:
        """The log from file ``first`` on."""
        store, path = self.log.store()
        files = sorted(f.path for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.path.endswith(".json"))
        found = []
        for name in files[first:]:
            with store.open_input_stream(name) as source:
                found += [json.loads(line) for line in source.read().decode().splitlines()]
        return found

    def initialOffset(self) -> dict:
        return {"versions": 0}

    def latestOffset(self) -> dict:
        known = self.entries()
        stamps = {entry["archive_key"]: entry["stamp"] for entry in known}
        last = max((entry["version"] for entry in known), default=0)
        fresh = [(key, stamp) for key, stamp in sorted(self.folder.stamps().items()) if stamps.get(key) != stamp]
        if fresh:
            last += 1
            store, path = self.log.store()
            store.create_dir(path, recursive=True)
            # Only the finished file has a name that counts.
            with store.open_output_stream(f"{path}/_{last:010d}") as out:
                out.write("\n".join(json.dumps({"archive_key": key, "version": last, "stamp": stamp}) for key, stamp in fresh).encode())
            store.move(f"{path}/_{last:010d}", f"{path}/{last:010d}.json")
        return {"versions": last}

    def partitions(self, start: dict, end: dict) -> list[Member]:
        entries = self.entries(start["versions"])
        return self.folder.members([(x["archive_key"], x["version"]) for x in entries if x["version"] <= end["versions"]])

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        return self.folder.records(partition)
