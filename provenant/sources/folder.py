"""A folder of raw log files as a data source, also while the files grow.

``spark.read.format("host_logs")`` gives every line with its place in the file; files
are read in ranges of bytes side by side. ``spark.readStream`` gives the lines that
have been completed since the last batch: what follows a file's last line feed
waits. A stream's offset is the length read of each file.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "host_logs"
#: A line, the start of the range it was read in, and its place in that range, from 0.
SCHEMA = "file_name string, start bigint, place bigint, line string"
RANGE_BYTES = 128 << 20
BATCH_LINES = 10_000
BLOCK = 1 << 16


@dataclass
class LineRange(InputPartition):
    """The lines of a file whose first byte lies from ``start`` to before ``end``."""

    name: str
    start: int
    end: int


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address, as Spark writes it."""
    scheme, found, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if found and scheme in ("s3a", "s3n") else uri)


def cut(name: str, start: int, end: int, size: int) -> list[LineRange]:
    return [LineRange(name, at, min(at + size, end)) for at in range(start, end, size)]


def batches(folder: str, part: LineRange) -> Iterator[pa.RecordBatch]:
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{part.name}") as raw:
        file = io.BufferedReader(raw, 1 << 20)
        at = max(0, part.start - 1)
        file.seek(at)
        # A line that has begun before belongs to the range before.
        at += len(file.readline()) if part.start else 0
        place = 0
        while at < part.end:
            lines = []
            while at < part.end and len(lines) < BATCH_LINES and (line := file.readline()):
                at += len(line)
                lines.append(line.removesuffix(b"\n").decode(errors="replace"))
            if not lines:
                return
            n = len(lines)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.name] * n), pa.array([part.start] * n, pa.int64()), pa.array(range(place, place + n), pa.int64()), pa.array(lines)],
                names=["file_name", "start", "place", "line"],
            )
            place += n


class Folder:
    """The files of a folder, and the reading of one range, for both readers."""

    def __init__(self, options: dict):
        self.folder, self.size = options["path"], int(options.get("rangebytes", RANGE_BYTES))

    def files(self) -> list[fs.FileInfo]:
        store, path = open_store(self.folder)
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted((f for f in found if f.is_file and not f.base_name.startswith(("_", "."))), key=lambda f: f.base_name)

    def read(self, partition: LineRange) -> Iterator[pa.RecordBatch]:
        return batches(self.folder, partition)


class FolderReader(Folder, DataSourceReader):
    def partitions(self) -> list[LineRange]:
        return [part for f in self.files() for part in cut(f.base_name, 0, f.size, self.size)] or [LineRange("", 0, 0)]

    def read(self, partition: LineRange) -> Iterator[pa.RecordBatch]:
        return super().read(partition) if partition.name else iter(())


class GrowingReader(Folder, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self, *_) -> dict:
        return {f.base_name: self.complete(f) for f in self.files()}

    def complete(self, info: fs.FileInfo) -> int:
        """The length up to the last line feed."""
        store, _ = open_store(self.folder)
        with store.open_input_file(info.path) as file:
            end = info.size
            while end > 0:
                start = max(0, end - BLOCK)
                file.seek(start)
                found = file.read(end - start).rfind(b"\n")
                if found >= 0:
                    return start + found + 1
                end = start
        return 0

    def partitions(self, start: dict, end: dict) -> list[LineRange]:
        return [part for name, upto in end.items() for part in cut(name, start.get(name, 0), upto, self.size)]


class HostLogs(DataSource):
    """Options: ``path``, the folder, and ``rangeBytes``, the bytes that one task reads at most."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("host_logs")`` known to the session."""
    spark.dataSource.register(HostLogs)
