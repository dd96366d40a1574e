"""Zip archives as a Spark data source: files are packed in parallel and read back as rows.

After ``spark.dataSource.register(ZipArchives)``, a table ``(path, content)``
is written with ``df.write.format("zip").save(folder)``: each task writes its
rows straight to files, so an archive may be larger than memory.
``spark.read.format("zip").load(folder)`` gives a row for every member.
The folder can be on any storage that pyarrow opens and all executors share.
"""

from __future__ import annotations

import io
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

# What a damaged, encrypted or unknown member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, NotImplementedError, RuntimeError)


def members(archive: zipfile.ZipFile) -> Iterator[tuple[str, bytes | None]]:
    """Path and bytes of every file in an archive; a member that cannot be read has null bytes."""
    for info in archive.infolist():
        if not info.is_dir():
            try:
                yield info.filename, archive.read(info)
            except UNREADABLE:
                yield info.filename, None


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder named as Spark does, such as ``file:/data`` or ``hdfs://host/data``."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    archive: str | None
    staged: str | None


class ZipReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        storage, folder = _folder(self.path)
        files = storage.get_file_info(fs.FileSelector(folder))
        return [Archive(f.path) for f in files if f.is_file and f.extension == "zip" and not f.base_name.startswith(".")]

    def read(self, partition: Archive) -> Iterator[tuple[str, str, bytes | None]]:
        if partition is None:  # a folder without archives
            return
        storage, _ = _folder(self.path)
        name = partition.path.rsplit("/", 1)[-1]
        with storage.open_input_file(partition.path) as stored, zipfile.ZipFile(stored) as archive:
            for path, content in members(archive):
                yield name, path, content


class ZipWriter(DataSourceWriter):
    """One archive per task.  Files are staged under hidden names and get their own once all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        first = next(iterator, None)
        if first is None:
            return Written(None, None)
        storage, folder = _folder(self.path)
        storage.create_dir(folder)
        name = f"archive-{TaskContext.get().partitionId():05d}.zip"
        staged = f"{folder}/.{name}-{uuid.uuid4().hex}"
        with storage.open_output_stream(staged) as stored, zipfile.ZipFile(stored, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(first.path, first.content or b"")
            for row in iterator:
                archive.writestr(row.path, row.content or b"")
        return Written(f"{folder}/{name}", staged)

    def commit(self, messages: list[Written]) -> None:
        storage, folder = _folder(self.path)
        storage.create_dir(folder)  # also if there was nothing to pack
        for message in messages:
            if message and message.staged:
                storage.move(message.staged, message.archive)

    def abort(self, messages: list[Written]) -> None:
        storage, _ = _folder(self.path)
        for message in messages:
            if message and message.staged:
                storage.delete_file(message.staged)


class ZipArchives(DataSource):
    """Format ``zip``: reads ``(archive, path, content)`` and writes ``(path, content)``; writing adds to a new folder."""

    @classmethod
    def name(cls) -> str:
        return "zip"

    def schema(self) -> str:
        return "archive string, path string, content binary"

    def reader(self, schema) -> ZipReader:
        return ZipReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> ZipWriter:
        storage, folder = _folder(self.options["path"])
        if storage.get_file_info(folder).type != fs.FileType.NotFound:
            raise FileExistsError(f"{folder} exists; archives are written to a new folder")
        return ZipWriter(self.options["path"])


def bytes_members(body: bytes) -> list[tuple[str, bytes | None]]:
    """The members of an archive held in memory; a body that is no archive has none."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            return list(members(archive))
    except (zipfile.BadZipFile, OSError, EOFError):
        return []
