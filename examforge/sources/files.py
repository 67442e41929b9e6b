"""Write a table as files, one per row, under the names that the rows give.

Each task writes into a hidden folder of its own, whose name starts with an underscore. When all tasks are done, the folders
get visible names, one rename per task. A failed or repeated task leaves at most a hidden folder, which Spark's readers skip.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql import functions as F


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@dataclass
class TaskFolder(WriterCommitMessage):
    """The hidden folder that a task has filled; None if it had no rows."""
    name: str | None


class NamedFilesWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[Row]) -> TaskFolder:
        store, root = open_folder(self.path)
        own = None
        for name, content in iterator:
            inside = posixpath.normpath(name)
            if inside.startswith(("/", "../")) or inside in (".", ".."):
                raise ValueError(f"not a file name within the folder: {name!r}")
            own = own or f"_task-{uuid.uuid4().hex}"
            target = posixpath.join(root, own, inside)
            store.create_dir(posixpath.dirname(target), recursive=True)
            with store.open_output_stream(target) as file:
                file.write(bytes(content or b""))
        return TaskFolder(own)

    def commit(self, messages: list[TaskFolder | None]) -> None:
        store, root = open_folder(self.path)
        store.create_dir(root, recursive=True)
        for message in messages:
            if message is not None and message.name:
                store.move(posixpath.join(root, message.name), posixpath.join(root, message.name.removeprefix("_")))

    def abort(self, messages: list[TaskFolder | None]) -> None:
        store, root = open_folder(self.path)
        for message in messages:
            if message is not None and message.name:
                store.delete_dir(posixpath.join(root, message.name))


class NamedFiles(DataSource):
    """``df.write.format("named_files")`` for a table of ``name`` and ``content``."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options["path"])


def write_files(documents: DataFrame, path: str) -> None:
    """Add one file per row of ``documents`` (``name``, ``content`` as text or bytes) to a folder.

    A file lies at ``<path>/task-<id>/<name>``; names may have folders of their own, but none outside ``path``. Null content
    makes an empty file. The rows of one call should have different names.
    """
    documents.sparkSession.dataSource.register(NamedFiles)
    (documents.select("name", F.col("content").cast("binary").alias("content"))
     .write.format("named_files").mode("append").save(path))
