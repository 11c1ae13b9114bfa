"""Files that tasks write and read themselves, on any file system that Arrow reaches."""

from __future__ import annotations

import io
import re

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, io.BufferedIOBase]:
    """A new file of the running task in ``folder``: its name and a stream to write to.

    Each attempt of a task writes a file of its own.  Results name the files
    of the attempt that succeeded, so what a lost attempt left is never read.
    """
    task = TaskContext.get()
    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}{suffix}"
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def by_file(index: DataFrame) -> DataFrame:
    """An index (file, offset and more) dealt out so that each task reads about one file, front to back."""
    files = index.select("file").distinct().count()
    return index.repartitionByRange(max(1, files), "file").sortWithinPartitions("file", "offset")


class FolderReader:
    """Reads pieces of a folder's files; consecutive pieces of one file read ahead."""

    def __init__(self, folder: str) -> None:
        self.system, self.path = file_system(folder)
        self.name: str | None = None
        self.file: io.BufferedReader | None = None

    def open(self, name: str) -> io.BufferedReader:
        """The file ``name``, which stays open until another one is asked for."""
        if name != self.name:
            if self.file:
                self.file.close()
            self.file = io.BufferedReader(self.system.open_input_file(f"{self.path}/{name}"), 1 << 20)
            self.name = name
        return self.file

    def piece(self, name: str, offset: int, length: int) -> bytes:
        """``length`` bytes of a file from ``offset`` on; raises if the file ends before."""
        file = self.open(name)
        if file.tell() != offset:
            file.seek(offset)
        data = file.read(length)
        if len(data) != length:
            raise OSError(f"{name} ends within the {length} bytes at {offset}")
        return data
