"""Binary files in shared folders, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file address, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def attempt_file(folder: str, suffix: str) -> str:
    """A new file address for this attempt of the task.

    A repeated attempt writes another file. Only files listed in the rows that Spark commits
    count, so what a lost attempt leaves is never read.
    """
    part = TaskContext.get().partitionId()
    return f"{folder}/part-{part:05d}-{uuid.uuid4().hex}{suffix}"


def open_new(uri: str):
    """Open a new file for writing, with the folder above it."""
    system, path = file_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_old(uri: str):
    """Open a file for reading at any offset."""
    system, path = file_system(uri)
    return system.open_input_file(path)
