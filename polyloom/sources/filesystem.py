"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow.fs
from pyspark.sql import SparkSession

_ENTRIES_AT_ONCE = 10_000
_ENTRY_SCHEMA = pyarrow.schema(
    {
        "object_key": pyarrow.string(),
        "last_modified": pyarrow.timestamp("us", "UTC"),
        "size_bytes": pyarrow.int64(),
    }
)


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class Folder:
    """A directory on any Hadoop file system available to the session. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def path(self, *names: str) -> str:
        """Return the fully qualified URI of an entry."""
        return join_path(self.uri, *filter(None, names))

    def exists(self, name: str = "") -> bool:
        """Return whether an entry, or the directory itself, exists."""
        return self._files.exists(self._entry(name))

    def create(self, name: str = "") -> None:
        """Create a subdirectory, or the directory itself, including missing parents."""
        self._files.mkdirs(self._entry(name))

    def create_empty(self) -> str:
        """Create the output directory and return its URI. Raises `FileExistsError` if it is not empty."""
        if self.list():
            raise FileExistsError(f"{self.uri} is not empty")
        self.create()
        return self.uri

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def remember(self, name: str, text: str) -> str:
        """Read a small text file, first creating it with `text` if it does not exist."""
        if not self.exists(name):
            self.write_text(name, text)
        return self.read_text(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises `FileExistsError` if the target exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"cannot create {self.path(new_name)}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created in this run."""
        if not name:
            raise ValueError("only a named subfolder can be removed")
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))


def resolve_task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `Folder` URI to an Arrow file system and path for use inside a task."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def list_from_task(folder_uri: str) -> Iterator[pyarrow.RecordBatch]:
    """Yield each entry's URI, modification time and size in bounded batches. Subdirectories have a null size.

    Mounted directories are listed lazily. For other stores, Arrow loads the whole directory listing at once.
    """
    fs, dir_path = resolve_task_filesystem(folder_uri)
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        entries = (fs.get_file_info(entry.path) for entry in os.scandir(dir_path))
    else:
        entries = iter(fs.get_file_info(pyarrow.fs.FileSelector(dir_path)))
    existing_entries = (
        entry
        for entry in entries
        if entry.is_file or entry.type == pyarrow.fs.FileType.Directory
    )
    while batch := list(islice(existing_entries, _ENTRIES_AT_ONCE)):
        uris = [join_path(folder_uri, entry.base_name) for entry in batch]
        sizes = [entry.size if entry.is_file else None for entry in batch]
        yield pyarrow.record_batch(
            [uris, [entry.mtime for entry in batch], sizes], schema=_ENTRY_SCHEMA
        )


def load_from_task(uri: str) -> bytes:
    """Read a file's raw bytes from inside a task."""
    fs, path = resolve_task_filesystem(uri)
    with fs.open_input_file(path) as stream:
        return stream.read()


@contextmanager
def written_from_task(uri: str) -> Iterator[pyarrow.NativeFile]:
    """Open an output stream for `uri` from inside a task.

    Writes to a temporary file and renames it on success, so a retried or speculative task leaves one complete copy.
    """
    fs, target_path = resolve_task_filesystem(uri)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".draft-{uuid.uuid4().hex}"
    )
    fs.create_dir(posixpath.dirname(target_path))
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, target_path)


def save_from_task(folder_uri: str, name: str, content: bytes) -> str:
    """Write a file from inside a task and return its URI. `folder_uri` is the `uri` of a `Folder`."""
    with written_from_task(join_path(folder_uri, name)) as stream:
        stream.write(content)
    return join_path(folder_uri, name)
