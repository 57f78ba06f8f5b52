"""Executor-side file I/O for byte-level access that Spark's readers and writers do not support."""

import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BUFFER_BYTES = 2**20
_BATCH_BYTES = 32 * 2**20
_BATCH_ROWS = 10_000
# Uploads to these stores are atomic: an object becomes visible only once it is complete.
_OBJECT_STORES = ("s3", "gcs")


class StorageError(Exception):
    """A storage read failed. Unlike corrupt content, this fails the task so that it is retried."""


class _StoredFile(io.RawIOBase):
    """A file that raises `StorageError` on failed reads, so they aren't mistaken for corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError("cannot seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        if self._position >= self._file.size():
            return 0
        try:
            data = self._file.read_at(len(buffer), self._position)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class SharedFolder:
    """A folder on shared storage, identified by its URI. It connects lazily, inside the task."""

    def __init__(self, uri: str):
        self._uri = re.sub(r"\As3[an]:", "s3:", uri)
        self._connection = None

    def _locate(self, location: str) -> tuple[pyarrow.fs.FileSystem, str]:
        if self._connection is None:
            self._connection = pyarrow.fs.FileSystem.from_uri(self._uri)
        file_system, root = self._connection
        return file_system, posixpath.join(root, location)

    def entries(self, location: str, recursive: bool) -> Iterator[dict]:
        """Yield the files and folders under `location`, or nothing if it does not exist."""
        file_system, path = self._locate(location)
        selector = pyarrow.fs.FileSelector(
            path, allow_not_found=True, recursive=recursive
        )
        for entry in file_system.get_file_info(selector):
            yield {
                "location": posixpath.join(
                    location, entry.path.removeprefix(path).lstrip("/")
                ),
                "is_file": entry.is_file,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }

    def info(self, location: str) -> pyarrow.fs.FileInfo:
        """Return metadata for the file at `location`; size and mtime are `None` if it is absent."""
        file_system, path = self._locate(location)
        return file_system.get_file_info(path)

    @contextmanager
    def open(self, location: str) -> Iterator[io.BufferedReader]:
        """Open a file for random-access reading."""
        file_system, path = self._locate(location)
        with file_system.open_input_file(path) as file:
            yield io.BufferedReader(_StoredFile(file), BUFFER_BYTES)

    def write(self, location: str, chunks: Iterable[bytes]) -> None:
        """Write or overwrite a file atomically, so a failed task never leaves it half-written."""
        file_system, path = self._locate(location)
        write_path = path
        if file_system.type_name not in _OBJECT_STORES:
            file_system.create_dir(posixpath.dirname(path))
            write_path = posixpath.join(
                posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
            )
        with file_system.open_output_stream(write_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        if write_path != path:
            file_system.move(write_path, path)


def map_files(
    files: DataFrame,
    handler: Callable[[dict], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `handler` on the executors to each row, which represents a file or part of one.

    Results are returned in Arrow batches of bounded size, however many files a task handles.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows, pending_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for result in handler(row):
                    pending_rows.append(result)
                    pending_bytes += len(result.get("content", b""))
                    if (
                        pending_bytes >= _BATCH_BYTES
                        or len(pending_rows) >= _BATCH_ROWS
                    ):
                        yield pa.RecordBatch.from_pylist(pending_rows, arrow_schema)
                        pending_rows, pending_bytes = [], 0
        if pending_rows:
            yield pa.RecordBatch.from_pylist(pending_rows, arrow_schema)

    return files.mapInArrow(process_batches, schema)
