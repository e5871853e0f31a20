"""Binary file I/O for Spark tasks on any filesystem supported by Arrow."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from sportello.sources.files import Folder


def resolve_empty_output_dir(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of an output directory.

    Raises `FileExistsError` if the directory is not empty; existing files are never deleted.
    """
    folder = Folder(spark, location)
    if folder.last_name("*"):
        raise FileExistsError(f"{folder.location} is not empty")
    return folder.location


def current_partition_id() -> int:
    return TaskContext.get().partitionId()


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` once the write completes.

    A retried task overwrites its own output. A failed task leaves at most a hidden temporary file.
    """
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path.

    Hadoop leaves URIs unescaped and uses ``s3a``, while Arrow expects percent-encoding and ``s3``.
    """
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
