"""File writes and byte-range reads from Spark tasks, on storage shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from spendcast.sources.folders import resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way in every task."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def unique_file_name(suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{uuid4().hex}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``name`` on success."""
    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    with file_system.open_output_stream(
        f"{root}/.{name}", None, buffer_size=2**20
    ) as file:
        yield file
    file_system.move(f"{root}/.{name}", f"{root}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    file_system, root = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{root}/{name}")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
