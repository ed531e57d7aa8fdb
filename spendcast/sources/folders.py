"""Directory utilities and atomic commits for Hadoop-compatible file systems.

Output is written to a hidden staging directory and then renamed into place. Readers never see
partial output, a failed write leaves existing data intact, and nothing is overwritten or deleted.
This requires a file system with atomic directory renames.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the existing ``path`` is a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing, using ``what`` to describe it."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {what} at {path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    require_exists(spark, path, "table")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[int]:
    """Return the integer values of the ``<path>/<name>=N`` partitions in ascending order."""
    matches = (
        re.fullmatch(rf"{name}=(-?\d+)", child)
        for child in _list_child_names(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)


def require_partition_layout(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``ValueError`` if ``path`` has non-hidden entries besides ``<name>=N`` partitions."""
    for child in _list_child_names(spark, path):
        if not child.startswith((f"{name}=", "_", ".")):
            raise ValueError(
                f"{path} holds other data ({child}); choose another output location"
            )


def new_staging_path(root: str) -> str:
    """Return a unique staging path under ``root`` that Spark readers ignore."""
    return f"{root}/_staging/{uuid4().hex}"


def commit_staged_directory(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename ``staged`` to ``target``. Fails if another writer already created it."""
    file_system, source_path = resolve_hadoop_path(spark, staged)
    qualified_paths = [
        file_system.makeQualified(path)
        for path in (source_path, _get_hadoop_fs_class(spark, "Path")(target))
    ]
    # Use FileContext because FileSystem.rename would move the source inside an existing target.
    file_context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        qualified_paths[0].toUri(), file_system.getConf()
    )
    rename_options = spark.sparkContext._gateway.new_array(
        _get_hadoop_fs_class(spark, "Options$Rename"), 0
    )
    file_context.rename(*qualified_paths, rename_options)


@contextmanager
def atomic_folder(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield a staging path and commit it as ``<root>/<name>`` if the block succeeds."""
    staging_path = new_staging_path(root)
    yield staging_path
    commit_staged_directory(spark, staging_path, f"{root}/{name}")


def _list_child_names(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
