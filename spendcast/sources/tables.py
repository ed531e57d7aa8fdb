"""Table readers and versioned full-table overwrites.

A versioned table is stored as ``<path>/version=N/`` directories, and reads default to the latest.
Each version is committed atomically (see ``folders``), so a failed overwrite leaves the previous
version intact and concurrent readers are unaffected. A table supports only one writer at a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.session import WRITE_DEFAULTS, session_settings, get_unset_defaults
from spendcast.sources import folders

VERSION_COLUMN = "version"
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, [], schema)


def list_table_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the table's version numbers in ascending order."""
    return folders.list_partition_values(spark, path, VERSION_COLUMN)


def get_version_path(spark: SparkSession, path: str, version: int | None = None) -> str:
    """Return the path of ``version``, defaulting to the latest, or to ``path`` if unversioned."""
    if version is None:
        version = max(list_table_versions(spark, path), default=None)
    return path if version is None else f"{path}/{VERSION_COLUMN}={version}"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it as the next version if the block succeeds."""
    folders.require_partition_layout(spark, path, VERSION_COLUMN)
    version = max(list_table_versions(spark, path), default=0) + 1
    with folders.atomic_folder(
        spark, path, f"{VERSION_COLUMN}={version}"
    ) as staging_path:
        yield staging_path


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    fmt: str = "parquet",
    version: int | None = None,
) -> DataFrame:
    """Read a plain, append-only or versioned table, raising ``FileNotFoundError`` if missing.

    Table formats such as ``delta`` must be available in the session and use their own schema.
    """
    version_path = get_version_path(spark, path, version)
    folders.require_exists(spark, version_path, "table")
    return spark.read.load(
        version_path, format=fmt, schema=schema if fmt in FILE_FORMATS else None
    )


def read_validated_table(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a job's input table, raising ``ValueError`` if any column in ``schema`` is missing.

    Otherwise Spark would fill those columns with nulls, and the job would overwrite valid output
    with an empty table.
    """
    try:
        actual_columns = read_table(spark, path, fmt=fmt).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema)
    if missing_columns := [
        name for name in StructType.fromDDL(schema).names if name not in actual_columns
    ]:
        raise ValueError(f"The table at {path} lacks {', '.join(missing_columns)}")
    return read_table(spark, path, schema, fmt)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single file, or the existing and future files in a directory.

    Each micro-batch reads all available files unless ``options`` sets a rate limit. There is no
    default limit because it could advance the watermark between files delivered together.
    """
    folders.require_exists(spark, path, "input")
    # By default Spark ignores files over a week older than the latest, which can skip copied files.
    reader_options = {"maxFileAge": "36500d", **(options or {})}
    if not folders.is_directory(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(
        path, fmt, schema if fmt in FILE_FORMATS else None, **reader_options
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Write ``rows`` as a new table version and read it back. Earlier versions remain readable."""
    spark = rows.sparkSession
    with new_version(spark, path) as staging_path:
        write_files(rows, staging_path, partition_by, fmt)
    return read_table(spark, path, rows.schema, fmt).select(rows.columns)


def write_files(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Write ``rows`` to ``path``, which must not already exist."""
    spark = rows.sparkSession
    with session_settings(spark, get_unset_defaults(spark, WRITE_DEFAULTS)):
        rows.write.save(path, format=fmt, partitionBy=list(partition_by))
