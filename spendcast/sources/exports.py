"""Readers for the shop's CSV exports, loaded as text so malformed lines can be reported verbatim.

Exports are either a directory of CSV files (``csv``) or a Parquet table with one row per line
(``lines``). For both formats, the readers return the raw lines in ``line_text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from spendcast.schemas import EXPORT_HEADER, EXPORT_LINE_SCHEMA
from spendcast.sources.tables import read_file_stream, read_table


def read_exports(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Batch-read the exports at ``path``, excluding headers and empty lines."""
    return extract_data_lines(
        _select_lines_with_file_metadata(
            read_table(spark, path, *_get_schema_and_format(fmt)), fmt
        ),
        fmt,
    )


def read_export_stream(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Stream the exports, reading each file once. Pass each batch to ``extract_data_lines``."""
    return _select_lines_with_file_metadata(
        read_file_stream(spark, path, *_get_schema_and_format(fmt)), fmt
    )


def extract_data_lines(lines_df: DataFrame, fmt: str) -> DataFrame:
    """Filter out headers and empty lines.

    Fields are parsed by position, so a CSV file without the expected header raises ``ValueError``.
    """
    lines_df = lines_df.filter(col("line_text") != "")
    if fmt == "lines":
        return lines_df.filter(col("line_no") != 1)
    header = ",".join(EXPORT_HEADER)
    is_header = col("line_text") == header
    files_df = lines_df.groupBy("file_path").agg(bool_or(is_header).alias("has_header"))
    if invalid_file := files_df.filter(~col("has_header")).first():
        raise ValueError(f"{invalid_file.file_path} lacks the header {header}")
    return lines_df.filter(~is_header).drop("file_path")


def _get_schema_and_format(fmt: str) -> tuple[str, str]:
    if fmt == "csv":
        return "value string", "text"
    if fmt == "lines":
        return EXPORT_LINE_SCHEMA, "parquet"
    raise ValueError(f"Exports come as 'csv' or 'lines', not as {fmt!r}")


def _select_lines_with_file_metadata(source_df: DataFrame, fmt: str) -> DataFrame:
    if fmt == "lines":
        return source_df
    line_col = col("value").alias("line_text")
    return source_df.select("_metadata.file_path", "_metadata.file_name", line_col)
