"""Helpers for comparing Spark results with DuckDB and NumPy references, ignoring row order."""

import math
import os
from datetime import UTC, datetime

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spendcast.schemas import FEATURE_COLUMNS, LABEL
from spendcast.sources.shop import SHOP_TABLE_SCHEMAS, get_shop_table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each shop table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SHOP_TABLE_SCHEMAS:
        path = get_shop_table_path(data_dir, name)
        if os.path.exists(path):
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_glob).create_view(name)
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps as naive UTC datetimes."""
    return _sorted_rows((result.select(*columns) if columns else result).toArrow())


def index_by_user(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result with one row per customer to pandas, indexed and sorted by ``user_id``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().set_index("user_id", verify_integrity=True).sort_index()


def predict_least_squares(
    train_pdf, test_pdf, features=FEATURE_COLUMNS, label=LABEL
) -> np.ndarray:
    """Fit NumPy least squares with an intercept on ``train_pdf`` and predict for ``test_pdf``."""

    def build_design_matrix(pdf):
        return pdf[list(features)].assign(intercept=1.0).to_numpy(float)

    return (
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf[label])[0]
    )


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
