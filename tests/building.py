"""Factories for test rows, DataFrames and Parquet files."""

import json
import os
from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.schemas import FEATURE_COLUMNS, LABEL


def at(value: str | datetime | None) -> datetime | None:
    """Parse a UTC timestamp. Time-only values like ``10:30`` or ``10:30:15`` use 2024-01-01."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"2024-01-01 {value}")


def make_event(
    time, user="a", item="x", kind="purchase", quantity=1, price="1", **overrides
) -> dict:
    return {
        "event_ts": at(time),
        "user_id": user,
        "event_type": kind,
        "item_id": item,
        "quantity": quantity,
        "unit_price": None if price is None else Decimal(price),
        **overrides,
    }


def make_payload(
    time, user="a", item="x", kind="purchase", raw=None, **overrides
) -> str:
    fields = {
        "timestamp": at(time).isoformat(timespec="milliseconds"),
        "kullanici_id": user,
        "olay_tipi": kind,
        "ilgili_id": item,
        "raw_data": {"Quantity": 1, "Price": 1} if raw is None else raw,
    }
    return json.dumps({**fields, **overrides})


def make_customers(count: int, label_fn, seed: int = 7) -> list[dict]:
    """Generate customers with independent random features and spending of ``label_fn(row)``."""
    rng = np.random.default_rng(seed)
    rows = []
    for index in range(count):
        feature_values = [
            *rng.integers(1, 100, 4).tolist(),
            *rng.uniform(1, 10, 3).tolist(),
        ]
        row = {"user_id": f"c{index}", **dict(zip(FEATURE_COLUMNS, feature_values))}
        rows.append({**row, LABEL: float(label_fn(row))})
    return rows


def make_scores(pairs, run_id: int = 1) -> list[dict]:
    """Build one run's score rows from (actual, predicted) spending pairs."""
    return [
        {
            "run_id": run_id,
            "user_id": f"u{index}",
            LABEL: actual,
            "prediction": predicted,
        }
        for index, (actual, predicted) in enumerate(pairs)
    ]


def make_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet_file(path, rows: list[dict], schema: str) -> str:
    """Write rows to a single Parquet file and return its path."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def append_parquet_file(directory, rows: list[dict], schema: str) -> None:
    """Atomically add a Parquet file to a directory that a stream may be reading."""
    file_name = f"{uuid4().hex}.parquet"
    os.rename(
        write_parquet_file(f"{directory}/.{file_name}", rows, schema),
        f"{directory}/{file_name}",
    )


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
