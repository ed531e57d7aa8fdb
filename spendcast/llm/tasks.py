"""Arrow-based helpers for running Python code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.session import get_unset_defaults

ROWS_PER_BATCH = 512
# By default Spark sends 64 MiB per batch and holds several off-heap buffers of that size.
ARROW_CONF_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` in small batches; output must match ``schema``.

    Applies any ``ARROW_CONF_DEFAULTS`` that the session has not already configured. The settings
    are not restored afterwards, because Spark only reads them when the result is computed.
    """
    spark = df.sparkSession
    for key, value in get_unset_defaults(spark, ARROW_CONF_DEFAULTS).items():
        spark.conf.set(key, value)

    def slice_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                yield batch.slice(start, ROWS_PER_BATCH)

    return df.mapInArrow(lambda batches: transform(slice_batches(batches)), schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples; output tuples must match ``schema``."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def transform_batches(batches: Batches) -> Batches:
        results = transform(iter_rows(batches))
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return map_batches(df, transform_batches, schema)
