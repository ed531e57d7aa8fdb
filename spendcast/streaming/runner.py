"""Start streaming queries that neither lose nor duplicate rows on restart.

When Spark retries a micro-batch after a failure, it uses the same batch ID and the same rows, and
table writes are idempotent per batch ID. Together, these provide exactly-once delivery.
"""

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.utc import to_micros
from spendcast.session import session_settings, get_unset_defaults
from spendcast.sources import folders
from spendcast.sources.incremental import AppendTable, UpsertTable

logger = logging.getLogger(__name__)

# Keep state off-heap in RocksDB, with changelog checkpointing so commits upload only changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming query.

    ``every``: processing-time trigger interval for a long-running query. By default, the query
    processes all available input and stops.
    ``state_partitions``: number of state store partitions, defaulting to the session's shuffle
    partitions. An existing checkpoint keeps the count it was created with.
    ``close_when_idle``: when the watermark advances, close windows immediately in a no-data
    micro-batch instead of waiting for more input.
    """

    every: timedelta | None = None
    state_partitions: int | None = None
    close_when_idle: bool = False


AVAILABLE_NOW = StreamOptions()


def start_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
    mode: str = "update",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with ``write_batch``, leaving the session config unchanged."""
    spark = rows.sparkSession
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if options.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{to_micros(options.every)} microseconds"
        )
    settings = {
        **get_unset_defaults(spark, _STATE_STORE_DEFAULTS),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            options.close_when_idle
        ).lower(),
        # With one stateful operator per query, late events can be filtered by the watermark of all
        # previous batches. Spark's default, designed for chained operators, lags one batch behind.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # A query copies the session config on start, so queries must not start concurrently.
    with _QUERY_START_LOCK, session_settings(spark, settings):
        return writer.foreachBatch(write_batch).start()


def write_stream_table(
    rows: DataFrame,
    table: AppendTable | UpsertTable,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
    mode: str = "update",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``prepare`` to each micro-batch of ``rows`` and write it to ``table`` exactly once."""
    table.check_location()
    is_first_run = not folders.exists(rows.sparkSession, f"{checkpoint}/offsets")
    if is_first_run and any(batch_id >= 0 for batch_id in table.batch_ids()):
        raise ValueError(
            f"{table.path} holds batches of another checkpoint than {checkpoint}, "
            "and new batches would be mistaken for those"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            logger.info("Batch %d is already stored in %s", batch_id, table.path)
            # The rows are already written, but the batch must be evaluated for state to advance.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.write(prepare(batch_df), batch_id)

    return start_stream(rows, write_batch, checkpoint, options, mode)


def run_chained_queries(
    start_fns: Sequence[Callable[[], StreamingQuery]], options: StreamOptions
) -> None:
    """Run dependent queries sequentially, or concurrently if they use a processing-time trigger.

    If a query fails, the others are stopped and its error is raised.
    """
    with ExitStack() as stack:
        queries = []
        for start_query in start_fns:
            query = start_query()
            stack.callback(query.stop)
            queries.append(query)
            if options.every is None:
                query.awaitTermination()
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
