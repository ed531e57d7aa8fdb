"""Replay stored data through a streaming query, preserving the original batch boundaries."""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendcast.session import session_settings, get_unset_defaults
from spendcast.sources import folders
from spendcast.sources.incremental import AppendTable, StagedBatch
from spendcast.streaming.runner import AVAILABLE_NOW, StreamOptions

MIN_PARTITION_BYTES = 2**19
TARGET_PARTITION_BYTES = 2**23
# Each task keeps one file open per batch and falls back to sorting by batch only above this limit.
_STAGING_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def estimate_state_partitions(spark: SparkSession, path: str, batches: int = 1) -> int:
    """Estimate the state partition count for streaming the table at ``path`` in ``batches``.

    Spark coalesces small shuffle partitions automatically, but not stateful ones, and each costs
    one commit per micro-batch. A small table therefore gets fewer than the session's shuffle
    partitions. The checkpoint fixes the count permanently, so use this only for runs that are
    never resumed.
    """
    batch_bytes = folders.size_in_bytes(spark, path) / max(batches, 1)
    num_partitions = math.ceil(batch_bytes / MIN_PARTITION_BYTES)
    if batches > 1:
        # Extra partitions beyond the core count only add commits, unless partitions get too large.
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = min(
            num_partitions,
            num_cores * math.ceil(batch_bytes / num_cores / TARGET_PARTITION_BYTES),
        )
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(num_partitions, max_partitions))


def replay_batches(
    df: DataFrame,
    landing_table: AppendTable,
    start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
    options: StreamOptions = AVAILABLE_NOW,
) -> None:
    """Replay the batches of ``df`` not yet in ``landing_table``, one at a time and in order.

    ``start_query`` starts the query on the landing table's stream. All batches are staged in one
    parallel write and then committed one by one. Each is processed as a single micro-batch,
    regardless of its file count.
    """
    spark = df.sparkSession
    with session_settings(spark, get_unset_defaults(spark, _STAGING_DEFAULTS)):
        pending_batches = landing_table.stage(df)

    def process_batches(
        staged_batches: Sequence[StagedBatch], close_when_idle: bool
    ) -> None:
        polling_options = StreamOptions(
            timedelta(0), options.state_partitions, close_when_idle
        )
        query = start_query(landing_table.stream(), polling_options)
        try:
            # A previous run may have stopped before processing its last committed batch.
            query.processAllAvailable()
            for batch in staged_batches:
                previous_ids = _get_nonempty_batch_ids(query)
                landing_table.commit(batch)
                query.processAllAvailable()
                if len(_get_nonempty_batch_ids(query) - previous_ids) > 1:
                    raise RuntimeError(
                        f"Batch {batch.batch_id} of {landing_table.path} was split"
                    )
        finally:
            query.stop()

    if options.close_when_idle and len(pending_batches) > 1:
        # While input is pending, the next batch closes windows, so no-data batches are unnecessary.
        process_batches(pending_batches[:-1], close_when_idle=False)
        pending_batches = pending_batches[-1:]
    process_batches(pending_batches, options.close_when_idle)


def _get_nonempty_batch_ids(query: StreamingQuery) -> set[int]:
    # Reading two fields from each JVM progress object is far cheaper than converting all of it.
    return {
        progress.batchId()
        for progress in query._jsq.recentProgress()
        if progress.numInputRows()
    }
