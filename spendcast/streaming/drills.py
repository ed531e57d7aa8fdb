"""Checks that verify the ingestion guarantees against your own messages and storage.

Exactly-once writes and atomic batch visibility depend on the file system's rename semantics, so
run these checks before relying on a new storage backend.
"""

from collections import defaultdict

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spendcast.operators.quality import partition_audit
from spendcast.operators.timeline import compute_time_span
from spendcast.schemas import MESSAGE_SCHEMA
from spendcast.sources.incremental import BATCH_ID, AppendTable
from spendcast.sources.silver import SilverTable
from spendcast.sources.tables import create_small_df
from spendcast.streaming.medallion import Lake, start_bronze_stream, start_silver_stream
from spendcast.streaming.replay import replay_batches
from spendcast.streaming.runner import StreamOptions
from spendcast.streaming.state import UNBOUNDED_LATENESS

READ_REPORT_SCHEMA = (
    "batch_id int, stored_rows bigint, overlapping_reads int, rows_seen_before_commit bigint, "
    "rows_seen_after_commit bigint, always_whole boolean"
)


class DrillFailure(RuntimeError):
    """Raised deliberately by the crash recovery check."""


class _FailAfterWriteSink(AppendTable):
    """Sink that writes a batch, then fails before the query can commit it to the checkpoint."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        super().write(rows, batch_id)
        raise DrillFailure(f"Stopping on purpose after writing batch {batch_id}")


def run_crash_recovery_check(messages: DataFrame, lake: Lake) -> DataFrame:
    """Ingest messages with a crash between write and checkpoint commit, then audit bronze.

    The first half is ingested normally. The query then fails with the second half written but not
    checkpointed, restarts from its checkpoint, and restarts once more with no new input.
    """
    landing_table = _get_landing_table(lake)

    def ingest(bronze: AppendTable) -> None:
        stream_df = landing_table.stream().drop(landing_table.batch_column)
        start_bronze_stream(
            stream_df, bronze, lake.checkpoint("bronze")
        ).awaitTermination()

    staged_batches = landing_table.stage(_assign_delivery_batches(messages, 2))
    failing_sink = _FailAfterWriteSink(lake.spark, lake.bronze.path, lake.bronze.schema)
    for batch in staged_batches:
        landing_table.commit(batch)
        try:
            ingest(failing_sink if batch == staged_batches[-1] else lake.bronze)
        except StreamingQueryException as error:
            if DrillFailure.__name__ not in str(error):
                raise
            ingest(lake.bronze)
    ingest(lake.bronze)
    return partition_audit(lake.bronze.read())


def run_concurrent_read_check(
    messages: DataFrame, lake: Lake, num_batches: int = 3
) -> DataFrame:
    """Read the silver table during each streaming write and report the visible row counts.

    The stream pauses with a batch's files written but uncommitted while a second session reads
    the table; that session reads again right after the commit. Returns one row per batch with the
    final ``stored_rows``, the number of ``overlapping_reads``, ``rows_seen_before_commit``,
    ``rows_seen_after_commit``, and ``always_whole``, which is true if the reader saw no rows
    before the commit and all rows after it.
    """
    spark = lake.spark
    reader = SilverTable(lake.spark.newSession(), lake.silver.path)
    pre_commit_counts = defaultdict(list)
    post_commit_counts = {}

    def count_visible_rows(batch_id: int) -> int:
        return reader.read().filter(col(BATCH_ID) == batch_id).count()

    class InstrumentedSilverTable(SilverTable):
        def before_commit(self, batch_id: int) -> None:
            pre_commit_counts[batch_id].append(count_visible_rows(batch_id))

        def write(self, rows: DataFrame, batch_id: int) -> None:
            super().write(rows, batch_id)
            post_commit_counts[batch_id] = count_visible_rows(batch_id)

    def start_query(stream_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        silver = InstrumentedSilverTable(spark, lake.silver.path)
        return start_silver_stream(
            stream_df, silver, lake.checkpoint("silver"), UNBOUNDED_LATENESS, options
        )

    replay_batches(
        _assign_delivery_batches(messages, num_batches),
        _get_landing_table(lake),
        start_query,
    )

    report_rows = []
    for batch_id, post_count in post_commit_counts.items():
        pre_counts = pre_commit_counts[batch_id]
        final_count = count_visible_rows(batch_id)
        is_atomic = (
            bool(pre_counts) and not any(pre_counts) and post_count == final_count
        )
        report_rows.append(
            (
                batch_id,
                final_count,
                len(pre_counts),
                max(pre_counts, default=None),
                post_count,
                is_atomic,
            )
        )
    return create_small_df(spark, report_rows, READ_REPORT_SCHEMA)


def _get_landing_table(lake: Lake) -> AppendTable:
    return AppendTable(lake.spark, f"{lake.root}/inbox", MESSAGE_SCHEMA, "delivery")


def _assign_delivery_batches(messages: DataFrame, num_batches: int) -> DataFrame:
    """Bucket messages into ``num_batches`` equal-width intervals of arrival time."""
    span = compute_time_span(messages, "broker_ts")
    boundary_pcts = [100 * i // num_batches for i in range(1, num_batches)]
    return messages.withColumn(
        "delivery", span.points_passed("broker_ts", boundary_pcts)
    )
