"""Batch maintenance of the medallion layers: backfills, merges, quarantine and gold tables.

Incremental jobs process each ``load_no`` only once, so a load must be complete before they run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spendcast.functions.utc import DAY, floor_timestamp
from spendcast.operators import gold
from spendcast.operators.cleaning import drop_incomplete, find_new_events
from spendcast.operators.lookups import bloom_prefilter
from spendcast.operators.messages import get_rejected_messages, parse_valid_events
from spendcast.operators.timeline import compute_time_span
from spendcast.schemas import EVENT_SCHEMA, EVENT_COLUMNS, LOADED_EVENT_SCHEMA
from spendcast.sources.incremental import BATCH_ID, AppendTable, UpsertTable
from spendcast.sources.scratch import ScratchWorkspace, workspace
from spendcast.sources.silver import SilverTable, is_backfilled
from spendcast.sources.tables import read_validated_table, write_table
from spendcast.sources.topics import Topic, read_event_stream, read_messages
from spendcast.streaming.medallion import start_silver_stream
from spendcast.streaming.runner import AVAILABLE_NOW, StreamOptions
from spendcast.streaming.state import UNBOUNDED_LATENESS

HOURLY_COUNT_SCHEMA = "hour_start timestamp, event_type string, event_count bigint, load_count bigint, last_load int"


def quarantine_messages(spark: SparkSession, topic: Topic, output: str) -> DataFrame:
    """Write invalid messages with their rejection reasons, so that producers can be fixed."""
    return write_table(get_rejected_messages(read_messages(spark, topic)), output)


def backfill_silver(
    spark: SparkSession, history: str, topic: Topic, output: str
) -> DataFrame:
    """Backfill silver from typed historical events and raw messages.

    Late events are never dropped, and a rerun inserts only missing events. A stream can continue
    writing to the same table afterwards.
    """
    silver = SilverTable(spark, output)
    _backfill(
        silver,
        read_validated_table(spark, history, EVENT_SCHEMA),
        read_messages(spark, topic),
    )
    return silver.read().drop(BATCH_ID)


def backfill_then_stream(
    spark: SparkSession,
    history: str,
    topic: Topic,
    output: str,
    checkpoint: str,
    handover: datetime | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill silver up to a cutover time, then stream the entire topic into the same table.

    The backfill covers the history and the messages that arrived before ``handover``, which
    defaults to the start of the topic's last day. Naive datetimes are treated as UTC. A rerun only
    resumes the stream. Returns silver with a ``stored_by`` column of "backfill" or "stream".
    """
    silver = SilverTable(spark, output)
    messages = read_messages(spark, topic)
    if not any(batch_id < 0 for batch_id in silver.batch_ids()):
        if handover is None:
            cutover_ts = floor_timestamp(
                compute_time_span(messages, "broker_ts").point(100), DAY
            )
        else:
            cutover_ts = lit(handover.replace(tzinfo=handover.tzinfo or UTC))
        backfill_messages = messages.filter(col("broker_ts") < cutover_ts)
        _backfill(
            silver,
            read_validated_table(spark, history, EVENT_SCHEMA),
            backfill_messages,
        )
    event_stream = read_event_stream(spark, topic)
    start_silver_stream(
        event_stream, silver, checkpoint, UNBOUNDED_LATENESS, options
    ).awaitTermination()
    stored_by = when(is_backfilled(), "backfill").otherwise("stream")
    return silver.read().withColumn("stored_by", stored_by).drop(BATCH_ID)


def archive_loads(spark: SparkSession, loads: str, output: str) -> AppendTable:
    """Append each new load unchanged as its own version, for time travel with ``read_as_of``."""
    archive = AppendTable(spark, output, EVENT_SCHEMA, "load_no")
    archive.write_each(read_validated_table(spark, loads, LOADED_EVENT_SCHEMA))
    return archive


def merge_loads(spark: SparkSession, loads: str, output: str) -> DataFrame:
    """Merge each new load into silver, oldest first, inserting only events not already present.

    Loads are committed separately, so an interrupted run resumes at the first uncommitted load.
    The inserts for all pending loads are computed in a single pass. Existing events are
    prefiltered with a Bloom filter, so only likely duplicates of the new events are shuffled.
    """
    silver = AppendTable(spark, output, EVENT_SCHEMA, "first_load")
    pending_events = _read_pending_loads(spark, loads, silver.batch_ids())
    existing_events = silver.read()
    if silver.batch_ids():
        # Duplicates share a timestamp, so files outside the new loads' time range can be skipped.
        span = compute_time_span(pending_events)
        existing_events = existing_events.filter(
            col("event_ts").between(span.point(0), span.point(100))
        )
        existing_events = bloom_prefilter(
            existing_events, pending_events, EVENT_COLUMNS
        )
    silver.write_each(find_new_events(pending_events, existing_events))
    return silver.read()


def upsert_hourly_counts(spark: SparkSession, loads: str, output: str) -> DataFrame:
    """Upsert each new load into the hourly counts, oldest first; late events update past hours.

    Loads are committed separately, so a repeated or resumed run never double-counts a load.
    """
    hourly_counts = UpsertTable(
        spark, output, HOURLY_COUNT_SCHEMA, keys=("hour_start", "event_type")
    )
    upserts = gold.compute_hourly_upserts(
        _read_pending_loads(spark, loads, hourly_counts.batch_ids()),
        hourly_counts.read(),
    )
    hourly_counts.write_each(upserts.withColumn(BATCH_ID, col("last_load")))
    return hourly_counts.read()


def build_daily_revenue(
    spark: SparkSession, events: str, output: str, fmt: str = "parquet"
) -> DataFrame:
    """Overwrite the gold table of daily revenue."""
    valid_events = drop_incomplete(
        read_validated_table(spark, events, EVENT_SCHEMA, fmt)
    )
    return write_table(gold.compute_daily_revenue(valid_events), output)


def build_top_products(
    spark: SparkSession, events: str, output: str, count: int = 10, fmt: str = "parquet"
) -> DataFrame:
    """Overwrite the gold table of each month's best-selling products."""
    valid_events = drop_incomplete(
        read_validated_table(spark, events, EVENT_SCHEMA, fmt)
    )
    return write_table(gold.compute_top_products(valid_events, count), output)


def _backfill(silver: SilverTable, history: DataFrame, messages: DataFrame) -> None:
    with workspace(silver.spark, "backfill") as scratch:
        silver.backfill(_combine_backfill_events(history, messages, scratch))


def _combine_backfill_events(
    history: DataFrame, messages: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    historical_events = drop_incomplete(history).select(*EVENT_COLUMNS)
    # The backfill scans its input several times, so materialize the messages to parse them once.
    return historical_events.union(
        scratch.store(parse_valid_events(messages).select(*EVENT_COLUMNS), "parsed")
    )


def _read_pending_loads(
    spark: SparkSession, loads: str, committed_load_ids: list[int]
) -> DataFrame:
    events = drop_incomplete(read_validated_table(spark, loads, LOADED_EVENT_SCHEMA))
    return events.filter(~col("load_no").isin(committed_load_ids))
