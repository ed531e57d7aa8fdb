"""Streaming medallion pipeline: raw messages in bronze, clean events in silver, counts in gold."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendcast.operators.cleaning import dedup_events, add_line_amount
from spendcast.operators.gold import gold_counts
from spendcast.operators.messages import parse_valid_events
from spendcast.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from spendcast.sources.incremental import AppendTable, UpsertTable
from spendcast.sources.silver import SilverTable
from spendcast.sources.topics import Topic, read_event_stream
from spendcast.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    run_chained_queries,
    write_stream_table,
)
from spendcast.streaming.state import (
    UNBOUNDED_LATENESS,
    DEFAULT_LATENESS,
    get_batch_timestamp,
    deduplicate_events,
)

LAYERS = ("bronze", "silver", "gold")
MINUTE_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, event_count bigint"


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold tables and their checkpoints under one root directory."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/bronze", MESSAGE_SCHEMA)

    @property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, f"{self.root}/silver")

    @property
    def gold(self) -> UpsertTable:
        path = f"{self.root}/gold"
        keys = ("window_start", "window_end")
        return UpsertTable(
            self.spark, path, MINUTE_COUNT_SCHEMA, keys, additive=("event_count",)
        )

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def build_silver_events(
    messages: DataFrame, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Parse, filter and deduplicate messages, and add line amounts.

    ``lateness`` applies only to streaming input; in batch mode no event is dropped as late.
    """
    events = parse_valid_events(messages).select(*EVENT_COLUMNS)
    if events.isStreaming:
        return add_line_amount(
            deduplicate_events(events, lateness, get_batch_timestamp()).select(
                *EVENT_COLUMNS
            )
        )
    return add_line_amount(dedup_events(events))


def start_bronze_stream(
    messages: DataFrame,
    bronze: AppendTable,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append all raw messages, including malformed ones, so downstream layers can be rebuilt."""
    return write_stream_table(messages, bronze, checkpoint, options)


def start_silver_stream(
    messages: DataFrame,
    silver: SilverTable,
    checkpoint: str,
    lateness: timedelta = DEFAULT_LATENESS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each valid event exactly once, skipping events already written by a backfill.

    With a finite ``lateness``, events within that delay are kept as deduplication state. With
    ``UNBOUNDED_LATENESS`` that state would duplicate the whole silver table, so the query is
    stateless and each micro-batch is deduplicated against the table instead.
    """
    if lateness >= UNBOUNDED_LATENESS:
        events = parse_valid_events(messages).select(*EVENT_COLUMNS)
        return write_stream_table(events, silver, checkpoint, options)
    silver = replace(silver, stream_deduplicates=True)
    return write_stream_table(
        build_silver_events(messages, lateness), silver, checkpoint, options
    )


def start_gold_stream(
    events: DataFrame,
    gold: UpsertTable,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain per-minute counts incrementally by adding each micro-batch to the stored counts.

    No second watermark is applied: every event accepted by silver is counted regardless of batch
    boundaries, and the latest windows are visible immediately.
    """
    event_times = events.select("event_ts")
    return write_stream_table(
        event_times, gold, checkpoint, options, prepare=gold_counts
    )


def run_medallion(
    topic: Topic,
    lake: Lake,
    lateness: timedelta = DEFAULT_LATENESS,
    options: StreamOptions = AVAILABLE_NOW,
    up_to: str = "gold",
) -> None:
    """Run the layers from bronze through ``up_to``, each streaming from its upstream table."""
    messages = read_event_stream(lake.spark, topic)
    bronze_checkpoint, silver_checkpoint, gold_checkpoint = map(lake.checkpoint, LAYERS)
    start_fns = [
        lambda: start_bronze_stream(messages, lake.bronze, bronze_checkpoint, options),
        lambda: start_silver_stream(
            lake.bronze.stream(), lake.silver, silver_checkpoint, lateness, options
        ),
        lambda: start_gold_stream(
            lake.silver.stream(), lake.gold, gold_checkpoint, options
        ),
    ]
    run_chained_queries(start_fns[: LAYERS.index(up_to) + 1], options)
