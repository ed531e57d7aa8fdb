"""Stateful streaming operators: watermarking, deduplication and windowed aggregation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, window

from spendcast.functions.utc import MINUTE, timestamp_literal, to_micros
from spendcast.operators.gold import gold_counts
from spendcast.schemas import EVENT_COLUMNS

DEFAULT_LATENESS = timedelta(minutes=10)
# Exceeds the range of four-digit years, so no event is dropped as late or evicted from state.
UNBOUNDED_LATENESS = timedelta(days=366 * 10_000)

_WATERMARK_COLUMN = "_clock"


def with_watermark(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Set a watermark ``lateness`` behind the maximum event time, with millisecond precision.

    Spark's initial watermark is the Unix epoch, so earlier events would be late even in the first
    batch. The watermark is therefore set on a copy of the event time clamped to after the epoch.
    """
    clamped_df = events.withColumn(
        _WATERMARK_COLUMN, greatest("event_ts", timestamp_literal(1))
    )
    return clamped_df.withWatermark(
        _WATERMARK_COLUMN, f"{to_micros(lateness)} microseconds"
    )


def get_batch_timestamp() -> Column:
    """Return a timestamp that is constant within a micro-batch and unique to it, even on retry."""
    return current_timestamp()


def deduplicate_events(
    events: DataFrame, lateness: timedelta, batch_key: Column
) -> DataFrame:
    """Emit each event once, in the first micro-batch in which it arrives on time.

    ``batch_key`` identifies the micro-batch and is returned as ``first_arrival``. Events at or
    behind the watermark are dropped and evicted from state. This uses an update-mode aggregation
    because ``dropDuplicates`` would shuffle all copies of an event to one task, whereas partial
    aggregation collapses a retry storm before the shuffle.
    """
    return (
        with_watermark(events.withColumn("_arrival", batch_key), lateness)
        .groupBy(_WATERMARK_COLUMN, *EVENT_COLUMNS)
        .agg(
            F.min("_arrival").alias("first_arrival"),
            F.max("_arrival").alias("last_arrival"),
        )
        .filter(col("first_arrival") == col("last_arrival"))
        .select(*EVENT_COLUMNS, "first_arrival")
    )


def count_events_by_window(
    events: DataFrame,
    lateness: timedelta,
    window_size: timedelta = MINUTE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count events per tumbling window, finalizing and evicting those the watermark has passed."""
    windowed_df = with_watermark(events, lateness).withColumn(
        "window", window(_WATERMARK_COLUMN, f"{to_micros(window_size)} microseconds")
    )
    return gold_counts(
        windowed_df.drop(_WATERMARK_COLUMN), window_size, ["window", *by]
    ).drop("window")
