"""The silver table of cleaned events, deduplicated across backfills and streaming writes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendcast.operators.cleaning import (
    prepare_silver_for_write,
    dedup_events,
    find_events_not_in_silver,
    deduplicate_hot_keys,
)
from spendcast.schemas import EVENT_COLUMNS, SILVER_TABLE_SCHEMA
from spendcast.sources.incremental import BATCH_ID, AppendTable
from spendcast.sources.scratch import workspace


def is_backfilled() -> Column:
    """Return a predicate that matches silver rows written by a backfill."""
    return col(BATCH_ID) < 0


@dataclass(frozen=True)
class SilverTable(AppendTable):
    """An append-only table that deduplicates events on write and sorts its files by event time.

    Streaming batch IDs count up from 0 and backfill batch IDs count down from -1, so the two can
    interleave without collisions. With ``stream_deduplicates``, the stream's state store already
    drops events it has emitted, so its batches are checked only against backfilled events.
    """

    schema: str = SILVER_TABLE_SCHEMA
    stream_deduplicates: bool = False

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the new events in ``df`` as one batch, unless the batch is already committed."""
        existing_batch_ids = self.batch_ids()
        if batch_id in existing_batch_ids:
            return
        if not existing_batch_ids and batch_id < 0:
            # Rescanning materialized events is cheaper than shuffling them a second time.
            super().write(
                prepare_silver_for_write(deduplicate_hot_keys(df), drop_copies=True),
                batch_id,
            )
            return
        has_dedup_state = self.stream_deduplicates and batch_id >= 0
        if not existing_batch_ids and not has_dedup_state:
            super().write(prepare_silver_for_write(dedup_events(df)), batch_id)
            return
        with workspace(self.spark, "silver-batch") as scratch:
            # Materialize the batch: it is read repeatedly, but stream state must advance only once.
            events_df = scratch.store(df.select(*EVENT_COLUMNS), "arrivals")
            if not has_dedup_state:
                # Sorting scans its input twice, which would otherwise repeat the duplicate check.
                events_df = scratch.store(
                    find_events_not_in_silver(events_df, self.read()), "new"
                )
            elif min(existing_batch_ids, default=0) < 0:
                events_df = find_events_not_in_silver(
                    events_df, self.read().filter(is_backfilled())
                )
            super().write(
                prepare_silver_for_write(events_df, drop_copies=not has_dedup_state),
                batch_id,
            )

    def backfill(self, events_df: DataFrame) -> None:
        """Idempotently append complete events from outside the stream, regardless of their age.

        ``events_df`` is scanned several times, so materialize it first if it is costly to compute.
        """
        self.check_location()
        self.write(events_df, min([0, *self.batch_ids()]) - 1)
