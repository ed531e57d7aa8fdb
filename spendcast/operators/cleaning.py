"""Cleaning of typed events: null filtering, line amounts and deduplication."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    expr,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from spendcast.functions.money import amount
from spendcast.functions.utc import utc_date
from spendcast.operators.lookups import bloom_prefilter
from spendcast.schemas import EVENT_COLUMNS, REQUIRED_COLUMNS

# Above this many dates, an IN filter prunes too little data to be worthwhile.
_MAX_LISTED_DATES = 1_000
# A hash table of this many full event rows takes about 250 MB.
_ROWS_PER_TASK = 1_000_000
# Silver is range-partitioned by these columns.
_SILVER_SORT_COLUMNS = ("event_ts", "user_id", "item_id", "invoice_id")
# A top-k sketch of this size detects every event that makes up at least 0.2% of the rows.
_HOT_KEY_SKETCH_SIZE = 3_000
# Events with fewer duplicates than this don't cause significant skew.
_MIN_HOT_KEY_DUPLICATES = 1_000
# This many rows without amount and date use as much sort memory as one silver row.
_MAX_ROWS_PER_EVENT = 1.15


def is_complete(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that all required columns are non-null. Empty strings count as present."""
    return reduce(operator.and_, (col(name).isNotNull() for name in required))


def drop_incomplete(
    events: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop events with a null required column. Unlike ``dropna``, this filter is pushed down."""
    return events.filter(is_complete(required))


def add_line_amount(events: DataFrame) -> DataFrame:
    """Add ``amount``, the exact product of quantity and unit price."""
    return events.withColumn("amount", amount())


def dedup_events(events: DataFrame, by_sorting: bool = False) -> DataFrame:
    """Deduplicate events on all nine columns, using null-safe equality and exact string matching.

    ``by_sorting`` avoids building a hash table when the task has to sort events by time anyway.
    """
    events = events.select(*EVENT_COLUMNS)
    if not by_sorting:
        return events.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*EVENT_COLUMNS).orderBy("event_ts")
    )
    return (
        events.withColumn("_copy_no", row_number)
        .filter(col("_copy_no") == 1)
        .drop("_copy_no")
    )


def deduplicate_hot_keys(events: DataFrame) -> DataFrame:
    """Remove only the duplicates that would overload a task in ``prepare_silver_for_write``.

    Deduplicates hot keys (retry storms), or all events if the overall duplicate rate is high. A
    first pass estimates both in bounded memory. The estimates only select candidate rows, which
    are then compared on all columns, so no distinct event is lost.
    """
    events = events.select(*EVENT_COLUMNS)
    key_hash = xxhash64(*_SILVER_SORT_COLUMNS)
    estimates = events.select(key_hash.alias("digest")).agg(
        F.count("*"),
        approx_count_distinct("digest", rsd=0.02),
        expr(f"approx_top_k(digest, {_HOT_KEY_SKETCH_SIZE}, {_HOT_KEY_SKETCH_SIZE})"),
    )
    row_count, distinct_count, top_keys = estimates.first()
    hot_keys = {
        key: count for key, count in top_keys if count >= _MIN_HOT_KEY_DUPLICATES
    }
    if row_count - sum(hot_keys.values()) > _MAX_ROWS_PER_EVENT * distinct_count:
        return dedup_events(events)
    if not hot_keys:
        return events
    is_hot_key = key_hash.isin(list(hot_keys))
    return events.filter(~is_hot_key).union(dedup_events(events.filter(is_hot_key)))


def find_new_events(loads: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return distinct events in ``loads`` but not in ``existing_events``, with ``first_load``.

    Uses an aggregation instead of an anti-join because it treats nulls as equal and combines
    duplicates before the shuffle.
    """
    incoming = loads.select(*EVENT_COLUMNS, "load_no")
    existing = existing_events.select(*EVENT_COLUMNS, lit(None).alias("load_no"))
    grouped = incoming.union(existing).groupBy(*EVENT_COLUMNS)
    aggregated = grouped.agg(
        F.min("load_no").alias("first_load"),
        bool_or(isnull("load_no")).alias("is_known"),
    )
    return aggregated.filter(~col("is_known")).drop("is_known")


def find_events_not_in_silver(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the distinct rows of a materialised ``events`` table that are not in ``silver``.

    Silver is pruned to the dates in ``events`` and Bloom-filtered, so that only candidate
    duplicates are shuffled.
    """
    dates = events.select(utc_date("event_ts")).distinct().take(_MAX_LISTED_DATES + 1)
    if len(dates) <= _MAX_LISTED_DATES:
        silver = silver.filter(col("event_date").isin([date for (date,) in dates]))
    candidates = bloom_prefilter(silver, events, EVENT_COLUMNS)
    return find_new_events(events.withColumn("load_no", lit(0)), candidates).drop(
        "first_load"
    )


def prepare_silver_for_write(events: DataFrame, drop_copies: bool = False) -> DataFrame:
    """Add ``amount`` and ``event_date``, range-partition by time and sort each partition.

    This enables file skipping for time and date filters. Skewed timestamps are split by customer
    and item. Duplicates land in the same partition, so ``drop_copies`` adds no shuffle or sort.
    """
    partitioned = events.select(*EVENT_COLUMNS).repartitionByRange(
        *_SILVER_SORT_COLUMNS
    )
    if drop_copies:
        partitioned = dedup_events(partitioned, by_sorting=True)
    enriched = add_line_amount(partitioned).withColumn(
        "event_date", utc_date("event_ts")
    )
    return enriched.sortWithinPartitions("event_ts")


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicated events with their count and the first and last load that contained them.

    A first pass counts 64-bit hashes to rule out unique events. The remaining candidates are
    compared on all columns, so hash collisions are never reported as duplicates.
    """
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(events.count() / _ROWS_PER_TASK))
    hashed = events.select(
        *EVENT_COLUMNS,
        xxhash64(*EVENT_COLUMNS).alias("_digest"),
        lit(1).alias("copies"),
        col("load_no").alias("first_load"),
        col("load_no").alias("last_load"),
    )
    is_duplicate = col("copies") > 1
    duplicate_hashes = _aggregate_by_key(
        hashed, ["_digest"], num_partitions, copies=F.sum
    ).filter(is_duplicate)
    candidates = bloom_prefilter(hashed, duplicate_hashes, ["_digest"])
    event_counts = _aggregate_by_key(
        candidates,
        EVENT_COLUMNS,
        num_partitions,
        copies=F.sum,
        first_load=F.min,
        last_load=F.max,
    )
    return event_counts.filter(is_duplicate)


def _aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate to one row per key, applying the given sum, min or max to each named column.

    A plain aggregation holds every key of an input split in one hash table, regardless of
    cardinality. This repartitions before aggregating, in two stages: first by key salted with the
    input partition id, so that a hot key doesn't land in one task, and then by key alone.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    rows = rows.select(*keys, *agg_funcs).withColumn("_split", spark_partition_id())
    for group_keys in ([*keys, "_split"], keys):
        rows = (
            rows.repartition(num_partitions, *group_keys)
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )
    return rows
