"""Sketch-based approximations of expensive statistics, using bounded memory.

Sketches are built map-side, so distinct values are never shuffled. Table-wide sketches are merged
in two stages, because a large table produces too many partial sketches for one task to merge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from spendcast.functions.numbers import clamp
from spendcast.functions.utc import utc_date
from spendcast.operators.distributions import approx_quantiles
from spendcast.operators.exploration import compute_user_activity
from spendcast.schemas import EVENT_COLUMNS

# A HyperLogLog sketch has at most 2**14 registers, for a standard error of 0.8%. It starts in
# sparse mode and is practically exact up to about a thousand values.
HLL_LG_CONFIG_K = 14
SKETCHES_PER_MERGE = 512
ACTIVITY_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def approx_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct users, items, invoices and events in a single pass."""
    # xxhash64 skips nulls, so include each column's null flag in the event hash.
    event_hash = xxhash64(
        *EVENT_COLUMNS, *[col(name).isNull() for name in EVENT_COLUMNS]
    )
    hashes = {
        "users": _hash_for_sketch("user_id"),
        "items": _hash_for_sketch("item_id"),
        "invoices": _hash_for_sketch("invoice_id"),
        "events": event_hash,
    }
    merge_groups = events.withColumns(hashes).groupBy(_merge_group_id())
    partial_sketches = merge_groups.agg(
        *[count(measure).alias(f"{measure}_rows") for measure in hashes],
        *[_build_hll_sketch(measure).alias(measure) for measure in hashes],
    )
    measures = [
        struct(
            lit(measure).alias("measure"),
            coalesce(F.sum(f"{measure}_rows"), lit(0)).alias("counted_rows"),
            hll_sketch_estimate(hll_union_agg(measure)).alias("approx_distinct"),
        )
        for measure in hashes
    ]
    return partial_sketches.agg(array(*measures).alias("measures")).select(
        inline("measures")
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of users per date, with an exact count of their events."""
    valid_events = events.filter(
        col("event_ts").isNotNull() & col("user_id").isNotNull()
    )
    user_hashes = valid_events.select(
        utc_date("event_ts").alias("event_date"),
        _hash_for_sketch("user_id").alias("user"),
    )
    return (
        user_hashes.groupBy("event_date", _merge_group_id())
        .agg(count("*").alias("rows"), _build_hll_sketch("user").alias("part"))
        .groupBy("event_date")
        .agg(F.sum("rows").alias("event_count"), hll_union_agg("part").alias("users"))
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per month and overall by merging the daily sketches."""
    date = col("event_date")
    period_starts = {
        "day": date,
        "month": trunc(date, "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(date)).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .drop("start")
    )


def compute_activity_quantiles(
    events: DataFrame, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the number of events per user."""
    quantiles = approx_quantiles(
        compute_user_activity(events), "event_count", percentiles
    )
    return quantiles.withColumnsRenamed(
        {"count": "user_count", "value": "approx_activity"}
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "item_id"),
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each column's non-null rows.

    All such values are returned, none below ``min_share - error`` is, and counts are off by less
    than ``error`` times the row count. These frequent-items sketch bounds are deterministic, not
    probabilistic.
    """
    # This many counters keeps the sketch's error below half of the allowed error.
    num_counters = math.ceil(8 / error)
    max_items = math.ceil(1 / (min_share - error))
    unpivoted = events.unpivot([], list(columns), "key_column", "key_value")
    partial_sketch = expr(f"approx_top_k_accumulate(key_value, {num_counters})")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(part, {num_counters}), {max_items})"
    )
    return (
        unpivoted.filter(col("key_value").isNotNull())
        .groupBy("key_column", _merge_group_id())
        .agg(count("*").alias("rows"), partial_sketch.alias("part"))
        .groupBy("key_column")
        .agg(F.sum("rows").alias("total_rows"), top_items.alias("leaders"))
        .select("*", inline("leaders").alias("key_value", "approx_rows"))
        .filter(col("approx_rows") >= (min_share - error / 2) * col("total_rows"))
        .select("key_column", "key_value", "total_rows", "approx_rows")
    )


def estimate_customer_cardinalities(events: DataFrame) -> DataFrame:
    """Estimate distinct items and active days per customer, alongside the exact event count."""
    sketch_inputs = events.select(
        "user_id",
        _hash_for_sketch("item_id").alias("item"),
        unix_date(utc_date("event_ts")).alias("day"),
    )
    partial_sketches = sketch_inputs.groupBy("user_id", _merge_group_id()).agg(
        count("*").alias("rows"),
        _build_hll_sketch("item").alias("items"),
        _build_hll_sketch("day").alias("days"),
    )
    row_count = F.sum("rows")

    def estimate_distinct(column: str) -> Column:
        return clamp(hll_sketch_estimate(hll_union_agg(column)), 1, row_count)

    return partial_sketches.groupBy("user_id").agg(
        row_count.alias("total_interactions"),
        estimate_distinct("items").alias("approx_unique_items"),
        estimate_distinct("days").alias("approx_active_days"),
    )


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group")


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null strings before sketching, because the HLL sketch ignores empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))


def _build_hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)
