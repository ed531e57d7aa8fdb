"""Exact ranks, running totals and samples over groups too large for one window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from spendcast.operators.lookups import join_summary
from spendcast.sources.scratch import materialize


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Range partitioning splits groups into similarly sized partitions, even when many rows tie on
    the leading sort column. A row's position is its index within its partition plus the group's
    row count in preceding partitions. ``order_by`` must leave no ties within a group. The result
    reads the sorted rows persisted by ``materialize_fn``.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    index_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are resampled on every evaluation, so materialize to keep both reads consistent.
    indexed_df = materialize_fn(sorted_df.withColumns(index_cols), "ranked-slices")

    partition_sizes = indexed_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = partition_sizes.select(
        *group_cols,
        "_slice",
        (rows_before - col("_first_place")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return join_summary(indexed_df, offsets, [*group_cols, "_slice"]).select(
        *df.columns, (col("_place") + col("_shift")).alias("position"), "group_size"
    )


def with_preceding_aggregate(
    df: DataFrame, time_col: str, value_col: str, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Add ``earlier``, the sum, min or max of ``value_col`` over rows with a strictly earlier time.

    Range partitioning on time yields similarly sized partitions, so traffic bursts do not cause
    skew. Partitions are scanned in parallel, each seeded with a carry-in row that aggregates all
    preceding partitions, so only one row per partition is sorted globally.
    """
    repartitioned_df = df.filter(col(time_col).isNotNull()).repartitionByRange(time_col)
    partitioned_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id()), "time-slices"
    )
    partition_totals = partitioned_df.groupBy("_slice").agg(
        agg_fn(value_col).alias(value_col)
    )
    preceding_partitions = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in_df = partition_totals.select(
        "_slice", agg_fn(value_col).over(preceding_partitions).alias(value_col)
    )
    # Carry-in rows have a null timestamp, so use a sentinel that sorts them before all data rows.
    sort_key = coalesce(unix_micros(time_col), lit(-(2**62)))
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(sort_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumn("earlier", agg_fn(value_col).over(preceding_rows))
        .filter(col(time_col).isNotNull())
        .drop("_slice")
    )


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, taking those with the lowest ``key_col`` hash.

    The sample is independent of other columns and of row order. Hashes are first counted by bit
    length to find the exact maximum length in each group's sample. Only rows within that limit,
    at most about twice ``sample_size`` per group, are shuffled and sorted.
    """
    key_hash = shiftrightunsigned(xxhash64(key_col), 1)
    hashed_df = df.withColumn("_bits", ceil(log2(key_hash + 1.0)))

    bit_length_counts = hashed_df.groupBy(*group_cols, "_bits").count()
    shorter_hash_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_bits")
    ) - col("count")
    thresholds = (
        bit_length_counts.withColumn("shorter", shorter_hash_count)
        .filter(col("shorter") < sample_size)
        .groupBy(*group_cols)
        .agg(F.max("_bits").alias("_max_bits"))
    )
    return (
        join_summary(hashed_df, thresholds, group_cols)
        .filter(col("_bits") <= col("_max_bits"))
        .withColumn(
            "_rank",
            row_number().over(
                Window.partitionBy(*group_cols).orderBy(key_hash, key_col)
            ),
        )
        .filter(col("_rank") <= sample_size)
        .select(df.columns)
    )
