"""Lookup joins and prefilters that avoid full shuffles and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
NUM_SALT_BUCKETS = 64
# Caps the Bloom filter at 2**20 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_ADDRESS_BITS = 20


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``df`` with a ``summary`` that has one row per join key.

    The summary's size is checked eagerly. A small summary is broadcast, so ``df`` is not shuffled.
    Otherwise the join is salted to spread skewed keys across tasks. If ``keys`` is empty, the
    summary must be a single row and is attached as a scalar subquery.
    """
    if not keys:
        summary_struct = summary.select(struct("*")).scalar()
        return df.withColumn("_summary", summary_struct).select(
            *df.columns, "_summary.*"
        )

    head = summary.limit(max_broadcast_rows + 1).toArrow()
    if head.num_rows <= max_broadcast_rows and head.nbytes <= MAX_BROADCAST_BYTES:
        local_summary = df.sparkSession.createDataFrame(head, summary.schema)
        return df.join(broadcast(local_summary), list(keys))

    salted_df = df.withColumn(
        "_salt", pmod(spark_partition_id(), lit(NUM_SALT_BUCKETS))
    )
    replicated_summary = summary.withColumn(
        "_salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
    )
    return salted_df.join(replicated_summary, [*keys, "_salt"]).drop("_salt")


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` may occur in ``lookup_df``, without shuffling ``df``.

    Uses a broadcast Bloom filter of bounded size, intended to run before an exact join or
    aggregation. There are no false negatives, and the false positive rate is about 0.1% for up to
    a million keys. Null keys compare as equal.
    """
    key_hash = xxhash64(*keys)

    def build_bit_mask(hash_index: int) -> Column:
        bit_offset = shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_offset)

    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_FILTER_ADDRESS_BITS)
    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(1))
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
