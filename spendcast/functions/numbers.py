"""Numeric helpers: finiteness checks, binning and deterministic hash bucketing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    floor,
    greatest,
    least,
    lit,
    md5,
    substring,
    when,
)


def is_finite(column: str) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    return all_finite([column])


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where all ``columns`` are non-null and finite."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    predicates = (
        f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('inf')"
        for name in columns
    )
    return expr(" AND ".join(predicates))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based index of ``value`` among equal-width bins from ``low`` to ``high``.

    ``high`` itself and out-of-range values are assigned to the nearest bin. A zero-width range
    maps every value to bin 0.
    """
    raw_index = floor(num_bins * (value - low) / (high - low))
    clamped_index = least(greatest(raw_index, lit(0)), lit(num_bins - 1))
    return when(high > low, clamped_index).otherwise(0).cast("int")


def hash_percentile(key: str, seed: int) -> Column:
    """Return a deterministic hash bucket from 0 to 99 for the key and seed.

    The bucket is the first eight hex digits of MD5(``"<seed>:<key>"``) modulo 100, so it is
    independent of row order and can be reproduced outside Spark.
    """
    digest = md5(concat_ws(":", lit(str(seed)), col(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")
