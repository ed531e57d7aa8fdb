"""Histograms, kernel density estimates and quantiles of a numeric column, without sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    when,
)

from spendcast.functions.numbers import bin_index
from spendcast.operators.lookups import join_summary

# Densities below this are reported as 0.
MIN_DENSITY = 1e-12
# A term this small is below the double-precision resolution of the smallest reported density.
_NEGLIGIBLE_DENSITY = MIN_DENSITY * 2.0**-53
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Count rows in equal-width bins between each group's minimum and maximum.

    Empty bins are included. A group with a constant value has only bin 0.
    """
    value = col(column)
    low = col("low")
    high = col("high")
    ranges = df.groupBy(*by).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    binned = join_summary(df, ranges, by).withColumn(
        "bin", bin_index(value, low, high, bins)
    )
    counts = array(*[count_if(col("bin") == index) for index in range(bins)])
    bin_no = col("bin_no")
    return (
        binned.groupBy(*by, low, high)
        .agg(counts.alias("counts"))
        .select(*by, low, high, posexplode("counts").alias("bin_no", "count"))
        .filter((high > low) | (bin_no == 0))
        .select(
            *by,
            bin_no,
            (low + bin_no * (high - low) / bins).alias("bin_low"),
            (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
            "count",
        )
    )


def compute_kde(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = 100
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid over each group's range.

    Each kernel is truncated to the grid points where its contribution is non-negligible, which
    loses no accuracy in double precision. Larger groups have narrower kernels, so each value
    expands to fewer points. A group with a constant value produces no rows.
    """
    value, low, high, bandwidth = (
        col(name) for name in (column, "low", "high", "bandwidth")
    )
    group_stats = df.groupBy(*by).agg(
        count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (stddev_samp(value) * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    kernel_peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    group_stats = group_stats.filter((high > low) & (bandwidth > 0)).withColumn(
        "reach",
        bandwidth * sqrt(2 * greatest(log(kernel_peak / _NEGLIGIBLE_DENSITY), lit(0))),
    )

    step = (high - low) / (points - 1)
    last_index = lit(points - 1)
    nearby_indices = sequence(
        greatest(floor((value - low - col("reach")) / step), lit(0)).cast("int"),
        least(ceil((value - low + col("reach")) / step), last_index).cast("int"),
    )
    # Expand the minimum value to the full grid so that points far from all values still get a row.
    grid_indices = when(value == low, sequence(lit(0), last_index)).otherwise(
        nearby_indices
    )
    grid_value = when(col("point_no") == last_index, high).otherwise(
        low + col("point_no") * step
    )
    distance = (grid_value - value) / bandwidth
    density = col("weight") / col("size") * kernel_peak
    return (
        join_summary(df.select(*by, value), group_stats, by)
        .filter(bandwidth.isNotNull())
        .withColumn("point_no", explode(grid_indices))
        .groupBy(*by, "size", low, high, bandwidth, "point_no")
        .agg(F.sum(exp(-0.5 * distance * distance)).alias("weight"))
        .select(
            *by,
            "point_no",
            grid_value.alias("at"),
            bandwidth,
            when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )


def approx_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's approximate percentiles and exact ``count`` in bounded memory."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy(*by).agg(
        count(column).alias("count"),
        percentile_approx(column, fractions, QUANTILE_ACCURACY).alias("values"),
    )
    return summary.select(
        *by, "count", posexplode("values").alias("index", "value")
    ).select(
        *by,
        get(lit(list(percentiles)), "index").alias("percentile_no"),
        "count",
        "value",
    )
