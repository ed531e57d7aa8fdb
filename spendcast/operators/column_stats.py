"""Summary statistics and correlations for profiling numeric columns before training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from spendcast.functions.numbers import all_finite, clamp, is_finite
from spendcast.operators.lookups import join_summary


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null and non-finite values and summarise the rest, in one pass."""

    def build_summary(name: str) -> Column:
        finite_value = when(is_finite(name), col(name).cast("double"))
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_count"),
            (count(name) - count(finite_value)).alias("nonfinite_count"),
            count(finite_value).alias("usable_count"),
            count_if(finite_value == 0).alias("zero_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
        )

    summaries = df.agg(array(*map(build_summary, columns)).alias("summaries"))
    return summaries.select(inline("summaries"))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the rows in which all ``columns`` are finite.

    The correlation is null for a constant column. Values are mean-centred in a first pass to
    avoid losing precision on columns with a large offset and a small variance.
    """
    valid_df = df.filter(all_finite(columns)).select(*columns)
    means = valid_df.agg(
        *[
            when(F.max(name) > F.min(name), avg(name)).alias(f"mean_{name}")
            for name in columns
        ]
    )
    centred = join_summary(valid_df, means, keys=()).select(
        [(col(name) - col(f"mean_{name}")).alias(name) for name in columns]
    )
    pairs_sql = ", ".join(
        f"struct('{a}', '{b}', sum(`{a}` * `{b}`), sum(`{a}` * `{a}`), sum(`{b}` * `{b}`))"
        for a, b in combinations(columns, 2)
    )
    sums = centred.selectExpr(f"array({pairs_sql}) AS pairs").select(
        inline("pairs").alias("column_a", "column_b", "ab", "aa", "bb")
    )
    correlation = clamp(try_divide("ab", sqrt("aa") * sqrt("bb")), -1.0, 1.0)
    return sums.select("column_a", "column_b", correlation.alias("correlation"))
