"""Regression metrics and residual diagnostics.

Functions take scores (rows with ``target_revenue`` and ``prediction``) and group them by run
unless ``by`` is given. Rows in which either value is null, NaN or infinite are excluded. The data
may be heavily skewed towards one run, so no step shuffles a whole run into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
)

from spendcast.functions import metrics
from spendcast.functions.numbers import all_finite, bin_index, clamp
from spendcast.operators.distributions import (
    approx_quantiles,
    compute_kde,
    compute_histogram,
)
from spendcast.operators.lookups import join_summary
from spendcast.operators.ordering import sample_per_group, with_group_position
from spendcast.schemas import LABEL

RUN_KEYS = ("run_id",)
SCATTER_POINTS = 5000
RESIDUAL_CHARTS = ("scatter", "diagonal", "histogram", "density")
RESIDUAL_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are both non-null and finite."""
    return scores.filter(all_finite([LABEL, "prediction"]))


def residuals(scores: DataFrame) -> DataFrame:
    """Add ``residual`` (actual minus predicted) to the valid scores."""
    return filter_valid_scores(scores).withColumn("residual", metrics.residual())


def compute_regression_metrics(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute RMSE, MAE and R squared for each group in one pass."""
    grouped = filter_valid_scores(scores).groupBy(*by)
    return grouped.agg(
        count("*").alias("scored_rows"),
        metrics.rmse().alias("rmse"),
        metrics.mae().alias("mae"),
        metrics.r2().alias("r2"),
    )


def compute_identity_line(scores: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Return the endpoints of the y = x line: each group's minimum and maximum actual value."""
    grouped = filter_valid_scores(scores).groupBy(*by)
    return grouped.agg(F.min(LABEL).alias("line_low"), F.max(LABEL).alias("line_high"))


def sample_predictions(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS, sample_size: int = SCATTER_POINTS
) -> DataFrame:
    """Return a deterministic scatter plot sample, joined with the full group's identity line."""
    sample = sample_per_group(filter_valid_scores(scores), by, "user_id", sample_size)
    return sample.join(compute_identity_line(scores, by), list(by))


def compute_prediction_grid(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS, bins: int = 20
) -> DataFrame:
    """Compute a square 2D histogram of actual against predicted spending over all customers."""
    low, high = col("line_low"), col("line_high")
    return (
        join_summary(filter_valid_scores(scores), compute_identity_line(scores, by), by)
        .groupBy(
            *by,
            bin_index(col(LABEL), low, high, bins).alias("actual_bin"),
            bin_index(col("prediction"), low, high, bins).alias("predicted_bin"),
            low,
            high,
        )
        .agg(count("*").alias("point_count"))
        .select(*by, "actual_bin", "predicted_bin", "point_count", low, high)
    )


def compute_residual_histogram(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS, bins: int = 20
) -> DataFrame:
    """Count residuals in equal-width bins."""
    counts = compute_histogram(residuals(scores), "residual", by, bins)
    return counts.withColumnRenamed("count", "residual_count")


def compute_residual_density(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS, points: int = 100
) -> DataFrame:
    """Compute a unit-area kernel density estimate of the residuals to overlay on the histogram."""
    kde = compute_kde(residuals(scores), "residual", by, points)
    return kde.withColumnRenamed("at", "residual_at")


def compute_chart_points(
    scores: DataFrame, chart: str, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return up to a few thousand numbered (x, y) points per group for one of ``RESIDUAL_CHARTS``.

    ``scatter``: actual against predicted for a sample of customers, numbered by ``user_id``.
    ``diagonal``: identity line endpoints. ``histogram``: bin midpoints and counts.
    ``density``: the kernel density estimate.
    """

    def select_points(
        df: DataFrame, point_no: Column | str, x: Column | str, y: str
    ) -> DataFrame:
        user_id = "user_id" if chart == "scatter" else lit(None).cast("string")
        selected = df.select(
            *by, lit(chart), point_no, user_id, x, col(y).cast("double")
        )
        return selected.toDF(*by, "chart", "point_no", "user_id", "x", "y")

    if chart == "scatter":
        sample = sample_per_group(
            filter_valid_scores(scores), by, "user_id", SCATTER_POINTS
        )
        point_no = row_number().over(Window.partitionBy(*by).orderBy("user_id")) - 1
        return select_points(sample, point_no, LABEL, "prediction")
    if chart == "diagonal":
        endpoints = posexplode(array("line_low", "line_high")).alias("point_no", "end")
        return select_points(
            compute_identity_line(scores, by).select(*by, endpoints),
            "point_no",
            "end",
            "end",
        )
    if chart == "histogram":
        midpoint = (col("bin_low") + col("bin_high")) / 2
        return select_points(
            compute_residual_histogram(scores, by), "bin_no", midpoint, "residual_count"
        )
    if chart == "density":
        return select_points(
            compute_residual_density(scores, by), "point_no", "residual_at", "density"
        )
    raise ValueError(f"A chart is one of {RESIDUAL_CHARTS}, not {chart!r}")


def compute_residual_quantiles(
    scores: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    percentiles: Sequence[int] = RESIDUAL_PERCENTILES,
) -> DataFrame:
    """Compute approximate residual percentiles, by default the median and error bands around it."""
    quantiles = approx_quantiles(residuals(scores), "residual", percentiles, by)
    return quantiles.withColumnsRenamed(
        {"count": "scored_rows", "value": "approx_residual"}
    )


def compute_prediction_deciles(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute mean predicted and actual spending per prediction decile; decile 1 is the highest."""
    valid_df = filter_valid_scores(scores).select(*by, "user_id", LABEL, "prediction")
    ranked = with_group_position(valid_df, by, [desc("prediction"), asc("user_id")])
    decile = (expr("10 * position div group_size") + 1).cast("int")
    # Clamp so that rounding can't push the mean of tied predictions above the previous decile's.
    mean_prediction = clamp(avg("prediction"), F.min("prediction"), F.max("prediction"))
    return ranked.groupBy(*by, decile.alias("decile")).agg(
        count("*").alias("customer_count"),
        mean_prediction.alias("mean_prediction"),
        avg(LABEL).alias("mean_actual"),
    )
