"""Report tables for comparing runs and models."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from spendcast.functions.metrics import METRICS
from spendcast.operators.diagnostics import (
    RUN_KEYS,
    compute_regression_metrics,
    residuals,
)
from spendcast.operators.lookups import join_summary
from spendcast.schemas import LABEL

# Multiplier that converts RMSE and MAE to ``real_rmse`` and ``real_mae`` in the comparison export.
DISPLAY_FACTOR = 35.5


def compute_run_results(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute metrics for each of ``runs`` that has valid scores, aggregating before the join."""
    return runs.join(compute_regression_metrics(scores), "run_id")


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return each model's latest run by ``started_at``, breaking ties by highest ``run_id``."""
    latest = max_by(struct(*results.columns), struct("started_at", "run_id"))
    return results.groupBy("model_type").agg(latest.alias("latest")).select("latest.*")


def compute_run_residuals(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the actual value, prediction and residual for each customer scored in ``runs``."""
    joined = join_summary(
        residuals(scores), runs.select(*RUN_KEYS, "model_type", "started_at"), RUN_KEYS
    )
    return joined.select(
        "model_type", "run_id", "user_id", "started_at", LABEL, "prediction", "residual"
    )


def scale_errors(results: DataFrame, factor: float) -> DataFrame:
    """Add ``real_rmse`` and ``real_mae``, which are just RMSE and MAE rescaled for display."""
    return results.withColumns(
        {"real_rmse": col("rmse") * factor, "real_mae": col("mae") * factor}
    )


def unpivot_metrics(
    results: DataFrame, keys: Iterable[str], metrics: Iterable[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per result and metric, keeping null metric values."""
    return results.unpivot(list(keys), list(metrics), "metric", "metric_value")


def rank_importances(importances: DataFrame) -> DataFrame:
    """Rank each model's features by descending importance, breaking ties by name."""
    window = Window.partitionBy("model_type").orderBy(desc("importance"), "feature")
    return importances.withColumn("importance_rank", row_number().over(window))


def list_models(report: DataFrame) -> DataFrame:
    """Return the distinct model types in a report."""
    return report.select("model_type").distinct()


def get_model_detail(report: DataFrame, model_type: str) -> DataFrame:
    """Filter a report to one model type. The result is empty if the model type is unknown."""
    return report.filter(col("model_type") == model_type)


def union_results(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union result DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
