"""Readers and writers for training reports: the model comparison CSV and experiment run log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendcast.sources import folders
from spendcast.sources.incremental import AppendTable
from spendcast.sources.tables import create_empty_df, new_version, get_version_path

logger = logging.getLogger(__name__)

# Maps each column name to its header in the comparison CSV.
COMPARISON_HEADER = {
    "model_type": "Model",
    "rmse": "RMSE",
    "mae": "MAE",
    "r2": "R2",
    "real_rmse": "Real_RMSE",
    "real_mae": "Real_MAE",
}
COMPARISON_SCHEMA = "model_type string, rmse double, mae double, r2 double, real_rmse double, real_mae double"
RUN_LOG_SCHEMA = "run_id bigint, metric string, model_type string, started_at timestamp, metric_value double"
DEFAULT_EXPERIMENT = "spending_forecast"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_results_csv(results: DataFrame, path: str) -> None:
    """Replace the comparison with a single CSV file. One partition suffices for a row per model."""
    report_df = results.select(
        [col(name).alias(header) for name, header in COMPARISON_HEADER.items()]
    )
    with new_version(results.sparkSession, path) as staging_path:
        report_df.repartition(1).sortWithinPartitions("Model").write.options(
            **_CSV_OPTIONS
        ).csv(staging_path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest comparison, or warn and return an empty DataFrame if none exists yet."""
    version_path = get_version_path(spark, path)
    if not folders.exists(spark, version_path):
        logger.warning("There is no model comparison at %s yet", path)
        return create_empty_df(spark, COMPARISON_SCHEMA)
    results_df = (
        spark.read.schema(COMPARISON_SCHEMA).options(**_CSV_OPTIONS).csv(version_path)
    )
    return results_df.fillna({"model_type": ""})


def log_runs(
    metrics: DataFrame, root: str, experiment: str = DEFAULT_EXPERIMENT
) -> None:
    """Append metrics to the experiment's run log, skipping runs that are already logged."""
    run_log = _get_run_log_table(metrics.sparkSession, root, experiment)
    new_metrics_df = metrics.join(run_log.read(), "run_id", "left_anti")
    next_batch_id = max(run_log.batch_ids(), default=0) + 1
    run_log.write_each(
        new_metrics_df.withColumn(run_log.batch_column, lit(next_batch_id))
    )


def read_run_log(
    spark: SparkSession, root: str, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Read the experiment's run log, with one row per run and metric."""
    run_log = _get_run_log_table(spark, root, experiment)
    return run_log.read().drop(run_log.batch_column)


def _get_run_log_table(spark: SparkSession, root: str, experiment: str) -> AppendTable:
    return AppendTable(spark, f"{root}/{experiment}", RUN_LOG_SCHEMA)
