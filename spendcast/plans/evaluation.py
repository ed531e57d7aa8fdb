"""Queries that evaluate previous training runs from their logged holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs import dashboard
from spendcast.jobs.training import log_scored_runs
from spendcast.ml.regressors import RANDOM_FOREST
from spendcast.operators import comparison, diagnostics
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.shop import get_shop_table_path, read_shop_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each run."""
    return diagnostics.compute_regression_metrics(_read_scores(spark, data_dir))


def model_residuals(
    spark: SparkSession, data_dir: str, model_type: str = RANDOM_FOREST
) -> DataFrame:
    """Return actual, predicted and residual values per holdout customer for one model's runs."""
    runs = comparison.get_model_detail(
        read_shop_table(spark, data_dir, "model_runs"), model_type
    )
    return comparison.compute_run_residuals(_read_scores(spark, data_dir), runs).drop(
        "model_type"
    )


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 5,000 points per run for the actual-vs-predicted chart and its identity line."""
    return diagnostics.sample_predictions(_read_scores(spark, data_dir))


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted values over all points of each run."""
    return diagnostics.compute_prediction_grid(_read_scores(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each run's residuals with 20 equal-width bins."""
    return diagnostics.compute_residual_histogram(_read_scores(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of each run's residuals."""
    return diagnostics.compute_residual_density(_read_scores(spark, data_dir))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's median residual and quantile bands."""
    return diagnostics.compute_residual_quantiles(_read_scores(spark, data_dir))


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted spending by prediction decile for each run."""
    return diagnostics.compute_prediction_deciles(_read_scores(spark, data_dir))


def comparison_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's latest error metrics to CSV and read them back."""
    output = new_scratch_path(spark, "comparison")
    return dashboard.export_comparison(
        spark, *_get_score_and_run_paths(data_dir), output
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return its comparison chart, one row per model and metric."""
    output = new_scratch_path(spark, "reports")
    reports = dashboard.refresh_dashboard(
        spark, *_get_score_and_run_paths(data_dir), output
    )
    return reports.comparison_chart()


def list_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models that have a stored report, for the dashboard's model selector."""
    reports = dashboard.ReportReader(spark, new_scratch_path(spark, "reports"))
    dashboard.export_comparison(
        spark, *_get_score_and_run_paths(data_dir), reports.comparison_path
    )
    return reports.model_types()


def experiment_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the run log, with three metrics for each run that has holdout scores."""
    return log_scored_runs(
        spark, *_get_score_and_run_paths(data_dir), new_scratch_path(spark, "run-log")
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_table(spark, data_dir, "holdout_scores")


def _get_score_and_run_paths(data_dir: str) -> tuple[str, str]:
    return get_shop_table_path(data_dir, "holdout_scores"), get_shop_table_path(
        data_dir, "model_runs"
    )
