"""Read and write the tables that back the model dashboard."""

import logging
import operator
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendcast.functions.metrics import METRICS
from spendcast.operators import comparison, diagnostics, exploration
from spendcast.schemas import LABEL, MODEL_RUN_SCHEMA, SCORE_SCHEMA
from spendcast.session import run_concurrently
from spendcast.sources import folders
from spendcast.sources.incremental import AppendTable
from spendcast.sources.models import load_models
from spendcast.sources.reports import (
    COMPARISON_HEADER,
    read_results_csv,
    write_results_csv,
)
from spendcast.sources.tables import (
    read_validated_table,
    create_empty_df,
    read_table,
    write_table,
)

logger = logging.getLogger(__name__)

IMPORTANCE_SCHEMA = (
    "feature string, importance double, importance_rank int, model_type string"
)
RESIDUAL_SCHEMA = f"user_id string, {LABEL} double, prediction double, residual double, model_type string"
CHART_POINT_SCHEMA = (
    "model_type string, chart string, point_no int, user_id string, x double, y double"
)
EDA_REPORT_SCHEMA = "label string, n bigint, section string"


@dataclass(frozen=True)
class ReportReader:
    """Access to the training artifacts under ``root``. Missing reports read as empty DataFrames.

    The EDA report is read from ``eda_report``, which defaults to a directory under ``root``.
    """

    spark: SparkSession
    root: str
    eda_report: str | None = None

    @property
    def models_path(self) -> str:
        return f"{self.root}/models"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def results_path(self) -> str:
        return f"{self.root}/results"

    @property
    def comparison_path(self) -> str:
        return f"{self.root}/comparison"

    @property
    def importances_path(self) -> str:
        return f"{self.root}/importances"

    @property
    def residuals_path(self) -> str:
        return f"{self.root}/residuals"

    @property
    def charts_path(self) -> str:
        return f"{self.root}/charts"

    @property
    def eda_path(self) -> str:
        return self.eda_report or f"{self.root}/eda_report"

    @property
    def model_links(self) -> AppendTable:
        """The table that maps each run to the ``version`` its model was saved under."""
        return AppendTable(
            self.spark, f"{self.root}/model_links", MODEL_RUN_SCHEMA, "version"
        )

    def run_model(self, run_id: int) -> PipelineModel:
        """Load the model of a logged run, even if newer versions have been trained since."""
        link = self.model_links.read().filter(col("run_id") == run_id).first()
        if link is None:
            raise ValueError(f"There is no run {run_id} with a model under {self.root}")
        models = load_models(
            self.spark, self.models_path, [link.model_type], link.version
        )
        return models[link.model_type]

    def write_residuals(self, residuals: DataFrame) -> DataFrame:
        """Overwrite the residuals and their derived charts, and return the stored residuals."""
        stored_residuals = write_table(residuals, self.residuals_path, ["model_type"])

        def compute_chart(chart: str) -> DataFrame:
            return diagnostics.compute_chart_points(
                stored_residuals, chart, by=["model_type"]
            )

        charts = run_concurrently(
            self.spark, compute_chart, diagnostics.RESIDUAL_CHARTS
        )
        write_table(comparison.union_results(charts), self.charts_path)
        return stored_residuals

    def comparison(self) -> DataFrame:
        """Return one row of metrics per model. Logs a warning if no comparison exists yet."""
        return read_results_csv(self.spark, self.comparison_path)

    def comparison_chart(self) -> DataFrame:
        """Return one row per model and metric, for a grouped bar chart."""
        display_names = {metric: COMPARISON_HEADER[metric] for metric in METRICS}
        renamed_df = self.comparison().withColumnsRenamed(display_names)
        return comparison.unpivot_metrics(
            renamed_df, ["model_type"], display_names.values()
        )

    def model_types(self) -> DataFrame:
        """Return the model types listed in the comparison report."""
        return comparison.list_models(self.comparison())

    def importances(self, model_type: str | None = None) -> DataFrame:
        """Return the ranked feature importances for one model or all models."""
        return self._report(self.importances_path, IMPORTANCE_SCHEMA, model_type)

    def residuals(self, model_type: str | None = None) -> DataFrame:
        """Return the held-out predictions and residuals for one model or all models."""
        return self._report(self.residuals_path, RESIDUAL_SCHEMA, model_type)

    def residual_charts(self, model_type: str | None = None) -> DataFrame:
        """Return the stored chart points for one model or all models. Logs a warning if empty."""
        points = self._report(self.charts_path, CHART_POINT_SCHEMA, model_type)
        if points.isEmpty():
            logger.warning(
                "There are no charts of %s at %s", model_type or "any model", self.root
            )
        return points

    def eda_charts(self) -> DataFrame:
        """Return the hourly trend, event type shares and activity histogram from the EDA report."""
        if not folders.exists(self.spark, self.eda_path):
            logger.warning("There is no exploratory report at %s yet", self.eda_path)
            return exploration.build_report_charts(
                create_empty_df(self.spark, EDA_REPORT_SCHEMA)
            )
        return exploration.build_report_charts(
            read_table(self.spark, self.eda_path, EDA_REPORT_SCHEMA)
        )

    def _report(self, path: str, schema: str, model_type: str | None) -> DataFrame:
        if not folders.exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        # Spark reads an empty partition value back as null.
        report = read_table(self.spark, path, schema).fillna({"model_type": ""})
        return (
            report
            if model_type is None
            else comparison.get_model_detail(report, model_type)
        )


def export_comparison(
    spark: SparkSession,
    scores: str,
    runs: str,
    output: str,
    display_factor: float = comparison.DISPLAY_FACTOR,
) -> DataFrame:
    """Overwrite the comparison CSV with each model's latest metrics and return the stored rows."""
    latest_results = _get_latest_results(
        read_validated_table(spark, scores, SCORE_SCHEMA),
        read_validated_table(spark, runs, MODEL_RUN_SCHEMA),
    )
    write_results_csv(comparison.scale_errors(latest_results, display_factor), output)
    return read_results_csv(spark, output)


def refresh_dashboard(
    spark: SparkSession,
    scores: str,
    runs: str,
    output: str,
    display_factor: float = comparison.DISPLAY_FACTOR,
) -> ReportReader:
    """Rebuild the comparison, residuals and charts from each model's latest logged run."""
    reports = ReportReader(spark, output)
    scores_df = read_validated_table(spark, scores, SCORE_SCHEMA)
    latest_results = _get_latest_results(
        scores_df, read_validated_table(spark, runs, MODEL_RUN_SCHEMA)
    )
    results = write_table(
        comparison.scale_errors(latest_results, display_factor), reports.results_path
    )
    write_tasks = [
        lambda: reports.write_residuals(
            comparison.compute_run_residuals(scores_df, results)
        ),
        lambda: write_results_csv(results, reports.comparison_path),
    ]
    run_concurrently(spark, operator.call, write_tasks)
    return reports


def _get_latest_results(scores: DataFrame, runs: DataFrame) -> DataFrame:
    return comparison.get_latest_results(comparison.compute_run_results(scores, runs))
