"""Jobs that train the five regressors, persist their artifacts and run batch inference."""

import logging
import operator
import secrets
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from spendcast.functions.metrics import METRICS
from spendcast.functions.numbers import all_finite
from spendcast.jobs.dashboard import ReportReader
from spendcast.ml.explanation import feature_importances
from spendcast.ml.forecasting import forecast_spending, out_of_time_scores
from spendcast.ml.regressors import MODEL_TYPES, regressors
from spendcast.ml.samples import train_test_split, filter_valid_rows
from spendcast.ml.training import fit_models, score_holdout, predict, predict_all_models
from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.comparison import (
    DISPLAY_FACTOR,
    unpivot_metrics,
    compute_run_results,
    scale_errors,
)
from spendcast.operators.diagnostics import compute_regression_metrics, residuals
from spendcast.operators.timeline import PAST_PCT
from spendcast.schemas import (
    CUSTOMER_SCHEMA,
    EVENT_SCHEMA,
    FEATURE_COLUMNS,
    LABEL,
    MODEL_RUN_SCHEMA,
    SCORE_SCHEMA,
)
from spendcast.session import run_concurrently
from spendcast.sources.models import load_models, save_models
from spendcast.sources.reports import (
    DEFAULT_EXPERIMENT,
    log_runs,
    read_run_log,
    write_results_csv,
)
from spendcast.sources.tables import read_validated_table, create_small_df, write_table

logger = logging.getLogger(__name__)

RUN_COLUMNS = ("run_id", "model_type", "started_at")


class TrainingResult(NamedTuple):
    """Fitted models keyed by model type, and one row of holdout metrics per model."""

    models: dict[str, PipelineModel]
    results: DataFrame


def train_and_compare(
    spark: SparkSession,
    customers: str,
    output: str,
    label: str = LABEL,
    display_factor: float = DISPLAY_FACTOR,
    experiment: str = DEFAULT_EXPERIMENT,
    fmt: str = "parquet",
) -> DataFrame:
    """Fit the five regressors on 80% of the customers and compare them on the holdout set.

    Writes the models, feature importances, test residuals, charts, run log and comparison CSV
    under ``output``, in the layout that ``ReportReader`` expects.
    """
    customers_df = read_validated_table(
        spark, customers, f"{CUSTOMER_SCHEMA}, `{label}` double", fmt
    )
    labelled_df = customers_df.withColumnRenamed(label, LABEL)
    return fit_and_report(
        labelled_df, ReportReader(spark, output), display_factor, experiment
    ).results


def fit_and_report(
    customers: DataFrame,
    reports: ReportReader,
    display_factor: float = DISPLAY_FACTOR,
    experiment: str = DEFAULT_EXPERIMENT,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> TrainingResult:
    """Fit and evaluate the regressors, and write the artifacts listed in ``train_and_compare``.

    A run is logged only after its model is saved and linked. A subset of ``features`` uses the
    same customers, so runs remain comparable.
    """
    spark = customers.sparkSession
    started_at = datetime.now(UTC)
    train_df, test_df = train_test_split(filter_valid_rows(customers))
    models = fit_models(train_df, regressors(), features)
    runs = [(secrets.randbits(63), model_type, started_at) for model_type in models]
    runs = create_small_df(spark, runs, MODEL_RUN_SCHEMA)

    def save_and_link_models() -> None:
        reports.model_links.write(runs, save_models(spark, models, reports.models_path))

    importances_df = feature_importances(spark, models)
    tasks = [
        partial(reports.write_residuals, residuals(score_holdout(models, test_df))),
        train_df.count,
        save_and_link_models,
        partial(write_table, importances_df, reports.importances_path, ["model_type"]),
    ]
    scores_df, train_count, *_ = run_concurrently(spark, operator.call, tasks)

    metrics_df = runs.join(
        compute_regression_metrics(scores_df, by=["model_type"]), "model_type", "left"
    ).select(
        *RUN_COLUMNS,
        lit(train_count).cast("bigint").alias("train_rows"),
        coalesce("scored_rows", lit(0)).alias("test_rows"),
        *METRICS,
    )
    results_df = write_table(
        scale_errors(metrics_df, display_factor), reports.results_path
    )
    tasks = [
        partial(
            log_runs,
            unpivot_metrics(results_df, RUN_COLUMNS),
            reports.runs_path,
            experiment,
        ),
        partial(write_results_csv, results_df, reports.comparison_path),
    ]
    run_concurrently(spark, operator.call, tasks)
    return TrainingResult(models, results_df.drop("run_id", "started_at"))


def with_predictions(
    customers: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Filter to customers with finite features and add one prediction column per model."""
    models_by_column = {
        model_type.lower(): model for model_type, model in models.items()
    }
    return predict_all_models(
        models_by_column, customers.filter(all_finite(FEATURE_COLUMNS))
    )


def score_customers(
    spark: SparkSession, customers: str, models: str, output: str, fmt: str = "parquet"
) -> DataFrame:
    """Score a customer feature table with the five saved models and overwrite ``output``."""
    customers_df = read_validated_table(spark, customers, CUSTOMER_SCHEMA, fmt)
    return write_table(
        with_predictions(customers_df, load_models(spark, models, MODEL_TYPES)), output
    )


def score_with_run(
    spark: SparkSession,
    customers: str,
    training: str,
    run_id: int,
    output: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Score customers with the model of a run logged under ``training`` and overwrite ``output``."""
    model = ReportReader(spark, training).run_model(run_id)
    return write_table(
        predict(model, read_validated_table(spark, customers, CUSTOMER_SCHEMA, fmt)),
        output,
    )


def reproduce_runs(
    customers: DataFrame, reports: ReportReader, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Rescore the holdout set with the model of every logged run.

    Each row includes the ``prediction``, the run's ``logged_rmse`` and its ``training_no``, the
    1-based sequence number of the training job within the directory.
    """
    spark, (_, test_df) = reports.spark, train_test_split(filter_valid_rows(customers))
    rmse_df = read_run_log(spark, reports.runs_path, experiment).filter(
        col("metric") == "rmse"
    )
    runs = rmse_df.join(
        reports.model_links.read().select("run_id", "version"), "run_id"
    ).collect()
    if not runs:
        raise ValueError(f"No run of {experiment} has a model under {reports.root}")
    models = run_concurrently(spark, reports.run_model, [run.run_id for run in runs])
    scored_df = predict_all_models(
        {f"run_{run.run_id}": model for run, model in zip(runs, models)}, test_df
    )
    run_structs = [
        struct(
            lit(run.version).alias("training_no"),
            lit(run.model_type).alias("model_type"),
            "user_id",
            lit(run.run_id).cast("bigint").alias("run_id"),
            LABEL,
            col(f"run_{run.run_id}").alias("prediction"),
            lit(run.metric_value).cast("double").alias("logged_rmse"),
        )
        for run in runs
    ]
    return scored_df.select(inline(array(*run_structs)))


def forecast(
    spark: SparkSession,
    events: str,
    output: str,
    past_pct: int = PAST_PCT,
    fmt: str = "parquet",
) -> DataFrame:
    """Forecast each customer's spending for the next period and overwrite ``output``."""
    events_df = drop_incomplete(read_validated_table(spark, events, EVENT_SCHEMA, fmt))
    return write_table(forecast_spending(events_df, past_pct), output)


def backtest(
    spark: SparkSession, events: str, output: str, fmt: str = "parquet"
) -> DataFrame:
    """Run out-of-time validation of the linear forecast and write ``scores`` and ``metrics``."""
    events_df = drop_incomplete(read_validated_table(spark, events, EVENT_SCHEMA, fmt))
    scores_df = write_table(out_of_time_scores(events_df), f"{output}/scores")
    metrics = write_table(
        compute_regression_metrics(scores_df, by=()), f"{output}/metrics"
    ).first()
    logger.info(
        "Backtest: rmse %s, mae %s, r2 %s", metrics.rmse, metrics.mae, metrics.r2
    )
    return scores_df


def log_scored_runs(
    spark: SparkSession,
    scores: str,
    runs: str,
    log: str,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Compute metrics from logged scores, append new runs to the run log and return the log."""
    results_df = compute_run_results(
        read_validated_table(spark, scores, SCORE_SCHEMA),
        read_validated_table(spark, runs, MODEL_RUN_SCHEMA),
    )
    log_runs(unpivot_metrics(results_df, RUN_COLUMNS), log, experiment)
    return read_run_log(spark, log, experiment)
