"""Training and scoring of assembler, scaler and regressor pipelines."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from spendcast.functions.numbers import all_finite
from spendcast.ml.preprocessing import (
    SCALED_VECTOR_COL,
    get_feature_names,
    find_independent_feature_indices,
    fit_scaler,
    with_scaled_vector,
)
from spendcast.ml.samples import NoTrainingRowsError, repartition_deterministically
from spendcast.operators.diagnostics import compute_regression_metrics
from spendcast.schemas import FEATURE_COLUMNS, LABEL
from spendcast.session import cached, run_concurrently
from spendcast.sources.scratch import checkpointed

INDEPENDENT_VECTOR_COL = "independent_features"


def fit_models(
    train_df: DataFrame,
    estimators: Mapping[str, Estimator],
    features: Sequence[str] = FEATURE_COLUMNS,
) -> dict[str, PipelineModel]:
    """Fit each estimator with a shared scaler. ``train_df`` must contain only valid rows.

    Tree models make many passes over their input, so it is checkpointed for them. This avoids
    repeating the scaling, truncates the lineage, and makes recovery from executor loss a re-read.
    """
    linear_flags = [_is_linear(estimator) for estimator in estimators.values()]
    input_df = train_df.select("user_id", *features, LABEL)
    # Fit the scaler on the repartitioned rows too. Its floating-point rounding depends on summation
    # order and determines which side of a tree split a value exactly at the threshold falls on.
    with cached(
        input_df if all(linear_flags) else repartition_deterministically(input_df)
    ) as cached_df:
        if cached_df.isEmpty():
            raise NoTrainingRowsError(
                "No training customer has usable features and a usable label"
            )
        scaler_pipeline = fit_scaler(cached_df, features)
        slicer = (
            _build_collinearity_slicer(scaler_pipeline, cached_df)
            if any(linear_flags)
            else None
        )
        scaled = scaler_pipeline.transform(cached_df).select(SCALED_VECTOR_COL, LABEL)
        with (
            nullcontext(scaled) if all(linear_flags) else checkpointed(scaled)
        ) as prepared_df:
            fit = partial(_fit_stages, prepared_df, slicer)
            fitted_stages = run_concurrently(
                train_df.sparkSession, fit, estimators.values()
            )
    pipelines = (
        PipelineModel([*scaler_pipeline.stages, *stages]) for stages in fitted_stages
    )
    return dict(zip(estimators, pipelines))


def fit_pipeline(
    train_df: DataFrame, estimator: Estimator, features: Sequence[str] = FEATURE_COLUMNS
) -> PipelineModel:
    """Fit a pipeline for a single estimator."""
    return fit_models(train_df, {estimator.uid: estimator}, features)[estimator.uid]


def predict_all_models(
    models: Mapping[str, PipelineModel], customers: DataFrame
) -> DataFrame:
    """Add a prediction column named after each model, in one pass over batch or streaming input.

    The prediction is null if any feature is null, NaN or infinite. Models that were fitted
    together reuse the same scaled vector.
    """
    scored, applied_scaler_uid = customers, None
    for name, model in models.items():
        _assembler, scaler, *slicers, regressor = model.stages
        if scaler.uid != applied_scaler_uid:
            scored = with_scaled_vector(model, scored.drop(SCALED_VECTOR_COL))
            applied_scaler_uid = scaler.uid
        for slicer in slicers:
            scored = slicer.transform(scored.drop(INDEPENDENT_VECTOR_COL))
        scored = regressor.transform(scored, {regressor.predictionCol: name})
        scored = scored.withColumn(
            name, when(all_finite(get_feature_names(model)), col(name))
        )
    return scored.drop(SCALED_VECTOR_COL, INDEPENDENT_VECTOR_COL)


def predict(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add a ``prediction`` column from a single model."""
    return predict_all_models({"prediction": model}, customers)


def score_holdout(models: Mapping[str, PipelineModel], test_df: DataFrame) -> DataFrame:
    """Return actual and predicted spending, with one row per model and test customer."""
    scored = predict_all_models(models, test_df)
    return scored.unpivot(["user_id", LABEL], list(models), "model_type", "prediction")


def compare_models(
    models: Mapping[str, PipelineModel], test_df: DataFrame
) -> DataFrame:
    """Compute each model's regression metrics on the same holdout set."""
    return compute_regression_metrics(score_holdout(models, test_df), by=["model_type"])


def _fit_stages(
    scaled: DataFrame, slicer: VectorSlicer | None, estimator: Estimator
) -> list[Transformer]:
    """Fit the estimator and return the pipeline stages that follow the scaler."""
    if slicer and _is_linear(estimator):
        param_overrides = {estimator.featuresCol: INDEPENDENT_VECTOR_COL}
        return [slicer, estimator.fit(slicer.transform(scaled), param_overrides)]
    return [estimator.fit(scaled)]


def _is_linear(estimator: Estimator) -> bool:
    return isinstance(estimator, LinearRegression | GeneralizedLinearRegression)


def _build_collinearity_slicer(
    scaler_pipeline: PipelineModel, train_df: DataFrame
) -> VectorSlicer | None:
    """Build a slicer that drops constant and collinear features for linear models.

    Such features make Spark fall back from its exact solver to an iterative one. Returns None if
    no features, or all of them, would be dropped.
    """
    indices = find_independent_feature_indices(scaler_pipeline, train_df)
    if len(indices) in (0, len(get_feature_names(scaler_pipeline))):
        return None
    return VectorSlicer(
        inputCol=SCALED_VECTOR_COL, outputCol=INDEPENDENT_VECTOR_COL, indices=indices
    )
