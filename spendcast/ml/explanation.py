"""Model explainability: feature importances and linear coefficients."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spendcast.ml.preprocessing import get_feature_names
from spendcast.ml.regressors import generalized_linear
from spendcast.ml.training import fit_pipeline
from spendcast.operators.comparison import rank_importances
from spendcast.schemas import FEATURE_COLUMNS
from spendcast.sources.tables import create_small_df


def feature_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return ranked feature importances for each tree or linear model; other models are skipped.

    Tree importances are each feature's share of the variance reduction and sum to 1. Linear
    importances are absolute standardised coefficients, so the two are not comparable.
    """
    rows = [
        (model_type, feature, float(importance))
        for model_type, model in models.items()
        for feature, importance in _extract_importances(model).items()
    ]
    schema = "model_type string, feature string, importance double"
    return rank_importances(create_small_df(spark, rows, schema))


def gaussian_coefficients(
    train_df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Fit the Gaussian GLM and return its standardised coefficients and their standard errors.

    All values are null if there are too few rows, or if a feature is constant or collinear.
    """
    terms = [*features, "intercept"]
    coefficients = std_errors = [None] * len(terms)
    if len(train_df.head(len(terms) + 1)) > len(terms):
        model = fit_pipeline(train_df, generalized_linear(), features)
        _assembler, scaler, *slicers, regressor = model.stages
        if not slicers and scaler.std.toArray().all():
            coefficients = [
                *regressor.coefficients.toArray().tolist(),
                regressor.intercept,
            ]
            std_errors = regressor.summary.coefficientStandardErrors
    schema = "term string, coefficient double, std_error double"
    return create_small_df(
        train_df.sparkSession, list(zip(terms, coefficients, std_errors)), schema
    )


def _extract_importances(model: PipelineModel) -> dict[str, float]:
    names = get_feature_names(model)
    _assembler, _scaler, *slicers, regressor = model.stages
    if hasattr(regressor, "featureImportances"):
        return dict(zip(names, regressor.featureImportances.toArray()))
    if not hasattr(regressor, "coefficients"):
        return {}
    selected_names = (
        [names[index] for index in slicers[0].getIndices()] if slicers else names
    )
    return dict.fromkeys(names, 0.0) | dict(
        zip(selected_names, abs(regressor.coefficients.toArray()))
    )
