"""Feature vector assembly and standardisation using training set statistics."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spendcast.functions.numbers import all_finite
from spendcast.schemas import FEATURE_COLUMNS

RAW_VECTOR_COL = "raw_features"
SCALED_VECTOR_COL = "features"
# Features are collinear if their Gram matrix's min/max eigenvalue ratio is at or below this.
COLLINEARITY_TOLERANCE = 1e-12


def assemble_features(
    customers: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Drop customers with null or non-finite features and add the unscaled feature vector."""
    return _build_assembler(features).transform(customers.filter(all_finite(features)))


def fit_scaler(
    train_df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> PipelineModel:
    """Fit a pipeline that centres each feature and divides it by its sample standard deviation.

    A feature with zero variance in the training set is always scaled to 0.
    """
    scaler = StandardScaler(
        inputCol=RAW_VECTOR_COL, outputCol=SCALED_VECTOR_COL, withMean=True
    )
    return Pipeline(stages=[_build_assembler(features), scaler]).fit(train_df)


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return a fitted pipeline's input columns in feature vector order."""
    return model.stages[0].getInputCols()


def with_scaled_vector(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Apply a pipeline's assembler and scaler. Null features become NaN instead of raising."""
    assembler, scaler = model.stages[:2]
    assembled = assembler.transform(customers, {assembler.handleInvalid: "keep"})
    return scaler.transform(assembled).drop(RAW_VECTOR_COL)


def scale_feature_columns(
    scaler_pipeline: PipelineModel, customers: DataFrame
) -> DataFrame:
    """Replace each feature column with its standardised value, without building vectors."""
    scaler = scaler_pipeline.stages[1]
    means = scaler.mean.toArray().tolist()
    stddevs = scaler.std.toArray().tolist()
    feature_stats = zip(get_feature_names(scaler_pipeline), means, stddevs)
    return customers.withColumns(
        {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, mean, std in feature_stats
        }
    )


def find_independent_feature_indices(
    scaler_pipeline: PipelineModel, train_df: DataFrame
) -> list[int]:
    """Return the indices of features that are neither constant nor collinear with earlier ones."""
    names = get_feature_names(scaler_pipeline)
    num_features = len(names)
    tril_indices = np.tril_indices(len(names))
    sum_exprs = (
        f"sum(`{names[row]}` * `{names[column]}`)" for row, column in zip(*tril_indices)
    )
    gram_matrix = np.zeros((num_features, num_features))
    gram_matrix[tril_indices] = (
        scale_feature_columns(scaler_pipeline, train_df).selectExpr(*sum_exprs).first()
    )

    independent_indices: list[int] = []
    for index in range(num_features):
        candidates = [*independent_indices, index]
        eigenvalues = np.linalg.eigvalsh(
            gram_matrix[np.ix_(candidates, candidates)], UPLO="L"
        )
        if eigenvalues[0] > COLLINEARITY_TOLERANCE * eigenvalues[-1]:
            independent_indices = candidates
    return independent_indices


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=RAW_VECTOR_COL)
