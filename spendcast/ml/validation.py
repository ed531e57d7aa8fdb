"""Model validation: k-fold cross-validation and per-iteration evaluation of boosted trees."""

import math
from collections.abc import Callable, Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor, lit

from spendcast.functions.numbers import hash_percentile
from spendcast.ml.moments import Moments, compute_label_moments
from spendcast.ml.preprocessing import with_scaled_vector
from spendcast.ml.regressors import gradient_boosting, regressors
from spendcast.ml.samples import (
    SEED,
    train_test_split,
    filter_valid_rows,
    with_test_flag,
)
from spendcast.ml.training import compare_models, fit_models, fit_pipeline
from spendcast.operators.comparison import union_results
from spendcast.session import run_concurrently
from spendcast.sources.tables import create_empty_df, create_small_df

# Kept low because each running fold holds a cached and a checkpointed copy of its training rows.
_FOLD_PARALLELISM = 2
FOLD_RESULT_SCHEMA = (
    "model_type string, fold_no int, test_rows bigint, baseline_rmse double, rmse double, "
    "mae double"
)


def cross_validate(
    customers: DataFrame,
    estimator_factory: Callable[[], Mapping[str, Estimator]] = regressors,
    num_folds: int = 5,
) -> DataFrame:
    """Compute each model's metrics per fold, fitting the scaler and model on the other folds.

    ``baseline_rmse`` is the RMSE of always predicting the mean label of the training folds.
    """
    fold_expr = floor(hash_percentile("user_id", SEED) * num_folds / 100).cast("int")
    valid_df = filter_valid_rows(customers).withColumn("fold_no", fold_expr)
    fold_moments = {
        fold: moments
        for (fold,), moments in compute_label_moments(valid_df, "fold_no").items()
    }

    def evaluate_fold(fold_no: int) -> DataFrame:
        is_test = col("fold_no") == fold_no
        test_moments = fold_moments[fold_no]
        models = fit_models(valid_df.filter(~is_test), estimator_factory())
        train_moments = sum(
            (fold_moments[fold] for fold in fold_moments if fold != fold_no), Moments()
        )
        baseline_rmse = math.sqrt(
            test_moments.squared_error(train_moments.mean) / test_moments.rows
        )
        return compare_models(models, valid_df.filter(is_test)).select(
            "model_type",
            lit(fold_no).alias("fold_no"),
            col("scored_rows").alias("test_rows"),
            lit(baseline_rmse).alias("baseline_rmse"),
            "rmse",
            "mae",
        )

    spark = customers.sparkSession
    results = run_concurrently(spark, evaluate_fold, fold_moments, _FOLD_PARALLELISM)
    return union_results([create_empty_df(spark, FOLD_RESULT_SCHEMA), *results])


def evaluate_boosting_iterations(
    customers: DataFrame, num_trees: int = 20
) -> DataFrame:
    """Compute training and test RMSE per boosting iteration, with one fit and one pass per split."""
    valid_df = filter_valid_rows(customers)
    is_test = col("is_test")
    split_sizes = (
        with_test_flag(valid_df).agg(count_if(~is_test), count_if(is_test)).first()
    )
    splits = train_test_split(valid_df)
    model = fit_pipeline(splits[0], gradient_boosting(num_trees))

    def compute_rmse_curve(split_df: DataFrame, row_count: int) -> list[float | None]:
        if row_count == 0:
            return [None] * num_trees
        mse_values = model.stages[-1].evaluateEachIteration(
            with_scaled_vector(model, split_df), "squared"
        )
        return [math.sqrt(mse) for mse in mse_values]

    curve = enumerate(zip(*map(compute_rmse_curve, splits, split_sizes)), start=1)
    return create_small_df(
        customers.sparkSession,
        [(round_no, *split_sizes, *rmse_pair) for round_no, rmse_pair in curve],
        "round_no int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double",
    )
