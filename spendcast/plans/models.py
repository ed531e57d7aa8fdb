"""Training data preparation, and fitting, explanation and validation of the regressors."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendcast.functions.numbers import is_finite
from spendcast.jobs import training
from spendcast.jobs.dashboard import ReportReader
from spendcast.jobs.end_to_end import run_everything
from spendcast.ml import samples, validation
from spendcast.ml.depth_search import search_depths
from spendcast.ml.explanation import feature_importances, gaussian_coefficients
from spendcast.ml.preprocessing import (
    RAW_VECTOR_COL,
    assemble_features,
    scale_feature_columns,
    fit_scaler,
)
from spendcast.ml.regressors import (
    GRADIENT_BOOSTED_TREES,
    RANDOM_FOREST,
    GAUSSIAN_GLM,
    LINEAR_REGRESSION,
    MODEL_TYPES,
    DECISION_TREE,
    regressors,
)
from spendcast.ml.training import fit_models, predict
from spendcast.operators.column_stats import summarize_columns, compute_correlations
from spendcast.schemas import FEATURE_COLUMNS, LABEL, TARGET
from spendcast.sources.models import load_models, save_models
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.shop import get_shop_table_path, read_shop_table
from spendcast.sources.tables import write_table


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five regressors, save models, runs and reports, and return holdout metrics."""
    customers_path = get_shop_table_path(data_dir, "training_customers")
    return training.train_and_compare(
        spark, customers_path, new_scratch_path(spark, "training")
    )


def csv_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports; return customer features and five predictions."""
    exports_path = get_shop_table_path(data_dir, "export_lines")
    return run_everything(spark, exports_path, new_scratch_path(spark, "shop"), "lines")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and non-finite counts and summary statistics for each feature and the label."""
    return summarize_columns(
        _read_customers(spark, data_dir), [*FEATURE_COLUMNS, LABEL]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return compute_correlations(
        _read_customers(spark, data_dir), [*FEATURE_COLUMNS, LABEL]
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid customer's seven features as an array, in model input order."""
    assembled_df = assemble_features(_read_customers(spark, data_dir))
    return assembled_df.select(
        "user_id", vector_to_array(col(RAW_VECTOR_COL)).alias(RAW_VECTOR_COL), LABEL
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 20% of customers held out as the test set."""
    return samples.with_test_flag(_read_customers(spark, data_dir)).select(
        "user_id", "is_test"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features with a scaler fitted on the training set and saved for new data."""
    features_df = _read_valid_customers(spark, data_dir).select(
        "user_id", "is_test", *FEATURE_COLUMNS
    )
    train_df = features_df.filter(~col("is_test"))
    if train_df.isEmpty():
        return features_df.withColumns({name: lit(0.0) for name in FEATURE_COLUMNS})
    scaler_model = fit_scaler(train_df)
    save_models(spark, {"scaling": scaler_model}, new_scratch_path(spark, "models"))
    return scale_feature_columns(scaler_model, features_df)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spending with least-squares linear regression."""
    return _fit_and_predict(spark, data_dir, LINEAR_REGRESSION)


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spending with a decision tree."""
    return _fit_and_predict(spark, data_dir, DECISION_TREE)


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spending with a random forest of 10 trees."""
    return _fit_and_predict(spark, data_dir, RANDOM_FOREST)


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spending with five gradient-boosted trees."""
    return _fit_and_predict(spark, data_dir, GRADIENT_BOOSTED_TREES)


def gaussian_glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian GLM and return its coefficients and their standard errors."""
    return gaussian_coefficients(_read_training_customers(spark, data_dir))


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tree models' feature importances, partitioned by model, and read them back."""
    report_reader = ReportReader(spark, new_scratch_path(spark, "reports"))
    importances_df = feature_importances(
        spark,
        trained_models(
            spark, data_dir, DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTED_TREES
        ),
    )
    write_table(importances_df, report_reader.importances_path, ["model_type"])
    return report_reader.importances().select(importances_df.columns)


def coefficient_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by coefficient magnitude in the two linear models."""
    return feature_importances(
        spark, trained_models(spark, data_dir, LINEAR_REGRESSION, GAUSSIAN_GLM)
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload all five models, then score customers, including unlabeled ones."""
    models_path = new_scratch_path(spark, "models")
    save_models(spark, trained_models(spark, data_dir), models_path)
    customers_df = _read_customers(spark, data_dir).withColumn(
        "has_label", is_finite(LABEL)
    )
    scored_df = training.with_predictions(
        customers_df, load_models(spark, models_path, MODEL_TYPES)
    )
    return scored_df.drop(*FEATURE_COLUMNS, LABEL)


def logged_run_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on five features and then on seven, and reproduce each run from its logged run ID."""
    customers_df = _read_customers(spark, data_dir)
    report_reader = ReportReader(spark, new_scratch_path(spark, "runs"))
    for feature_cols in (FEATURE_COLUMNS[:5], FEATURE_COLUMNS):
        training.fit_and_report(customers_df, report_reader, features=feature_cols)
    return training.reproduce_runs(customers_df, report_reader)


def dashboard_residual_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models and return their stored scatter, identity line, histogram and KDE data."""
    report_reader = ReportReader(spark, new_scratch_path(spark, "training"))
    training.fit_and_report(_read_customers(spark, data_dir), report_reader)
    return report_reader.residual_charts()


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test error over 20 boosting iterations to check whether five suffice."""
    return validation.evaluate_boosting_iterations(_read_customers(spark, data_dir))


def cross_validated_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation so the regressors' ranking doesn't depend on a single split."""
    return validation.cross_validate(_read_customers(spark, data_dir))


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate decision tree depths 1 to 8 and identify the one with the best validation error."""
    return search_depths(_read_customers(spark, data_dir))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spending in the last period with a model trained on the previous period."""
    events_path = get_shop_table_path(data_dir, "event_history")
    scores_df = training.backtest(
        spark, events_path, new_scratch_path(spark, "backtest")
    )
    return scores_df.withColumnRenamed(LABEL, TARGET)


def customer_spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spending with the best-performing model on the holdout set."""
    events_path = get_shop_table_path(data_dir, "event_history")
    return training.forecast(spark, events_path, new_scratch_path(spark, "forecast"))


def trained_models(
    spark: SparkSession, data_dir: str, *model_types: str
) -> dict[str, PipelineModel]:
    """Fit the given model types (all five by default) on the training set."""
    return fit_models(
        _read_training_customers(spark, data_dir), regressors(*model_types)
    )


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_table(spark, data_dir, "training_customers")


def _read_valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.with_test_flag(
        samples.filter_valid_rows(_read_customers(spark, data_dir))
    )


def _read_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_customers(spark, data_dir).filter(~col("is_test"))


def _fit_and_predict(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    model = trained_models(spark, data_dir, model_type)[model_type]
    scored_df = predict(model, _read_valid_customers(spark, data_dir))
    return scored_df.select("user_id", "is_test", LABEL, "prediction")
