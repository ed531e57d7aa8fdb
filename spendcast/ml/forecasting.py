"""Backtesting and forecasting: train on one period and predict the next.

Periods are expressed as percentages of the events' time span. The training and scoring feature
windows have the same length, so that count features are comparable between them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spendcast.functions.utc import utc_date
from spendcast.ml.regressors import LINEAR_REGRESSION, linear_regression, regressors
from spendcast.ml.samples import train_test_split
from spendcast.ml.training import compare_models, fit_models, fit_pipeline, predict
from spendcast.operators.features import compute_customer_features, feature_table
from spendcast.operators.timeline import PAST_PCT, compute_time_span, split_by_time
from spendcast.schemas import FEATURE_COLUMNS, LABEL, TARGET
from spendcast.sources.scratch import workspace

BACKTEST_FEATURES = FEATURE_COLUMNS[:5]


def out_of_time_scores(events: DataFrame) -> DataFrame:
    """Backtest the linear model and return actual and predicted spending for an unseen period.

    The model is trained on features from 0-60% of the time span and labels from 60-80%. It is
    then evaluated on features from 20-80% and labels from 80-100%.
    """
    span = compute_time_span(events)
    event_ts = col("event_ts")
    train_df = feature_table(events.filter(event_ts < span.point(80)), span.point(60))
    test_df = feature_table(events.filter(event_ts >= span.point(20)), span.point(80))
    test_df = _select_labelled(test_df, BACKTEST_FEATURES)
    with workspace(events.sparkSession, "backtest") as scratch:
        train_df = scratch.store(
            _select_labelled(train_df, BACKTEST_FEATURES), "training"
        )
        if train_df.isEmpty():
            scored = test_df.withColumn("prediction", lit(None).cast("double"))
        else:
            scored = predict(
                fit_pipeline(train_df, linear_regression(), BACKTEST_FEATURES), test_df
            )
    return scored.select("user_id", LABEL, "prediction")


def forecast_spending(events: DataFrame, past_pct: int = PAST_PCT) -> DataFrame:
    """Forecast each customer's spending in the next period (100-120% of the span by default).

    All five regressors are trained on features up to ``past_pct`` and labels after it. The model
    with the lowest holdout RMSE is selected, falling back to linear regression if the holdout set
    is empty. Scoring uses the last ``past_pct`` percent of the span. Customers with no events in
    that window have ``is_active`` set to false and are scored on their older events.
    """
    span = compute_time_span(events)
    labelled = _select_labelled(feature_table(events, span.point(past_pct)))
    with workspace(events.sparkSession, "forecast") as scratch:
        train_df, test_df = train_test_split(scratch.store(labelled, "training"))
        models = fit_models(train_df, regressors())
        best = compare_models(models, test_df).orderBy("rmse", "model_type").first()
    model_type, holdout_rmse = (
        (best.model_type, best.rmse) if best else (LINEAR_REGRESSION, None)
    )

    as_of_ts = span.point(100)
    older_events, recent_events = split_by_time(events, span.point(100 - past_pct))
    active = compute_customer_features(recent_events, as_of_ts).withColumn(
        "is_active", lit(True)
    )
    inactive = compute_customer_features(older_events, as_of_ts).join(
        active, "user_id", "left_anti"
    )
    customers = active.union(inactive.withColumn("is_active", lit(False)))
    return predict(models[model_type], customers).select(
        "user_id",
        utc_date(as_of_ts).alias("as_of_date"),
        "is_active",
        col("prediction").alias("expected_spending"),
        lit(model_type).alias("model_type"),
        lit(holdout_rmse).cast("double").alias("holdout_rmse"),
    )


def _select_labelled(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    return df.select("user_id", *features, col(TARGET).alias(LABEL))
