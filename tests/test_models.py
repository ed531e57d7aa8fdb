"""Tests for the regressors: linear models against NumPy, trees by structure and holdout accuracy."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from spendcast.jobs.dashboard import ReportReader
from spendcast.jobs.streams import score_stream
from spendcast.jobs.training import backtest, score_customers, train_and_compare
from spendcast.ml import regressors as kinds
from spendcast.ml.depth_search import search_depths, with_split_role
from spendcast.ml.explanation import feature_importances, gaussian_coefficients
from spendcast.ml.forecasting import forecast_spending
from spendcast.ml.preprocessing import scale_feature_columns, fit_scaler
from spendcast.ml.samples import (
    NoTrainingRowsError,
    train_test_split,
    filter_valid_rows,
)
from spendcast.ml.training import (
    compare_models,
    fit_models,
    fit_pipeline,
    predict,
    predict_all_models,
)
from spendcast.plans import models, models_sql, shared_sql, streams
from spendcast.schemas import (
    EVENT_SCHEMA,
    FEATURE_COLUMNS,
    LABEL,
    LABELLED_CUSTOMER_SCHEMA,
)
from spendcast.sources.models import load_models, save_models
from spendcast.sources.reports import read_run_log
from spendcast.sources.shop import get_shop_table_path, read_shop_table
from spendcast.sources.tables import read_table
from tests.building import (
    make_customers,
    append_parquet_file,
    make_event,
    make_dataframe,
    write_parquet_file,
)
from tests.comparing import (
    index_by_user,
    predict_least_squares,
    rmse,
    rows_of,
    run_duckdb_query,
)

pytestmark = pytest.mark.slow

FEATURES = list(FEATURE_COLUMNS)


def get_split_bucket(user_id):
    return int(hashlib.md5(f"42:{user_id}".encode()).hexdigest()[:8], 16) % 100


def get_eligible_customers(shop):
    customers = index_by_user(run_duckdb_query(models_sql.VALID_CUSTOMERS, shop))
    return customers.assign(
        draw=[get_split_bucket(user_id) for user_id in customers.index]
    )


@pytest.fixture(scope="module")
def usable(larger_shop):
    return get_eligible_customers(larger_shop)


@pytest.fixture(scope="module")
def train(usable):
    return usable[usable.draw < 80]


@pytest.fixture(scope="module")
def standardized_fit(train):
    """Return each term's OLS coefficient and standard error on standardized features, intercept last."""
    scaled = (train[FEATURES] - train[FEATURES].mean()) / train[FEATURES].std()
    design = scaled.assign(intercept=1.0)
    estimates, (squared_error,), *_ = np.linalg.lstsq(design, train[LABEL])
    variances = (
        np.diag(np.linalg.inv(design.T @ design)) * squared_error / (len(train) - 8)
    )
    return dict(zip(design.columns, zip(estimates, np.sqrt(variances))))


@pytest.mark.parametrize("shop", ["larger_shop", "awkward_shop"])
def test_linear_regression_matches_least_squares(request, spark, shop):
    customers = get_eligible_customers(request.getfixturevalue(shop))
    scored = index_by_user(
        models.linear_regression_fit(spark, request.getfixturevalue(shop))
    )
    assert scored.is_test.to_dict() == (customers.draw >= 80).to_dict()
    expected = predict_least_squares(customers[customers.draw < 80], customers)
    np.testing.assert_allclose(scored.prediction, expected, rtol=1e-7, atol=1e-6)


@pytest.mark.parametrize(
    "query",
    [models.decision_tree_fit, models.random_forest_fit, models.boosted_trees_fit],
)
def test_tree_models_fit_training_data_and_generalise(
    spark, larger_shop, usable, train, query
):
    scored = index_by_user(query(spark, larger_shop))
    scored_train = scored[~scored.is_test]
    scored_test = scored[scored.is_test]
    assert list(scored.index) == list(usable.index)
    assert rmse(scored_train[LABEL], scored_train.prediction) < 1.1 * rmse(
        train[LABEL], predict_least_squares(train, train)
    )
    assert rmse(scored_test[LABEL], scored_test.prediction) < rmse(
        scored_test[LABEL], train[LABEL].mean()
    )
    if query is models.decision_tree_fit:
        leaf_means = scored_train.groupby("prediction")[LABEL].mean()
        assert scored.prediction.nunique() == len(leaf_means) <= 32
        np.testing.assert_allclose(leaf_means.index, leaf_means)


def test_random_forest_is_invariant_to_row_order_partitioning_and_test_labels(
    spark, sample_shop
):
    customers_df = filter_valid_rows(
        read_shop_table(spark, sample_shop, "training_customers")
    )
    train_df, test_df = train_test_split(customers_df)
    perturbed_df = test_df.withColumn(LABEL, lit(1e9)).union(train_df).repartition(7)
    perturbed_train_df, _ = train_test_split(perturbed_df)
    forests = [
        fit_pipeline(df, kinds.random_forest()) for df in (train_df, perturbed_train_df)
    ]
    original, perturbed = (
        index_by_user(predict(forest, customers_df)).prediction for forest in forests
    )
    np.testing.assert_allclose(original, perturbed)


def test_split_without_key_is_disjoint_and_complete(spark):
    train, test = map(rows_of, train_test_split(spark.range(1000), key=None))
    assert sorted(train + test) == [(i,) for i in range(1000)]
    assert 150 < len(test) < 250


def test_saved_scaler_transforms_new_rows(spark, tmp_path):
    def make_input_df(*pairs):
        return make_dataframe(
            spark,
            [{"x": x, "same": constant} for x, constant in pairs],
            "x int, same double",
        )

    scaler = fit_scaler(make_input_df((1, 0.1), (3, 0.1), (5, 0.1)), ["x", "same"])
    save_models(spark, {"scaling": scaler}, str(tmp_path))
    loaded_scaler = load_models(spark, str(tmp_path), ["scaling"])["scaling"]
    assert rows_of(scale_feature_columns(loaded_scaler, make_input_df((9, 7.0)))) == [
        (3.0, 0.0)
    ]


def test_gaussian_glm_coefficients_and_standard_errors_match_numpy(
    spark, larger_shop, standardized_fit
):
    rows = rows_of(models.gaussian_glm_fit(spark, larger_shop))
    assert {
        term: pytest.approx(tuple(stats)) for term, *stats in rows
    } == standardized_fit


@pytest.mark.parametrize(
    ("count", "loyalty"),
    [
        (8, "loyalty_score"),
        (50, "0.1D"),
        (50, "0.3D * recency_days - active_days_count + 7"),
    ],
    ids=["too few rows", "constant", "collinear"],
)
def test_undetermined_coefficients_are_null(spark, count, loyalty):
    df = make_dataframe(
        spark,
        make_customers(count, lambda row: row["recency_days"] ** 2),
        LABELLED_CUSTOMER_SCHEMA,
    )
    coefficients_df = gaussian_coefficients(
        df.withColumn("loyalty_score", expr(loyalty))
    )
    assert rows_of(coefficients_df, "coefficient", "std_error") == [(None, None)] * 8


@pytest.mark.parametrize(
    ("count", "change"),
    [
        (1, {}),
        (5, {}),
        (200, {"loyalty_score": "0.3D * recency_days - active_days_count"}),
        (
            200,
            {"unique_items_viewed": "total_interactions", "interaction_per_item": "1D"},
        ),
        (200, {LABEL: "3D"}),
    ],
    ids=["one row", "five rows", "collinear", "copied and constant", "constant label"],
)
def test_linear_models_match_least_squares_on_degenerate_data(spark, count, change):
    df = make_dataframe(
        spark,
        make_customers(count, lambda row: row["recency_days"] ** 2),
        LABELLED_CUSTOMER_SCHEMA,
    )
    df = df.withColumns({name: expr(expression) for name, expression in change.items()})
    linear_models = fit_models(
        df, kinds.regressors(kinds.LINEAR_REGRESSION, kinds.GAUSSIAN_GLM)
    )
    scored = index_by_user(predict_all_models(linear_models, df))
    for model_type in linear_models:
        np.testing.assert_allclose(
            scored[model_type], predict_least_squares(scored, scored), atol=1e-6
        )


def test_empty_training_set_raises(spark):
    with pytest.raises(NoTrainingRowsError):
        fit_pipeline(
            make_dataframe(spark, [], LABELLED_CUSTOMER_SCHEMA),
            kinds.linear_regression(),
        )


def test_coefficient_importances_are_ranked_by_magnitude(
    spark, larger_shop, standardized_fit
):
    magnitudes = sorted(
        ((abs(standardized_fit[name][0]), name) for name in FEATURES), reverse=True
    )
    ranked_df = models.coefficient_importances(spark, larger_shop)
    assert rows_of(
        ranked_df, "model_type", "importance_rank", "feature", "importance"
    ) == [
        (model_type, rank, name, pytest.approx(magnitude))
        for model_type in (kinds.GAUSSIAN_GLM, kinds.LINEAR_REGRESSION)
        for rank, (magnitude, name) in enumerate(magnitudes, start=1)
    ]


def test_every_model_ranks_informative_features_highest(spark):
    rows = make_customers(
        600, lambda row: 5 + 3 * row["total_interactions"] - 1.5 * row["recency_days"]
    )
    fitted_models = fit_models(
        make_dataframe(spark, rows, LABELLED_CUSTOMER_SCHEMA), kinds.regressors()
    )
    top_features_df = feature_importances(spark, fitted_models).where(
        "importance_rank <= 2"
    )
    expected = [(1, "total_interactions")] * 5 + [(2, "recency_days")] * 5
    assert rows_of(top_features_df, "importance_rank", "feature") == expected


def test_tree_importances_are_ranked_and_sum_to_one(spark, sample_shop):
    report = models.tree_importances(spark, sample_shop).toArrow().to_pandas()
    assert set(report.model_type) == {
        kinds.DECISION_TREE,
        kinds.RANDOM_FOREST,
        kinds.GRADIENT_BOOSTED_TREES,
    }
    for _, model_rows in report.sort_values("importance_rank").groupby("model_type"):
        assert list(model_rows.importance_rank) == [1, 2, 3, 4, 5, 6, 7]
        assert model_rows.importance.is_monotonic_decreasing
        assert model_rows.importance.sum() == pytest.approx(1)


def test_training_persists_models_runs_and_reports(
    spark, larger_shop, usable, train, tmp_path
):
    table_path = get_shop_table_path(larger_shop, "training_customers")
    reports = ReportReader(spark, str(tmp_path))
    results = train_and_compare(spark, table_path, reports.root).toArrow().to_pandas()
    scored = index_by_user(
        score_customers(spark, table_path, reports.models_path, f"{tmp_path}/scored")
    )

    test = usable[usable.draw >= 80]
    assert sorted(results.model_type) == sorted(kinds.MODEL_TYPES)
    for result in results.itertuples():
        residuals = test[LABEL] - scored.loc[test.index, result.model_type.lower()]
        assert (result.train_rows, result.test_rows) == (len(train), len(test))
        assert (result.rmse, result.mae) == pytest.approx(
            (rmse(residuals, 0), residuals.abs().mean())
        )
        assert (
            0 < result.r2 == pytest.approx(1 - result.rmse**2 / test[LABEL].var(ddof=0))
        )
        assert (result.real_rmse, result.real_mae) == (
            result.rmse * 35.5,
            result.mae * 35.5,
        )

    expected = sorted(zip(results.model_type, results.rmse))
    logged_rmse_df = read_run_log(spark, reports.runs_path).where("metric = 'rmse'")
    assert rows_of(logged_rmse_df, "model_type", "metric_value") == expected
    assert rows_of(reports.comparison(), "model_type", "rmse") == expected
    assert reports.importances(kinds.RANDOM_FOREST).count() == 7

    points = (
        reports.residual_charts(kinds.DECISION_TREE)
        .toArrow()
        .to_pandas()
        .sort_values("point_no")
    )
    charts = dict(list(points.groupby("chart")))
    predicted = scored.loc[test.index, kinds.DECISION_TREE.lower()]
    counts, edges = np.histogram(test[LABEL] - predicted, 20)
    assert list(charts["scatter"].user_id) == list(test.index)
    np.testing.assert_allclose(
        charts["scatter"][["x", "y"]].T, [test[LABEL], predicted]
    )
    np.testing.assert_allclose(
        charts["diagonal"].y, [test[LABEL].min(), test[LABEL].max()]
    )
    np.testing.assert_allclose(charts["histogram"].x, (edges[1:] + edges[:-1]) / 2)
    assert list(charts["histogram"].y) == list(counts)
    assert list(charts["density"].point_no) == list(range(100))


def test_each_logged_run_loads_its_own_model_after_retraining(spark, sample_shop):
    customers = get_eligible_customers(sample_shop)
    train = customers[customers.draw < 80]
    test = customers[customers.draw >= 80]
    scored = models.logged_run_scoring(spark, sample_shop).toArrow().to_pandas()
    runs = scored.sort_values("user_id").groupby(
        ["training_no", "model_type", "run_id"]
    )
    assert len(runs) == scored.run_id.nunique() == 10
    for (training_no, model_type, _), run in runs:
        assert list(run.user_id) == list(test.index)
        np.testing.assert_allclose(run.logged_rmse, rmse(run[LABEL], run.prediction))
        if model_type in (kinds.LINEAR_REGRESSION, kinds.GAUSSIAN_GLM):
            features = {1: FEATURES[:5], 2: FEATURES}[training_no]
            np.testing.assert_allclose(
                run.prediction, predict_least_squares(train, test, features)
            )


def test_unknown_run_id_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no run 17"):
        ReportReader(spark, str(tmp_path)).run_model(17)


def test_saved_models_score_labelled_and_unlabelled_customers(spark, awkward_shop):
    labelled = get_eligible_customers(awkward_shop)
    scored = index_by_user(models.saved_model_scoring(spark, awkward_shop))
    customers = index_by_user(
        read_shop_table(spark, awkward_shop, "training_customers")
    ).loc[scored.index]
    assert list(scored.index[scored.has_label]) == list(labelled.index)
    assert list(scored.index[~scored.has_label]) == ["c4", "c5"]
    assert np.isfinite(scored.drop(columns="has_label")).all(axis=None)
    expected = predict_least_squares(labelled[labelled.draw < 80], customers)
    for column in ("linear_regression", "glr_regressor"):
        np.testing.assert_allclose(scored[column], expected, atol=1e-6)


def test_stream_scoring_returns_null_for_invalid_rows(spark, awkward_shop):
    labelled = get_eligible_customers(awkward_shop)
    customers = index_by_user(
        read_shop_table(spark, awkward_shop, "training_customers")
    )
    ols_predictions = predict_least_squares(
        labelled[labelled.draw < 80], customers.replace([np.inf, -np.inf], np.nan)
    )
    actual = dict(rows_of(streams.stream_model_scoring(spark, awkward_shop)))
    expected = [
        None if np.isnan(value) else pytest.approx(value) for value in ols_predictions
    ]
    assert actual == dict(zip(customers.index, expected))


def test_restarted_scoring_stream_scores_only_new_rows(spark, tmp_path):
    rows = make_customers(20, lambda row: 2 * row["recency_days"])
    linear_models = fit_models(
        make_dataframe(spark, rows, LABELLED_CUSTOMER_SCHEMA),
        kinds.regressors(kinds.LINEAR_REGRESSION),
    )
    paths = [
        f"{tmp_path}/{name}" for name in ("input", "models", "table", "checkpoint")
    ]
    save_models(spark, linear_models, paths[1])
    for batch in (rows[:5], rows[5:]):
        append_parquet_file(paths[0], batch, LABELLED_CUSTOMER_SCHEMA)
        predictions_df = score_stream(spark, *paths)
    expected = {row["user_id"]: row[LABEL] for row in rows}
    assert index_by_user(predictions_df).prediction.to_dict() == pytest.approx(expected)


def test_boosting_train_rmse_decreases_and_curve_matches_five_tree_model(
    spark, sample_shop
):
    curve = models.boosting_round_errors(spark, sample_shop).toArrow().to_pandas()
    assert list(curve.round_no) == list(range(1, 21))
    assert (np.diff(curve.train_rmse) < 0).all()
    five_tree_predictions = index_by_user(models.boosted_trees_fit(spark, sample_shop))
    for split, (_, rows) in zip(
        ("train", "test"), five_tree_predictions.groupby("is_test")
    ):
        assert set(curve[f"{split}_rows"]) == {len(rows)}
        assert curve[f"{split}_rmse"][4] == pytest.approx(
            rmse(rows[LABEL], rows.prediction)
        )


def test_cross_validation_excludes_test_fold_from_training(spark, larger_shop, usable):
    results = rows_of(models.cross_validated_comparison(spark, larger_shop))
    assert len(results) == 25
    for model_type, fold_no, test_rows, baseline_rmse, model_rmse, _ in results:
        test_fold = usable[usable.draw // 20 == fold_no]
        train_folds = usable[usable.draw // 20 != fold_no]
        assert test_rows == len(test_fold)
        assert (
            model_rmse
            < baseline_rmse
            == pytest.approx(rmse(test_fold[LABEL], train_folds[LABEL].mean()))
        )
        if model_type in (kinds.LINEAR_REGRESSION, kinds.GAUSSIAN_GLM):
            assert model_rmse == pytest.approx(
                rmse(test_fold[LABEL], predict_least_squares(train_folds, test_fold))
            )


def test_depth_search_matches_fitting_each_depth_separately(spark, larger_shop):
    results = models.tree_depth_search(spark, larger_shop).toArrow().to_pandas()
    customers_df = with_split_role(
        filter_valid_rows(read_shop_table(spark, larger_shop, "training_customers"))
    )
    estimators = {f"depth_{depth}": kinds.decision_tree(depth) for depth in range(1, 9)}
    trees = fit_models(customers_df.where("role = 'train'"), estimators)

    def evaluate_split(role):
        metrics_df = compare_models(trees, customers_df.where(col("role") == role))
        return metrics_df.orderBy("model_type").toArrow().to_pandas()

    for role in ("train", "validation"):
        metrics = evaluate_split(role)
        np.testing.assert_allclose(results[f"{role}_rmse"], metrics.rmse)
        assert list(results[f"{role}_rows"]) == list(metrics.scored_rows)
    best_index = results.validation_rmse.idxmin()
    assert list(results.index[results.is_best]) == [best_index]
    assert results.test_rmse.dropna().to_dict() == {
        best_index: pytest.approx(evaluate_split("test").rmse[best_index])
    }


@pytest.mark.parametrize("step", [0, 10], ids=["no split", "one split"])
def test_depth_search_breaks_ties_by_smallest_depth(spark, step):
    df = make_dataframe(
        spark, make_customers(100, lambda row: 0), LABELLED_CUSTOMER_SCHEMA
    )
    parity = col("recency_days") % 2
    results_df = search_depths(
        df.withColumns({"recency_days": parity, LABEL: parity * float(step)}), 3
    )
    assert rows_of(results_df, "max_depth", "validation_rmse", "is_best") == [
        (1, 0.0, True),
        (2, 0.0, False),
        (3, 0.0, False),
    ]


def test_backtest_matches_pandas_reference(spark, sample_shop, tmp_path):
    events = run_duckdb_query(shared_sql.COMPLETE_EVENTS, sample_shop).to_pandas()
    min_ts = events.event_ts.min()
    span = events.event_ts.max() - events.event_ts.min()
    events["date"] = events.event_ts.dt.floor("D")
    events["period"] = (5 * (events.event_ts - min_ts) // span).clip(upper=4)
    events["spent"] = (events.quantity * events.unit_price.astype(float)).where(
        events.event_type == "purchase"
    )

    def build_window_features(start):
        by_user = events[events.period.between(start, start + 2)].groupby("user_id")
        features = pd.DataFrame(
            {"rows": by_user.size(), "days": by_user.date.nunique()}
        )
        spending = events[events.period == start + 3].groupby("user_id").spent.sum()
        return features.assign(
            items=by_user.item_id.nunique(),
            recency=(
                (min_ts + span * (start + 3) / 5).floor("D") - by_user.date.max()
            ).dt.days,
            pace=features.rows / features.days,
            spending=spending.reindex(features.index, fill_value=0),
        )

    train_window = build_window_features(0)
    test_window = build_window_features(1)
    scored = index_by_user(models.out_of_time_backtest(spark, sample_shop))
    expected = predict_least_squares(
        train_window, test_window, list(train_window.columns[:-1]), "spending"
    )
    assert list(scored.index) == list(test_window.index)
    np.testing.assert_allclose(scored.total_spending, test_window.spending)
    np.testing.assert_allclose(scored.prediction, expected, atol=1e-6)

    backtest(spark, get_shop_table_path(sample_shop, "event_history"), str(tmp_path))
    residuals = test_window.spending - expected
    r2 = 1 - (residuals**2).mean() / test_window.spending.var(ddof=0)
    saved_metrics = rows_of(
        read_table(spark, f"{tmp_path}/metrics"), "rmse", "mae", "r2"
    )
    assert saved_metrics == [
        pytest.approx((rmse(residuals, 0), residuals.abs().mean(), r2))
    ]


def test_forecast_extrapolates_constant_spending(spark):
    timestamps = [f"2024-01-{day:02} 12:00" for day in range(1, 11)]
    rows = [
        make_event(ts, f"u{n}")
        for n in range(40)
        for ts in timestamps
        for _ in range(1 + n % 4)
    ]
    rows += [
        make_event("2024-01-01", "gone", kind="view"),
        make_event("2024-01-11", "new", kind="view"),
    ]
    forecast = index_by_user(
        forecast_spending(make_dataframe(spark, rows, EVENT_SCHEMA))
    )
    spending_by_user = forecast.expected_spending.to_dict()
    assert list(forecast.index[~forecast.is_active]) == ["gone"]
    assert np.isfinite(
        [spending_by_user.pop("new"), spending_by_user.pop("gone")]
    ).all()
    assert spending_by_user == pytest.approx(
        {f"u{n}": 2.0 * (1 + n % 4) for n in range(40)}, abs=1e-3
    )


def test_forecast_selects_model_with_lowest_holdout_rmse(spark, tmp_path):
    # Only customers with exactly two early views purchase later, which a linear model cannot fit.
    rows = [
        make_event("2024-01-01", f"u{n}", kind="view")
        for n in range(90)
        for _ in range(1 + n % 3)
    ]
    rows += [make_event("2024-01-11", f"u{n}", price="50") for n in range(1, 90, 3)]
    write_parquet_file(
        get_shop_table_path(str(tmp_path), "event_history"), rows, EVENT_SCHEMA
    )
    forecast = index_by_user(models.customer_spending_forecast(spark, str(tmp_path)))
    assert (len(forecast), forecast.is_active.sum()) == (90, 30)
    assert set(forecast.model_type) == {kinds.DECISION_TREE}
    np.testing.assert_allclose(forecast.holdout_rmse, 0)
