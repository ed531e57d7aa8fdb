"""Physical plan checks for the optimizations that keep queries efficient on large tables."""

import re

import pytest

from spendcast.operators.messages import parse_valid_events
from spendcast.plans import evaluation, exploration, features, models
from spendcast.schemas import REQUIRED_COLUMNS
from spendcast.sources.shop import read_shop_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        exploration.event_type_distribution,
        exploration.user_activity_histogram,
        features.time_split,
        features.rolling_cutoff_features,
        models.feature_correlations,
        evaluation.prediction_deciles,
        evaluation.residual_density,
    ],
)
def test_plan_has_no_cross_join_or_python_worker(spark, sample_shop, plan_of, query):
    plan = plan_of(query(spark, sample_shop))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|ExistingRDD", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_shop, plan_of):
    plan = plan_of(features.future_spending(spark, sample_shop))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "LessThan(event_ts" in pushed_filters
        and "GreaterThanOrEqual(event_ts" in pushed_filters
    )
    assert "EqualTo(event_type,purchase)" in pushed_filters
    assert "description" not in plan


def test_filters_on_parsed_fields_do_not_reparse_payload(spark, sample_shop, plan_of):
    messages_df = read_shop_table(spark, sample_shop, "topic_messages")
    plan = plan_of(parse_valid_events(messages_df, REQUIRED_COLUMNS))
    assert plan.count("StructField(kullanici_id") == 1
    assert "Description" not in plan


def test_residual_histogram_broadcasts_ranges_without_shuffling_scores(
    spark, sample_shop, plan_of
):
    plan = plan_of(evaluation.residual_histogram(spark, sample_shop))
    assert "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning(") == 1
