"""Tests for regression metrics, chart data and their operators, using known values and reference implementations."""

import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from spendcast.functions.metrics import METRICS
from spendcast.operators import diagnostics
from spendcast.operators.distributions import compute_kde, compute_histogram
from spendcast.operators.lookups import join_summary
from spendcast.operators.ordering import sample_per_group, with_group_position
from spendcast.plans import evaluation, evaluation_sql
from spendcast.schemas import LABEL, SCORE_SCHEMA
from spendcast.session import session_settings
from tests.building import make_dataframe, make_scores
from tests.comparing import rows_of, run_duckdb_query


def test_metrics_match_spark_regression_evaluator(spark):
    scores_df = make_dataframe(
        spark,
        make_scores([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 37.0)]),
        SCORE_SCHEMA,
    )
    [actual] = rows_of(diagnostics.compute_regression_metrics(scores_df), *METRICS)
    evaluators = [
        RegressionEvaluator(labelCol=LABEL, metricName=name) for name in METRICS
    ]
    assert actual == pytest.approx(
        [evaluator.evaluate(scores_df) for evaluator in evaluators]
    )
    assert actual == pytest.approx((2.549510, 2.5, 0.948))


def test_histogram_includes_max_value_in_last_bin(spark):
    assert rows_of(compute_histogram(spark.range(-2, 3), "id", bins=4)) == [
        (0, -2.0, -1.0, 1),
        (1, -1.0, 0.0, 1),
        (2, 0.0, 1.0, 1),
        (3, 1.0, 2.0, 2),
    ]


def test_kde_matches_known_values(spark):
    curve = dict(
        rows_of(compute_kde(spark.range(-2, 3), "id", points=3), "at", "density")
    )
    assert curve == pytest.approx(
        {-2.0: 0.134807, 0.0: 0.195149, 2.0: 0.134807}, abs=1e-5
    )
    assert rows_of(compute_kde(spark.range(1), "id")) == []


def test_group_positions_are_exact_when_ties_span_partitions(spark):
    rng = random.Random(6)
    rows = [
        *make_scores(
            [(0.0, rng.choice([1.0, 1.0, 1.0, rng.random()])) for _ in range(3000)], 1
        ),
        *make_scores([(0.0, 5.0)] * 7, 2),
    ]
    rng.shuffle(rows)
    order_by = [desc("prediction"), asc("user_id")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_group_position(
            make_dataframe(spark, rows, SCORE_SCHEMA), ["run_id"], order_by
        )

    rows.sort(key=lambda row: (row["run_id"], -row["prediction"], row["user_id"]))
    positions_and_sizes = [
        (position, size) for size in (3000, 7) for position in range(size)
    ]
    expected = [
        (row["run_id"], *pair, row["user_id"])
        for row, pair in zip(rows, positions_and_sizes)
    ]
    assert rows_of(ranked, "run_id", "position", "group_size", "user_id") == expected


@pytest.mark.parametrize("size", [1, 64, 5000])
def test_sample_per_group_matches_full_sort_by_hash(spark, size):
    df = spark.range(3000).withColumn("digits", length(col("id").cast("string")))
    rank = row_number().over(
        Window.partitionBy("digits").orderBy(shiftrightunsigned(xxhash64("id"), 1))
    )
    expected = df.withColumn("rank", rank).where(col("rank") <= size).drop("rank")
    sample = sample_per_group(df.repartition(5), ["digits"], "id", size)
    assert rows_of(sample) == rows_of(expected)


def test_prediction_sample_is_capped_but_identity_line_spans_full_label_range(
    spark, larger_shop
):
    valid_scores = run_duckdb_query(
        evaluation_sql.VALID_SCORES, larger_shop
    ).to_pandas()
    sample = evaluation.prediction_sample(spark, larger_shop).toArrow().to_pandas()
    assert (
        len(sample.merge(valid_scores))
        == len(sample.drop_duplicates())
        < len(valid_scores)
    )
    for run_id, run_scores in valid_scores.groupby("run_id"):
        points = sample[sample.run_id == run_id]
        assert len(points) == min(len(run_scores), 5000)
        assert set(zip(points.line_low, points.line_high)) == {
            (run_scores[LABEL].min(), run_scores[LABEL].max())
        }
        assert abs(points[LABEL].mean() - run_scores[LABEL].mean()) <= 0.1 * run_scores[
            LABEL
        ].std(ddof=0)


def test_salted_summary_join_matches_broadcast_join(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", greatest("id", lit(90)))
    summary = df.where("key < 99").groupBy("key").count()
    salted = join_summary(df, summary, ["key"], max_broadcast_rows=3)
    assert rows_of(salted) == rows_of(join_summary(df, summary, ["key"]))
    assert salted.count() == 99
