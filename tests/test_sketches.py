"""Tests that compare approximate queries with exact results computed in pandas."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from spendcast.operators import sketches
from spendcast.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    features,
    features_sql,
)
from spendcast.schemas import EVENT_COLUMNS
from spendcast.sources.shop import get_shop_table_path
from tests.comparing import rows_of, run_duckdb_query


@pytest.fixture(params=["larger_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(shop):
    return pd.read_parquet(get_shop_table_path(shop, "event_history"))


def assert_near_percentile(estimate, percentile, values):
    count, quantile = len(values), percentile / 100
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_distinct_counts(spark, shop, history):
    values_by_measure = {
        "events": history[list(EVENT_COLUMNS)],
        "invoices": history.invoice_id.dropna(),
        "items": history.item_id.dropna(),
        "users": history.user_id.dropna(),
    }
    assert rows_of(exploration.approx_basic_stats(spark, shop)) == [
        (measure, len(values), pytest.approx(len(values.drop_duplicates()), rel=0.03))
        for measure, values in values_by_measure.items()
    ]


def test_approx_active_users(spark, shop, history):
    valid_events = history.dropna(subset=["event_ts", "user_id"])
    dates = list(valid_events.event_ts.dt.date)
    period_starts_by_grain = {
        "all": [min(dates, default=None)] * len(dates),
        "day": dates,
        "month": [date.replace(day=1) for date in dates],
    }
    assert rows_of(exploration.approx_active_users(spark, shop)) == [
        (
            grain,
            period_start,
            len(group),
            pytest.approx(group.user_id.nunique(), rel=0.03),
        )
        for grain, period_starts in period_starts_by_grain.items()
        for period_start, group in valid_events.assign(start=period_starts).groupby(
            "start"
        )
    ]


def test_approx_activity_quantiles(spark, shop, history):
    events_per_user = history.user_id.value_counts()
    rows = rows_of(exploration.approx_activity_quantiles(spark, shop))
    assert len(rows) == (7 if len(events_per_user) else 0)
    for percentile, user_count, estimate in rows:
        assert user_count == len(events_per_user)
        assert_near_percentile(estimate, percentile, events_per_user)


def test_approx_residual_quantiles(spark, shop):
    residuals_by_run = (
        run_duckdb_query(evaluation_sql.VALID_SCORES, shop)
        .to_pandas()
        .groupby("run_id")
        .residual
    )
    rows = rows_of(evaluation.approx_residual_quantiles(spark, shop))
    assert len(rows) == 7 * residuals_by_run.ngroups
    for run_id, percentile, row_count, estimate in rows:
        assert row_count == len(residuals_by_run.get_group(run_id))
        assert_near_percentile(estimate, percentile, residuals_by_run.get_group(run_id))


def test_approx_heavy_hitters(spark, shop, history):
    rows = rows_of(exploration.approx_heavy_hitters(spark, shop))
    for column in ("user_id", "item_id"):
        counts = history[column].value_counts()
        total = history[column].count()
        heavy_hitters = {
            value: stats for column_name, value, *stats in rows if column_name == column
        }
        assert set(counts[counts >= 0.005 * total].index) <= set(heavy_hitters)
        for value, stats in heavy_hitters.items():
            assert counts[value] >= 0.004 * total
            assert stats == [total, pytest.approx(counts[value], abs=0.001 * total)]


def test_sketches_from_many_partitions_merge_in_two_stages(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    value_col = (col("id") % 60_000).cast("string")
    events_df = spark.range(150_000, numPartitions=5).withColumns(
        dict.fromkeys(EVENT_COLUMNS, value_col)
    )
    estimates = rows_of(
        sketches.approx_distinct_counts(events_df), "counted_rows", "approx_distinct"
    )
    assert estimates == [(150_000, pytest.approx(60_000, rel=0.03))] * 4


@pytest.mark.parametrize("per_merge", [1, 512])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, per_merge
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", per_merge)
    id_col = col("id")
    user_col = (
        when(id_col % 200 == 0, "exactly enough")
        .when(id_col % 251 == 1, "just too rare")
        .otherwise(id_col.cast("string"))
    )
    events_df = spark.range(400_000, numPartitions=4).select(user_col.alias("user_id"))
    assert rows_of(sketches.find_heavy_hitters(events_df, ["user_id"])) == [
        ("user_id", "exactly enough", 400_000, pytest.approx(2000, abs=400))
    ]


def test_approx_customer_variety(spark, shop):
    exact_rows = (
        run_duckdb_query(features_sql.FEATURE_TABLE, shop)
        .to_pandas()
        .itertuples(index=False)
    )
    assert rows_of(features.approx_customer_variety(spark, shop)) == [
        (
            user_id,
            event_count,
            pytest.approx(item_count, rel=0.03),
            pytest.approx(day_count, rel=0.03),
        )
        for user_id, event_count, item_count, day_count, *_ in sorted(exact_rows)
    ]
