"""Tests for customer features: expected values and no data leakage across the cutoff."""

import pytest
from pyspark.sql.functions import count, unix_micros

from spendcast.functions.behaviour import feature_aggregates
from spendcast.jobs.features import build_feature_table
from spendcast.operators.features import (
    diff_feature_tables,
    feature_table,
    compute_rolling_features,
)
from spendcast.operators.timeline import TimeSpan, compute_time_cutoff
from spendcast.schemas import EVENT_SCHEMA, FEATURE_TABLE_SCHEMA, TARGET
from tests.building import make_event, make_dataframe
from tests.comparing import rows_of

# The events span ten days, so the cutoff is 00:00 on 9 January.
EVENTS = [
    make_event("2024-01-01 00:00", "a", "x", price="10"),
    make_event("2024-01-01 12:00", "a", "y", "view"),
    make_event("2024-01-04 09:00", "a", "x", price="5"),
    make_event("2024-01-09 00:00", "a", "z", price="20"),
    make_event("2024-01-10 00:00", "a", "z", quantity=-1, price="4.5"),
    make_event("2024-01-10 06:00", "a", "z", "view", price="99"),
    make_event("2024-01-08 23:59:59.999999", "b", "x", "view"),
    make_event("2024-01-11 00:00", "newcomer", "y", price="7"),
]


def compute_feature_rows(spark, rows, **options):
    events_df = make_dataframe(spark, rows, EVENT_SCHEMA)
    return rows_of(feature_table(events_df, compute_time_cutoff(events_df), **options))


def test_computes_features_before_cutoff_and_target_after(spark):
    assert compute_feature_rows(spark, EVENTS) == [
        ("a", 3, 2, 2, 5, 1.5, 1.5, 1 / 3, 15.5),
        ("b", 1, 1, 1, 1, 1.0, 1.0, 0.5, 0.0),
    ]


def test_future_events_change_only_the_target(spark):
    future_events = [
        make_event("2024-01-09 00:00", user, "new item", price="100") for user in "ab"
    ]
    before = compute_feature_rows(spark, EVENTS)
    after = compute_feature_rows(spark, EVENTS + future_events)
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[-1] for row in after] == [115.5, 100.0]


def test_single_timestamp_yields_no_features(spark):
    assert (
        compute_feature_rows(
            spark, [make_event("10:00", "a"), make_event("10:00", "b")]
        )
        == []
    )


def test_feature_definition_can_be_overridden(spark):
    def build_custom_aggregates(as_of):
        return {**feature_aggregates(as_of), "loyalty_score": count("*") * 10.0}

    rows = compute_feature_rows(spark, EVENTS, definitions=build_custom_aggregates)
    assert [row[-2] for row in rows] == [30.0, 10.0]


def test_time_span_points_are_floored_to_microseconds_without_overflow(spark):
    points = [TimeSpan(-10, -3).point(80), TimeSpan(0, 2 * 10**17 + 4).point(80)]
    assert spark.range(1).select(*map(unix_micros, points)).first() == (
        -5,
        16 * 10**16 + 3,
    )
    with pytest.raises(ValueError, match="between 0 and 100"):
        TimeSpan(0, 1).point(101)


def test_rolling_features_use_only_events_before_each_cutoff(spark):
    assert rows_of(
        compute_rolling_features(make_dataframe(spark, EVENTS, EVENT_SCHEMA), [3, 80])
    ) == [
        (3, "a", 1, 1, 1, 0, 1.0, 5.0),
        (80, "a", 3, 2, 2, 5, 1.5, 15.5),
        (80, "b", 1, 1, 1, 1, 1.0, 0.0),
    ]


def test_diff_detects_added_removed_changed_and_unchanged_rows(spark):
    def make_feature_df(**spending):
        shared_features = {"total_interactions": 1, "recency_days": 2}
        rows = [
            {"user_id": user, TARGET: total, **shared_features}
            for user, total in spending.items()
        ]
        return make_dataframe(spark, rows, FEATURE_TABLE_SCHEMA)

    diff_df = diff_feature_tables(
        make_feature_df(a=1.0, b=1.0, c=1.0), make_feature_df(b=1.0, c=2.0, d=0.0)
    )
    change_kinds = dict(rows_of(diff_df, "user_id", "change_kind"))
    assert change_kinds == {"a": "removed", "b": "same", "c": "changed", "d": "added"}


def test_missing_event_table_fails_the_job(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="events"):
        build_feature_table(spark, f"{tmp_path}/events", f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()
