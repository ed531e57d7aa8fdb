"""Tests for the duplicate event report: exact results and bounded data volume per task."""

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from spendcast.operators import cleaning
from spendcast.operators.cleaning import find_duplicate_events
from spendcast.schemas import EVENT_COLUMNS, LOADED_EVENT_SCHEMA
from spendcast.session import session_settings
from tests.building import append_parquet_file, make_event, make_dataframe
from tests.comparing import rows_of


@pytest.fixture
def stored(spark, tmp_path):
    """Yield a function that writes rows to Parquet and reads them back as a DataFrame.

    Adaptive query execution is disabled so that query plans do not change at runtime.
    """

    def write_and_read(rows):
        append_parquet_file(tmp_path, rows, LOADED_EVENT_SCHEMA)
        return spark.read.schema(LOADED_EVENT_SCHEMA).parquet(str(tmp_path))

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield write_and_read


def whole_events_held(step) -> int:
    """Return the maximum number of full event rows output by any aggregate in an executed plan."""
    children = [step.children().apply(i) for i in range(step.children().size())]
    aggregates_full_rows = (
        "Aggregate" in step.nodeName() and "description" in step.output().toString()
    )
    output_rows = (
        step.metrics().apply("numOutputRows").value() if aggregates_full_rows else 0
    )
    return max([output_rows, *map(whole_events_held, children)])


def test_unique_events_skip_full_row_aggregation(stored):
    unique_events = [
        make_event("10:00", f"u{user}", load_no=1) for user in range(5_000)
    ]
    report = find_duplicate_events(
        stored([*unique_events, *[make_event("10:00", "u7", load_no=3)] * 2])
    )
    actual = [
        (row.user_id, row.copies, row.first_load, row.last_load)
        for row in report.collect()
    ]
    assert actual == [("u7", 3, 1, 3)]
    assert 1 <= whole_events_held(report._jdf.queryExecution().executedPlan()) < 50


def test_fully_duplicated_table_is_compared_in_small_partitions(stored, monkeypatch):
    monkeypatch.setattr(cleaning, "_ROWS_PER_TASK", 100)
    rows = [
        make_event("10:00", f"u{user}", load_no=load)
        for load in (1, 2)
        for user in range(1_500)
    ]
    report = find_duplicate_events(stored(rows)).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = rows_of(
        report.groupBy("task", "copies", "first_load", "last_load").count()
    )
    assert {row[1:4] for row in partition_counts} == {(2, 1, 2)}
    assert sum(row[4] for row in partition_counts) == 1_500
    assert max(row[4] for row in partition_counts) <= 100


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    unique_event = make_event("10:00", invoice_id="7", load_no=1)
    colliding_event = make_event("10:00", stock_code="7", load_no=2)
    events = make_dataframe(
        spark, [unique_event, colliding_event, colliding_event], LOADED_EVENT_SCHEMA
    )
    assert events.select(xxhash64(*EVENT_COLUMNS)).distinct().count() == 1
    columns = "invoice_id", "stock_code", "copies", "first_load"
    assert rows_of(find_duplicate_events(events), *columns) == [(None, "7", 2, 2)]
