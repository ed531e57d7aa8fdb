"""Tests for the batch jobs that maintain silver and gold, covering incremental loads and reruns."""

from datetime import date, timedelta
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendcast.jobs import layers
from spendcast.jobs.message_log import log_messages
from spendcast.jobs.open_formats import layers_in_format
from spendcast.operators.cleaning import find_events_not_in_silver
from spendcast.schemas import (
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    LOADED_EVENT_SCHEMA,
    MESSAGE_SCHEMA,
)
from spendcast.sources.incremental import AppendTable
from spendcast.sources.scratch import ScratchWorkspace
from spendcast.sources.silver import SilverTable
from spendcast.sources.topics import Topic
from tests.building import (
    at,
    append_parquet_file,
    make_event,
    make_dataframe,
    make_payload,
)
from tests.comparing import rows_of

FIRST_LOAD = [
    make_event("10:05", load_no=1),
    make_event("10:05", load_no=1),
    make_event("12:00", load_no=1),
]
LATER_LOAD = [
    make_event("10:05", load_no=2),
    make_event("10:05", quantity=None, load_no=2),
    make_event("1969-12-31 23:59:59", load_no=2),
    make_event("13:00", user=None, load_no=2),
]


def run_incrementally(job, spark, tmp_path):
    """Run a job after each load, then once more with no new data, and return the last result."""
    for load in (FIRST_LOAD, LATER_LOAD, []):
        append_parquet_file(tmp_path / "loads", load, LOADED_EVENT_SCHEMA)
        result = job(spark, f"{tmp_path}/loads", f"{tmp_path}/output")
    return result


def test_merge_deduplicates_events_across_loads(spark, tmp_path):
    silver_df = run_incrementally(layers.merge_loads, spark, tmp_path)
    assert rows_of(silver_df, "event_ts", "quantity", "first_load") == [
        (at("1969-12-31 23:59:59"), 1, 2),
        (at("10:05"), None, 2),
        (at("10:05"), 1, 1),
        (at("12:00"), 1, 1),
    ]


def test_late_events_update_hourly_counts_exactly_once(spark, tmp_path):
    assert rows_of(run_incrementally(layers.upsert_hourly_counts, spark, tmp_path)) == [
        (at("1969-12-31 23:00"), "purchase", 1, 1, 2),
        (at("10:00"), "purchase", 4, 2, 2),
        (at("12:00"), "purchase", 1, 1, 1),
    ]


@pytest.mark.parametrize("job", [layers.merge_loads, layers.upsert_hourly_counts])
def test_job_resumes_after_failure_between_loads(spark, tmp_path, monkeypatch, job):
    loads_path = f"{tmp_path}/loads"
    original_commit = AppendTable.commit
    append_parquet_file(loads_path, FIRST_LOAD + LATER_LOAD, LOADED_EVENT_SCHEMA)

    def commit_then_fail(table, batch):
        original_commit(table, batch)
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(AppendTable, "commit", commit_then_fail)
        job(spark, loads_path, f"{tmp_path}/stopped")
    resumed_df = job(spark, loads_path, f"{tmp_path}/stopped")
    assert rows_of(resumed_df) == rows_of(
        job(spark, loads_path, f"{tmp_path}/undisturbed")
    )


def test_later_loads_do_not_modify_earlier_versions(spark, tmp_path):
    archive = run_incrementally(layers.archive_loads, spark, tmp_path)
    assert [archive.read_as_of(load_no).count() for load_no in (0, 1, 2)] == [0, 3, 7]


def test_backfill_is_idempotent_and_queryable_by_date(spark, tmp_path):
    append_parquet_file(
        tmp_path / "topic", [{"payload": make_payload("12:00")}], MESSAGE_SCHEMA
    )

    def run_backfill(spark, history_path, output_path):
        return layers.backfill_silver(
            spark, history_path, Topic(f"{tmp_path}/topic", "parquet"), output_path
        )

    silver_df = run_incrementally(run_backfill, spark, tmp_path)
    expected_counts = [(date(1969, 12, 31), 1), (date(2024, 1, 1), 3)]
    assert rows_of(silver_df.groupBy("event_date").count()) == expected_counts


@pytest.fixture(scope="module")
def year_of_silver(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    timestamps = [at("00:00") + timedelta(hours=3 * i) for i in range(2900)]
    silver = SilverTable(session, str(tmp_path_factory.mktemp("silver")))
    silver.backfill(
        make_dataframe(session, [make_event(ts) for ts in timestamps], EVENT_SCHEMA)
    )
    return silver


def test_silver_is_written_as_few_files_with_disjoint_time_ranges(year_of_silver):
    files = [urlparse(path).path for path in year_of_silver.read().inputFiles()]
    timestamp_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics for path in files
    ]
    time_ranges = sorted((stats.min, stats.max) for stats in timestamp_stats)
    assert len(time_ranges) == 8 and all(a[1] < b[0] for a, b in pairwise(time_ranges))


def test_small_batch_shuffles_few_silver_rows(year_of_silver):
    rows = [
        make_event("03:00"),
        make_event("2024-12-01 06:00"),
        make_event("2024-06-01 06:01", "new"),
    ]
    new_df = find_events_not_in_silver(
        make_dataframe(year_of_silver.spark, rows, EVENT_SCHEMA), year_of_silver.read()
    )
    assert [row.user_id for row in new_df.collect()] == ["new"]
    plan = new_df._jdf.queryExecution().executedPlan()
    assert "In(event_date" in plan.toString()
    # Three incoming events, their three Bloom filter words, and two matching rows from silver.
    assert count_shuffled_rows(plan) == 8


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def empty_silver(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return SilverTable(session, f"{tmp_path}/silver")


@pytest.fixture
def shuffles(monkeypatch):
    """Capture (records written, records read) per shuffle, in order, for batch and scratch table writes."""
    shuffle_metrics = []

    def collect_shuffle_metrics(plan):
        metrics = plan.metrics()
        children = plan.children()
        for i in range(children.size()):
            collect_shuffle_metrics(children.apply(i))
        if plan.nodeName() == "Exchange":
            metric_names = ("shuffleRecordsWritten", "recordsRead")
            shuffle_metrics.append(
                tuple(metrics.apply(name).value() for name in metric_names)
            )

    def instrument(write):
        def instrumented_write(target, df, name):
            execution = df._jdf.queryExecution()
            execution.toRdd().count()
            collect_shuffle_metrics(execution.executedPlan())
            return write(target, df, name)

        return instrumented_write

    monkeypatch.setattr(AppendTable, "write", instrument(AppendTable.write))
    monkeypatch.setattr(ScratchWorkspace, "store", instrument(ScratchWorkspace.store))
    return shuffle_metrics


def make_event_sequence(count):
    return [make_event(at("00:00") + timedelta(minutes=i)) for i in range(count)]


def test_backfill_shuffles_each_row_once(empty_silver, shuffles):
    empty_silver.backfill(
        make_dataframe(
            empty_silver.spark,
            make_event_sequence(4000) + make_event_sequence(100),
            EVENT_SCHEMA,
        )
    )
    assert shuffles == [(4100, 4100)]
    assert empty_silver.read().count() == 4000


def test_backfill_materializes_parsed_messages_before_reuse(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(silver, events):
        plans.append(events._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(SilverTable, "backfill", capture_plan)
    topic = Topic(f"{tmp_path}/topic", "parquet")
    append_parquet_file(
        topic.location, [{"payload": make_payload("12:00")}], MESSAGE_SCHEMA
    )
    append_parquet_file(tmp_path / "history", [make_event("10:00")], EVENT_SCHEMA)
    layers.backfill_silver(spark, f"{tmp_path}/history", topic, f"{tmp_path}/silver")
    assert len(plans) == 1 and "from_json" not in plans[0]


def test_backfill_deduplicates_only_hot_keys_before_sorting(
    empty_silver, shuffles, tmp_path
):
    append_parquet_file(
        tmp_path / "history",
        make_event_sequence(4000) + make_event_sequence(1) * 2000,
        EVENT_SCHEMA,
    )
    empty_silver.backfill(empty_silver.spark.read.parquet(f"{tmp_path}/history"))
    assert [written for written, _ in shuffles] == [1, 4000]
    assert empty_silver.read().count() == 4000


def test_backfill_removes_widespread_duplicates_before_sorting(empty_silver, shuffles):
    empty_silver.backfill(
        make_dataframe(empty_silver.spark, make_event_sequence(4000) * 3, EVENT_SCHEMA)
    )
    assert shuffles[-1] == (4000, 4000)
    assert empty_silver.read().count() == 4000


def test_backfill_distributes_skewed_timestamp_across_all_tasks(empty_silver):
    rows = [make_event("10:00", user=f"u{i}") for i in range(4000)]
    empty_silver.backfill(
        make_dataframe(empty_silver.spark, rows + rows[::40], EVENT_SCHEMA)
    )
    files = [urlparse(path).path for path in empty_silver.read().inputFiles()]
    row_counts = [pq.read_metadata(path).num_rows for path in files]
    assert sum(row_counts) == 4000 and len(row_counts) == 8 and max(row_counts) < 1000


# Synthetic test data: distinct events that differ only in nulls, case, whitespace or a microsecond.
NEAR_DUPLICATE_EVENTS = [
    make_event("10:00"),
    make_event("10:00:00.000001"),
    make_event("10:00", user="A"),
    make_event("10:00", user="a "),
    make_event("10:00", kind=""),
    make_event("10:00", quantity=None),
    make_event("10:00", price=None),
    make_event("10:00", description=""),
    make_event("10:00", invoice_id="7"),
    make_event("10:00", stock_code="7"),
    make_event("0001-01-01 00:00"),
    make_event("1582-10-10 00:00"),
    make_event("9999-12-31 23:59:59.999999"),
]


@pytest.mark.parametrize(
    "copies",
    [
        [],
        NEAR_DUPLICATE_EVENTS[:1],
        NEAR_DUPLICATE_EVENTS * 2,
        [make_event("10:00", invoice_id="7")] * 2000 + NEAR_DUPLICATE_EVENTS[:1],
    ],
    ids=["none", "few", "many", "storm"],
)
def test_backfill_removes_only_exact_duplicates(spark, tmp_path, copies):
    silver = SilverTable(spark, str(tmp_path))
    silver.backfill(make_dataframe(spark, NEAR_DUPLICATE_EVENTS + copies, EVENT_SCHEMA))
    assert rows_of(silver.read(), *EVENT_COLUMNS) == rows_of(
        make_dataframe(spark, NEAR_DUPLICATE_EVENTS, EVENT_SCHEMA)
    )


def test_empty_backfill_writes_empty_batch(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path))
    silver.backfill(make_dataframe(spark, [], EVENT_SCHEMA))
    assert silver.batch_ids() == [-1] and silver.read().count() == 0


def test_redelivered_events_are_shuffled_once(empty_silver, shuffles):
    empty_silver.backfill(
        make_dataframe(empty_silver.spark, make_event_sequence(300), EVENT_SCHEMA)
    )
    shuffles.clear()
    empty_silver.write(
        make_dataframe(empty_silver.spark, make_event_sequence(320), EVENT_SCHEMA), 0
    )
    # In order: the Bloom filter words, the batch plus its matching silver rows, and the new events.
    assert shuffles == [(320, 320), (620, 620), (20, 20)]
    assert rows_of(empty_silver.read().groupBy("batch_id").count()) == [
        (-1, 300),
        (0, 20),
    ]


def test_incremental_write_deduplicates_hot_keys_before_shuffling(
    empty_silver, shuffles
):
    empty_silver.backfill(
        make_dataframe(empty_silver.spark, make_event_sequence(1), EVENT_SCHEMA)
    )
    shuffles.clear()
    empty_silver.write(
        make_dataframe(
            empty_silver.spark, make_event_sequence(2) * 2000, EVENT_SCHEMA
        ).coalesce(1),
        0,
    )
    assert shuffles == [(2, 2), (3, 3), (1, 1)]


def test_incremental_write_removes_only_exact_duplicates(spark, tmp_path):
    post_1900_events = [
        row for row in NEAR_DUPLICATE_EVENTS if row["event_ts"].year > 1900
    ]
    silver = SilverTable(spark, str(tmp_path))
    backfill_events = post_1900_events[::2]
    new_events = post_1900_events[1::2]
    silver.backfill(make_dataframe(spark, backfill_events, EVENT_SCHEMA))
    for batch_id, rows in enumerate([post_1900_events * 2, [], post_1900_events]):
        silver.write(make_dataframe(spark, rows, EVENT_SCHEMA), batch_id)
    streamed_df = silver.read().filter("batch_id >= 0")
    assert rows_of(streamed_df, *EVENT_COLUMNS) == rows_of(
        make_dataframe(spark, new_events, EVENT_SCHEMA)
    )
    assert silver.batch_ids() == [-1, 0, 1, 2]


@pytest.mark.slow
def test_layers_in_alternate_format_load_incrementally(spark, tmp_path):
    topic = Topic(f"{tmp_path}/topic", "parquet")
    root = f"{tmp_path}/lake"
    for timestamps in (["10:00", "10:00:30"], ["10:00", "09:00", "11:00"], []):
        append_parquet_file(
            topic.location,
            [{"payload": make_payload(ts)} for ts in timestamps],
            MESSAGE_SCHEMA,
        )
        audit_df = layers_in_format(spark, topic, root, "orc", {"compression": "zlib"})
    assert rows_of(audit_df, "table_name", "row_count", "event_count") == [
        ("bronze", 5, 5),
        ("feature_table", 1, 3),
        ("gold", 3, 4),
        ("silver", 4, 4),
    ]
    assert all(
        path.endswith(".zlib.orc")
        for path in spark.read.orc(f"{root}/silver").inputFiles()
    )


def test_unavailable_format_is_rejected_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="'papyrus' is not installed"):
        layers_in_format(spark, Topic(str(tmp_path)), f"{tmp_path}/lake", "papyrus")
    assert not (tmp_path / "lake").exists()


def test_message_log_evolves_schema_without_rewriting_files(spark, tmp_path):
    topic = Topic(f"{tmp_path}/topic", "parquet")
    log_path = tmp_path / "log"
    extra_fields = [{}, {"kanal": "app"}, {}, {"raw": {"Country": "Velmora"}}]
    messages = [
        {
            "message_id": day,
            "broker_ts": at(f"2024-01-0{day}"),
            "payload": make_payload("10:00", **fields),
        }
        for day, fields in enumerate(extra_fields, start=1)
    ]
    append_parquet_file(topic.location, messages[:2], MESSAGE_SCHEMA)
    log_messages(spark, topic, str(log_path))
    initial_files = set(log_path.glob("batch_id=*/*.parquet"))
    append_parquet_file(topic.location, messages[2:], MESSAGE_SCHEMA)
    log_df = log_messages(spark, topic, str(log_path))

    assert rows_of(log_df, "message_id", "country", "channel") == [
        (1, None, None),
        (2, None, "app"),
        (3, None, None),
        (4, "Velmora", None),
    ]
    files = sorted(log_path.glob("batch_id=*/*.parquet"))
    assert initial_files == set(files[:2])
    added_columns = [pq.read_schema(path).names[5:] for path in files]
    assert added_columns == [[], ["channel"], ["channel"], ["country", "channel"]]


def test_message_log_appends_same_day_messages_on_next_run(spark, tmp_path):
    topic = Topic(f"{tmp_path}/topic", "parquet")
    for message_id in (1, 2):
        message = {
            "message_id": message_id,
            "broker_ts": at("10:00"),
            "payload": make_payload("10:00"),
        }
        append_parquet_file(topic.location, [message], MESSAGE_SCHEMA)
        log_df = log_messages(spark, topic, f"{tmp_path}/log")
    assert rows_of(log_df, "message_id") == [(1,), (2,)]


def test_message_log_resumes_without_duplicates_after_failure_between_days(
    spark, tmp_path, monkeypatch
):
    topic = Topic(f"{tmp_path}/topic", "parquet")
    original_commit = AppendTable.commit
    messages = [
        {"message_id": day, "broker_ts": at(f"2024-01-0{day}")} for day in (1, 2)
    ]
    append_parquet_file(
        topic.location,
        [{**message, "payload": make_payload("10:00")} for message in messages],
        MESSAGE_SCHEMA,
    )

    def commit_then_fail(table, batch):
        original_commit(table, batch)
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="to fail"
    ):
        patch.setattr(AppendTable, "commit", commit_then_fail)
        log_messages(spark, topic, f"{tmp_path}/log")
    assert rows_of(log_messages(spark, topic, f"{tmp_path}/log"), "message_id") == [
        (1,),
        (2,),
    ]
