"""Tests for streaming jobs across micro-batches and restarts. Malformed payloads are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from spendcast.jobs import layers, streams
from spendcast.jobs.features import features_from_topic
from spendcast.plans import features_sql, streams_sql
from spendcast.plans.streams import reads_during_stream_writes
from spendcast.schemas import EVENT_SCHEMA, LOADED_EVENT_SCHEMA, MESSAGE_SCHEMA
from spendcast.session import session_settings
from spendcast.sources import folders
from spendcast.sources.incremental import AppendTable, UpsertTable
from spendcast.sources.shop import (
    SHOP_TABLE_SCHEMAS,
    get_shop_table_path,
    read_shop_table,
)
from spendcast.sources.tables import read_file_stream
from spendcast.sources.topics import Topic, read_event_stream
from spendcast.streaming import loads
from spendcast.streaming.activity import get_activity_table, upsert_activity
from spendcast.streaming.drills import run_concurrent_read_check
from spendcast.streaming.medallion import Lake, start_silver_stream, build_silver_events
from spendcast.streaming.replay import estimate_state_partitions
from spendcast.streaming.runner import StreamOptions
from spendcast.streaming.state import UNBOUNDED_LATENESS
from tests.building import (
    at,
    append_parquet_file,
    make_event,
    make_dataframe,
    make_payload,
    write_parquet_file,
)
from tests.comparing import assert_same_rows, rows_of, run_duckdb_query

pytestmark = pytest.mark.slow

STREAM_OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "input").mkdir()
    return Topic(f"{tmp_path}/input", "parquet")


@pytest.fixture
def sink(tmp_path):
    return f"{tmp_path}/table", f"{tmp_path}/checkpoint"


@pytest.fixture
def through_a_crash(awkward_shop, topic, monkeypatch):
    """Return a runner that feeds a shop table to a job in three batches, crashing after the second is written."""

    def run(table_name, job, failing_table_cls):
        rows = pq.read_table(get_shop_table_path(awkward_shop, table_name)).to_pylist()
        original_write = failing_table_cls.write

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("made to fail")

        append_parquet_file(topic.location, rows[2::3], SHOP_TABLE_SCHEMAS[table_name])
        job()
        append_parquet_file(topic.location, rows[1::3], SHOP_TABLE_SCHEMAS[table_name])
        with monkeypatch.context() as patch:
            patch.setattr(failing_table_cls, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="made to fail"):
                job()
        append_parquet_file(topic.location, rows[0::3], SHOP_TABLE_SCHEMAS[table_name])
        return job().toArrow()

    return run


def send_events(topic, *events):
    append_parquet_file(
        topic.location,
        [{"payload": make_payload(*event)} for event in events],
        MESSAGE_SCHEMA,
    )


def test_bronze_recovers_from_crash(spark, awkward_shop, through_a_crash, topic, sink):
    def job():
        return streams.ingest_bronze(spark, topic, *sink)

    actual = through_a_crash("topic_messages", job, AppendTable)
    assert_same_rows(
        actual, run_duckdb_query(streams_sql.BRONZE_MESSAGES, awkward_shop)
    )


def test_silver_recovers_from_crash(spark, awkward_shop, through_a_crash, topic, sink):
    def job():
        return streams.clean_silver(
            spark, topic, *sink, UNBOUNDED_LATENESS, STREAM_OPTIONS
        )

    actual = through_a_crash("topic_messages", job, AppendTable)
    assert_same_rows(actual, run_duckdb_query(streams_sql.SILVER_EVENTS, awkward_shop))
    batch_df = build_silver_events(
        read_shop_table(spark, awkward_shop, "topic_messages")
    )
    assert_same_rows(actual, batch_df.toArrow())


def test_gold_recovers_from_crash(
    spark, awkward_shop, through_a_crash, topic, tmp_path
):
    def job():
        return streams.stream_layers(
            spark, topic, f"{tmp_path}/lake", UNBOUNDED_LATENESS, STREAM_OPTIONS
        )

    actual = through_a_crash("topic_messages", job, UpsertTable)
    assert_same_rows(
        actual, run_duckdb_query(streams_sql.EVENTS_PER_MINUTE, awkward_shop)
    )


def test_feature_job_recovers_from_crash(
    spark, awkward_shop, through_a_crash, topic, tmp_path
):
    def job():
        return features_from_topic(spark, topic, f"{tmp_path}/lake", state_partitions=2)

    actual = through_a_crash("topic_messages", job, AppendTable)
    assert_same_rows(
        actual, run_duckdb_query(features_sql.TOPIC_FEATURE_TABLE, awkward_shop)
    )


def test_quality_monitor_recovers_from_crash(
    spark, awkward_shop, through_a_crash, topic, sink
):
    def job():
        return streams.monitor_quality(spark, topic, *sink, STREAM_OPTIONS)

    actual = through_a_crash("topic_messages", job, UpsertTable)
    assert_same_rows(
        actual, run_duckdb_query(streams_sql.HOURLY_QUALITY_METRICS, awkward_shop)
    )


def test_customer_activity_recovers_from_crash(
    spark, awkward_shop, through_a_crash, topic, sink
):
    def job():
        return streams.track_activity(spark, topic.location, *sink, STREAM_OPTIONS)

    actual = through_a_crash("event_history", job, UpsertTable)
    assert_same_rows(
        actual, run_duckdb_query(streams_sql.CUSTOMER_ACTIVITY, awkward_shop)
    )


def test_activity_upsert_does_not_read_target_table(spark, topic, sink, monkeypatch):
    table = get_activity_table(spark, sink[0])
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "read", None)
        for items in ("xy", "yz"):
            append_parquet_file(
                topic.location,
                [make_event("10:00", item=item) for item in items],
                EVENT_SCHEMA,
            )
            stream_df = read_file_stream(spark, topic.location, EVENT_SCHEMA)
            upsert_activity(
                stream_df, table, sink[1], STREAM_OPTIONS
            ).awaitTermination()
    assert rows_of(table.read(), "total_interactions", "unique_items_viewed") == [
        (4, 3)
    ]


def test_silver_drops_only_events_at_or_before_watermark(spark, topic, sink):
    send_events(topic, ("10:00", "a"), ("10:30", "a"))
    streams.clean_silver(spark, topic, *sink, options=STREAM_OPTIONS)
    send_events(
        topic,
        ("10:30", "a"),
        ("10:20", "on the watermark"),
        ("10:20:00.001", "in time"),
    )
    silver_df = streams.clean_silver(spark, topic, *sink, options=STREAM_OPTIONS)
    assert rows_of(silver_df, "user_id") == [("a",), ("a",), ("in time",)]


def test_silver_evicts_state_older_than_watermark(spark, topic, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    for events in ([("10:00",), ("10:19",), ("10:30",)], [("10:31",)]):
        send_events(topic, *events)
        messages_df = read_event_stream(spark, topic)
        query = start_silver_stream(
            messages_df, lake.silver, lake.checkpoint("silver"), options=STREAM_OPTIONS
        )
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 2


def test_unbounded_lateness_keeps_events_with_extreme_timestamps(spark, topic, sink):
    timestamps = [
        "9999-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "1900-06-01 12:00:00",
        "10:00",
    ]
    for batch_timestamps in (timestamps[:2], timestamps[1:]):
        send_events(topic, *[(ts,) for ts in batch_timestamps])
        silver_df = streams.clean_silver(
            spark, topic, *sink, UNBOUNDED_LATENESS, STREAM_OPTIONS
        )
    assert rows_of(silver_df, "event_ts") == sorted((at(ts),) for ts in timestamps)


def test_rejects_new_checkpoint_for_existing_table(spark, topic, sink):
    table_path, checkpoint_path = sink
    send_events(topic, ("10:00",))
    original_conf = spark.conf.getAll
    streams.ingest_bronze(spark, topic, table_path, checkpoint_path, STREAM_OPTIONS)
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="another checkpoint"):
        streams.ingest_bronze(spark, topic, table_path, f"{checkpoint_path}-new")


def test_running_streams_propagate_new_messages_to_gold(spark, topic, tmp_path):
    session = spark.newSession()
    options = StreamOptions(timedelta(seconds=0.2), state_partitions=1)
    lake = Lake(session, f"{tmp_path}/lake")

    def await_gold(expected):
        deadline = time.monotonic() + 120
        while rows_of(lake.gold.read(), "event_count") != expected:
            assert not future.done(), future.result()
            assert time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_layers, session, topic, lake.root, options=options
        )
        try:
            send_events(topic, ("10:00", "a"))
            await_gold([(1,)])
            send_events(topic, ("10:00", "a"), ("10:00:59.999", "b"), ("10:01", "b"))
            await_gold([(1,), (2,)])
        finally:
            for query in session.streams.active:
                query.stop()


EVENTS_BY_LOAD = {
    1: [("1969-12-31 23:58:30", "z"), ("10:00", "a"), ("10:00", "a"), ("10:01", "a")],
    2: [("10:00", "a"), ("10:00:45", "c"), ("10:30", "a")],
    3: [("10:02", "too late"), ("10:20", "on the watermark"), ("10:25", "b")],
    4: [("10:41", "a")],
}


def make_events_through_load(spark, last_load):
    rows = [
        make_event(*row, load_no=load)
        for load in range(1, last_load + 1)
        for row in EVENTS_BY_LOAD[load]
    ]
    return make_dataframe(spark, rows, LOADED_EVENT_SCHEMA)


@pytest.mark.parametrize("stops", [[4], [2, 3, 4, 4]], ids=["at once", "with restarts"])
def test_each_load_uses_watermark_from_previous_loads(spark, tmp_path, stops):
    for last_load in stops:
        events_df = make_events_through_load(spark, last_load)
        accepted_df = loads.ingest_on_time_events(
            events_df, str(tmp_path), options=STREAM_OPTIONS
        )
    assert rows_of(accepted_df, "first_load", "event_ts") == [
        (1, at("1969-12-31 23:58:30")),
        (1, at("10:00")),
        (1, at("10:01")),
        (2, at("10:00:45")),
        (2, at("10:30")),
        (3, at("10:25")),
        (4, at("10:41")),
    ]


def test_deduplication_state_holds_only_events_that_can_repeat_across_loads(
    spark, tmp_path, monkeypatch
):
    queries = []
    original_write_stream = loads.write_stream_table

    def start_and_capture_query(*args, **kwargs):
        queries.append(original_write_stream(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(loads, "write_stream_table", start_and_capture_query)
    times_by_load = {
        1: ["08:00", "09:00", "09:55", "10:00"],
        2: ["09:55", "11:00", "12:00", "13:00"],
    }
    rows = [
        make_event(ts, load_no=load)
        for load in times_by_load
        for ts in times_by_load[load]
    ] * 2
    history_df = make_dataframe(spark, rows, LOADED_EVENT_SCHEMA)
    accepted_df = loads.ingest_on_time_events(
        history_df, str(tmp_path), options=STREAM_OPTIONS
    )
    assert rows_of(accepted_df, "first_load") == [(1,)] * 4 + [(2,)] * 3
    nonempty_batches = [
        progress for progress in queries[0].recentProgress if progress.numInputRows
    ]
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in nonempty_batches
    ] == [2, 2]


@pytest.mark.parametrize(
    "calls", [[(1, 2, 3, 4)], [(1,), (2, 3), (4,)]], ids=["at once", "apart"]
)
def test_deduplicates_events_at_load_boundaries(spark, tmp_path, calls):
    first_load = ["09:00", "09:49:59.999999", "09:50", "09:50:00.000001", "10:00"]
    third_load = [
        *first_load,
        "10:00:00.000001",
        "10:49:59.999999",
        "10:50",
        "10:50:00.000001",
        "11:00",
    ]
    times_by_load = {
        1: first_load,
        2: ["08:00", "09:30", "09:51"],
        3: third_load,
        4: [*third_load, "10:55", "11:01"],
    }
    rows = [
        make_event(ts, load_no=load)
        for load in times_by_load
        for ts in times_by_load[load]
    ] * 2
    write_parquet_file(
        get_shop_table_path(str(tmp_path), "event_history"), rows, LOADED_EVENT_SCHEMA
    )
    for load_numbers in calls:
        new_df = make_dataframe(
            spark,
            [row for row in rows if row["load_no"] in load_numbers],
            LOADED_EVENT_SCHEMA,
        )
        accepted_df = loads.ingest_on_time_events(
            new_df, f"{tmp_path}/timely", options=STREAM_OPTIONS
        )
    assert_same_rows(
        accepted_df.toArrow(),
        run_duckdb_query(streams_sql.ON_TIME_EVENTS, str(tmp_path)),
    )


@pytest.mark.parametrize(("mib_per_core", "parts_per_core"), [(3, 1), (20, 3)])
def test_state_partitions_exceed_core_count_only_for_large_loads(
    spark, monkeypatch, mib_per_core, parts_per_core
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        folders, "size_in_bytes", lambda *_: 5 * cores * mib_per_core * 2**20
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(50 * cores)}):
        assert (
            estimate_state_partitions(spark, "history", batches=5)
            == parts_per_core * cores
        )


def test_minute_windows_are_emitted_after_closing(spark, tmp_path):
    expected = []
    new_windows_by_load = {
        1: [("1969-12-31 23:58", 1)],
        2: [("10:00", 4), ("10:01", 1)],
        3: [],
        4: [("10:20", 1), ("10:25", 1), ("10:30", 1)],
    }
    for last_load, new_windows in new_windows_by_load.items():
        closed_df = loads.count_closed_minutes(
            make_events_through_load(spark, last_load),
            str(tmp_path),
            options=STREAM_OPTIONS,
        )
        expected += [(at(start), count) for start, count in new_windows]
        assert rows_of(closed_df, "window_start", "event_count") == expected


def test_concurrent_readers_see_only_complete_batches(spark, sample_shop):
    report = rows_of(
        reads_during_stream_writes(spark, sample_shop), "always_whole", "stored_rows"
    )
    assert [is_complete for is_complete, _ in report] == [True] * 3
    expected_count = run_duckdb_query(streams_sql.SILVER_EVENTS, sample_shop).num_rows
    assert sum(row_count for _, row_count in report) == expected_count


def test_concurrent_read_check_detects_non_atomic_writes(spark, tmp_path, monkeypatch):
    def non_atomic_folder(spark, root, name):
        return nullcontext(f"{root}/{name}")

    monkeypatch.setattr(folders, "atomic_folder", non_atomic_folder)
    messages_df = make_dataframe(
        spark,
        [{"broker_ts": at("10:00"), "payload": make_payload("10:00")}],
        MESSAGE_SCHEMA,
    )
    report_df = run_concurrent_read_check(messages_df, Lake(spark, str(tmp_path)))
    columns = "overlapping_reads", "rows_seen_before_commit", "always_whole"
    assert rows_of(report_df, *columns) == [(1, 1, False)]


@pytest.mark.parametrize("fmt", ["text", "parquet", "kafka"])
def test_sources_have_no_per_trigger_limit_by_default(
    spark, tmp_path, monkeypatch, fmt
):
    def fake_load(reader, *args, **options):
        raise LookupError([name for name in options if name.endswith("PerTrigger")])

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    with pytest.raises(LookupError) as exc_info:
        read_event_stream(spark, Topic(str(tmp_path), fmt))
    assert exc_info.value.args == ([],)


def test_multi_file_load_is_processed_as_one_micro_batch(spark, tmp_path):
    hours_by_load = {1: range(0, 6), 2: range(6, 12)}
    rows = [
        make_event(f"{hour:02}:00", load_no=load)
        for load in hours_by_load
        for hour in hours_by_load[load]
    ] * 3
    repartitioned_df = make_dataframe(spark, rows, LOADED_EVENT_SCHEMA).repartition(6)
    accepted_df = loads.ingest_on_time_events(repartitioned_df, f"{tmp_path}/timely")
    closed_df = loads.count_closed_minutes(
        repartitioned_df, f"{tmp_path}/minutes", options=STREAM_OPTIONS
    )

    assert len(list(tmp_path.glob("timely/inbox/load_no=1/*.parquet"))) > 3
    assert len(list(tmp_path.glob("timely/accepted/batch_id=*"))) == 2
    assert len(list(tmp_path.glob("timely/checkpoint/state/0/[0-9]"))) == 8
    timestamps = [at(f"{hour:02}:00") for hour in range(12)]
    assert rows_of(accepted_df, "event_ts", "first_load") == list(
        zip(timestamps, [1] * 6 + [2] * 6)
    )
    assert rows_of(closed_df, "window_start", "event_count") == [
        (ts, 3) for ts in timestamps[:-1]
    ]


def test_silver_reads_multi_file_bronze_batch_as_one_micro_batch(
    spark, topic, tmp_path
):
    for hour in (15, 14, 13, 12, 15):
        send_events(topic, (f"{hour}:00",))
    gold_df = streams.stream_layers(
        spark, topic, f"{tmp_path}/lake", options=STREAM_OPTIONS
    )
    assert len(list(tmp_path.glob("lake/bronze/batch_id=0/*.parquet"))) > 1
    assert rows_of(gold_df, "event_count") == [(1,)] * 4


def test_watermark_has_microsecond_precision(spark, tmp_path):
    boundary_times = ["10:20:00.000500", "10:20:00.000900", "10:20:00.000901"]
    rows = [
        make_event("10:30:00.000900", load_no=1),
        *(make_event(ts, load_no=2) for ts in boundary_times),
    ]
    history_df = make_dataframe(spark, rows, LOADED_EVENT_SCHEMA)
    accepted_df = loads.ingest_on_time_events(
        history_df, str(tmp_path), options=STREAM_OPTIONS
    )
    assert rows_of(accepted_df, "event_ts") == [
        (at(boundary_times[2]),),
        (at("10:30:00.000900"),),
    ]


@pytest.mark.parametrize(
    "lateness", [UNBOUNDED_LATENESS, timedelta(minutes=10)], ids=["any", "finite"]
)
def test_stream_appends_to_backfilled_table_without_duplicates(
    spark, topic, tmp_path, lateness
):
    lake = Lake(spark, f"{tmp_path}/lake")
    append_parquet_file(
        tmp_path / "history",
        [make_event("09:00", "old"), make_event("10:00", "resent")],
        EVENT_SCHEMA,
    )
    backfilled_df = layers.backfill_silver(
        spark, f"{tmp_path}/history", topic, lake.silver.path
    )
    send_events(topic, ("10:00", "resent"), ("10:00", "new"))
    gold_df = streams.stream_layers(spark, topic, lake.root, lateness, STREAM_OPTIONS)

    silver_df = lake.silver.read()
    assert rows_of(silver_df, "user_id", "batch_id") == [
        ("new", 0),
        ("old", -1),
        ("resent", -1),
    ]
    assert set(backfilled_df.inputFiles()) < set(silver_df.inputFiles())
    assert rows_of(gold_df, "window_start", "event_count") == [
        (at("09:00"), 1),
        (at("10:00"), 2),
    ]
    assert (tmp_path / "lake/checkpoints/silver/state/0").exists() == (
        lateness != UNBOUNDED_LATENESS
    )
