"""Streaming queries over numbered loads of typed events, with one micro-batch per load."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.utc import timestamp_literal, to_micros
from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.timeline import compute_time_span
from spendcast.schemas import EVENT_SCHEMA
from spendcast.sources.incremental import BATCH_ID, AppendTable
from spendcast.sources.tables import create_small_df
from spendcast.streaming.replay import replay_batches
from spendcast.streaming.runner import AVAILABLE_NOW, StreamOptions, write_stream_table
from spendcast.streaming.state import (
    DEFAULT_LATENESS,
    deduplicate_events,
    count_events_by_window,
)

CLOSED_MINUTE_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, event_count bigint"


def ingest_on_time_events(
    loads: DataFrame,
    root: str,
    lateness: timedelta = DEFAULT_LATENESS,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and store complete events, dropping those at or behind the watermark.

    The watermark and deduplication state are checkpointed under ``root``, so a later call
    processes only new loads. Returns the table of accepted events.

    Only events that could be duplicated in another load go through the state store. The rest
    would be evicted before any lookup, so they are deduplicated within their own batch only.
    """
    spark = loads.sparkSession
    landing_table = AppendTable(spark, f"{root}/inbox", EVENT_SCHEMA, "load_no")
    accepted_table = AppendTable(
        spark, f"{root}/accepted", f"{EVENT_SCHEMA}, first_load int"
    )
    complete_df = drop_incomplete(loads)
    spans_df = _compute_exclusive_spans(complete_df, landing_table, lateness)

    def start_query(stream_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        exclusive_df, overlapping_df = _split_by_span(stream_df, spans_df)
        events = deduplicate_events(overlapping_df, lateness, col("load_no"))
        events = events.withColumnRenamed("first_arrival", "first_load")
        events = events.unionByName(
            exclusive_df.withColumnRenamed("load_no", "first_load")
        )
        drop_late_events = _make_exact_watermark_filter(accepted_table, lateness)

        def filter_and_deduplicate(batch_df: DataFrame) -> DataFrame:
            return drop_late_events(batch_df).distinct()

        return write_stream_table(
            events,
            accepted_table,
            f"{root}/checkpoint",
            options,
            prepare=filter_and_deduplicate,
        )

    replay_batches(complete_df, landing_table, start_query, options)
    return accepted_table.read().drop(BATCH_ID)


def count_closed_minutes(
    loads: DataFrame,
    root: str,
    lateness: timedelta = DEFAULT_LATENESS,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Append final counts per event type for each one-minute window the watermark has passed.

    Each window is written once. Open windows are checkpointed under ``root``, so a later call
    processes only new loads. Returns the table of closed windows.
    """
    spark = loads.sparkSession
    landing_table = AppendTable(
        spark, f"{root}/inbox", "event_ts timestamp, event_type string", "load_no"
    )
    counts_table = AppendTable(spark, f"{root}/closed_minutes", CLOSED_MINUTE_SCHEMA)

    def start_query(stream_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        counts_df = count_events_by_window(stream_df, lateness, by=["event_type"])
        return write_stream_table(
            counts_df, counts_table, f"{root}/checkpoint", options, mode="append"
        )

    events = drop_incomplete(loads).select("load_no", "event_ts", "event_type")
    replay_batches(
        events, landing_table, start_query, replace(options, close_when_idle=True)
    )
    return counts_table.read().drop(BATCH_ID)


def _compute_exclusive_spans(
    events: DataFrame, landing_table: AppendTable, lateness: timedelta
) -> DataFrame:
    """Return, per pending load, the event-time range in which no other load has on-time events.

    A load is pending if it is not yet in ``landing_table``. ``after`` is the maximum event time of
    all earlier loads (null for the first load), and ``before`` is the watermark set by the load.
    Both bounds are exclusive and in microseconds.
    """
    pending_df = events.filter(~col("load_no").isin(landing_table.batch_ids()))
    load_max_df = pending_df.groupBy("load_no").agg(
        unix_micros(F.max("event_ts")).alias("last")
    )
    max_ts = compute_time_span(landing_table.read()).last
    spans = []
    for load_no, load_max_ts in sorted(load_max_df.dropna().collect()):
        spans.append((load_no, max_ts, load_max_ts - to_micros(lateness)))
        max_ts = load_max_ts if max_ts is None else max(max_ts, load_max_ts)
    return create_small_df(
        landing_table.spark, spans, "load_no int, after bigint, before bigint"
    )


def _split_by_span(
    events: DataFrame, spans_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split events into those inside and outside their load's span. No span counts as outside."""
    event_micros = unix_micros("event_ts")
    is_inside = (isnull("after") | (event_micros > col("after"))) & (
        event_micros < col("before")
    )
    is_inside = is_inside.eqNullSafe(True)
    joined_df = events.join(broadcast(spans_df), "load_no", "left")
    inside_df = joined_df.filter(is_inside)
    outside_df = joined_df.filter(~is_inside)
    return inside_df.select(events.columns), outside_df.select(events.columns)


def _make_exact_watermark_filter(
    accepted_table: AppendTable, lateness: timedelta
) -> Callable[[DataFrame], DataFrame]:
    """Build a per-batch late-event filter based on the maximum event time in ``accepted_table``.

    Spark truncates its watermark to milliseconds, so it admits events that are late by less
    than a millisecond.
    """
    max_ts, last_batch_id = None, -1

    def drop_late_events(batch_df: DataFrame) -> DataFrame:
        nonlocal max_ts, last_batch_id
        if new_batch_ids := [
            batch_id
            for batch_id in accepted_table.batch_ids()
            if batch_id > last_batch_id
        ]:
            new_max_ts = compute_time_span(
                accepted_table.read().filter(col(BATCH_ID) > last_batch_id)
            ).last
            max_ts = max(
                (ts for ts in (max_ts, new_max_ts) if ts is not None), default=None
            )
            last_batch_id = new_batch_ids[-1]
        if max_ts is None:
            return batch_df
        return batch_df.filter(
            col("event_ts") > timestamp_literal(max_ts - to_micros(lateness))
        )

    return drop_late_events
