"""Query plans that run the streaming jobs over stored tables until all input is processed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs import streams
from spendcast.ml.regressors import LINEAR_REGRESSION
from spendcast.plans.models import trained_models
from spendcast.sources.models import save_models
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.shop import get_shop_table_path, read_shop_table, get_shop_topic
from spendcast.streaming import drills, loads
from spendcast.streaming.medallion import Lake
from spendcast.streaming.replay import estimate_state_partitions
from spendcast.streaming.runner import StreamOptions
from spendcast.streaming.state import UNBOUNDED_LATENESS


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's raw messages exactly once and return the bronze table."""
    return streams.ingest_bronze(
        spark, get_shop_topic(data_dir), *_new_sink_paths(spark, "bronze")
    )


def silver_clean_stream(
    spark: SparkSession, data_dir: str, lateness: timedelta = UNBOUNDED_LATENESS
) -> DataFrame:
    """Parse, validate and deduplicate the topic's events and return the silver table."""
    topic = get_shop_topic(data_dir)
    options = _get_stream_options_for_table(spark, data_dir, "topic_messages")
    return streams.clean_silver(
        spark, topic, *_new_sink_paths(spark, "silver"), lateness, options
    )


def medallion_stream(
    spark: SparkSession, data_dir: str, lateness: timedelta = UNBOUNDED_LATENESS
) -> DataFrame:
    """Stream the topic through bronze, silver and gold and return the per-minute event counts."""
    topic = get_shop_topic(data_dir)
    options = _get_stream_options_for_table(spark, data_dir, "topic_messages")
    return streams.stream_layers(
        spark, topic, new_scratch_path(spark, "lake"), lateness, options
    )


def stream_late_event_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history one load at a time and return events within a ten-minute watermark."""
    history_df = read_shop_table(spark, data_dir, "event_history")
    root = new_scratch_path(spark, "timely")
    return loads.ingest_on_time_events(
        history_df, root, options=_get_stream_options_for_load(spark, data_dir)
    )


def stream_closed_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history one load at a time and return final counts per minute and event type."""
    history_df = read_shop_table(spark, data_dir, "event_history")
    root = new_scratch_path(spark, "minutes")
    return loads.count_closed_minutes(
        history_df, root, options=_get_stream_options_for_load(spark, data_dir)
    )


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full history and return each customer's cumulative activity and spending."""
    events_path = get_shop_table_path(data_dir, "event_history")
    options = _get_stream_options_for_table(spark, data_dir, "event_history")
    return streams.track_activity(
        spark, events_path, *_new_sink_paths(spark, "activity"), options
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete and delayed messages per arrival hour."""
    topic = get_shop_topic(data_dir)
    options = _get_stream_options_for_table(spark, data_dir, "topic_messages")
    return streams.monitor_quality(
        spark, topic, *_new_sink_paths(spark, "health"), options
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained linear regression model and use it to score a stream of customer rows."""
    customers_path = get_shop_table_path(data_dir, "training_customers")
    models_path = new_scratch_path(spark, "models")
    save_models(spark, trained_models(spark, data_dir, LINEAR_REGRESSION), models_path)
    return streams.score_stream(
        spark, customers_path, models_path, *_new_sink_paths(spark, "predictions")
    )


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the bronze table per topic partition after recovering from a mid-write crash."""
    lakehouse = Lake(spark, new_scratch_path(spark, "recovery-drill"))
    return drills.run_crash_recovery_check(
        read_shop_table(spark, data_dir, "topic_messages"), lakehouse
    )


def reads_during_stream_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each silver batch appeared atomically to concurrent readers."""
    lakehouse = Lake(spark, new_scratch_path(spark, "read-drill"))
    return drills.run_concurrent_read_check(
        read_shop_table(spark, data_dir, "topic_messages"), lakehouse
    )


def _new_sink_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return unique scratch paths for a sink table and its checkpoint."""
    root = new_scratch_path(spark, purpose)
    return f"{root}/table", f"{root}/checkpoint"


def _get_stream_options_for_table(
    spark: SparkSession, data_dir: str, name: str
) -> StreamOptions:
    return StreamOptions(
        state_partitions=estimate_state_partitions(
            spark, get_shop_table_path(data_dir, name)
        )
    )


def _get_stream_options_for_load(spark: SparkSession, data_dir: str) -> StreamOptions:
    num_batches = (
        read_shop_table(spark, data_dir, "event_history")
        .select("load_no")
        .distinct()
        .count()
    )
    num_partitions = estimate_state_partitions(
        spark, get_shop_table_path(data_dir, "event_history"), num_batches
    )
    return StreamOptions(state_partitions=num_partitions)
