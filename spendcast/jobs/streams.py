"""Streaming jobs. Each resumes from its checkpoint and returns its output table on termination."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendcast.ml.regressors import LINEAR_REGRESSION
from spendcast.ml.training import predict
from spendcast.operators.quality import hourly_health
from spendcast.schemas import CUSTOMER_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA
from spendcast.sources.incremental import BATCH_ID, AppendTable, UpsertTable
from spendcast.sources.models import load_models
from spendcast.sources.silver import SilverTable
from spendcast.sources.tables import read_file_stream
from spendcast.sources.topics import Topic, read_event_stream
from spendcast.streaming.activity import get_activity_table, upsert_activity
from spendcast.streaming.medallion import (
    Lake,
    start_bronze_stream,
    run_medallion,
    start_silver_stream,
)
from spendcast.streaming.runner import AVAILABLE_NOW, StreamOptions, write_stream_table
from spendcast.streaming.state import DEFAULT_LATENESS

HOURLY_HEALTH_SCHEMA = (
    "hour_start timestamp, message_count bigint, malformed bigint, incomplete bigint, "
    "valid_count bigint, delayed_count bigint"
)


def ingest_bronze(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Append a topic's raw messages to a bronze table with exactly-once semantics."""
    bronze_table = AppendTable(spark, table, MESSAGE_SCHEMA)
    start_bronze_stream(
        read_event_stream(spark, topic), bronze_table, checkpoint, options
    ).awaitTermination()
    return bronze_table.read().drop(BATCH_ID)


def clean_silver(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    lateness: timedelta = DEFAULT_LATENESS,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Parse and deduplicate a topic's valid events and append them to a silver table."""
    silver_table = SilverTable(spark, table)
    messages_df = read_event_stream(spark, topic)
    start_silver_stream(
        messages_df, silver_table, checkpoint, lateness, options
    ).awaitTermination()
    return silver_table.read().drop(BATCH_ID, "event_date")


def stream_layers(
    spark: SparkSession,
    topic: Topic,
    root: str,
    lateness: timedelta = DEFAULT_LATENESS,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Run the medallion pipeline under ``root`` and return the gold per-minute event counts."""
    lakehouse = Lake(spark, root)
    run_medallion(topic, lakehouse, lateness, options)
    return lakehouse.gold.read()


def monitor_quality(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert hourly counts of malformed, incomplete and delayed messages.

    State grows by only one row per hour, so no watermark is needed and late data is never dropped.
    """
    health_table = UpsertTable(spark, table, HOURLY_HEALTH_SCHEMA, keys=("hour_start",))
    health_df = hourly_health(read_event_stream(spark, topic))
    write_stream_table(health_df, health_table, checkpoint, options).awaitTermination()
    return health_table.read()


def track_activity(
    spark: SparkSession,
    events: str,
    table: str,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's running activity and spending totals as event files arrive."""
    activity_table = get_activity_table(spark, table)
    events_df = read_file_stream(spark, events, EVENT_SCHEMA)
    upsert_activity(events_df, activity_table, checkpoint, options).awaitTermination()
    return activity_table.read()


def score_stream(
    spark: SparkSession,
    customers: str,
    models: str,
    table: str,
    checkpoint: str,
    model_type: str = LINEAR_REGRESSION,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Append a saved model's prediction for each incoming row, or null if a feature is invalid."""
    model = load_models(spark, models, [model_type])[model_type]
    scored_df = predict(
        model, read_file_stream(spark, customers, CUSTOMER_SCHEMA)
    ).select("user_id", "prediction")
    predictions_table = AppendTable(spark, table, "user_id string, prediction double")
    write_stream_table(
        scored_df, predictions_table, checkpoint, options
    ).awaitTermination()
    return predictions_table.read().drop(BATCH_ID)
