"""Jobs that build and refresh the customer feature table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.features import diff_feature_tables, feature_table
from spendcast.operators.timeline import PAST_PCT, compute_time_cutoff
from spendcast.schemas import EVENT_SCHEMA, FEATURE_TABLE_SCHEMA
from spendcast.sources.tables import read_validated_table, write_table
from spendcast.sources.topics import Topic
from spendcast.streaming.medallion import Lake, run_medallion
from spendcast.streaming.runner import StreamOptions
from spendcast.streaming.state import UNBOUNDED_LATENESS

FEATURE_TABLE_NAME = "feature_table"


def write_feature_table(
    events: DataFrame, output: str, past_pct: int = PAST_PCT
) -> DataFrame:
    """Overwrite the feature table, splitting valid events at ``past_pct`` of their time range."""
    valid_events = drop_incomplete(events)
    return write_table(
        feature_table(valid_events, compute_time_cutoff(valid_events, past_pct)), output
    )


def build_feature_table(
    spark: SparkSession,
    events: str,
    output: str,
    past_pct: int = PAST_PCT,
    fmt: str = "parquet",
) -> DataFrame:
    """Build the feature table from an event table and return the stored rows."""
    return write_feature_table(
        read_validated_table(spark, events, EVENT_SCHEMA, fmt), output, past_pct
    )


def refresh_feature_table(
    spark: SparkSession,
    events: str,
    output: str,
    past_pct: int = PAST_PCT,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrite an existing feature table and return a per-customer diff.

    The previous version stays current until the new one is committed, and remains readable after.
    """
    previous_df = read_validated_table(spark, output, FEATURE_TABLE_SCHEMA)
    return diff_feature_tables(
        previous_df, build_feature_table(spark, events, output, past_pct, fmt)
    )


def features_from_topic(
    spark: SparkSession,
    topic: Topic,
    root: str,
    lateness: timedelta = UNBOUNDED_LATENESS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Ingest the topic's new messages into bronze and silver, then rebuild the feature table."""
    lakehouse = Lake(spark, root)
    options = StreamOptions(state_partitions=state_partitions)
    run_medallion(topic, lakehouse, lateness, options, up_to="silver")
    return write_feature_table(lakehouse.silver.read(), f"{root}/{FEATURE_TABLE_NAME}")
