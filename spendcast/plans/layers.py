"""Silver and gold tables built and maintained in batch."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs import layers
from spendcast.jobs.message_log import log_messages
from spendcast.jobs.open_formats import layers_in_format
from spendcast.operators.cleaning import (
    drop_incomplete,
    find_duplicate_events,
    add_line_amount,
)
from spendcast.schemas import EVENT_COLUMNS
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.shop import get_shop_table_path, read_shop_table, get_shop_topic


def complete_events_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that have all required fields, with the line amount added."""
    events_df = drop_incomplete(read_shop_table(spark, data_dir, "event_history"))
    return add_line_amount(events_df.select(*EVENT_COLUMNS))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate events with their counts and the first and last loads containing them."""
    return find_duplicate_events(read_shop_table(spark, data_dir, "event_history"))


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the event history and the topic without dropping late events."""
    output_path = new_scratch_path(spark, "silver-backfill")
    return layers.backfill_silver(
        spark, _get_event_history_path(data_dir), get_shop_topic(data_dir), output_path
    )


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver up to the topic's last day, then stream the whole topic into it."""
    root = new_scratch_path(spark, "handover")
    paths = f"{root}/silver", f"{root}/checkpoint"
    return layers.backfill_then_stream(
        spark, _get_event_history_path(data_dir), get_shop_topic(data_dir), *paths
    )


def layers_in_chosen_format(
    spark: SparkSession, data_dir: str, fmt: str = "orc"
) -> DataFrame:
    """Write the bronze, silver, gold and feature tables in the given format and audit them."""
    return layers_in_format(
        spark, get_shop_topic(data_dir), new_scratch_path(spark, "lake"), fmt
    )


def silver_merge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge loads into silver incrementally, recording the first load containing each event."""
    output_path = new_scratch_path(spark, "silver-merged")
    return layers.merge_loads(spark, _get_event_history_path(data_dir), output_path)


def table_as_of_load(spark: SparkSession, data_dir: str, load_no: int = 9) -> DataFrame:
    """Return a snapshot of the event table as of the given load, to reproduce a past analysis."""
    archive = layers.archive_loads(
        spark, _get_event_history_path(data_dir), new_scratch_path(spark, "archive")
    )
    return archive.read_as_of(load_no).select("load_no", *EVENT_COLUMNS)


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid messages in daily batches, evolving the schema as producers add fields."""
    return log_messages(
        spark, get_shop_topic(data_dir), new_scratch_path(spark, "message-log")
    )


def gold_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly counts per event type, one load at a time."""
    output_path = new_scratch_path(spark, "gold-hourly")
    return layers.upsert_hourly_counts(
        spark, _get_event_history_path(data_dir), output_path
    )


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices, buyers, refunds and net revenue per day."""
    output_path = new_scratch_path(spark, "gold-daily-revenue")
    return layers.build_daily_revenue(
        spark, _get_event_history_path(data_dir), output_path
    )


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by net revenue for each month."""
    output_path = new_scratch_path(spark, "gold-top-products")
    return layers.build_top_products(
        spark, _get_event_history_path(data_dir), output_path
    )


def _get_event_history_path(data_dir: str) -> str:
    return get_shop_table_path(data_dir, "event_history")
