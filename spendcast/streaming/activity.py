"""Streaming aggregation of exact running activity and spending totals per customer.

State holds one fixed-size row per customer, per (customer, item) and per (customer, day).
A customer's items are never collected into one row, so a skewed key such as a wholesale account
is spread across all tasks, and a micro-batch updates only the state of the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.money import is_purchase, sum_amount
from spendcast.functions.utc import utc_date
from spendcast.operators.cleaning import drop_incomplete
from spendcast.sources.incremental import UpsertTable
from spendcast.streaming.runner import AVAILABLE_NOW, StreamOptions, write_stream_table
from spendcast.streaming.state import get_batch_timestamp

ACTIVITY_SCHEMA = (
    "user_id string, total_interactions bigint, unique_items_viewed bigint, "
    "active_days_count bigint, last_event_ts timestamp, spending_to_date decimal(38,4)"
)


def get_activity_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the per-customer activity table, whose distinct item and day counts are additive."""
    distinct_count_cols = ("unique_items_viewed", "active_days_count")
    return UpsertTable(
        spark, path, ACTIVITY_SCHEMA, keys=("user_id",), additive=distinct_count_cols
    )


def upsert_activity(
    events: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each micro-batch's changed customers into a table from ``get_activity_table``.

    There is no watermark, so late events are never dropped.
    """
    state_df = _build_running_state(drop_incomplete(events))
    return write_stream_table(
        state_df, table, checkpoint, options, prepare=_aggregate_by_customer
    )


def _build_running_state(events: DataFrame) -> DataFrame:
    """Return the state rows updated by each micro-batch, flagging inserts with ``is_new``."""
    dated_df = events.withColumns(
        {"date": utc_date("event_ts"), "arrival": get_batch_timestamp()}
    )
    grouping_sets = [["user_id"], ["user_id", "item_id"], ["user_id", "date"]]
    return dated_df.groupingSets(grouping_sets, "user_id", "item_id", "date").agg(
        count("*").alias("total_interactions"),
        F.max("event_ts").alias("last_event_ts"),
        sum_amount(is_purchase()).alias("spending_to_date"),
        (F.min("arrival") == F.max("arrival")).alias("is_new"),
    )


def _aggregate_by_customer(touched: DataFrame) -> DataFrame:
    """Return running totals and counts of new items and days for each updated customer."""
    is_item = col("item_id").isNotNull()
    is_day = col("date").isNotNull()
    total_cols = ("total_interactions", "last_event_ts", "spending_to_date")
    return touched.groupBy("user_id").agg(
        *[
            F.max(when(~is_item & ~is_day, col(name))).alias(name)
            for name in total_cols
        ],
        count_if(is_item & col("is_new")).alias("unique_items_viewed"),
        count_if(is_day & col("is_new")).alias("active_days_count"),
    )
