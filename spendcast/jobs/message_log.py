"""Append-only log of all valid messages, with schema evolution as producers add fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from spendcast.functions.utc import utc_date
from spendcast.operators.lookups import bloom_prefilter
from spendcast.operators.messages import parse_valid_events
from spendcast.schemas import REQUIRED_COLUMNS
from spendcast.sources.incremental import BATCH_ID, AppendTable
from spendcast.sources.scratch import workspace
from spendcast.sources.topics import Topic, read_event_stream
from spendcast.streaming.runner import start_stream

# Optional columns, added to the log's schema once producers populate them.
ADDED_COLUMNS = ("country", "channel")
MESSAGE_LOG_SCHEMA = (
    "message_id bigint, event_ts timestamp, user_id string, event_type string, item_id string, "
    "country string, channel string"
)


def log_messages(spark: SparkSession, topic: Topic, output: str) -> DataFrame:
    """Append valid messages not yet in the log, one batch per arrival day, oldest first.

    A column is added to the schema by the first append that populates it. Earlier batches are
    never rewritten and return null for that column. A checkpoint under ``output`` limits each run
    to the topic's new messages.
    """
    if topic.fmt == "text":
        raise ValueError(
            "The log tells messages apart by their id, which lines of text lack"
        )
    log_table = AppendTable(spark, output, MESSAGE_LOG_SCHEMA)
    columns = (*REQUIRED_COLUMNS, *ADDED_COLUMNS)
    log_table.check_location()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark, "message-log") as scratch:
            incoming_df = scratch.store(batch_df, "arrived")
            if log_table.batch_ids():
                # An interrupted run may already have written some days of this batch.
                existing_df = bloom_prefilter(
                    log_table.read(), incoming_df, ["message_id"]
                )
                incoming_df = scratch.store(
                    incoming_df.join(existing_df, "message_id", "left_anti"), "new"
                )
            _append_by_day(incoming_df, log_table)

    day = unix_date(utc_date("broker_ts")).alias("day")
    valid_df = parse_valid_events(read_event_stream(spark, topic), columns)
    messages_df = valid_df.select(day, "message_id", *columns)
    start_stream(messages_df, append_batch, f"{output}/_checkpoint").awaitTermination()
    return log_table.read_evolving().drop(BATCH_ID)


def _append_by_day(df: DataFrame, log_table: AppendTable) -> None:
    """Append one batch per ``day`` in ``df``; days that share a schema are written in one pass."""
    day = col("day")
    min_days = df.agg(
        F.min(day).alias("day"),
        *[
            F.min(when(col(name).isNotNull(), day)).alias(name)
            for name in ADDED_COLUMNS
        ],
    ).first()
    next_batch_id = max(log_table.batch_ids(), default=0) + 1
    batched_df = df.withColumn(BATCH_ID, day - min_days["day"] + next_batch_id)

    missing_cols = set(ADDED_COLUMNS) - set(log_table.newest_columns())
    for first_day, name in sorted(
        (min_days[name], name) for name in missing_cols if min_days[name] is not None
    ):
        log_table.write_each(
            batched_df.filter(day < first_day).drop(day, *missing_cols)
        )
        missing_cols.remove(name)
    log_table.write_each(batched_df.drop(day, *missing_cols))
