"""Ingestion jobs: load CSV exports into a typed table or a topic, and replay stored events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendcast.operators.messages import encode_events
from spendcast.operators.transactions import parse_transactions, to_purchase_events
from spendcast.schemas import EVENT_SCHEMA
from spendcast.sources.exports import (
    extract_data_lines,
    read_export_stream,
    read_exports,
)
from spendcast.sources.tables import read_validated_table, write_table
from spendcast.sources.topics import Topic, publish_events
from spendcast.streaming.runner import AVAILABLE_NOW, StreamOptions, start_stream

logger = logging.getLogger(__name__)


def load_exports(
    spark: SparkSession, exports: str, output: str, fmt: str = "csv"
) -> DataFrame:
    """Write the exports as typed transactions. Invalid lines are flagged and keep their raw text."""
    transactions_df = parse_transactions(read_exports(spark, exports, fmt))
    invalid_line_text = when(col("status") != "ok", col("line_text"))
    return write_table(
        transactions_df.withColumn("line_text", invalid_line_text), output
    )


def publish_exports(
    spark: SparkSession,
    exports: str,
    topic: Topic,
    checkpoint: str,
    fmt: str = "csv",
    options: StreamOptions = AVAILABLE_NOW,
) -> int:
    """Publish a purchase message for each valid line and return the number sent.

    The checkpoint tracks processed export files, so a rerun publishes only new ones. A file with
    an unexpected header fails the job before any of its batch is published; fix it and rerun.
    """
    sent_count = 0

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal sent_count
        messages_df = encode_events(
            to_purchase_events(parse_transactions(extract_data_lines(batch_df, fmt)))
        )
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        sent_count += publish_events(
            messages_df, topic, delivery=f"{query_id}-{batch_id}"
        )
        logger.info("Sent %d messages to %s", sent_count, topic.location)

    exports_df = read_export_stream(spark, exports, fmt)
    start_stream(exports_df, publish_batch, checkpoint, options).awaitTermination()
    return sent_count


def republish_events(
    spark: SparkSession, events: str, topic: Topic, fmt: str = "parquet"
) -> int:
    """Republish all complete stored events and return the number sent."""
    sent_count = publish_events(
        encode_events(read_validated_table(spark, events, EVENT_SCHEMA, fmt)), topic
    )
    logger.info("Sent %d messages to %s", sent_count, topic.location)
    return sent_count
