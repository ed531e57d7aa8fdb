"""Readers and writers for Kafka topics and their file-based equivalents."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, shiftleft

from spendcast.schemas import MESSAGE_SCHEMA
from spendcast.sources import folders
from spendcast.sources.tables import read_file_stream

TOPIC_FORMATS = ("text", "parquet", "kafka")

_FILE_SCHEMAS = {"text": "value string", "parquet": MESSAGE_SCHEMA}
_FILE_DEFAULTS = {"recursiveFileLookup": "true"}
# Split large topic partitions across tasks. A backlog is one micro-batch unless the caller sets a
# rate limit, because with bounded lateness the batch boundaries would affect which events are late.
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "500000"}
# Number of low-order bits of a message ID that hold the offset; the high bits hold the partition.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class Topic:
    """The location, format and options of a message topic.

    ``text``: ``location`` is a directory of text files with one message per line.
    ``parquet``: ``location`` is a read-only topic dump that includes broker metadata columns.
    ``kafka``: ``location`` is the topic name, and ``options`` specifies the brokers.
    """

    location: str
    fmt: str = "text"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.fmt not in TOPIC_FORMATS:
            raise ValueError(
                f"A topic's format is one of {TOPIC_FORMATS}, not {self.fmt!r}"
            )


def publish_events(
    messages_df: DataFrame, topic: Topic, delivery: str | None = None
) -> int:
    """Publish the ``payload`` column and return the message count observed during the write.

    For file-based topics, ``delivery`` is an idempotency key, so a retry writes nothing. Kafka
    delivery is at-least-once; the silver layer removes any duplicates caused by retries.
    """
    if topic.fmt == "parquet":
        raise ValueError(
            f"{topic.location} is a dump of a topic and can't take new messages"
        )
    spark = messages_df.sparkSession
    delivery = delivery or uuid4().hex
    observation = Observation()
    values_df = messages_df.select(col("payload").alias("value")).observe(
        observation, count("*").alias("n")
    )
    if topic.fmt == "kafka":
        values_df.write.save(
            format="kafka", mode="append", topic=topic.location, **topic.options
        )
    elif folders.exists(spark, f"{topic.location}/{delivery}"):
        return 0
    else:
        with folders.atomic_folder(spark, topic.location, delivery) as staging_path:
            values_df.write.options(**topic.options).text(staging_path)
    return observation.get["n"]


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Batch-read the messages currently in the topic."""
    if topic.fmt == "kafka":
        return normalize_messages(
            spark.read.load(format="kafka", **_build_kafka_options(topic)), topic.fmt
        )
    folders.require_exists(spark, topic.location, "topic")
    options = {**_FILE_DEFAULTS, **topic.options}
    raw_df = spark.read.load(
        topic.location, topic.fmt, _FILE_SCHEMAS[topic.fmt], **options
    )
    return normalize_messages(raw_df, topic.fmt)


def read_event_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return a streaming DataFrame of the topic's existing and future messages."""
    if topic.fmt == "kafka":
        raw_df = spark.readStream.load(format="kafka", **_build_kafka_options(topic))
    else:
        options = {**_FILE_DEFAULTS, **topic.options}
        raw_df = read_file_stream(
            spark, topic.location, _FILE_SCHEMAS[topic.fmt], topic.fmt, options
        )
    return normalize_messages(raw_df, topic.fmt)


def normalize_messages(raw_df: DataFrame, fmt: str) -> DataFrame:
    """Normalize raw records from any topic format to ``MESSAGE_SCHEMA``.

    Text records have a null partition, offset and ID, and use the file modification time as
    ``broker_ts``.
    """
    if fmt == "parquet":
        return raw_df
    if fmt == "kafka":
        partition = col("partition").cast("bigint")
        offset = col("offset")
        broker_ts = col("timestamp")
    else:
        partition = offset = lit(None).cast("bigint")
        broker_ts = col("_metadata.file_modification_time")
    return raw_df.select(
        (shiftleft(partition, _OFFSET_BITS) + offset).alias("message_id"),
        partition.alias("topic_partition"),
        offset.alias("topic_offset"),
        broker_ts.alias("broker_ts"),
        col("value").cast("string").alias("payload"),
    )


def _build_kafka_options(topic: Topic) -> dict[str, str]:
    return {**_KAFKA_DEFAULTS, "subscribe": topic.location, **topic.options}
