"""Conversion between raw messages and typed events, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from spendcast.functions import strict_json, wire
from spendcast.functions.barrier import with_optimizer_barrier
from spendcast.operators.cleaning import drop_incomplete
from spendcast.schemas import EVENT_COLUMNS, REQUIRED_COLUMNS


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each complete event to a wire-format ``payload``."""
    return drop_incomplete(events).select(wire.encode_payload().alias("payload"))


def parse_events(
    messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add ``is_object`` and the typed ``columns`` to every message, including malformed ones.

    If the payload is not a single valid JSON object, all typed columns are null. Otherwise only
    missing or mistyped fields are null. Fields not needed for ``columns`` are not decoded.
    """
    payload = col("payload")
    envelope = col("_envelope")
    envelope_expr = strict_json.parse_envelope(payload, *wire.message_fields(columns))
    parsed_messages = messages.withColumn("_envelope", envelope_expr).select(
        *messages.columns,
        strict_json.is_object(payload, envelope).alias("is_object"),
        strict_json.envelope_content(envelope).alias("message"),
    )
    return flatten_events(parsed_messages, columns)


def flatten_events(
    parsed_messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Flatten the nested ``message`` struct into typed top-level ``columns``."""
    is_object, payload, message = map(col, ("is_object", "payload", "message"))
    decoded_cols = [
        when(is_object, wire.decode_field(payload, message, name)).alias(name)
        for name in columns
    ]
    passthrough_cols = [
        name for name in parsed_messages.columns if name not in ("is_object", "message")
    ]
    return parsed_messages.select(
        *passthrough_cols, with_optimizer_barrier(is_object, *decoded_cols)
    )


def parse_valid_events(
    messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Parse messages into typed ``columns``, keeping only those with all four required fields."""
    return drop_incomplete(parse_events(messages, columns)).drop("is_object")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, each with the first matching ``reason``."""
    parsed = parse_events(messages, REQUIRED_COLUMNS)
    classified = parsed.select(
        "message_id", "broker_ts", _rejection_reason().alias("reason"), "payload"
    )
    return classified.filter(col("reason").isNotNull())


def _rejection_reason() -> Column:
    return (
        when(col("payload").isNull() | (col("payload") == ""), "empty")
        .when(~col("is_object"), "malformed")
        .when(col("event_ts").isNull(), "bad_timestamp")
        .when(col("user_id").isNull(), "no_user")
        .when(col("event_type").isNull(), "no_event_type")
        .when(col("item_id").isNull(), "no_item")
    )
