"""Serialization and deserialization of events in the topic's JSON wire format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, to_json

from spendcast.functions.strict_json import as_number, as_text
from spendcast.functions.utc import parse_message_time
from spendcast.schemas import EVENT_COLUMNS, PRICE_TYPE

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
DETAILS_KEY = "raw_data"

# Map column names to the producers' field names, first for top-level fields and then for those
# nested in raw_data. Channel and country were added later and are missing from older messages.
TOP_LEVEL_FIELDS = {
    "event_ts": "timestamp",
    "user_id": "kullanici_id",
    "event_type": "olay_tipi",
    "item_id": "ilgili_id",
    "channel": "kanal",
}
DETAIL_FIELDS = {
    "invoice_id": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "unit_price": "Price",
    "country": "Country",
}
# All other fields are parsed as strings. Price is a variant because decimal accepts quoted values.
_PARSE_TYPE_OVERRIDES = {"quantity": "int", "unit_price": "variant"}


def encode_payload(columns: Sequence[str] = EVENT_COLUMNS) -> Column:
    """Serialize ``columns`` as single-line JSON, truncating timestamps to milliseconds."""
    top_level, details = (
        [
            col(column).alias(field_names[column])
            for column in columns
            if column in field_names
        ]
        for field_names in (TOP_LEVEL_FIELDS, DETAIL_FIELDS)
    )
    options = {
        "timestampFormat": WIRE_TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    return to_json(struct(*top_level, struct(*details).alias(DETAILS_KEY)), options)


def message_fields(columns: Sequence[str]) -> list[str]:
    """Return the subset of the message schema needed to decode ``columns``, as DDL fields."""
    types = {column: _PARSE_TYPE_OVERRIDES.get(column, "string") for column in columns}
    top_level, details = (
        [
            f"{field_names[column]} {types[column]}"
            for column in columns
            if column in field_names
        ]
        for field_names in (TOP_LEVEL_FIELDS, DETAIL_FIELDS)
    )
    return (
        [*top_level, f"{DETAILS_KEY} struct<{', '.join(details)}>"]
        if details
        else top_level
    )


def decode_field(payload: Column, message: Column, column: str) -> Column:
    """Decode one typed column from ``message``, the ``payload`` parsed with ``message_fields``."""
    if column in TOP_LEVEL_FIELDS:
        value = message[TOP_LEVEL_FIELDS[column]]
        return parse_message_time(value) if column == "event_ts" else value
    field_name = DETAIL_FIELDS[column]
    value = message[DETAILS_KEY][field_name]
    if column == "quantity":
        return value
    if column == "unit_price":
        return as_number(value, PRICE_TYPE)
    return as_text(value, payload, DETAILS_KEY, field_name)
