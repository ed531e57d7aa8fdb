"""Parsing of CSV export lines into typed transactions, and their conversion to events."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, isnull, lit, struct, when

from spendcast.functions.barrier import with_optimizer_barrier
from spendcast.functions.strict_csv import (
    unquote_field,
    parse_decimal,
    parse_integer,
    split_fields,
)
from spendcast.functions.utc import parse_export_time
from spendcast.operators.cleaning import drop_incomplete
from spendcast.schemas import EVENT_COLUMNS, EXPORT_HEADER, PRICE_TYPE, PURCHASE


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and eight typed fields. Bad lines never fail the job.

    ``bad_shape``: not exactly eight fields, or an unclosed quote; all fields are null.
    ``bad_value``: an unparseable quantity, timestamp or price; only that field is null.
    ``ok``: all other lines, including those with empty fields.
    """
    raw_fields = col("_written")
    record = col("_text")
    unquoted_fields = [
        unquote_field(get(raw_fields, i)).alias(header)
        for i, header in enumerate(EXPORT_HEADER)
    ]
    record_expr = when(
        array_size(raw_fields) == len(EXPORT_HEADER), struct(*unquoted_fields)
    )
    typed_cols = {
        "invoice_id": record["Invoice"],
        "stock_code": record["StockCode"],
        "description": record["Description"],
        "quantity": parse_integer(record["Quantity"]),
        "invoice_ts": parse_export_time(record["InvoiceDate"]),
        "unit_price": parse_decimal(record["Price"], PRICE_TYPE),
        "user_id": record["Customer ID"],
        "country": record["Country"],
    }
    source_headers = {
        "quantity": "Quantity",
        "invoice_ts": "InvoiceDate",
        "unit_price": "Price",
    }
    has_parse_error = reduce(
        operator.or_,
        (
            isnull(column) & record[header].isNotNull()
            for column, header in source_headers.items()
        ),
    )
    status = (
        when(record.isNull(), "bad_shape")
        .when(has_parse_error, "bad_value")
        .otherwise("ok")
    )
    return (
        lines.withColumn("_written", split_fields(col("line_text")))
        .withColumn("_text", record_expr)
        .select(
            "*",
            with_optimizer_barrier(
                *[expr.alias(name) for name, expr in typed_cols.items()]
            ),
        )
        .select(*lines.columns, status.alias("status"), *typed_cols)
    )


def to_purchase_events(transactions: DataFrame) -> DataFrame:
    """Convert each transaction with a timestamp, customer and product to a purchase event."""
    events = transactions.withColumns(
        {
            "event_ts": col("invoice_ts"),
            "event_type": lit(PURCHASE),
            "item_id": col("stock_code"),
        }
    )
    return drop_incomplete(events.select(*EVENT_COLUMNS))
