"""Tests for CSV export loading and topic publishing. All lines, including malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from spendcast.jobs.publishing import load_exports, publish_exports
from spendcast.operators.transactions import parse_transactions
from spendcast.schemas import EXPORT_HEADER, EXPORT_LINE_SCHEMA
from spendcast.sources.topics import (
    Topic,
    normalize_messages,
    publish_events,
    read_messages,
)
from tests.building import at, make_dataframe
from tests.comparing import rows_of


def write_export(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\r\n".join([",".join(EXPORT_HEADER), *lines]), encoding="utf-8-sig"
    )


def test_csv_parsing_round_trips_arbitrary_text(spark):
    rng = random.Random(4)
    records = [
        [
            "".join(rng.choices('a"",\\ #\'\tç\uffff\0', k=rng.randrange(5)))
            for _ in range(5)
        ]
        for _ in range(4000)
    ]
    lines = []
    for line_id, texts in enumerate(records):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = [*texts[:3], "1", "2024-01-01 10:00:00", "2", *texts[3:]]
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append({"line_id": line_id, "line_text": buffer.getvalue()})

    parsed_df = parse_transactions(make_dataframe(spark, lines, EXPORT_LINE_SCHEMA))
    columns = [
        "line_id",
        "status",
        "invoice_id",
        "stock_code",
        "description",
        "user_id",
        "country",
    ]
    for row, texts in zip(rows_of(parsed_df, *columns), records, strict=True):
        assert list(row[1:]) == ["ok", *[text or None for text in texts]], lines[row[0]]


def test_load_exports_flags_malformed_lines(spark, tmp_path):
    lines = ["1,A,X,1,2024-01-01 10:00:00,2,07,V", "", "2,A,X,many,,2,8,V", '3,A,"X']
    write_export(tmp_path / "exports" / "january.csv", *lines)
    loaded_df = load_exports(spark, f"{tmp_path}/exports", f"{tmp_path}/typed")
    assert rows_of(loaded_df, "status", "file_name", "line_text", "user_id") == [
        ("bad_shape", "january.csv", lines[3], None),
        ("bad_value", "january.csv", lines[2], "8"),
        ("ok", "january.csv", None, "07"),
    ]


def test_unicode_noncharacter_does_not_corrupt_current_or_next_line(spark):
    lines = [
        f"{n},A,{name},1,2024-01-01 10:00:00,2,7,V"
        for n, name in ((1, "X\uffffY"), (2, "Z"))
    ]
    lines_df = make_dataframe(
        spark, [{"line_text": line} for line in lines], EXPORT_LINE_SCHEMA
    ).coalesce(1)
    parsed_rows = rows_of(
        parse_transactions(lines_df), "invoice_id", "description", "country", "status"
    )
    assert parsed_rows == [("1", "X\uffffY", "V", "ok"), ("2", "Z", "V", "ok")]


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    topic = Topic(f"{tmp_path}/topic")
    write_export(exports_dir / "january.csv", "1,A,X,1,2024-01-01 10:00:00,2,7,UK")
    swapped_header = ",".join([*EXPORT_HEADER[:6], "Country", "Customer ID"])
    (exports_dir / "february.csv").write_text(
        f"{swapped_header}\n1,A,X,1,2024-01-01 10:00:00,2,UK,7"
    )
    with pytest.raises(ValueError, match="february.csv lacks the header"):
        load_exports(spark, str(exports_dir), f"{tmp_path}/typed")
    with pytest.raises(StreamingQueryException, match="february.csv lacks the header"):
        publish_exports(spark, str(exports_dir), topic, f"{tmp_path}/checkpoint")
    assert not (tmp_path / "topic").exists()


def test_each_export_file_is_published_once_per_checkpoint(spark, tmp_path):
    topic = Topic(f"{tmp_path}/topic")
    line = "1,A,X,1,2024-01-01 10:00:00,2,7,V"

    def publish(checkpoint="first"):
        return publish_exports(
            spark, f"{tmp_path}/exports", topic, f"{tmp_path}/{checkpoint}"
        )

    write_export(
        tmp_path / "exports" / "january.csv", line, line, line.replace(",7,", ",,")
    )
    assert [publish(), publish()] == [2, 0]
    write_export(tmp_path / "exports" / "february.csv", line)
    assert publish() == 1
    assert publish("another producer") == 3
    assert read_messages(spark, topic).count() == 6


def test_publishing_named_batch_is_idempotent(spark, tmp_path):
    topic = Topic(str(tmp_path))
    messages_df = make_dataframe(spark, [{"payload": "{}"}], "payload string")
    assert [publish_events(messages_df, topic, "monday") for _ in range(2)] == [1, 0]
    assert publish_events(messages_df.limit(0), topic) == 0
    assert rows_of(read_messages(spark, topic), "payload") == [("{}",)]


def test_normalizes_kafka_records_to_message_schema(spark):
    records = [
        {"value": value, "partition": partition, "offset": 5, "timestamp": at("10:00")}
        for partition, value in enumerate([None, "sipariş".encode()])
    ]
    kafka_df = make_dataframe(
        spark,
        records,
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert rows_of(normalize_messages(kafka_df, "kafka")) == [
        (5, 0, 5, at("10:00"), None),
        (2**48 + 5, 1, 5, at("10:00"), "sipariş"),
    ]
