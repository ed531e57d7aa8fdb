"""Tests for the wire format, checked against Python's JSON parser. Malformed payloads are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.operators.messages import (
    encode_events,
    parse_events,
    get_rejected_messages,
    parse_valid_events,
)
from spendcast.schemas import (
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    MESSAGE_SCHEMA,
    REQUIRED_COLUMNS,
)
from tests.building import make_event, make_dataframe, make_payload
from tests.comparing import rows_of


def make_messages(spark, payloads):
    rows = [
        {"message_id": message_id, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    return make_dataframe(spark, rows, MESSAGE_SCHEMA)


def get_parsed_values(spark, payloads, column, columns=EVENT_COLUMNS):
    parsed_df = parse_events(make_messages(spark, payloads), columns)
    return [value for _, value in rows_of(parsed_df, "message_id", column)]


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@pytest.fixture(scope="module")
def damaged_payloads():
    raw = {
        "Invoice": "1",
        "Description": 'a"b\\ç',
        "Quantity": 6,
        "Price": 2.5,
        "More": [1, {}],
    }
    valid_payload = make_payload("10:00", raw=raw)
    rng = random.Random(5)
    fuzz_tokens = [
        *"{}[]\",:\\\n\t 0-.eu'",
        "null",
        "NaN",
        "}]}",
        "\n,",
        "\\x,",
        "//",
        "",
    ]
    payloads = [valid_payload[:end] for end in range(len(valid_payload) + 1)]
    for _ in range(6000):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(fuzz_tokens)
                + payload[start + rng.randint(0, 3) :]
            )
        payloads.append(payload)
    payloads += [
        f'{valid_payload},{{"_end_mark":true}}]}} junk',
        f'{valid_payload}],"items":[{valid_payload}',
    ]
    return [
        *payloads,
        '{"olay_tipi": "cut\n, "k": 1}',
        "{},{}",
        '{}],"b":[2',
        "{'a': 1}",
        '{"a":1,}',
    ]


@pytest.mark.parametrize(
    "columns", [EVENT_COLUMNS, REQUIRED_COLUMNS], ids=["all", "required"]
)
def test_is_object_requires_exactly_one_complete_json_object(
    spark, damaged_payloads, columns
):
    is_object_flags = get_parsed_values(spark, damaged_payloads, "is_object", columns)
    pairs = zip(damaged_payloads, is_object_flags, strict=True)
    assert [payload for payload, flag in pairs if flag != is_json_object(payload)] == []


@pytest.mark.parametrize(
    ("field", "column", "cases"),
    [
        (
            "Quantity",
            "quantity",
            {
                "6": 6,
                "-2147483648": -(2**31),
                "2147483648": None,
                '"6"': None,
                "6.0": None,
            },
        ),
        (
            "Price",
            "unit_price",
            {
                "3": Decimal(3),
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "25e-1": Decimal("2.5"),
                "1e400": None,
                '"2.5"': None,
                "true": None,
            },
        ),
        (
            "Description",
            "description",
            {
                '""': "",
                "12": "12",
                '"true"': "true",
                "true": None,
                "[1]": None,
                "null": None,
            },
        ),
    ],
    ids=["quantity", "price", "text"],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, field, column, cases):
    payloads = [
        f'{{"raw_data": {{"{field}": {json_value}}}, "kullanici_id": 7}}'
        for json_value in cases
    ]
    assert get_parsed_values(spark, payloads, column) == list(cases.values())
    assert set(get_parsed_values(spark, payloads, "user_id")) == {"7"}


def test_unrelated_duplicate_key_does_not_affect_parsed_fields(spark):
    cases = {"true": None, '"true"': "true", '{"a": 1, "a": 2}': None, '"[1]"': "[1]"}
    payloads = [
        f'{{"x": 1, "x": 2, "raw_data": {{"Description": {json_value}}}}}'
        for json_value in cases
    ]
    assert get_parsed_values(spark, payloads, "description") == list(cases.values())


def test_reports_first_matching_rejection_reason(spark):
    payloads = [
        None,
        " ",
        make_payload("10:00", user=None, timestamp="2023-02-29T10:00:00.000"),
        make_payload("10:00", timestamp="2024-01-01T10:00:60.000"),
        make_payload("10:00", user=None, item=None),
        make_payload("10:00", kind=None, item=None),
        make_payload("10:00", item=None),
        make_payload("10:00", user="", raw="withheld"),
    ]
    reasons = rows_of(
        get_rejected_messages(make_messages(spark, payloads)), "message_id", "reason"
    )
    expected = (
        "empty malformed bad_timestamp bad_timestamp no_user no_event_type no_item"
    )
    assert [reason for _, reason in reasons] == expected.split()


TEXT_STRATEGY = st.text(st.characters(codec="utf-8"), max_size=12)
EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "event_ts": st.datetimes().map(lambda ts: ts.replace(microsecond=123_000)),
        **dict.fromkeys(["user_id", "event_type", "item_id"], TEXT_STRATEGY),
        **dict.fromkeys(
            ["invoice_id", "stock_code", "description"], st.none() | TEXT_STRATEGY
        ),
        "quantity": st.none() | st.integers(-(2**31), 2**31 - 1),
        "unit_price": st.none() | st.decimals(-(10**13), 10**13, places=4),
    }
)


@given(events=st.lists(EVENT_STRATEGY, min_size=1, max_size=30))
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_encode_parse_round_trip_preserves_events(spark, events):
    events_df = make_dataframe(spark, events, EVENT_SCHEMA)
    assert rows_of(
        parse_valid_events(encode_events(events_df)), *EVENT_COLUMNS
    ) == rows_of(events_df)


def test_encoded_payload_matches_documented_format(spark):
    events = [
        make_event("2024-03-10 02:30:00.123999", quantity=6, price="2.55"),
        make_event(None),
    ]
    [(payload,)] = rows_of(encode_events(make_dataframe(spark, events, EVENT_SCHEMA)))
    assert json.loads(payload) == {
        "timestamp": "2024-03-10T02:30:00.123",
        "kullanici_id": "a",
        "olay_tipi": "purchase",
        "ilgili_id": "x",
        "raw_data": {
            "Invoice": None,
            "StockCode": None,
            "Description": None,
            "Quantity": 6,
            "Price": 2.55,
        },
    }
