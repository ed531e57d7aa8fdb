"""Edge-case rows for the six shop tables. All data, including malformed text, is synthetic."""

import json
import math
import random
from datetime import timedelta

from spendcast.schemas import EXPORT_HEADER, LABEL
from tests.building import at, make_customers, make_event, make_payload, make_scores

# IDs that differ only in case, padding, a leading zero or Unicode normalization, plus an empty ID.
EDGE_CASE_IDS = ("7", "07", "7 ", "b7", "B7", "", "é", "é", "～", "\U0001f600")
# In the test session's time zone, DST skips from 02:00 to 03:00 on this day.
DST_GAP_TIMESTAMP = "2024-03-10 02:30:00"


def export_lines() -> list[dict]:
    header = ",".join(EXPORT_HEADER)
    lines_by_file = {
        "march.csv": [
            header,
            f"1,A1,PLAIN,6,{DST_GAP_TIMESTAMP},2.55,007,Velmora",
            f"1,A1,PLAIN,6,{DST_GAP_TIMESTAMP},2.55,007,Velmora",
            '2,A2,"MUG, 9"" WIDE",-2,2024-03-11 00:00:00,0.00005,B1 ,"Isle, The"',
            '3,A3,"S\\",1,2024-03-12 23:59:59,-3, 8,',
            "#4,,  ,,,,,",
            '"","","","","","","",""',
            "",
            " ",
        ],
        "april.csv": [
            header,
            header,
            "5,A5,X,2.5,2024-02-30 10:00:00,n/a,9,Velmora",
            "6,A6,X,2147483648,2024-04-01 25:00:00,100000000000000,9,Velmora",
            "7,A7,X, 1,2024-4-1 10:00:00,1 ,9,Velmora",
            "8,A8,X,1,2024-04-01 10:00:00,1,9",
            "9,A9,X,Y,1,2024-04-01 10:00:00,1,9,Velmora",
            '10,A10,X,1,2024-04-01 10:00:00,1,9,"Velmora',
            '11,A11,"' + 'LONG ""Ç"", ' * 3000 + '",1,2024-04-02 10:00:00,1,9,Velmora',
        ],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [{"line_id": -index, **row} for index, row in enumerate(rows)]


def topic_messages() -> list[dict]:
    rng = random.Random(1)
    start = at(DST_GAP_TIMESTAMP)
    valid_payload = make_payload(DST_GAP_TIMESTAMP)
    reordered_payload = json.dumps(
        dict(reversed(json.loads(valid_payload).items())), indent=1
    )
    payloads = [
        *[
            None,
            "",
            " ",
            "null",
            "17",
            "[]",
            "{}",
            "oops\nagain",
            f"[{valid_payload}]",
            valid_payload[:-1],
        ],
        *[
            valid_payload + "}",
            valid_payload + valid_payload,
            valid_payload + " x",
            f" {valid_payload}\n",
            reordered_payload,
        ],
        *[
            make_payload(start, timestamp=value)
            for value in (None, 5, "2024-02-30T10:00:00.000", "now")
        ],
        *[
            make_payload(start, timestamp=f"2024-03-10T02:30:00{suffix}")
            for suffix in ("", ".0", ".000Z")
        ],
        *[
            make_payload(start, user=None),
            make_payload(start, item=None),
            make_payload(start, kind=None),
        ],
        make_payload(start, user=7),
        valid_payload.replace("kullanici_id", "Kullanici_id"),
        *[
            make_payload(start, "raw", raw=raw)
            for raw in ("withheld", [1], '{"Quantity": 4}', {})
        ],
        *[
            make_payload(start, "q", raw={"Quantity": value})
            for value in ("6", 6.0, 2**31, -(2**31))
        ],
        *[
            make_payload(start, "p", raw={"Price": value})
            for value in ("2.5", True, 1.00005, 1e15, -3)
        ],
        *[
            make_payload(start, "d", raw={"Description": value})
            for value in ('a"\\\n', "true", "{", 12)
        ],
        make_payload(start, "long", raw={"Description": "Ş" * 30_000}),
        *[valid_payload] * 45,
    ]
    messages = [
        (start + timedelta(minutes=rng.choice([0, 0, 10, 11, 1500])), p)
        for p in payloads
    ]
    for day in range(4):
        for user in EDGE_CASE_IDS:
            broker_ts = start + timedelta(days=day, minutes=rng.randrange(20))
            event_ts = broker_ts - timedelta(
                minutes=rng.choice([-30, 0, 1, 10, 360, 2000])
            )
            raw = {"Quantity": rng.randint(-2, 5), "Price": 1.25}
            raw |= {"Country": "Velmora"} if day >= 2 else {}
            extra_fields = {"kanal": "web"} if day == 3 else {}
            messages.append(
                (
                    broker_ts,
                    make_payload(
                        event_ts, user, rng.choice("xyz"), raw=raw, **extra_fields
                    ),
                )
            )
    return [
        {
            "message_id": 1000 - index,
            "topic_partition": rng.choice([0, 0, 0, 5]),
            "topic_offset": 2**33 + index,
            "broker_ts": broker_ts,
            "payload": payload,
        }
        for index, (broker_ts, payload) in enumerate(messages)
    ]


def event_history() -> list[dict]:
    rng = random.Random(2)
    rows = []
    for month, load_no in enumerate((2, 9, 10)):
        for _ in range(60):
            event_ts = at("2024-02-01") + timedelta(
                days=30 * month, hours=rng.randrange(-48, 720)
            )
            row = make_event(
                event_ts,
                user=rng.choice(
                    ["wholesale"] * 5 + list(EDGE_CASE_IDS[: 6 + 2 * month])
                ),
                item=rng.choice([*EDGE_CASE_IDS, *"klmnop"]),
                kind=rng.choice(
                    ["purchase"] * 5 + ["view", "Purchase", "purchase ", ""]
                ),
                quantity=rng.choice([1, 1, 1, 1, -2, 0, 2**31 - 1, None]),
                price=rng.choice(["1", "1", "1", "1", "0.0001", "-4", None]),
                invoice_id=rng.choice(["1", "C1", None]),
                stock_code=rng.choice(["1", None]),
                load_no=load_no,
            )
            if rng.random() < 0.1:
                row[rng.choice(["event_ts", "user_id", "event_type", "item_id"])] = None
            rows.append(row)
        rows += [{**row, "load_no": load_no} for row in rng.sample(rows, 10)]
        rows += [make_event(DST_GAP_TIMESTAMP, "stuck", load_no=load_no)] * 35
    return [
        *rows,
        make_event(None, "timeless", load_no=5),
        {"load_no": 5},
        {"load_no": 9},
    ]


def training_customers() -> list[dict]:
    rows = make_customers(60, lambda row: row["total_interactions"] ** 1.5 - 90)
    for row in rows:
        row["active_days_count"] = 3
    edge_cases = [
        {"recency_days": None},
        {"loyalty_score": math.nan},
        {"avg_daily_activity": math.inf},
        {"interaction_per_item": -math.inf},
        {LABEL: None},
        {LABEL: math.nan},
        {
            "user_id": "",
            "total_interactions": 0,
            "recency_days": 0,
            "loyalty_score": 0.0,
        },
    ]
    for row, overrides in zip(rows, edge_cases):
        row.update(overrides)
    return rows


def model_runs() -> list[dict]:
    runs = [
        (1, "Random_Forest", "10:00"),
        (2, "Random_Forest", "10:00"),
        (3, "Random_Forest", "11:00"),
        (4, "random_forest ", "09:00"),
        (5, ' odd, "name"\\\r\nsecond/line=', "09:00"),
        (6, "", "09:00"),
        (7, "Never_Scored", "09:00"),
    ]
    return [
        {"run_id": run_id, "model_type": name, "started_at": at(time)}
        for run_id, name, time in runs
    ]


def holdout_scores() -> list[dict]:
    rng = random.Random(3)
    tied_pairs = [
        (rng.expovariate(0.01), rng.choice([0.1, 0.1, 50.0, -900.0]))
        for _ in range(203)
    ]
    return [
        *make_scores(
            [*tied_pairs, (1e6, 0.0), (None, 1.0), (1.0, math.nan), (math.inf, 1.0)],
            run_id=1,
        ),
        *make_scores([(1.0, 0.0), (2.0, -0.0), (7.0, 0.0), (3.0, 9e9)], run_id=2),
        *make_scores([(1.0, None)], run_id=3),
        *make_scores([(0.1, rng.random()) for _ in range(7)], run_id=4),
        *make_scores([(5.0, 2.0)], run_id=5),
        *make_scores([(4.0, 3.0), (6.0, 5.0)], run_id=6),
        *make_scores([(1.0, 2.0), (4.0, 2.0)], run_id=99),
    ]
