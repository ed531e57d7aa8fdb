"""DuckDB SQL expressions and base subqueries shared by several queries."""

EVENT_COLUMNS = (
    "event_ts, user_id, event_type, item_id, invoice_id, stock_code, description, quantity, "
    "unit_price"
)
IS_COMPLETE = (
    "(event_ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL "
    "AND item_id IS NOT NULL)"
)
AMOUNT = "CAST(quantity * CAST(unit_price AS DECIMAL(28, 4)) AS DECIMAL(29, 4))"
IS_TEST = "(CAST('0x' || md5('42:' || user_id)[:8] AS BIGINT) % 100 >= 80)"

# Convert to naive UTC timestamps so that results don't depend on the connection's time zone.
HISTORY = "SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM event_history"
MESSAGES = "SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts) FROM topic_messages"

COMPLETE_EVENTS = f"SELECT * FROM ({HISTORY}) WHERE {IS_COMPLETE}"

JSON_MESSAGES = f"""
SELECT *, CASE WHEN json_valid(payload) THEN
    CASE WHEN json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END END AS doc
FROM ({MESSAGES})
"""

PARSED_MESSAGES = rf"""
SELECT message_id, broker_ts, payload, doc IS NOT NULL AS is_object,
    CASE WHEN regexp_full_match(doc ->> '$.timestamp', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}')
        THEN try_strptime(doc ->> '$.timestamp', '%Y-%m-%dT%H:%M:%S.%g') END AS event_ts,
    doc ->> '$.kullanici_id' AS user_id,
    doc ->> '$.olay_tipi' AS event_type,
    doc ->> '$.ilgili_id' AS item_id,
    doc ->> '$.raw_data.Invoice' AS invoice_id,
    doc ->> '$.raw_data.StockCode' AS stock_code,
    doc ->> '$.raw_data.Description' AS description,
    CASE WHEN json_type(doc, '$.raw_data.Quantity') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(doc ->> '$.raw_data.Quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(doc, '$.raw_data.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> '$.raw_data.Price' AS DECIMAL(18, 4)) END AS unit_price,
    doc ->> '$.raw_data.Country' AS country,
    doc ->> '$.kanal' AS channel
FROM ({JSON_MESSAGES})
"""
VALID_MESSAGES = f"SELECT * FROM ({PARSED_MESSAGES}) WHERE {IS_COMPLETE}"
TOPIC_EVENTS = f"SELECT DISTINCT {EVENT_COLUMNS} FROM ({VALID_MESSAGES})"
