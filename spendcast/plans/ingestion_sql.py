"""DuckDB SQL that defines the expected results of the ingestion queries."""

from spendcast.plans.shared_sql import (
    COMPLETE_EVENTS,
    EVENT_COLUMNS,
    IS_COMPLETE,
    JSON_MESSAGES,
    MESSAGES,
    PARSED_MESSAGES,
    VALID_MESSAGES,
)

TYPED_TRANSACTIONS = r"""
WITH pieces AS (
    SELECT line_id, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM export_lines WHERE line_no <> 1 AND line_text <> ''
), fields AS (
    SELECT line_id, CASE WHEN len(raw) = 8 AND array_to_string(raw, ',') = line_text THEN [
        nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw
    ] END AS f
    FROM pieces
), typed AS (
    SELECT line_id, f, f[1] AS invoice_id, f[2] AS stock_code, f[3] AS description,
        CASE WHEN regexp_full_match(f[4], '[+-]?\d+')
            THEN TRY_CAST(f[4] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
        CASE WHEN regexp_full_match(f[6], '[0-9eE.+-]+')
            THEN TRY_CAST(f[6] AS DECIMAL(18, 4)) END AS unit_price,
        f[7] AS user_id, f[8] AS country
    FROM fields
)
SELECT line_id,
    CASE WHEN f IS NULL THEN 'bad_shape'
        WHEN (f[4] IS NOT NULL AND quantity IS NULL) OR (f[5] IS NOT NULL AND invoice_ts IS NULL)
            OR (f[6] IS NOT NULL AND unit_price IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status,
    * EXCLUDE (line_id, f)
FROM typed
"""

# The next two queries return published messages in decoded form, as JSON formatting may vary.
EXPORTED_EVENTS = f"""
SELECT invoice_ts AS event_ts, user_id, 'purchase' AS event_type, stock_code AS item_id,
    invoice_id, stock_code, description, quantity, unit_price
FROM ({TYPED_TRANSACTIONS})
WHERE invoice_ts IS NOT NULL AND user_id IS NOT NULL AND stock_code IS NOT NULL
"""

REPUBLISHED_EVENTS = f"""
SELECT * EXCLUDE (load_no) REPLACE (date_trunc('millisecond', event_ts) AS event_ts)
FROM ({COMPLETE_EVENTS})
"""

TYPED_MESSAGES = (
    f"SELECT message_id, is_object, {EVENT_COLUMNS} FROM ({PARSED_MESSAGES})"
)

REJECTED_MESSAGES = f"""
SELECT message_id, broker_ts,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN NOT is_object THEN 'malformed'
        WHEN event_ts IS NULL THEN 'bad_timestamp'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN event_type IS NULL THEN 'no_event_type'
        ELSE 'no_item' END AS reason,
    payload
FROM ({PARSED_MESSAGES}) WHERE NOT {IS_COMPLETE}
"""

MESSAGES_PER_MINUTE = f"""
SELECT date_trunc('minute', broker_ts) AS minute_start, count(*) AS message_count,
    CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
    CAST(sum(count(*)) OVER (ORDER BY minute_start) AS BIGINT) AS total_so_far
FROM ({MESSAGES}) GROUP BY minute_start
"""

DAILY_MESSAGE_OUTCOMES = f"""
WITH numbered AS (
    SELECT *, {IS_COMPLETE} AS is_valid,
        row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY broker_ts) AS copy_no
    FROM ({PARSED_MESSAGES})
)
SELECT CAST(broker_ts AS DATE) AS arrival_date, count(*) AS bronze_rows,
    count(*) FILTER (NOT is_object) AS malformed,
    count(*) FILTER (is_object AND NOT is_valid) AS incomplete,
    count(*) FILTER (is_valid AND copy_no = 1) AS silver_rows,
    count(*) FILTER (is_valid AND copy_no > 1) AS repeats
FROM numbered GROUP BY arrival_date
"""

LATE_DROPS_BY_WATERMARK_DELAY = f"""
WITH lags AS (
    SELECT max(epoch_us(event_ts)) OVER (
        ORDER BY epoch_us(broker_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(event_ts) AS lag_us
    FROM ({VALID_MESSAGES})
), losses AS (
    SELECT allowance_minutes, (
        SELECT count(*) FROM lags WHERE lag_us >= CAST(allowance_minutes AS BIGINT) * 60000000
    ) AS late_messages
    FROM unnest([1, 5, 10, 30, 60, 360, 1440]) AS candidates(allowance_minutes)
)
SELECT *, late_messages / nullif((SELECT count(*) FROM lags), 0) AS late_share FROM losses
"""

FIELD_PROFILE = f"""
WITH objects AS (
    SELECT * FROM ({JSON_MESSAGES}) WHERE doc IS NOT NULL
), fields AS (
    SELECT message_id, broker_ts, field.key AS field_path, field.type, field.id
    FROM objects, json_each(doc) AS field
    UNION ALL
    SELECT message_id, broker_ts, 'raw_data.' || field.key, field.type, field.id
    FROM objects, json_each(doc -> '$.raw_data') AS field
    WHERE json_type(doc, '$.raw_data') = 'OBJECT'
), last_written AS (
    SELECT broker_ts, field_path, arg_max(type, id) AS written_as
    FROM fields GROUP BY message_id, broker_ts, field_path
)
SELECT field_path,
    CASE WHEN written_as = 'VARCHAR' THEN 'string'
        WHEN written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(written_as) END AS json_type,
    count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM last_written GROUP BY ALL
"""
