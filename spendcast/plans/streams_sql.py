"""DuckDB reference SQL for the final results of the streaming queries."""

from spendcast.plans.shared_sql import (
    AMOUNT,
    COMPLETE_EVENTS,
    EVENT_COLUMNS,
    IS_COMPLETE,
    MESSAGES,
    PARSED_MESSAGES,
    TOPIC_EVENTS,
)

BRONZE_MESSAGES = MESSAGES

SILVER_EVENTS = f"SELECT *, {AMOUNT} AS amount FROM ({TOPIC_EVENTS})"

EVENTS_PER_MINUTE = f"""
SELECT date_trunc('minute', event_ts) AS window_start,
    date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS event_count
FROM ({TOPIC_EVENTS}) GROUP BY ALL
"""

EVENTS_WITH_WATERMARK = f"""
WITH complete AS ({COMPLETE_EVENTS}), watermarks AS (
    SELECT load_no, max(max(event_ts)) OVER (
        ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 MINUTE AS watermark
    FROM complete GROUP BY load_no
)
SELECT * FROM complete JOIN watermarks USING (load_no)
"""

ON_TIME_EVENTS = f"""
SELECT {EVENT_COLUMNS}, min(load_no) AS first_load
FROM ({EVENTS_WITH_WATERMARK}) WHERE watermark IS NULL OR event_ts > watermark GROUP BY ALL
"""

CLOSED_MINUTE_COUNTS = f"""
WITH windowed AS (
    SELECT *, date_trunc('minute', event_ts) AS window_start,
        date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
        max(event_ts) OVER () - INTERVAL 10 MINUTE AS last_watermark
    FROM ({EVENTS_WITH_WATERMARK})
)
SELECT window_start, window_end, event_type, count(*) AS event_count
FROM windowed WHERE (watermark IS NULL OR window_end > watermark) AND window_end <= last_watermark
GROUP BY ALL
"""

CUSTOMER_ACTIVITY = f"""
SELECT user_id, count(*) AS total_interactions, count(DISTINCT item_id) AS unique_items_viewed,
    count(DISTINCT CAST(event_ts AS DATE)) AS active_days_count, max(event_ts) AS last_event_ts,
    coalesce(sum({AMOUNT}) FILTER (event_type = 'purchase'), 0) AS spending_to_date
FROM ({COMPLETE_EVENTS}) GROUP BY user_id
"""

HOURLY_QUALITY_METRICS = f"""
SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS message_count,
    count(*) FILTER (NOT is_object) AS malformed,
    count(*) FILTER (is_object AND NOT {IS_COMPLETE}) AS incomplete,
    count(*) FILTER ({IS_COMPLETE}) AS valid_count,
    count(*) FILTER ({IS_COMPLETE} AND broker_ts > event_ts + INTERVAL 10 MINUTE) AS delayed_count
FROM ({PARSED_MESSAGES}) GROUP BY hour_start
"""

PARTITION_AUDIT = """
SELECT topic_partition, count(*) AS stored_rows, count(DISTINCT topic_offset) AS distinct_offsets,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes
FROM topic_messages GROUP BY topic_partition
"""
