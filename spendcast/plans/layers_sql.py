"""DuckDB SQL that defines the expected results of the silver and gold queries."""

from spendcast.plans.features_sql import TOPIC_FEATURE_TABLE
from spendcast.plans.shared_sql import (
    AMOUNT,
    COMPLETE_EVENTS,
    EVENT_COLUMNS,
    HISTORY,
    MESSAGES,
    TOPIC_EVENTS,
    VALID_MESSAGES,
)
from spendcast.plans.streams_sql import EVENTS_PER_MINUTE

EVENTS_WITH_AMOUNT = (
    f"SELECT {EVENT_COLUMNS}, {AMOUNT} AS amount FROM ({COMPLETE_EVENTS})"
)

DUPLICATE_EVENTS = f"""
SELECT {EVENT_COLUMNS}, count(*) AS copies, min(load_no) AS first_load, max(load_no) AS last_load
FROM ({HISTORY}) GROUP BY ALL HAVING count(*) > 1
"""

BACKFILLED_SILVER = f"""
SELECT *, {AMOUNT} AS amount, CAST(event_ts AS DATE) AS event_date
FROM (SELECT {EVENT_COLUMNS} FROM ({COMPLETE_EVENTS}) UNION {TOPIC_EVENTS})
"""

BACKFILL_THEN_STREAM_SILVER = f"""
WITH arrivals AS (
    SELECT {EVENT_COLUMNS}, true AS is_early FROM ({COMPLETE_EVENTS})
    UNION ALL
    SELECT {EVENT_COLUMNS}, broker_ts < (SELECT date_trunc('day', max(broker_ts)) FROM ({MESSAGES}))
    FROM ({VALID_MESSAGES})
)
SELECT {EVENT_COLUMNS}, {AMOUNT} AS amount, CAST(event_ts AS DATE) AS event_date,
    CASE WHEN bool_or(is_early) THEN 'backfill' ELSE 'stream' END AS stored_by
FROM arrivals GROUP BY {EVENT_COLUMNS}
"""

LAYER_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count,
        CAST(coalesce(sum({event_count_expr}), 0) AS BIGINT) AS event_count,
        min({ts_expr}) AS first_ts, max({ts_expr}) AS last_ts
    FROM ({source_sql})
    """
    for table_name, source_sql, event_count_expr, ts_expr in [
        ("bronze", MESSAGES, "1", "broker_ts"),
        ("silver", TOPIC_EVENTS, "1", "event_ts"),
        ("gold", EVENTS_PER_MINUTE, "event_count", "window_start"),
        (
            "feature_table",
            TOPIC_FEATURE_TABLE,
            "total_interactions",
            "CAST(NULL AS TIMESTAMP)",
        ),
    ]
)

MERGED_SILVER = f"""
SELECT {EVENT_COLUMNS}, min(load_no) AS first_load FROM ({COMPLETE_EVENTS}) GROUP BY ALL
"""

EVENTS_AS_OF_LOAD = f"SELECT * FROM ({HISTORY}) WHERE load_no <= 9"

MESSAGE_LOG = f"""
SELECT message_id, event_ts, user_id, event_type, item_id, country, channel FROM ({VALID_MESSAGES})
"""

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS event_count,
    count(DISTINCT load_no) AS load_count, max(load_no) AS last_load
FROM ({COMPLETE_EVENTS}) GROUP BY ALL
"""

DAILY_REVENUE = f"""
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS line_count,
    count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT user_id) AS buyer_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS gross_revenue,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds,
    coalesce(sum(amount), 0) AS net_revenue
FROM ({EVENTS_WITH_AMOUNT}) WHERE event_type = 'purchase' GROUP BY ALL
"""

TOP_PRODUCTS = f"""
WITH products AS (
    SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, item_id,
        sum(amount) AS net_revenue, CAST(sum(quantity) AS BIGINT) AS net_units,
        count(DISTINCT user_id) AS buyer_count
    FROM ({EVENTS_WITH_AMOUNT}) WHERE event_type = 'purchase' AND amount IS NOT NULL GROUP BY ALL
)
SELECT month_start, CAST(row_number() OVER best AS INTEGER) AS revenue_rank, * EXCLUDE month_start
FROM products
WINDOW best AS (PARTITION BY month_start ORDER BY net_revenue DESC, item_id)
QUALIFY revenue_rank <= 10
"""
