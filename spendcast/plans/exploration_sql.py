"""DuckDB SQL that defines the expected results of the exact exploratory queries."""

from spendcast.plans.shared_sql import COMPLETE_EVENTS, EVENT_COLUMNS, HISTORY

BASIC_STATS = f"""
SELECT count(*) AS row_count, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT event_type) AS unique_event_types, count(DISTINCT item_id) AS unique_items,
    count(DISTINCT ({EVENT_COLUMNS})) AS unique_events,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM ({HISTORY})
"""

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        (count(*) - count({column})) / nullif(count(*), 0) AS null_share
    FROM ({source_sql})
    """
    for stage, source_sql in {"all": HISTORY, "complete": COMPLETE_EVENTS}.items()
    for column in EVENT_COLUMNS.split(", ")
)

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count
FROM ({HISTORY}) WHERE event_ts IS NOT NULL GROUP BY ALL
"""

HOUR_OF_DAY_TRAFFIC = f"""
SELECT CAST(hour(event_ts) AS INTEGER) AS hour_of_day, count(*) AS event_count,
    count(*) / sum(count(*)) OVER () AS event_share
FROM ({HISTORY}) WHERE event_ts IS NOT NULL GROUP BY hour_of_day
"""

DAILY_TRAFFIC = f"""
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS event_count,
    count(DISTINCT user_id) AS active_users
FROM ({HISTORY}) WHERE event_ts IS NOT NULL GROUP BY ALL
"""

EVENT_TYPE_DISTRIBUTION = """
SELECT event_type, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS event_share
FROM event_history WHERE event_type IS NOT NULL GROUP BY event_type
"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS event_count, min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts
FROM ({HISTORY}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ACTIVITY_HISTOGRAM = f"""
WITH users AS ({USER_ACTIVITY}), bins AS (
    SELECT min(event_count) AS low, max(event_count) AS high,
        CAST(unnest(range(CASE WHEN high > low THEN 20 WHEN high = low THEN 1 ELSE 0 END))
            AS INTEGER) AS bin_no
    FROM users
)
SELECT bin_no, low + bin_no * (high - low) / 20 AS bin_low,
    low + (bin_no + 1) * (high - low) / 20 AS bin_high,
    (
        SELECT count(*) FROM users
        WHERE least(20 * (event_count - low) // greatest(high - low, 1), 19) = bin_no
    ) AS user_count
FROM bins
"""

EDA_REPORT = f"""
WITH basic AS ({BASIC_STATS})
SELECT 'basic' AS section, 'rows' AS label, row_count AS n FROM basic
UNION ALL SELECT 'basic', 'users', unique_users FROM basic
UNION ALL SELECT 'basic', 'event_types', unique_event_types FROM basic
UNION ALL SELECT 'nulls', column_name, null_count FROM ({NULL_PROFILE}) WHERE stage = 'all'
UNION ALL SELECT 'hourly', strftime(hour_start, '%Y-%m-%d %H'), event_count FROM ({HOURLY_TRAFFIC})
UNION ALL SELECT 'daily', strftime(event_date, '%Y-%m-%d'), event_count FROM ({DAILY_TRAFFIC})
UNION ALL SELECT 'event_type', event_type, event_count FROM ({EVENT_TYPE_DISTRIBUTION})
UNION ALL SELECT 'activity', CAST(event_count AS VARCHAR), count(*) FROM ({USER_ACTIVITY})
    GROUP BY event_count
"""

EDA_CHARTS = f"""
WITH silver AS (SELECT DISTINCT {EVENT_COLUMNS} FROM ({COMPLETE_EVENTS})), charts AS (
    WITH event_history AS (SELECT * FROM silver)
    SELECT 'activity' AS chart, CAST(bin_no AS VARCHAR) AS label, user_count AS n, bin_low, bin_high
    FROM ({USER_ACTIVITY_HISTOGRAM})
    UNION ALL
    SELECT 'hourly', strftime(hour_start, '%Y-%m-%d %H'), event_count, NULL, NULL
    FROM ({HOURLY_TRAFFIC})
    UNION ALL
    SELECT 'event_type', event_type, event_count, NULL, NULL FROM ({EVENT_TYPE_DISTRIBUTION})
)
SELECT chart, label, n, n / sum(n) OVER (PARTITION BY chart) AS share, bin_low, bin_high FROM charts
"""
