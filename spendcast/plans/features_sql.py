"""DuckDB SQL that defines the expected results of the feature queries."""

from spendcast.plans.ingestion_sql import EXPORTED_EVENTS
from spendcast.plans.shared_sql import AMOUNT, COMPLETE_EVENTS, TOPIC_EVENTS

# These three fragments read from a CTE named "source", which the queries below define.
TIME_SPAN = """
SELECT epoch_us(min(event_ts)) AS first_us, epoch_us(max(event_ts)) - first_us AS span_us
FROM source
"""
WITH_CUTOFF = f"""
SELECT *, (SELECT make_timestamp(first_us + span_us * 4 // 5) FROM ({TIME_SPAN})) AS cutoff_ts
FROM source
"""
FEATURES_AND_TARGET = f"""
SELECT user_id,
    count(*) FILTER (is_past) AS total_interactions,
    count(DISTINCT item_id) FILTER (is_past) AS unique_items_viewed,
    count(DISTINCT CAST(event_ts AS DATE)) FILTER (is_past) AS active_days_count,
    CAST(cutoff_ts AS DATE) - CAST(max(event_ts) FILTER (is_past) AS DATE) AS recency_days,
    total_interactions / active_days_count AS avg_daily_activity,
    total_interactions / unique_items_viewed AS interaction_per_item,
    active_days_count / (recency_days + 1) AS loyalty_score,
    CAST(coalesce(sum({AMOUNT}) FILTER (NOT is_past AND event_type = 'purchase'), 0) AS DOUBLE)
        AS total_spending
FROM (SELECT *, event_ts < cutoff_ts AS is_past FROM ({WITH_CUTOFF}))
GROUP BY user_id, cutoff_ts HAVING total_interactions > 0
"""

FEATURE_TABLE = f"WITH source AS ({COMPLETE_EVENTS}) {FEATURES_AND_TARGET}"
TOPIC_FEATURE_TABLE = f"WITH source AS ({TOPIC_EVENTS}) {FEATURES_AND_TARGET}"
EXPORT_FEATURE_TABLE = f"""
WITH source AS (SELECT DISTINCT * FROM ({EXPORTED_EVENTS})) {FEATURES_AND_TARGET}
"""

FEATURE_CHANGES = f"""
WITH earlier AS (
    WITH source AS (
        SELECT * FROM ({COMPLETE_EVENTS}) WHERE load_no < (SELECT max(load_no) FROM event_history)
    )
    {FEATURES_AND_TARGET}
), later AS ({FEATURE_TABLE})
SELECT user_id,
    CASE WHEN earlier.user_id IS NULL THEN 'added' WHEN later.user_id IS NULL THEN 'removed'
        WHEN earlier.total_interactions = later.total_interactions
            AND earlier.recency_days = later.recency_days
            AND earlier.total_spending = later.total_spending THEN 'same'
        ELSE 'changed' END AS change_kind,
    earlier.total_interactions AS old_interactions, later.total_interactions AS new_interactions,
    earlier.recency_days AS old_recency, later.recency_days AS new_recency,
    earlier.total_spending AS old_spending, later.total_spending AS new_spending
FROM earlier FULL JOIN later USING (user_id)
"""

SPLIT_SUMMARY = f"""
WITH source AS ({COMPLETE_EVENTS}), sided AS (
    SELECT *, CASE WHEN event_ts < cutoff_ts THEN 'past' ELSE 'future' END AS side,
        count(DISTINCT event_ts < cutoff_ts) OVER (PARTITION BY user_id) AS sides
    FROM ({WITH_CUTOFF})
)
SELECT side, cutoff_ts, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (sides = 1) AS users_only_here,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM sided GROUP BY side, cutoff_ts
"""

FUTURE_SPENDING = f"""
WITH source AS ({COMPLETE_EVENTS})
SELECT user_id, count(*) FILTER (counts) AS purchase_lines,
    coalesce(sum({AMOUNT}) FILTER (counts), 0) AS total_spending,
    bool_or(event_ts < cutoff_ts) AS has_history
FROM (SELECT *, event_ts >= cutoff_ts AND event_type = 'purchase' AS counts FROM ({WITH_CUTOFF}))
GROUP BY user_id HAVING purchase_lines > 0
"""

CURRENT_FEATURES = f"""
WITH source AS ({COMPLETE_EVENTS})
SELECT user_id, as_of_date, count(*) AS total_interactions,
    count(DISTINCT item_id) AS unique_items_viewed,
    count(DISTINCT CAST(event_ts AS DATE)) AS active_days_count,
    as_of_date - CAST(max(event_ts) AS DATE) AS recency_days,
    total_interactions / active_days_count AS avg_daily_activity,
    total_interactions / unique_items_viewed AS interaction_per_item,
    active_days_count / (recency_days + 1) AS loyalty_score
FROM (SELECT *, CAST(max(event_ts) OVER () AS DATE) AS as_of_date FROM source)
GROUP BY user_id, as_of_date
"""

ROLLING_FEATURES = f"""
WITH source AS ({COMPLETE_EVENTS}), repeated AS (
    SELECT *, unnest([20, 40, 60, 80]) AS past_pct, (SELECT span FROM ({TIME_SPAN}) AS span) AS span
    FROM source
), placed AS (
    SELECT *, make_timestamp(span.first_us + span.span_us * (past_pct // 20) // 5) AS cutoff_ts,
        make_timestamp(span.first_us + span.span_us * (past_pct // 20 + 1) // 5) AS next_ts,
        event_ts < cutoff_ts AS is_past,
        event_ts >= cutoff_ts AND (event_ts < next_ts OR past_pct = 80) AS is_next
    FROM repeated
)
SELECT past_pct, user_id, count(*) FILTER (is_past) AS total_interactions,
    count(DISTINCT item_id) FILTER (is_past) AS unique_items_viewed,
    count(DISTINCT CAST(event_ts AS DATE)) FILTER (is_past) AS active_days_count,
    CAST(cutoff_ts AS DATE) - CAST(max(event_ts) FILTER (is_past) AS DATE) AS recency_days,
    total_interactions / active_days_count AS avg_daily_activity,
    CAST(coalesce(sum({AMOUNT}) FILTER (is_next AND event_type = 'purchase'), 0) AS DOUBLE)
        AS total_spending
FROM placed GROUP BY past_pct, user_id, cutoff_ts HAVING total_interactions > 0
"""
