"""Aggregate expressions for the seven customer features, computed over each customer's events.

Training and scoring share these definitions to prevent training/serving skew.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, try_divide

from spendcast.functions.utc import utc_date


def total_interactions() -> Column:
    """Return the number of events."""
    return count("*")


def unique_items_viewed() -> Column:
    """Return the number of distinct products across all event types."""
    return count_distinct("item_id")


def active_days_count() -> Column:
    """Return the number of distinct UTC dates with at least one event."""
    return count_distinct(utc_date("event_ts"))


def recency_days(as_of: Column) -> Column:
    """Return the number of calendar days from the latest event to the ``as_of`` timestamp."""
    return datediff(utc_date(as_of), utc_date(F.max("event_ts"))).cast("bigint")


def avg_daily_activity() -> Column:
    """Return the average number of events per active day."""
    return try_divide(total_interactions(), active_days_count())


def interaction_per_item() -> Column:
    """Return the average number of events per distinct product."""
    return try_divide(total_interactions(), unique_items_viewed())


def loyalty_score(as_of: Column) -> Column:
    """Return the number of active days, discounted by recency."""
    return try_divide(active_days_count(), recency_days(as_of) + 1)


def feature_aggregates(as_of: Column) -> dict[str, Column]:
    """Return all seven features at the ``as_of`` timestamp, keyed by column name."""
    return {
        "total_interactions": total_interactions(),
        "unique_items_viewed": unique_items_viewed(),
        "active_days_count": active_days_count(),
        "recency_days": recency_days(as_of),
        "avg_daily_activity": avg_daily_activity(),
        "interaction_per_item": interaction_per_item(),
        "loyalty_score": loyalty_score(as_of),
    }
