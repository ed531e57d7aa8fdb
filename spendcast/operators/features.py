"""Per-customer features and spending targets computed from complete events.

To prevent target leakage, features use only events before the cutoff and the target uses only
events at or after it.

Distinct items and days are counted with Spark's two-stage distinct aggregation. The first shuffle
is keyed by customer and value, so even a skewed key such as a wholesale account is spread across
all tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from spendcast.functions.behaviour import feature_aggregates
from spendcast.functions.money import is_purchase, sum_amount
from spendcast.functions.utc import utc_date
from spendcast.operators.timeline import compute_time_span, split_by_time
from spendcast.schemas import TARGET

ROLLING_PCTS = (20, 40, 60, 80)

FeatureDefinitions = Callable[[Column], Mapping[str, Column]]


def compute_customer_features(
    past_events: DataFrame,
    as_of: Column,
    definitions: FeatureDefinitions = feature_aggregates,
) -> DataFrame:
    """Compute one feature row per customer. Pass ``definitions`` to override the aggregations."""
    features = [expr.alias(name) for name, expr in definitions(as_of).items()]
    return past_events.groupBy("user_id").agg(*features)


def compute_future_spending(future_events: DataFrame) -> DataFrame:
    """Compute the purchase line count and exact net spending per buyer in ``future_events``."""
    by_buyer = future_events.filter(is_purchase()).groupBy("user_id")
    return by_buyer.agg(count("*").alias("purchase_lines"), sum_amount().alias(TARGET))


def join_target(features: DataFrame, spending: DataFrame) -> DataFrame:
    """Left-join spending onto features, defaulting to 0. Customers without features are dropped."""
    joined = features.join(spending.select("user_id", TARGET), "user_id", "left")
    return joined.withColumn(TARGET, coalesce(col(TARGET).cast("double"), lit(0.0)))


def add_history_flag(customers: DataFrame, past_events: DataFrame) -> DataFrame:
    """Add ``has_history``, which is true if the customer appears in ``past_events``."""
    past_users = (
        past_events.select("user_id").distinct().withColumn("has_history", lit(True))
    )
    return customers.join(past_users, "user_id", "left").fillna({"has_history": False})


def feature_table(
    events: DataFrame,
    cutoff: Column,
    definitions: FeatureDefinitions = feature_aggregates,
) -> DataFrame:
    """Build each customer's features before ``cutoff`` and spending target at or after it."""
    past_events, future_events = split_by_time(events, cutoff)
    return join_target(
        compute_customer_features(past_events, cutoff, definitions),
        compute_future_spending(future_events),
    )


def compute_current_features(
    events: DataFrame, definitions: FeatureDefinitions = feature_aggregates
) -> DataFrame:
    """Compute customer features as of the latest event, for scoring with a saved model."""
    as_of = compute_time_span(events).point(100)
    features = compute_customer_features(events, as_of, definitions)
    return features.select(
        "user_id", utc_date(as_of).alias("as_of_date"), *features.columns[1:]
    )


def compute_rolling_features(
    events: DataFrame, past_pcts: Sequence[int] = ROLLING_PCTS
) -> DataFrame:
    """Compute five features at each cutoff, with spending up to the next cutoff as the target.

    Events are pre-aggregated once by customer and date and by customer and item, regardless of
    the number of cutoffs. Period ``k`` ends at cutoff ``k``, whose features use periods 0 to ``k``
    and whose target comes from period ``k + 1``.
    """
    span = compute_time_span(events)
    cutoff_pcts = sorted(past_pcts)
    bucketed_events = events.withColumns(
        {
            "period": span.points_passed("event_ts", cutoff_pcts),
            "date": utc_date("event_ts"),
        }
    )
    period = col("period")
    cutoff_indices = range(len(cutoff_pcts))

    def build_cutoff_array(build_expr: Callable[[int], Column]) -> Column:
        return array(*map(build_expr, cutoff_indices))

    def value_before_cutoff(cutoff_index: int, column: str) -> Column:
        return when(period <= cutoff_index, col(column))

    first_periods = bucketed_events.groupingSets(
        [["user_id", "item_id"], ["user_id", "date"]], "user_id", "item_id", "date"
    ).agg(F.min(period).alias("period"))
    distinct_stats = first_periods.groupBy("user_id").agg(
        build_cutoff_array(lambda k: count(value_before_cutoff(k, "item_id"))).alias(
            "items"
        ),
        build_cutoff_array(lambda k: count(value_before_cutoff(k, "date"))).alias(
            "days"
        ),
        build_cutoff_array(lambda k: F.max(value_before_cutoff(k, "date"))).alias(
            "last_date"
        ),
    )
    period_totals = bucketed_events.groupBy("user_id", period).agg(
        count("*").alias("events"),
        sum_amount(is_purchase()).cast("double").alias("spent"),
    )
    cutoff_totals = period_totals.groupBy("user_id").agg(
        build_cutoff_array(lambda k: F.sum(value_before_cutoff(k, "events"))).alias(
            "events"
        ),
        build_cutoff_array(lambda k: F.sum(when(period == k + 1, col("spent")))).alias(
            "spent"
        ),
    )
    cutoff_cols = {
        "past_pct": lit(cutoff_pcts),
        "cutoff_date": build_cutoff_array(
            lambda k: utc_date(span.point(cutoff_pcts[k]))
        ),
    }
    customers = distinct_stats.join(cutoff_totals, "user_id").withColumns(cutoff_cols)
    return (
        customers.select("user_id", inline(arrays_zip(*customers.columns[1:])))
        .filter(col("events") > 0)
        .select(
            "past_pct",
            "user_id",
            col("events").alias("total_interactions"),
            col("items").alias("unique_items_viewed"),
            col("days").alias("active_days_count"),
            datediff("cutoff_date", "last_date").cast("bigint").alias("recency_days"),
            try_divide("events", "days").alias("avg_daily_activity"),
            coalesce("spent", lit(0.0)).alias(TARGET),
        )
    )


def diff_feature_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two feature tables, labelling each customer as added, removed, changed or same."""
    compared_cols = {
        "interactions": "total_interactions",
        "recency": "recency_days",
        "spending": TARGET,
    }

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{prefix}_{name}")
            for name, column in compared_cols.items()
        ]
        return df.select("user_id", *prefixed_cols)

    old_values, new_values = (
        struct(*[f"{side}_{name}" for name in compared_cols]) for side in ("old", "new")
    )
    change_kind = (
        when(col("old_interactions").isNull(), "added")
        .when(col("new_interactions").isNull(), "removed")
        .when(old_values != new_values, "changed")
        .otherwise("same")
    )
    output_cols = [
        f"{side}_{name}" for name in compared_cols for side in ("old", "new")
    ]
    joined = select_with_prefix(old_df, "old").join(
        select_with_prefix(new_df, "new"), "user_id", "full"
    )
    return joined.select("user_id", change_kind.alias("change_kind"), *output_cols)
