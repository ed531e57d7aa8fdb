"""Exact exploratory statistics over events. Duplicates are counted and strings match exactly.

All of these are plain aggregations with map-side partial aggregation, so a skewed customer or
hour adds only one row per task to the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    inline,
    least,
    lit,
    lpad,
    posexplode,
    struct,
    try_divide,
    when,
)

from spendcast.functions.utc import HOUR, floor_timestamp, utc_date, utc_hour
from spendcast.operators.cleaning import is_complete
from spendcast.operators.distributions import compute_histogram
from spendcast.operators.lookups import join_summary
from spendcast.schemas import EVENT_COLUMNS


def compute_basic_stats(events: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct user/type/item/event counts and time range."""
    event_counts = events.groupBy(*EVENT_COLUMNS).count()
    return event_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("event_type").alias("unique_event_types"),
        count_distinct("item_id").alias("unique_items"),
        F.count("*").alias("unique_events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def profile_nulls(
    events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Count nulls per column for ``all`` rows and for ``complete`` rows, in a single pass."""

    def build_profile(stage: str, in_stage: Column, column: str) -> Column:
        row_count = count_if(in_stage)
        null_count = count_if(in_stage & col(column).isNull())
        return struct(
            lit(stage).alias("stage"),
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            try_divide(null_count, row_count).alias("null_share"),
        )

    stages = {"all": lit(True), "complete": is_complete()}
    profiles = [
        build_profile(*stage, column) for stage in stages.items() for column in columns
    ]
    return events.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def compute_hourly_traffic(events: DataFrame) -> DataFrame:
    """Count events per hourly bucket, omitting hours with no events."""
    return _count_events_by(
        _drop_null_timestamps(events),
        floor_timestamp("event_ts", HOUR).alias("hour_start"),
    )


def compute_hour_of_day_traffic(events: DataFrame) -> DataFrame:
    """Compute the event count and share per hour of day, across all dates."""
    return _with_share(
        _count_events_by(
            _drop_null_timestamps(events), utc_hour("event_ts").alias("hour_of_day")
        )
    )


def compute_daily_traffic(events: DataFrame) -> DataFrame:
    """Count events and distinct users per date."""
    by_date = _drop_null_timestamps(events).groupBy(
        utc_date("event_ts").alias("event_date")
    )
    return by_date.agg(
        F.count("*").alias("event_count"),
        count_distinct("user_id").alias("active_users"),
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Count and share of each event type."""
    event_type = col("event_type")
    return _with_share(
        _count_events_by(events.filter(event_type.isNotNull()), event_type)
    )


def compute_user_activity(events: DataFrame) -> DataFrame:
    """Compute each user's event count and first and last event timestamps."""
    by_user = events.filter(col("user_id").isNotNull()).groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def compute_user_activity_histogram(events: DataFrame, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of events per user."""
    histogram = compute_histogram(
        compute_user_activity(events), "event_count", bins=bins
    )
    return histogram.withColumnRenamed("count", "user_count")


def build_report_sections(events: DataFrame) -> DataFrame:
    """Build the full exploratory report as ``section``, ``label`` and ``n`` rows, in two scans.

    One scan aggregates events by hour and event type, the other by user. Each aggregated row is
    then exploded into partial metrics, which are summed by section and label.
    """
    metrics = (
        _compute_time_metrics(events)
        .union(_compute_user_metrics(events))
        .union(_build_default_metrics(events))
    )
    totals = _sum_metrics(metrics)
    # After aggregation, the event type section has exactly one row per distinct type.
    is_event_type = col("section") == "event_type"
    type_count_metric = _build_metric_struct(
        "basic", when(is_event_type, "event_types"), 1
    )
    return _sum_metrics(
        totals.select(inline(array(struct(*totals.columns), type_count_metric)))
    )


def build_report_charts(report: DataFrame, bins: int = 20) -> DataFrame:
    """Build the ``hourly``, ``event_type`` and ``activity`` charts from a report.

    Only the output of ``build_report_sections`` is needed. Each row has a ``label``, its count
    ``n`` and its ``share`` of the chart total. The activity chart is an equal-width histogram of
    events per user, with edges ``bin_low`` and ``bin_high``. A missing section produces no chart.
    """
    section, event_count, low, high = map(col, ("section", "events", "low", "high"))
    activity = report.filter(section == "activity")
    activity = activity.select(col("label").try_cast("long").alias("events"), "n")
    bounds = activity.agg(
        F.min(event_count).alias("low"), F.max(event_count).alias("high")
    )
    assigned_bin = least(
        expr(f"{bins} * (events - low) div greatest(high - low, 1)"), lit(bins - 1)
    )
    user_counts = [
        F.sum(when(assigned_bin == i, col("n")).otherwise(0)) for i in range(bins)
    ]
    bin_no = col("bin_no")
    histogram = (
        join_summary(activity, bounds, ())
        .groupBy(low, high)
        .agg(array(*user_counts).alias("users"))
        .select(low, high, posexplode("users").alias("bin_no", "n"))
        .filter((high > low) | (bin_no == 0))
        .select(
            lit("activity").alias("section"),
            bin_no.cast("string").alias("label"),
            "n",
            (low + bin_no * (high - low) / bins).alias("bin_low"),
            (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
        )
    )
    count_charts = report.filter(section.isin("hourly", "event_type"))
    totals = report.groupBy(section).agg(F.sum("n").alias("total"))
    return join_summary(
        histogram.unionByName(count_charts, True), totals, ["section"]
    ).select(
        section.alias("chart"),
        "label",
        "n",
        (col("n") / col("total")).alias("share"),
        "bin_low",
        "bin_high",
    )


def _compute_time_metrics(events: DataFrame) -> DataFrame:
    null_counts = [
        count_if(col(name).isNull()).alias(f"no_{name}") for name in EVENT_COLUMNS
    ]
    by_hour_and_type = events.groupBy(
        floor_timestamp("event_ts", HOUR).alias("hour"), "event_type"
    )
    date_label = utc_date("hour").cast("string")
    row_count = col("rows")
    hour_label = concat(
        date_label, lit(" "), lpad(utc_hour("hour").cast("string"), 2, "0")
    )
    metrics = array(
        _build_metric_struct("basic", "rows", row_count),
        _build_metric_struct("hourly", hour_label, row_count),
        _build_metric_struct("daily", date_label, row_count),
        _build_metric_struct("event_type", col("event_type"), row_count),
        *[
            _build_metric_struct("nulls", name, col(f"no_{name}"))
            for name in EVENT_COLUMNS
        ],
    )
    return by_hour_and_type.agg(F.count("*").alias("rows"), *null_counts).select(
        inline(metrics)
    )


def _compute_user_metrics(events: DataFrame) -> DataFrame:
    activity_label = col("event_count").cast("string")
    metrics = array(
        _build_metric_struct("basic", "users", 1),
        _build_metric_struct("activity", activity_label, 1),
    )
    return compute_user_activity(events).select(inline(metrics))


def _build_default_metrics(events: DataFrame) -> DataFrame:
    """Build zero-valued rows for the metrics that must appear even when the input is empty."""
    labels: Mapping[str, Sequence[str]] = {
        "basic": ("rows", "users", "event_types"),
        "nulls": EVENT_COLUMNS,
    }
    metrics = [
        _build_metric_struct(section, label, 0)
        for section in labels
        for label in labels[section]
    ]
    return events.sparkSession.range(1, numPartitions=1).select(inline(array(*metrics)))


def _build_metric_struct(
    section: str, label: Column | str, count: Column | int
) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(label).alias("label"),
        lit(count).cast("bigint").alias("n"),
    )


def _sum_metrics(metrics: DataFrame) -> DataFrame:
    labelled = metrics.filter(col("label").isNotNull())
    return labelled.groupBy("section", "label").agg(F.sum("n").alias("n"))


def _drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.filter(col("event_ts").isNotNull())


def _count_events_by(events: DataFrame, key: Column) -> DataFrame:
    return events.groupBy(key).agg(F.count("*").alias("event_count"))


def _with_share(counts: DataFrame) -> DataFrame:
    total = counts.agg(F.sum("event_count")).scalar()
    return counts.withColumn("event_share", col("event_count") / total)
