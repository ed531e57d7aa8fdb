"""Exact and approximate exploratory statistics over the stored event history."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs.dashboard import ReportReader
from spendcast.jobs.exploration import summarize_active_users, write_eda_report
from spendcast.operators import exploration, sketches
from spendcast.operators.cleaning import dedup_events, drop_incomplete
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.shop import get_shop_table_path, read_shop_table
from spendcast.sources.tables import write_table


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full EDA report for the dashboard and return it."""
    report_path = new_scratch_path(spark, "eda-report")
    return write_eda_report(
        spark, get_shop_table_path(data_dir, "event_history"), report_path
    )


def dashboard_eda_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the EDA report for cleaned events and return its three dashboard charts."""
    report_reader = ReportReader(spark, new_scratch_path(spark, "reports"))
    cleaned_df = dedup_events(drop_incomplete(_read_event_history(spark, data_dir)))
    write_table(
        exploration.build_report_sections(cleaned_df),
        report_reader.eda_path,
        ["section"],
    )
    return report_reader.eda_charts()


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and distinct user, event type, item and event counts."""
    return exploration.compute_basic_stats(_read_event_history(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, before and after incomplete events are dropped."""
    return exploration.profile_nulls(_read_event_history(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour."""
    return exploration.compute_hourly_traffic(_read_event_history(spark, data_dir))


def hour_of_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of events for each hour of the day."""
    return exploration.compute_hour_of_day_traffic(_read_event_history(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and active users per day."""
    return exploration.compute_daily_traffic(_read_event_history(spark, data_dir))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each event type."""
    return exploration.event_type_distribution(_read_event_history(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event count and first and last event timestamps."""
    return exploration.compute_user_activity(_read_event_history(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of events per user with 20 equal-width bins."""
    return exploration.compute_user_activity_histogram(
        _read_event_history(spark, data_dir)
    )


def approx_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item, invoice and event counts without shuffling the values."""
    return sketches.approx_distinct_counts(_read_event_history(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall active users from stored daily sketches."""
    sketch_path = new_scratch_path(spark, "user-sketches")
    return summarize_active_users(
        spark, get_shop_table_path(data_dir, "event_history"), sketch_path
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of events per user, which show skew that equal-width bins hide."""
    return sketches.compute_activity_quantiles(_read_event_history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for at least 0.5% of events."""
    return sketches.find_heavy_hitters(_read_event_history(spark, data_dir))


def _read_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_table(spark, data_dir, "event_history")
