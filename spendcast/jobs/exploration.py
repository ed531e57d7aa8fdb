"""Exploratory data analysis (EDA) reports on the stored events."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.exploration import build_report_sections
from spendcast.operators.sketches import active_users, build_daily_user_sketches
from spendcast.schemas import EVENT_SCHEMA
from spendcast.sources.tables import read_validated_table, write_table


def write_eda_report(
    spark: SparkSession, events: str, report: str, fmt: str = "parquet"
) -> DataFrame:
    """Overwrite the EDA report, partitioned by section. Each section holds one chart's data."""
    sections = build_report_sections(
        read_validated_table(spark, events, EVENT_SCHEMA, fmt)
    )
    return write_table(sections, report, ["section"])


def summarize_active_users(
    spark: SparkSession, events: str, sketches: str, fmt: str = "parquet"
) -> DataFrame:
    """Write daily cardinality sketches and estimate daily, monthly and overall active users."""
    daily_sketches = build_daily_user_sketches(
        read_validated_table(spark, events, EVENT_SCHEMA, fmt)
    )
    return active_users(write_table(daily_sketches, sketches))
