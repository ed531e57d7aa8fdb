"""Customer features and spending targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendcast.jobs import features as jobs
from spendcast.operators import features, timeline
from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.sketches import estimate_customer_cardinalities
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.shop import get_shop_table_path, read_shop_table, get_shop_topic
from spendcast.streaming.replay import estimate_state_partitions


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features from the first 80% of the time range and targets from the rest."""
    return jobs.build_feature_table(
        spark,
        get_shop_table_path(data_dir, "event_history"),
        _new_feature_table_path(spark),
    )


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table with the latest load and return the changes per customer."""
    history_df = read_shop_table(spark, data_dir, "event_history")
    table_path = _new_feature_table_path(spark)
    latest_load_no = history_df.agg(F.max("load_no")).first()[0]
    jobs.write_feature_table(
        history_df.filter(col("load_no") < latest_load_no), table_path
    )
    return jobs.refresh_feature_table(
        spark, get_shop_table_path(data_dir, "event_history"), table_path
    )


def messages_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the topic's events through the bronze and silver layers."""
    topic = get_shop_topic(data_dir)
    lake_root = new_scratch_path(spark, "lake")
    num_partitions = estimate_state_partitions(spark, topic.location)
    return jobs.features_from_topic(
        spark, topic, lake_root, state_partitions=num_partitions
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events at the time cutoff and summarize the past and future periods."""
    events_df = _read_complete_events(spark, data_dir)
    cutoff = timeline.compute_time_cutoff(events_df)
    return timeline.summarize_split(*timeline.split_by_time(events_df, cutoff), cutoff)


def future_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending from the cutoff onward, including new customers not in the feature table."""
    past_df, future_df = _read_time_split(spark, data_dir)
    return features.add_history_flag(
        features.compute_future_spending(future_df), past_df
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's features over the full history for scoring with a saved model."""
    return features.compute_current_features(_read_complete_events(spark, data_dir))


def rolling_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and targets at four successive cutoffs for backtesting."""
    return features.compute_rolling_features(_read_complete_events(spark, data_dir))


def approx_customer_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's distinct item and active day counts before the cutoff."""
    past_df, _ = _read_time_split(spark, data_dir)
    return estimate_customer_cardinalities(past_df)


def _read_complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(read_shop_table(spark, data_dir, "event_history"))


def _read_time_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events_df = _read_complete_events(spark, data_dir)
    return timeline.split_by_time(events_df, timeline.compute_time_cutoff(events_df))


def _new_feature_table_path(spark: SparkSession) -> str:
    return f"{new_scratch_path(spark, 'features')}/{jobs.FEATURE_TABLE_NAME}"
