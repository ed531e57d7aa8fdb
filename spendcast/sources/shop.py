"""The shop's input tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spendcast import schemas
from spendcast.sources.tables import read_table
from spendcast.sources.topics import Topic

SHOP_TABLE_SCHEMAS = {
    "export_lines": schemas.EXPORT_LINE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "event_history": schemas.LOADED_EVENT_SCHEMA,
    "training_customers": schemas.LABELLED_CUSTOMER_SCHEMA,
    "model_runs": schemas.MODEL_RUN_SCHEMA,
    "holdout_scores": schemas.SCORE_SCHEMA,
}


def get_shop_table_path(data_dir: str, name: str) -> str:
    """Return the path of a shop table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_shop_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a shop table with its declared schema."""
    return read_table(
        spark, get_shop_table_path(data_dir, name), SHOP_TABLE_SCHEMAS[name]
    )


def get_shop_topic(data_dir: str) -> Topic:
    """Return a ``Topic`` backed by the Parquet dump of the shop's messages."""
    return Topic(get_shop_table_path(data_dir, "topic_messages"), "parquet")
