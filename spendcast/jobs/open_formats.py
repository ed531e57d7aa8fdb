"""Bronze, silver, gold and feature tables in a configurable table format.

The tables are written with Spark's standard writers, so any tool that supports the format can read
them, and write atomicity depends on the format. Plain file formats cannot overwrite a table
atomically, so each write of the gold or feature table goes to a new ``version=N`` directory.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from spendcast.jobs.features import FEATURE_TABLE_NAME
from spendcast.operators.cleaning import (
    prepare_silver_for_write,
    dedup_events,
    find_events_not_in_silver,
)
from spendcast.operators.features import feature_table
from spendcast.operators.gold import gold_counts
from spendcast.operators.messages import parse_valid_events
from spendcast.operators.timeline import compute_time_cutoff
from spendcast.schemas import FEATURE_TABLE_SCHEMA, MESSAGE_SCHEMA, SILVER_TABLE_SCHEMA
from spendcast.session import WRITE_DEFAULTS, session_settings, get_unset_defaults
from spendcast.sources import folders
from spendcast.sources.scratch import workspace
from spendcast.sources.tables import (
    FILE_FORMATS,
    create_empty_df,
    new_version,
    read_file_stream,
    get_version_path,
)
from spendcast.sources.topics import Topic, read_event_stream
from spendcast.streaming.medallion import MINUTE_COUNT_SCHEMA
from spendcast.streaming.runner import start_stream

Options = Mapping[str, str] | None

_TABLE_SCHEMAS = {
    "bronze": MESSAGE_SCHEMA,
    "silver": SILVER_TABLE_SCHEMA,
    "gold": MINUTE_COUNT_SCHEMA,
    FEATURE_TABLE_NAME: FEATURE_TABLE_SCHEMA,
}


@dataclass(frozen=True)
class DataLake:
    """The bronze, silver, gold and feature tables under ``root``, using ``fmt`` and ``options``."""

    spark: SparkSession
    root: str
    fmt: str
    options: Mapping[str, str]

    def require_format(self) -> None:
        """Fail fast, before any write, if the session cannot load the format."""
        data_source_cls = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.DataSource"
        )
        try:
            data_source_cls.lookupDataSource(
                self.fmt, self.spark._jsparkSession.sessionState().conf()
            )
        except (Py4JJavaError, PySparkException) as error:
            raise ValueError(
                f"The table format {self.fmt!r} is not installed"
            ) from error

    def location(self, name: str) -> str:
        """Return the table path to pass to the format's reader."""
        return get_version_path(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table with the format's native reader; the result is empty if it does not exist."""
        if not folders.exists(self.spark, self.location(name)):
            return create_empty_df(self.spark, _TABLE_SCHEMAS[name])
        schema = _TABLE_SCHEMAS[name] if self.fmt in FILE_FORMATS else None
        return self.spark.read.load(
            self.location(name), self.fmt, schema, **self.options
        )

    def ingest(self, topic: Topic) -> None:
        """Append the topic's new messages to bronze using the format's streaming sink."""
        writer = read_event_stream(self.spark, topic).writeStream.trigger(
            availableNow=True
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/bronze")
        writer.start(
            self.location("bronze"), self.fmt, **self.options
        ).awaitTermination()

    def clean(self) -> None:
        """Deduplicate new bronze events and append those not yet in silver; safe to retry."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            with workspace(self.spark, "silver-batch") as scratch:
                deduped_df = scratch.store(
                    dedup_events(parse_valid_events(batch_df)), "arrivals"
                )
                new_df = prepare_silver_for_write(
                    find_events_not_in_silver(deduped_df, self.read("silver"))
                )
                new_df.write.save(
                    self.location("silver"), self.fmt, "append", **self.options
                )

        bronze_df = read_file_stream(
            self.spark, self.location("bronze"), MESSAGE_SCHEMA, self.fmt, self.options
        )
        start_stream(
            bronze_df, append_batch, f"{self.root}/checkpoints/silver"
        ).awaitTermination()

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents with ``df`` without deleting the previous version."""
        if self.fmt in FILE_FORMATS:
            with new_version(self.spark, f"{self.root}/{name}") as staging_path:
                df.write.save(staging_path, self.fmt, **self.options)
        else:
            df.write.save(self.location(name), self.fmt, "overwrite", **self.options)

    def audit(self) -> DataFrame:
        """Return the row count, event count and time range of each table."""

        def summarize_table(
            name: str, events_per_row: Column, timestamp: Column
        ) -> DataFrame:
            return self.read(name).agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                coalesce(F.sum(events_per_row), lit(0)).alias("event_count"),
                F.min(timestamp).alias("first_ts"),
                F.max(timestamp).alias("last_ts"),
            )

        summaries = [
            summarize_table("bronze", lit(1), col("broker_ts")),
            summarize_table("silver", lit(1), col("event_ts")),
            summarize_table("gold", col("event_count"), col("window_start")),
            summarize_table(
                FEATURE_TABLE_NAME,
                col("total_interactions"),
                lit(None).cast("timestamp"),
            ),
        ]
        return reduce(DataFrame.union, summaries)


def layers_in_format(
    spark: SparkSession,
    topic: Topic,
    root: str,
    fmt: str = "orc",
    table_option: Options = None,
) -> DataFrame:
    """Update the medallion and feature tables in any installed format and return an audit summary.

    Bronze and silver are loaded incrementally, and late events are never dropped. Gold and the
    feature table are rebuilt from silver.
    """
    lake = DataLake(spark, root, fmt, dict(table_option or {}))
    lake.require_format()
    with session_settings(spark, get_unset_defaults(spark, WRITE_DEFAULTS)):
        lake.ingest(topic)
        lake.clean()
        silver_df = lake.read("silver")
        lake.replace("gold", gold_counts(silver_df))
        lake.replace(
            FEATURE_TABLE_NAME, feature_table(silver_df, compute_time_cutoff(silver_df))
        )
    return lake.audit()
