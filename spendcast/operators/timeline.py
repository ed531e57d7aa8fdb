"""Time-based splitting of complete events, at a cutoff derived from the data's time span."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from spendcast.functions.utc import timestamp_literal

PAST_PCT = 80


@dataclass(frozen=True)
class TimeSpan:
    """A dataset's min and max timestamps in epoch microseconds; both are None if it is empty."""

    first: int | None
    last: int | None

    def point(self, pct: int) -> Column:
        """Return the timestamp ``pct`` percent through the span, floored to microseconds.

        The result is a literal rather than a joined value, so filters on it are pushed down to
        skip files and row groups.
        """
        if not 0 <= pct <= 100:
            raise ValueError(
                f"A point lies between 0 and 100 percent of the span, not at {pct}"
            )
        if self.first is None:
            return timestamp_literal(None)
        return timestamp_literal(self.first + (self.last - self.first) * pct // 100)

    def points_passed(self, column: str, pcts: Sequence[int]) -> Column:
        """Count the cutoffs given by ``pcts`` that are at or before the timestamp in ``column``."""
        return sum(
            ((col(column) >= self.point(pct)).cast("int") for pct in pcts), lit(0)
        )


def compute_time_span(df: DataFrame, column: str = "event_ts") -> TimeSpan:
    """Compute the min and max of a timestamp column."""
    return TimeSpan(
        *df.agg(unix_micros(F.min(column)), unix_micros(F.max(column))).first()
    )


def compute_time_cutoff(events: DataFrame, past_pct: int = PAST_PCT) -> Column:
    """Return the cutoff timestamp ``past_pct`` percent through the events' time span."""
    return compute_time_span(events).point(past_pct)


def split_by_time(events: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Split events into past (strictly before ``cutoff``) and future (at or after it)."""
    return events.filter(col("event_ts") < cutoff), events.filter(
        col("event_ts") >= cutoff
    )


def summarize_split(
    past_events: DataFrame, future_events: DataFrame, cutoff: Column
) -> DataFrame:
    """Summarize each side of a split, including the number of users found only on that side."""
    labelled_events = past_events.withColumn("side", lit("past")).union(
        future_events.withColumn("side", lit("future"))
    )
    user_stats = labelled_events.groupBy("user_id", "side").agg(
        count("*").alias("events"),
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
    )
    # There is one row per user and side, so each window partition has at most two rows.
    user_stats = user_stats.withColumn(
        "sides", count("*").over(Window.partitionBy("user_id"))
    )
    return user_stats.groupBy("side").agg(
        cutoff.alias("cutoff_ts"),
        F.sum("events").alias("event_count"),
        count("*").alias("user_count"),
        count_if(col("sides") == 1).alias("users_only_here"),
        F.min("first").alias("first_event_ts"),
        F.max("last").alias("last_event_ts"),
    )
