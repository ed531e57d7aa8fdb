"""Date and time arithmetic in UTC, independent of the session time zone.

Calculations use Unix epoch offsets, which also avoids a time zone lookup per row.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(unix_micros: int | None) -> Column:
    """Return a timestamp literal that Spark can use for predicate pushdown."""
    return timestamp_micros(lit(unix_micros).cast("bigint"))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour or other fixed ``interval``."""
    epoch_micros = F.unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(_units_since_epoch(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(_units_since_epoch(timestamp, HOUR), lit(24))


def parse_message_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-ddTHH:mm:ss.SSS`` timestamp; null if invalid."""
    return _parse_utc_timestamp(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{3}}")


def parse_export_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    return _parse_utc_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def _units_since_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    return floor(unix_seconds(timestamp) / unit.total_seconds()).cast("int")


def _parse_utc_timestamp(text: Column, pattern: str) -> Column:
    return when(
        text.rlike(rf"\A{pattern}\z"), concat(text, lit("Z")).try_cast("timestamp")
    )
