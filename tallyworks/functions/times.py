"""Column expressions for `timestamp_ntz` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for load and log timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal with the same wall-clock time as `timestamp`."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def descending_time_key(timestamp_col: str) -> Column:
    """Build a sort key that orders timestamps newest first where only ascending order is allowed."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) - col(timestamp_col)


def epoch_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        descending_time_key(timestamp_col).cast("decimal(19, 6)") * -1_000_000
    ).cast("long")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col` in seconds, with microsecond precision."""
    return (col(end_col) - col(start_col)).cast("decimal(19, 6)").cast("double")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    date_parts = (year(timestamp_col), month(timestamp_col), dayofmonth(timestamp_col))
    return make_timestamp_ntz(*date_parts, hour(timestamp_col), lit(0), lit(0))


def week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(col(timestamp_col).cast("date"), "week")
