"""Date and time expressions that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    unix_millis,
    when,
    year,
)

UTC = "UTC"
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    with_offset = when(
        text.rlike(_DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(_DATETIME_PATTERN + r"\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def epoch_ms(text: Column) -> Column:
    """Like :func:`parse_timestamp`, but return epoch milliseconds."""
    return unix_millis(parse_timestamp(text))


def time_bucket(millis: Column, width_ms: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``millis``."""
    return floor(millis / width_ms)


def _wall_clock_ms(timestamp: Column | str, zone: str) -> Column:
    return unix_millis(
        timestamp if zone == UTC else from_utc_timestamp(timestamp, zone)
    )


def local_date(timestamp: Column | str, zone: str = UTC) -> Column:
    return date_from_unix_date(
        time_bucket(_wall_clock_ms(timestamp, zone), DAY_MS).cast("int")
    )


def local_hour(timestamp: Column | str, zone: str = UTC) -> Column:
    return pmod(time_bucket(_wall_clock_ms(timestamp, zone), HOUR_MS), lit(24)).cast(
        "int"
    )


def year_and_month(timestamp: Column | str, zone: str = UTC) -> list[Column]:
    """Return ``year`` and ``month`` columns for a timestamp in the given time zone."""
    date = local_date(timestamp, zone)
    return [year(date).alias("year"), month(date).alias("month")]
