"""Timestamp and date helpers. All values are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_sale_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, `T` or a space, then `HH:mm:ss`, with optional fractional seconds and UTC offset.

    Timestamps without an offset are treated as UTC. Other formats and invalid dates or times return null.
    """
    # An explicit time zone doubles the cost of the cast, so omit it when the session is already in UTC.
    as_utc = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    normalized = when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), as_utc).when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    )
    return normalized.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null for other formats and invalid dates."""
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / _SECONDS_PER_DAY))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def list_days_between(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it begins on {start_date}"
        )
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
