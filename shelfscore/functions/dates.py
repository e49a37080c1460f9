"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc_datetime(text: str) -> datetime:
    """Parse an ISO date or timestamp into a timezone-aware datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(moment: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(moment) / period.total_seconds())


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(moment, timedelta(days=1)).cast("int"))


def utc_week(moment: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_day(moment), "week")


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(moment), "month")
