"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as local time."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def epoch_millis(timestamp: datetime) -> int:
    return (as_utc(timestamp) - EPOCH) // timedelta(milliseconds=1)


def month_start(date_col: str) -> Column:
    return trunc(date_col, "month")


def sunday_week(date_col: str) -> Column:
    """Return the week of the year (0-53). Weeks start on Sunday, and days before the first Sunday are in week 0.

    This matches ``%U`` in ``strftime``. Spark's ``weekofyear`` returns the ISO week, which differs on most days.
    """
    return expr(
        f"CAST((dayofyear({date_col}) + 7 - dayofweek({date_col})) DIV 7 AS int)"
    )


def epoch_minute(timestamp_col: str) -> str:
    """Return SQL for the number of whole minutes since 1970-01-01 00:00 UTC."""
    return f"floor(unix_seconds({timestamp_col}) / 60)"


def epoch_hour(timestamp_col: str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return expr(f"floor(unix_seconds({timestamp_col}) / 3600)")


def utc_date(timestamp_col: str) -> Column:
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS int))"
    )


def semester_label(
    academic_year: str = "academic_year", semester: str = "semester"
) -> Column:
    """The label of a term, such as ``2023/2024_S1``. A missing year is empty and a missing semester is 0."""
    return expr(
        f"concat(coalesce({academic_year}, ''), '_S', CAST(coalesce({semester}, 0) AS string))"
    )
