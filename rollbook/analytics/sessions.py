"""Held sessions and per-student attendance bitmaps.

Attendance dates for each student and schedule are encoded as 64-day bitmaps. A single aggregation deduplicates
check-ins and reduces attendance to a few rows per enrollment, and filtering by session becomes a bitwise AND.
As a result, attendance, by far the largest table, is shuffled once and never joined at row level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.operators.joins import skew_join
from rollbook.plans.datamart import filter_valid_attendance
from rollbook.schemas import STUDENT_SCHEDULE_KEY, School

# SQL expressions for the number of days set in a bitmap and its latest date.
DAY_COUNT_EXPR = "bit_count(days)"
LAST_DAY_EXPR = "date_from_unix_date(day_block * 64 + length(bin(days)) - 1)"


def distinct_enrollments(enrollment: DataFrame) -> DataFrame:
    """Return distinct (student, schedule) pairs, excluding null keys."""
    return (
        enrollment.filter("student_id IS NOT NULL AND schedule_id IS NOT NULL")
        .select(STUDENT_SCHEDULE_KEY)
        .distinct()
    )


def held_sessions(school: School) -> DataFrame:
    """Return dates with any attendance within each schedule's date range, along with ``start_dt`` and ``end_dt``."""
    attended_dates = (
        filter_valid_attendance(school.attendance)
        .select("schedule_id", "attend_dt")
        .distinct()
    )
    date_ranges = school.schedule.selectExpr("id AS schedule_id", "start_dt", "end_dt")
    return attended_dates.join(date_ranges, "schedule_id").filter(
        "attend_dt BETWEEN start_dt AND end_dt"
    )


def attendance_bitmaps(attendance: DataFrame) -> DataFrame:
    """Build bitmaps of attended days per student and schedule."""
    return _build_day_bitmaps(
        filter_valid_attendance(attendance), STUDENT_SCHEDULE_KEY, "days"
    )


def filter_bitmaps_by_sessions(
    bitmaps: DataFrame, sessions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Mask attendance bitmaps to the given sessions, separately for each value of the sessions' ``group_cols``."""
    session_masks = _build_day_bitmaps(sessions, ["schedule_id", *group_cols], "wanted")
    masked = skew_join(bitmaps, session_masks, ["schedule_id", "day_block"]).withColumn(
        "days", expr("days & wanted")
    )
    return masked.filter("days != 0").drop("wanted")


def _build_day_bitmaps(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    grouped = df.groupBy(
        *keys, expr("shiftright(unix_date(attend_dt), 6) AS day_block")
    )
    return grouped.agg(
        expr(f"bit_or(shiftleft(1L, unix_date(attend_dt) & 63)) AS {output_col}")
    )
