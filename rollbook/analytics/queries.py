"""Batch entry points that run each analytics query against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import dashboards, engagement, networks, sketches, timetable
from rollbook.cdc.envelopes import decode_valid_changes
from rollbook.plans.datamart import attendance_fact
from rollbook.schemas import ATTENDANCE, ENROLLMENT
from rollbook.sources.dataset import read_messages, read_source, read_sources
from rollbook.sources.tables import Namespace, save_table


def planned_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each schedule's planned session dates with attendee counts."""
    return timetable.planned_sessions(read_sources(spark, sf_dir))


def planned_attendance_datamart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute attendance against the timetable, including sessions with no attendees."""
    return timetable.planned_attendance_datamart(read_sources(spark, sf_dir))


def student_attendance_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each enrolled student's attendance rate per schedule, including students who never attended."""
    return engagement.student_attendance_rate(read_sources(spark, sf_dir))


def absence_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive sessions missed by an enrolled student."""
    return engagement.absence_streaks(read_sources(spark, sf_dir))


def lecturer_attendance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute teaching load and attendance per lecturer."""
    return engagement.lecturer_attendance(read_sources(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count enrolled and attending students per cohort and term."""
    return engagement.cohort_retention(read_sources(spark, sf_dir))


def attendance_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate attendance by semester and course, by semester, by course and overall."""
    return dashboards.attendance_rollup(attendance_fact(read_sources(spark, sf_dir)))


def weekly_attendance_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute week-over-week and semester-to-date attendance per course."""
    return dashboards.weekly_attendance_trend(
        attendance_fact(read_sources(spark, sf_dir))
    )


def lowest_attendance_courses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten courses with the lowest attendance per semester."""
    return dashboards.lowest_attendance_courses(
        attendance_fact(read_sources(spark, sf_dir))
    )


def approx_active_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save daily HyperLogLog sketches and merge them to estimate distinct students per period."""
    daily_sketches = sketches.daily_student_sketches(
        read_source(spark, sf_dir, ATTENDANCE)
    )
    return sketches.active_students(
        save_table(daily_sketches, Namespace.temporary(spark), "daily_student_sketches")
    )


def approx_capture_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of commit-to-capture lag per table."""
    return sketches.capture_lag(decode_valid_changes(read_messages(spark, sf_dir)))


def approx_busiest_schedules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find schedules with an estimated one percent or more of a month's check-ins."""
    return sketches.busiest_schedules(read_source(spark, sf_dir, ATTENDANCE))


def course_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count co-enrolled students per course pair and term, for timetable and exam planning."""
    return networks.course_pairs(read_sources(spark, sf_dir))


def student_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each term's students into groups that share no classes and can be scheduled independently."""
    return networks.student_groups(read_source(spark, sf_dir, ENROLLMENT))


def contact_tracing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find students exposed directly or indirectly in the four weeks after the largest session."""
    attendance = read_source(spark, sf_dir, ATTENDANCE)
    return networks.trace_contacts(attendance, networks.largest_session(attendance))
