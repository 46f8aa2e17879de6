"""Attendance metrics by student, cohort and lecturer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from rollbook.analytics.sessions import (
    DAY_COUNT_EXPR,
    LAST_DAY_EXPR,
    filter_bitmaps_by_sessions,
    attendance_bitmaps,
    distinct_enrollments,
    held_sessions,
)
from rollbook.functions.calendar import semester_label
from rollbook.functions.measures import percentage
from rollbook.operators.joins import skew_join
from rollbook.plans.datamart import filter_valid_attendance
from rollbook.schemas import STUDENT_SCHEDULE_KEY, School


def student_attendance_rate(school: School) -> DataFrame:
    """Compute the attendance rate over held sessions and the last attended date per enrolled student and schedule."""
    sessions = held_sessions(school)
    attendance_stats = (
        filter_bitmaps_by_sessions(attendance_bitmaps(school.attendance), sessions)
        .groupBy(STUDENT_SCHEDULE_KEY)
        .agg(
            expr(f"sum({DAY_COUNT_EXPR}) AS sessions_attended"),
            expr(f"max({LAST_DAY_EXPR}) AS last_seen"),
        )
    )
    students = distinct_enrollments(school.enrollment).join(
        attendance_stats, STUDENT_SCHEDULE_KEY, "left"
    )
    return (
        skew_join(
            students,
            _count_per_schedule(sessions, "sessions_held"),
            ["schedule_id"],
            "left",
        )
        .fillna({"sessions_held": 0, "sessions_attended": 0})
        .select(
            *STUDENT_SCHEDULE_KEY, "sessions_held", "sessions_attended", "last_seen"
        )
        .withColumn("attendance_pct", percentage("sessions_attended", "sessions_held"))
    )


def absence_streaks(school: School, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive held sessions missed by an enrolled student.

    Streaks are computed as gaps between attended sessions, which avoids generating a row per absence.
    """
    date_window = "OVER (PARTITION BY schedule_id ORDER BY attend_dt)"
    sessions = held_sessions(school).selectExpr(
        "schedule_id",
        "attend_dt",
        f"row_number() {date_window} AS session_no",
        f"lag(attend_dt) {date_window} AS previous_dt",
        f"lead(attend_dt) {date_window} AS next_dt",
        "count(*) OVER (PARTITION BY schedule_id) AS sessions_held",
        "max(attend_dt) OVER (PARTITION BY schedule_id) AS final_dt",
    )
    check_ins = skew_join(
        filter_valid_attendance(school.attendance).distinct(),
        sessions,
        ["schedule_id", "attend_dt"],
    ).drop("attend_dt")
    # Add a sentinel session 0 per enrollment to start the first gap and flag the student as enrolled.
    sentinels = sessions.filter("session_no = 1").selectExpr(
        "schedule_id",
        "0 AS session_no",
        "attend_dt AS next_dt",
        "sessions_held",
        "final_dt",
    )
    enrollment_sentinels = skew_join(
        distinct_enrollments(school.enrollment), sentinels, ["schedule_id"]
    )
    session_window = "OVER (PARTITION BY student_id, schedule_id ORDER BY session_no)"
    gaps = check_ins.unionByName(
        enrollment_sentinels, allowMissingColumns=True
    ).selectExpr(
        *STUDENT_SCHEDULE_KEY,
        "next_dt AS first_missed",
        f"coalesce(lead(previous_dt) {session_window}, final_dt) AS last_missed",
        f"coalesce(lead(session_no) {session_window} - 1, sessions_held) - session_no AS sessions_missed",
        f"lead(session_no) {session_window} IS NULL AS ongoing",
        f"min(session_no) {session_window} = 0 AS enrolled",
    )
    return gaps.filter(f"enrolled AND sessions_missed >= {min_length}").drop("enrolled")


def lecturer_attendance(school: School) -> DataFrame:
    """Compute each lecturer's teaching load and the attendance rate of enrolled students in held sessions."""
    sessions = held_sessions(school)
    enrollments = distinct_enrollments(school.enrollment)
    lecturers = school.schedule.selectExpr("id AS schedule_id", "lecturer_id")
    attendance_counts = (
        filter_bitmaps_by_sessions(
            attendance_bitmaps(school.attendance).join(
                enrollments, STUDENT_SCHEDULE_KEY
            ),
            sessions,
        )
        .groupBy("schedule_id")
        .agg(expr(f"sum({DAY_COUNT_EXPR}) AS present"))
    )
    schedule_stats = (
        lecturers.join(
            _count_per_schedule(sessions, "sessions_held"), "schedule_id", "left"
        )
        .join(_count_per_schedule(enrollments, "roster_size"), "schedule_id", "left")
        .join(attendance_counts, "schedule_id", "left")
        .selectExpr("*", "1L AS schedules", "sessions_held * roster_size AS places")
    )
    student_counts = (
        skew_join(enrollments, lecturers, ["schedule_id"])
        .groupBy("lecturer_id")
        .agg(count_distinct("student_id").alias("students"))
    )
    measures = ("schedules", "students", "sessions_held", "places", "present")
    return (
        schedule_stats.unionByName(student_counts, allowMissingColumns=True)
        .groupBy("lecturer_id")
        .agg(
            *(expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in measures)
        )
        .withColumn("attendance_pct", percentage("present", "places"))
    )


def cohort_retention(school: School) -> DataFrame:
    """Count enrolled and attending students per cohort and term. A student's cohort is their first enrolled term."""
    enrollments = school.enrollment.filter(
        col("academic_year").rlike(r"\A[0-9]{4}/[0-9]{4}\z")
    ).filter("student_id IS NOT NULL AND semester IS NOT NULL")
    attendance_flags = (
        school.attendance.select(STUDENT_SCHEDULE_KEY)
        .distinct()
        .selectExpr("*", "true AS came")
    )
    student_terms = (
        enrollments.join(attendance_flags, STUDENT_SCHEDULE_KEY, "left")
        .groupBy("student_id", "academic_year", "semester")
        .agg(F.max("came").alias("came"))
        .selectExpr(
            "*",
            "min(struct(academic_year, semester)) OVER (PARTITION BY student_id) AS intake",
        )
    )
    cohort = semester_label("intake.academic_year", "intake.semester")
    # Every cohort member is enrolled in the cohort's first term, so its size equals its maximum enrollment.
    cohort_size_expr = "max(enrolled) OVER (PARTITION BY cohort) AS cohort_size"
    return (
        student_terms.groupBy(
            cohort.alias("cohort"), semester_label().alias("semester_id")
        )
        .agg(count("*").alias("enrolled"), count("came").alias("attending"))
        .selectExpr("cohort", "semester_id", cohort_size_expr, "enrolled", "attending")
        .withColumn("retention_pct", percentage("enrolled", "cohort_size"))
    )


def _count_per_schedule(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("schedule_id").agg(count("*").alias(output_col))
