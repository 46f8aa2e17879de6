"""Attendance measured against the timetable, including sessions with no attendees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from rollbook.analytics.sessions import (
    DAY_COUNT_EXPR,
    filter_bitmaps_by_sessions,
    attendance_bitmaps,
)
from rollbook.functions.measures import percentage
from rollbook.plans.datamart import join_course_names, count_session_attendees
from rollbook.schemas import STUDENT_SCHEDULE_KEY, School


def planned_dates(schedule: DataFrame) -> DataFrame:
    """Explode each schedule's date range into sessions on its listed weekdays (1 is Sunday), numbered by date.

    ``week_id`` numbers seven-day periods from the schedule's start date.
    """
    weekdays_expr = "transform(split(course_days, ','), item -> find_in_set(trim(item), '1,2,3,4,5,6,7')) AS weekdays"
    dates_expr = "filter(sequence(start_dt, end_dt), day -> array_contains(weekdays, dayofweek(day)))"
    sessions = (
        schedule.filter("start_dt <= end_dt")
        .selectExpr("*", weekdays_expr)
        .selectExpr(
            "id", "start_dt", f"posexplode({dates_expr}) AS (place, session_dt)"
        )
        .selectExpr(
            "id AS schedule_id",
            "session_dt",
            "place + 1 AS session_no",
            "dayofweek(session_dt) AS day_no",
            "CAST(datediff(session_dt, start_dt) DIV 7 AS int) + 1 AS week_id",
        )
    )
    # Hint a sort-merge join to avoid a broadcast: Spark uses the pre-explode size estimate, dozens of times too low.
    return sessions.hint("merge")


def planned_sessions(school: School) -> DataFrame:
    """Return every planned session with its attendee count, including attendees who are not enrolled."""
    attendee_counts = count_session_attendees(school.attendance).toDF(
        "schedule_id", "session_dt", "attendees"
    )
    sessions = planned_dates(school.schedule).drop("week_id")
    return sessions.join(attendee_counts, ["schedule_id", "session_dt"], "left").fillna(
        {"attendees": 0}
    )


def planned_attendance_datamart(school: School) -> DataFrame:
    """Aggregate expected and actual attendance for planned sessions by semester, timetable week and course."""
    sessions = planned_dates(school.schedule).withColumnRenamed(
        "session_dt", "attend_dt"
    )
    enrollments = (
        school.enrollment.selectExpr(
            *STUDENT_SCHEDULE_KEY, "coalesce(semester, 0) AS semester"
        )
        .dropna()
        .distinct()
    )
    roster_week_keys = ["schedule_id", "semester", "week_id"]
    attendance_counts = (
        filter_bitmaps_by_sessions(
            attendance_bitmaps(school.attendance).join(
                enrollments, STUDENT_SCHEDULE_KEY
            ),
            sessions,
            ["week_id"],
        )
        .groupBy(roster_week_keys)
        .agg(expr(f"sum({DAY_COUNT_EXPR}) AS present"))
    )
    roster_sizes = (
        enrollments.groupBy("schedule_id", "semester")
        .agg(count("*").alias("roster_size"))
        .join(join_course_names(school.schedule, school.course), "schedule_id")
    )
    return (
        sessions.groupBy("schedule_id", "week_id")
        .agg(count("*").alias("sessions"))
        .join(roster_sizes, "schedule_id")
        .join(attendance_counts, roster_week_keys, "left")
        .groupBy("semester", "week_id", col("name").alias("course_name"))
        .agg(
            expr("sum(sessions * roster_size) AS places"),
            expr("coalesce(sum(present), 0) AS present"),
        )
        .withColumn("attendance_percentage", percentage("present", "places"))
    )
