"""The attendance datamart: attendance as a percentage of enrollment, per semester, study week and course.

Attendance and enrollments are aggregated before any join. After that, a schedule has at most one row per day
and semester regardless of its student count, so no join or window is skewed by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, dense_rank, expr, lit

from rollbook.functions.calendar import month_start, sunday_week
from rollbook.functions.measures import percentage
from rollbook.operators.joins import skew_join
from rollbook.schemas import School
from rollbook.sources.csv_files import read_report, write_report

DATAMART_SCHEMA = (
    "semester int, week_id int, course_name string, attendance_percentage double"
)
DATAMART_ORDER = ["semester", "course_name", "week_id"]


def filter_valid_attendance(attendance: DataFrame) -> DataFrame:
    """Return attendance rows with a non-null schedule, student and date. Check-ins are not deduplicated."""
    is_complete = (
        "schedule_id IS NOT NULL AND student_id IS NOT NULL AND attend_dt IS NOT NULL"
    )
    return attendance.filter(is_complete).select(
        "schedule_id", "student_id", "attend_dt"
    )


def count_session_attendees(attendance: DataFrame) -> DataFrame:
    """Count distinct students per session, enrolled or not. A session is a schedule and date with any attendance."""
    sessions = filter_valid_attendance(attendance).groupBy("schedule_id", "attend_dt")
    return sessions.agg(count_distinct("student_id").alias("student_attending"))


def count_enrolled_students(enrollment: DataFrame) -> DataFrame:
    """Count distinct enrolled students per schedule and semester number, across all academic years."""
    return (
        enrollment.filter("schedule_id IS NOT NULL AND student_id IS NOT NULL")
        .groupBy("schedule_id", expr("coalesce(semester, 0) AS semester_id"))
        .agg(count_distinct("student_id").alias("total_student"))
    )


def join_course_names(schedule: DataFrame, course: DataFrame) -> DataFrame:
    """Return schedules keyed by ``schedule_id`` with their course ``name``, or an empty string if it is unknown."""
    joined = skew_join(
        schedule, course.selectExpr("id AS course_id", "name"), ["course_id"], "left"
    )
    return joined.withColumnRenamed("id", "schedule_id").fillna({"name": ""})


def course_day_items(schedule: DataFrame, course: DataFrame) -> DataFrame:
    """Explode each schedule's weekday list into one row per raw item. A schedule without a list keeps one row."""
    return (
        join_course_names(schedule, course)
        .selectExpr(
            "*", "posexplode_outer(split(course_days, ',')) AS (place, course_day)"
        )
        .withColumn("item_no", expr("coalesce(place, 0) + 1"))
        .select(
            "schedule_id",
            "item_no",
            "course_day",
            "course_id",
            "lecturer_id",
            "start_dt",
            "end_dt",
            "name",
        )
    )


def attendance_fact(school: School, unique_ids: bool = True) -> DataFrame:
    """Return one row per session and roster of its schedule, with the headcount, roster size and course name.

    A session outside its schedule's dates, or with an unknown schedule, is kept with semester 0, an empty name and
    roster size 0. Pass ``unique_ids=False`` if course or schedule ids may be duplicated, as in loaded exports.
    """
    course = school.course.select("id", "name")
    schedule = school.schedule.select("id", "course_id", "start_dt", "end_dt")
    if not unique_ids:
        course = course.distinct()
        schedule = schedule.distinct()
    offerings = join_course_names(schedule, course).join(
        count_enrolled_students(school.enrollment), "schedule_id", "left"
    )
    join_condition = expr(
        "session.schedule_id = offering.schedule_id AND attend_dt BETWEEN start_dt AND end_dt"
    )
    fact = (
        count_session_attendees(school.attendance)
        .alias("session")
        .join(offerings.alias("offering"), join_condition, "left")
        .selectExpr(
            "attend_dt",
            "session.schedule_id",
            "student_attending",
            "coalesce(name, '') AS name",
            "coalesce(semester_id, 0) AS semester_id",
            "coalesce(total_student, 0) AS total_student",
        )
    )
    return fact if unique_ids else fact.distinct()


def with_study_weeks(sessions: DataFrame) -> DataFrame:
    """Add ``month_start``, ``calendar_week`` and ``week_number``, which numbers a schedule's attended weeks.

    A week that spans two months counts as two, and weeks without attendance are skipped.
    """
    week_window = Window.partitionBy("schedule_id").orderBy(
        "month_start", "calendar_week"
    )
    with_calendar = sessions.withColumns(
        {
            "month_start": month_start("attend_dt"),
            "calendar_week": sunday_week("attend_dt"),
        }
    )
    return with_calendar.withColumn("week_number", dense_rank().over(week_window))


def build_study_week_calendar(attendance: DataFrame) -> DataFrame:
    """Return each schedule's attended dates with their study weeks, in chronological order."""
    sessions = (
        filter_valid_attendance(attendance)
        .select("schedule_id", "attend_dt")
        .distinct()
    )
    return with_study_weeks(sessions).orderBy("schedule_id", "attend_dt", "month_start")


def aggregate_study_weeks(fact: DataFrame) -> DataFrame:
    """Sum attendees (``present``) and roster sizes (``places``) per semester, study week and course name."""
    return (
        with_study_weeks(fact)
        .withColumnsRenamed(
            {"semester_id": "semester", "week_number": "week_id", "name": "course_name"}
        )
        .groupBy("semester", "week_id", "course_name")
        .agg(
            F.sum("student_attending").alias("present"),
            F.sum("total_student").alias("places"),
        )
    )


def build_attendance_datamart(
    school: School, unique_ids: bool = True, on_zero: float | None = None
) -> DataFrame:
    """Build the sorted attendance report. Unenrolled attendees are counted, so a percentage can exceed 100.

    With zero enrollment the percentage is ``on_zero``: null by default, or for example ``math.inf``.
    """
    attendance_pct = coalesce(percentage("present", "places"), lit(on_zero))
    return (
        aggregate_study_weeks(attendance_fact(school, unique_ids))
        .select(
            "semester",
            "week_id",
            "course_name",
            attendance_pct.alias("attendance_percentage"),
        )
        .orderBy(*DATAMART_ORDER)
    )


def export_datamart(school: School, folder: str, unique_ids: bool = True) -> DataFrame:
    """Export the report as CSV, overwriting any previous export, and return the data read back from the files."""
    write_report(build_attendance_datamart(school, unique_ids), folder)
    return read_report(school.course.sparkSession, folder, DATAMART_SCHEMA).orderBy(
        *DATAMART_ORDER
    )
