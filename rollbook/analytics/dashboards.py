"""Aggregations over the attendance fact table. Percentages are ratios of sums, not averages of percentages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollbook.functions.measures import percentage
from rollbook.operators.versions import row_number_sql
from rollbook.plans.datamart import aggregate_study_weeks


def attendance_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate attendance by semester and course, by semester, by course and overall, labelled by ``grain``."""
    grain_expr = "element_at(array('semester_course', 'semester', 'course', 'all'), CAST(grouping_id() AS int) + 1) AS grain"
    measures = ["fact_rows", "present", "places"]
    return (
        _course_totals(fact)
        .cube("semester", "course_name")
        .agg(expr(grain_expr), *(F.sum(measure).alias(measure) for measure in measures))
        .select("grain", "semester", "course_name", *measures)
        .withColumn("attendance_percentage", percentage("present", "places"))
    )


def weekly_attendance_trend(fact: DataFrame) -> DataFrame:
    """Return the weekly datamart with each course's previous-week and semester-to-date percentages."""
    window_spec = "PARTITION BY semester, course_name ORDER BY week_id"
    previous_week = f"OVER ({window_spec} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return aggregate_study_weeks(fact).select(
        "semester",
        "week_id",
        "course_name",
        percentage("present", "places").alias("attendance_percentage"),
        percentage(
            f"sum(present) {previous_week}", f"sum(places) {previous_week}"
        ).alias("previous_percentage"),
        percentage(
            f"sum(present) OVER ({window_spec})", f"sum(places) OVER ({window_spec})"
        ).alias("to_date_percentage"),
    )


def lowest_attendance_courses(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` named courses with the lowest attendance per semester, larger courses first on ties."""
    rank_expr = row_number_sql(
        ["semester"], "attendance_percentage, places DESC, course_name"
    )
    return (
        _course_totals(fact.filter("total_student > 0 AND name != ''"))
        .withColumn("attendance_percentage", percentage("present", "places"))
        .selectExpr(
            "semester",
            f"{rank_expr} AS rank_no",
            "course_name",
            "places",
            "attendance_percentage",
        )
        .filter(f"rank_no <= {top_n}")
    )


def _course_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        col("semester_id").alias("semester"), col("name").alias("course_name")
    ).agg(
        count("*").alias("fact_rows"),
        F.sum("student_attending").alias("present"),
        F.sum("total_student").alias("places"),
    )
