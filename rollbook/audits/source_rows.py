"""Data quality checks for constraints that the reports rely on but the source database does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rollbook.functions.expressions import sql_literal
from rollbook.operators.joins import skew_join
from rollbook.schemas import ENROLLMENT, School
from rollbook.session import cached, run_concurrently
from rollbook.sources.tables import Namespace, save_table

_WEEKDAY_LIST_PATTERN = sql_literal(r"\A[1-7](?:,[1-7])*+\z")
_CHECK_IN_KEYS = ["student_id", "schedule_id", "attend_dt"]


def integrity_audit(school: School) -> DataFrame:
    """Return the ``checked`` and ``failed`` row counts for each of the nine integrity rules.

    Rows are aggregated by foreign key before the join, so a hot key is looked up only once.
    """
    row_count = count("*").alias("row_count")
    course_name_counts = school.course.groupBy("name").agg(row_count)
    schedule_counts = school.schedule.groupBy("course_id").agg(
        row_count,
        expr("count_if((start_dt <= end_dt) IS NOT TRUE) AS bad_dates"),
        expr(
            f"count_if((course_days RLIKE {_WEEKDAY_LIST_PATTERN}) IS NOT TRUE) AS bad_days"
        ),
    )
    enrollment_counts = school.enrollment.groupBy("schedule_id").agg(
        row_count,
        expr(
            f"count_if({' OR '.join(f'{column} IS NULL' for column in ENROLLMENT.columns)}) AS incomplete"
        ),
        expr("min(semester) < max(semester) AS many_semesters"),
    )
    attendance_counts = school.attendance.groupBy("schedule_id").agg(row_count)

    def join_parent(
        counts: DataFrame, foreign_key: str, parent: DataFrame
    ) -> DataFrame:
        return counts.join(
            parent.selectExpr(f"id AS {foreign_key}", "true AS known"),
            foreign_key,
            "left",
        )

    orphan_count_expr = "IF(known, 0, row_count)"
    rule_counts = [
        _aggregate_rule_counts(
            course_name_counts,
            course_unnamed=("row_count", "IF(name != '', 0, row_count)"),
            course_shared_name=(
                "row_count",
                "IF(name IS NOT NULL AND row_count > 1, row_count, 0)",
            ),
        ),
        _aggregate_rule_counts(
            join_parent(schedule_counts, "course_id", school.course),
            schedule_no_course=("row_count", orphan_count_expr),
            schedule_bad_dates=("row_count", "bad_dates"),
            schedule_bad_days=("row_count", "bad_days"),
            schedule_many_semesters=("row_count", "0"),
        ),
        _aggregate_rule_counts(
            join_parent(enrollment_counts, "schedule_id", school.schedule),
            schedule_many_semesters=("0", "IF(known AND many_semesters, 1, 0)"),
            enrollment_incomplete=("row_count", "incomplete"),
            enrollment_no_schedule=("row_count", orphan_count_expr),
        ),
        _aggregate_rule_counts(
            join_parent(attendance_counts, "schedule_id", school.schedule),
            attendance_no_schedule=("row_count", orphan_count_expr),
        ),
    ]
    by_rule = reduce(DataFrame.union, rule_counts).groupBy("rule_name")
    return by_rule.agg(
        F.sum("checked").alias("checked"), F.sum("failed").alias("failed")
    )


def validate_attendance(school: School) -> DataFrame:
    """Return each attendance row with a ``status``: the first check it fails, or 'ok'.

    The checks, in order: 'incomplete', 'repeat' (duplicate of a row with a smaller id), 'unknown_schedule',
    'outside_dates', 'not_enrolled'. Check-ins are deduplicated before the lookups, and the result is joined
    back on the unique id.
    """
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in _CHECK_IN_KEYS)
    deduplicated = (
        school.attendance.filter(is_complete)
        .groupBy(_CHECK_IN_KEYS)
        .agg(F.min("id").alias("id"))
    )
    schedule_dates = school.schedule.selectExpr(
        "id AS schedule_id", "start_dt", "end_dt", "true AS known"
    )
    enrollments = (
        school.enrollment.select("student_id", "schedule_id")
        .distinct()
        .selectExpr("*", "true AS enrolled")
    )
    status_expr = """CASE
        WHEN known IS NULL THEN 'unknown_schedule'
        WHEN (attend_dt BETWEEN start_dt AND end_dt) IS NOT TRUE THEN 'outside_dates'
        WHEN enrolled IS NULL THEN 'not_enrolled'
        ELSE 'ok' END AS verdict"""
    joined = skew_join(deduplicated, schedule_dates, ["schedule_id"], "left").join(
        enrollments, ["student_id", "schedule_id"], "left"
    )
    return school.attendance.join(
        joined.selectExpr("id", status_expr), "id", "left"
    ).selectExpr(
        "id",
        *_CHECK_IN_KEYS,
        f"coalesce(verdict, IF({is_complete}, 'repeat', 'incomplete')) AS status",
    )


def split_attendance(
    school: School, namespace: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Store the 'ok' rows as ``clean_attendance`` and the rest as ``suspect_attendance``, and return both."""
    with cached(validate_attendance(school)) as validated:
        clean, suspect = run_concurrently(
            namespace.spark,
            lambda: save_table(
                validated.filter("status = 'ok'").drop("status"),
                namespace,
                "clean_attendance",
            ),
            lambda: save_table(
                validated.filter("status != 'ok'"), namespace, "suspect_attendance"
            ),
        )
    return clean, suspect


def _aggregate_rule_counts(counts: DataFrame, **rules: tuple[str, str]) -> DataFrame:
    """Sum each rule's (checked, failed) SQL expressions. Returns one row per rule, even for empty input."""
    rule_structs = ", ".join(
        f"struct('{rule}' AS rule_name, coalesce(sum({checked_expr}), 0) AS checked, coalesce(sum({failed_expr}), 0) AS failed)"
        for rule, (checked_expr, failed_expr) in rules.items()
    )
    return counts.selectExpr(f"array({rule_structs}) AS rules").selectExpr(
        "inline(rules)"
    )
