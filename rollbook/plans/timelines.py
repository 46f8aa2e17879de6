"""Temporal queries over the CDC history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.operators.joins import skew_join
from rollbook.operators.ordered import VERSION_WINDOW
from rollbook.operators.versions import IS_LIVE, current_rows, get_end_of_day_versions
from rollbook.schemas import SourceTable


def build_validity_periods(history: DataFrame, table: SourceTable) -> DataFrame:
    """Build an SCD Type 2 dimension: one row per id and state, valid from its first version until changed or deleted.

    No-op updates do not start a new period. ``valid_to`` is null for the current state.
    """
    state_sql = (
        f"IF({IS_LIVE}, struct({', '.join(table.value_columns)}), NULL) AS state"
    )
    versions = history.selectExpr("id", "cdc_ts", "cdc_seq", state_sql).distinct()
    state_changes = (
        VERSION_WINDOW.lag(versions, "state", "previous")
        .filter("state IS DISTINCT FROM previous")
        .drop("previous")
    )
    periods = VERSION_WINDOW.lead(state_changes, "cdc_ts", "valid_to").filter(
        "state IS NOT NULL"
    )
    return VERSION_WINDOW.preceding(periods, "sum", "1", "earlier").selectExpr(
        "id",
        "CAST(earlier + 1 AS int) AS period_no",
        "state.*",
        "cdc_ts AS valid_from",
        "valid_to",
    )


def attendance_with_schedule_as_of(
    attendance_history: DataFrame, schedule_history: DataFrame
) -> DataFrame:
    """Join each current attendance record to its schedule's course and lecturer as of the end of that day.

    A range join would pair every attendance record with every version of its schedule. Instead, schedule versions and
    class days are unioned into a timeline of at most two rows per day, forward-filled, and equi-joined to attendance.
    """
    state_sql = "struct(op, course_id, lecturer_id, cdc_ts) AS state"
    versions = get_end_of_day_versions(schedule_history).selectExpr(
        "id AS schedule_id", "change_dt AS attend_dt", state_sql
    )
    class_days = (
        attendance_history.select("schedule_id", "attend_dt").dropna().distinct()
    )
    window_sql = "PARTITION BY schedule_id ORDER BY attend_dt, state IS NULL ROWS UNBOUNDED PRECEDING"
    effective_schedules = (
        versions.unionByName(class_days, allowMissingColumns=True)
        .selectExpr("*", f"last(state) IGNORE NULLS OVER ({window_sql}) AS known")
        .filter("state IS NULL AND known.op != 'd'")
        .selectExpr(
            "schedule_id",
            "attend_dt",
            "known.course_id",
            "known.lecturer_id",
            "known.cdc_ts AS schedule_ts",
        )
    )
    attendance = current_rows(attendance_history).select(
        "id", "student_id", "schedule_id", "attend_dt"
    )
    joined = skew_join(
        attendance, effective_schedules, ["schedule_id", "attend_dt"], "left"
    )
    return joined.select(*attendance.columns, "course_id", "lecturer_id", "schedule_ts")


def roster_size_over_time(enrollment_history: DataFrame) -> DataFrame:
    """Return each schedule's distinct enrolled student count for every day on which it changed.

    Each step first reduces to one row per key and day, so window partition size is bounded by the number of days.
    """
    is_countable = f"{IS_LIVE} AND schedule_id IS NOT NULL AND student_id IS NOT NULL"
    enrollment_deltas = (
        get_end_of_day_versions(enrollment_history)
        .selectExpr(
            "id",
            "change_dt",
            f"IF({is_countable}, struct(schedule_id, student_id), NULL) AS seat",
        )
        .selectExpr(
            "*", "lag(seat) OVER (PARTITION BY id ORDER BY change_dt) AS left_seat"
        )
        .filter("seat IS DISTINCT FROM left_seat")
        .selectExpr("change_dt", "stack(2, seat, 1, left_seat, -1) AS (seat, step)")
        .filter("seat IS NOT NULL")
    )
    # A student may have several enrollments in a schedule, and is counted once while any of them is active.
    return (
        enrollment_deltas.groupBy("seat.schedule_id", "seat.student_id", "change_dt")
        .agg(F.sum("step").alias("step"))
        .selectExpr(
            "*",
            "sum(step) OVER (PARTITION BY schedule_id, student_id ORDER BY change_dt) AS held",
        )
        .groupBy("schedule_id", "change_dt")
        .agg(expr("count_if(held > 0) - count_if(held - step > 0) AS net_change"))
        .filter("net_change != 0")
        .selectExpr(
            "schedule_id",
            "change_dt",
            "sum(net_change) OVER (PARTITION BY schedule_id ORDER BY change_dt) AS roster_size",
            "net_change",
        )
    )
