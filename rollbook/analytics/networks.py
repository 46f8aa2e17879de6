"""Co-enrollment and contact graphs. Students are linked through their classes to avoid generating student pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, expr, lit

from rollbook.functions.calendar import semester_label
from rollbook.operators.components import connected_components
from rollbook.operators.joins import semi_join, skew_join
from rollbook.plans.datamart import filter_valid_attendance, count_session_attendees
from rollbook.schemas import SESSION_KEY, School
from rollbook.scratch import Scratch, materialize

_STUDENT_TERM_KEYS = ["semester_id", "student_id"]


def course_pairs(school: School, courses_per_tile: int = 64) -> DataFrame:
    """Return co-enrolled course pairs per term, with shared and per-course student counts.

    Generating pairs requires a self-join on each student's courses. To limit skew, large course lists are
    hashed into tiles so that each pair of tiles can be joined in a separate task.
    """
    enrollments = school.enrollment.filter("student_id IS NOT NULL").withColumn(
        "semester_id", semester_label()
    )
    schedule_courses = school.schedule.filter("course_id IS NOT NULL").selectExpr(
        "id AS schedule_id", "course_id"
    )
    student_courses = (
        skew_join(enrollments, schedule_courses, ["schedule_id"])
        .select(*_STUDENT_TERM_KEYS, "course_id")
        .distinct()
    )

    tile_counts = student_courses.groupBy(_STUDENT_TERM_KEYS).agg(
        expr(f"ceil(count(*) / {courses_per_tile}) AS tiles")
    )
    tiled = skew_join(student_courses, tile_counts, _STUDENT_TERM_KEYS).selectExpr(
        "*",
        "pmod(xxhash64(course_id), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    left = tiled.selectExpr(
        *_STUDENT_TERM_KEYS, "own AS tile_a", "other AS tile_b", "course_id AS course_a"
    )
    right = tiled.selectExpr(
        *_STUDENT_TERM_KEYS, "other AS tile_a", "own AS tile_b", "course_id AS course_b"
    )
    pairs = (
        left.join(right.hint("merge"), [*_STUDENT_TERM_KEYS, "tile_a", "tile_b"])
        .filter("course_a < course_b")
        .groupBy("semester_id", "course_a", "course_b")
        .agg(count("*").alias("shared_students"))
    )
    course_sizes = student_courses.groupBy("semester_id", "course_id").count()
    for side in "ab":
        join_keys = ["semester_id", f"course_{side}"]
        pairs = skew_join(
            pairs, course_sizes.toDF(*join_keys, f"students_{side}"), join_keys
        )
    return pairs.select(
        "semester_id",
        "course_a",
        "course_b",
        "shared_students",
        "students_a",
        "students_b",
    )


def student_groups(enrollment: DataFrame) -> DataFrame:
    """Group each term's students into connected components by shared class. ``group_id`` is the minimum student id.

    Graph nodes are schedules. Edges link each of a student's schedules to the one with the lowest id.
    """
    student_schedules = enrollment.select(
        semester_label().alias("semester_id"), "student_id", "schedule_id"
    ).dropna()
    min_schedules = materialize(
        student_schedules.groupBy(_STUDENT_TERM_KEYS).agg(
            F.min("schedule_id").alias("node")
        )
    )
    edges = skew_join(student_schedules, min_schedules, _STUDENT_TERM_KEYS).selectExpr(
        "semester_id AS graph", "node", "schedule_id AS neighbour"
    )
    components = connected_components(edges).withColumnRenamed("graph", "semester_id")

    students = skew_join(min_schedules, components, ["semester_id", "node"], "left")
    students = materialize(
        students.selectExpr(
            *_STUDENT_TERM_KEYS, "coalesce(component, node) AS component"
        )
    )
    groups = students.groupBy("semester_id", "component").agg(
        F.min("student_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(students, groups, ["semester_id", "component"]).drop("component")


def largest_session(attendance: DataFrame) -> DataFrame:
    """Return the session with the most attendees, breaking ties by earliest date, then lowest schedule id."""
    ranked_sessions = count_session_attendees(attendance).orderBy(
        desc("student_attending"), "attend_dt", "schedule_id"
    )
    return ranked_sessions.limit(1).select(SESSION_KEY)


def trace_contacts(
    attendance: DataFrame, origin_session: DataFrame, window_days: int = 28
) -> DataFrame:
    """Find students exposed within ``window_days`` of the origin session through chains of shared sessions.

    ``hops`` is a student's shortest path length and ``exposed_on`` is their earliest exposure date. Each breadth-first
    iteration expands by one session from students who were newly reached or whose exposure date moved earlier.
    Dates strictly increase along a path, so there are at most ``window_days`` iterations.
    """
    origin = origin_session.first()
    if origin is None:
        return attendance.selectExpr(
            "student_id", "0 AS hops", "attend_dt AS exposed_on"
        ).filter("false")
    scratch = Scratch(attendance.sparkSession)
    in_window = col("attend_dt").between(
        origin.attend_dt, date_add(lit(origin.attend_dt), window_days)
    )
    check_ins = scratch.materialize(
        filter_valid_attendance(attendance).filter(in_window).distinct()
    )

    is_origin = (col("schedule_id") == origin.schedule_id) & (
        col("attend_dt") == origin.attend_dt
    )
    frontier = exposures = check_ins.filter(is_origin).selectExpr(
        "student_id", "0 AS hops", "attend_dt AS exposed_on"
    )
    for hops in range(1, window_days + 1):
        post_exposure_check_ins = skew_join(check_ins, frontier, ["student_id"]).filter(
            "attend_dt > exposed_on"
        )
        contacts = semi_join(
            check_ins, post_exposure_check_ins.select(SESSION_KEY).distinct()
        )
        # A contact enters the frontier only if it is strictly earlier than every exposure with fewer hops.
        frontier = scratch.materialize(
            exposures.unionByName(
                contacts.select("student_id", "attend_dt"), allowMissingColumns=True
            )
            .groupBy("student_id")
            .agg(F.min("exposed_on").alias("known"), F.min("attend_dt").alias("found"))
            .filter("known IS NULL OR found < known")
            .selectExpr("student_id", f"{hops} AS hops", "found AS exposed_on")
        )
        if frontier.isEmpty():
            break
        exposures = exposures.union(frontier)
    return exposures.groupBy("student_id").agg(
        F.min("hops").alias("hops"), F.min("exposed_on").alias("exposed_on")
    )
