"""The weekly report, maintained incrementally from changed rows instead of being fully recomputed."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, collect_list, explode

from rollbook.folders import Folder
from rollbook.functions.calendar import semester_label, sunday_week
from rollbook.operators.joins import semi_join
from rollbook.operators.layout import repartition_by_hash, estimate_task_count
from rollbook.operators.versions import (
    IS_LIVE,
    NEWEST_MESSAGE_FIRST,
    current_rows,
    get_latest_versions,
)
from rollbook.plans.weekly import (
    REPORT_KEY,
    REPORT_SCHEMA,
    ROSTER_WEEK,
    report_from_counts,
    schedule_names,
)
from rollbook.schemas import (
    ATTENDANCE,
    ENROLLMENT,
    STUDENT_SCHEDULE_KEY,
    TABLES,
    School,
    union_tables,
)
from rollbook.scratch import Scratch
from rollbook.session import run_concurrently
from rollbook.sources.histories import HistoryStore
from rollbook.sources.indexed_tables import PLACE, Tally
from rollbook.sources.keyed_tables import DerivedTable, KeyedTable
from rollbook.sources.tables import Namespace, Table, WritePart

_LOAD_PREFIX = "live-report-"
# Columns the report needs. week_id is null for enrollments, and semester_id is null for attendance records.
_FACT_SCHEMA = "schedule_id string, student_id string, semester_id string, week_id int"
_VERSION_SCHEMA = (
    "op string, cdc_ts timestamp, cdc_seq bigint, topic string, partition_id int"
)
_IS_COUNTABLE = f"{IS_LIVE} AND concat(schedule_id, student_id, nvl(semester_id, string(week_id))) IS NOT NULL"


def _numeric_key_sql(id_column: str) -> str:
    return f"coalesce(try_cast({id_column} AS bigint), xxhash64({id_column}))"


class LiveReport:
    """The ``live_report`` view, maintained by propagating +1/-1 deltas through three state tables.

    The tables hold the latest version of each enrollment and attendance record, a reference count for each distinct
    student-schedule fact, and the enrolled and weekly attendee counts per roster. An update reads only the key ranges
    its changes affect, even for the largest class, and never scans the two large history tables. It then
    re-aggregates only the courses whose rosters or names may have changed. Stale keys are deleted.
    """

    def __init__(self, namespace: Namespace) -> None:
        self.namespace = namespace
        self._rows = KeyedTable(
            namespace,
            "live_report_rows",
            f"source_table string, id string, {_FACT_SCHEMA}, {_VERSION_SCHEMA}",
            ["source_table", "id"],
            NEWEST_MESSAGE_FIRST,
            _IS_COUNTABLE,
            place=_numeric_key_sql("id"),
        )
        schedule_key_sql = _numeric_key_sql("schedule_id")
        self._facts = Tally(
            namespace,
            "live_report_facts",
            f"{_FACT_SCHEMA}, copies bigint",
            schedule_key_sql,
        )
        roster_schema = (
            "schedule_id string, semester_id string, week_id int, students bigint"
        )
        self._rosters = Tally(
            namespace, "live_report_rosters", roster_schema, schedule_key_sql
        )
        self._report = DerivedTable(namespace, "live_report", REPORT_SCHEMA, REPORT_KEY)

    def read(self) -> DataFrame:
        return self._report.read()

    def build(self, histories: School) -> None:
        """Backfill the report from the full histories, treating every version as new."""
        self.update(histories, histories, uuid4().hex)

    def catch_up(self, store: HistoryStore) -> None:
        """Process all versions appended to the store since the last call, regardless of which job wrote them."""
        tables = [store.histories[table] for table in TABLES]
        # The checkpoint is a single folder whose name encodes the revisions of the four history tables.
        checkpoint_dir = Folder(
            self.namespace.spark, self.namespace.position("live-report")
        )
        [processed] = checkpoint_dir.names() or [
            (checkpoint_dir / "-".join("0" for _ in tables)).create().name
        ]
        latest = "-".join(str(table.revision()) for table in tables)
        if processed != latest:
            changes = School(
                *(
                    table.read_since(int(revision))
                    for table, revision in zip(tables, processed.split("-"))
                )
            )
            self.update(store.read_school(), changes, latest)
            (checkpoint_dir / processed).rename(checkpoint_dir / latest)

    def update(self, histories: School, changes: School, load_id: str) -> None:
        """Sync the report with ``histories``. ``changes`` holds their new versions and may safely include old ones."""
        self.namespace.loads.finish_all(_LOAD_PREFIX)
        if self.namespace.loads.finish(_LOAD_PREFIX + load_id):
            return
        tables = [
            self._rows.versions,
            self._facts.entries,
            self._rosters.entries,
            self._report.versions,
        ]
        self.namespace.append_in_steps(
            _LOAD_PREFIX + load_id,
            tables,
            partial(self._write_update, histories, changes),
        )
        for table in (self._rows, self._facts, self._rosters, self._report):
            table.compact_if_due()

    def _write_update(
        self, histories: School, changes: School, write_part: WritePart
    ) -> None:
        """Shuffle and write each large part once, in storage order, then read it back to compute the next."""

        def write_and_read(table: Table, part_df: DataFrame) -> DataFrame:
            return table.read(write_part(table, part_df))

        versions = _versions_with_facts(changes)
        num_tasks = estimate_task_count(versions)
        key = self._rows.key
        fact_entries = self._facts.entries
        latest_versions = get_latest_versions(
            self._rows.versions.arranged(versions, key, num_tasks), [PLACE, *key]
        )
        named_schedules = schedule_names(
            current_rows(histories.schedule), current_rows(histories.course)
        )
        with Scratch(self.namespace.spark) as scratch:
            written_versions, current_schedules = run_concurrently(
                scratch.spark,
                lambda: write_and_read(self._rows.versions, latest_versions),
                lambda: scratch.materialize(named_schedules),
            )
            row_deltas = fact_entries.arranged(
                self._rows.effect(written_versions, "copies"),
                self._facts.key,
                num_tasks,
            )
            fact_deltas = write_and_read(fact_entries, self._facts.summed(row_deltas))
            roster_deltas = write_and_read(
                self._rosters.entries, self._roster_changes(fact_deltas, num_tasks)
            )
            # The report depends on facts only through the roster counts, whose row count does not grow with class size.
            courses = scratch.materialize(
                _affected_courses(histories, changes, roster_deltas, current_schedules)
            )

            roster_entries = self._rosters.entries.lookup(
                courses.select("schedule_id")
            ).union(roster_deltas)
            counts = self._rosters.summed(roster_entries.repartition("schedule_id"))
            report_diff = self._report.differences(
                report_from_counts(counts, courses), courses.select("course_name")
            )
            write_part(self._report.versions, self._report.as_load(report_diff))

    def _roster_changes(
        self, fact_deltas: DataFrame, num_tasks: int | None
    ) -> DataFrame:
        """Compute roster count deltas by retracting each affected student's old state and adding the new one."""
        stored_facts = self._facts.entries.lookup(
            fact_deltas.select(STUDENT_SCHEDULE_KEY)
        ).selectExpr("*", "explode(array(-1, 1)) AS students")
        # Double the task count because each student has both an old and a new state.
        states = (
            repartition_by_hash(
                stored_facts.union(fact_deltas.selectExpr("*", "1")),
                STUDENT_SCHEDULE_KEY,
                num_tasks and 2 * num_tasks,
            )
            .groupBy(*self._facts.key, "students")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
            .groupBy(*STUDENT_SCHEDULE_KEY, "students")
            .agg(
                collect_list("semester_id").alias("terms"),
                collect_list("week_id").alias("weeks"),
            )
        )
        members = states.withColumn("semester_id", explode("terms"))
        return self._rosters.summed(
            members.withColumn("week_id", explode(array_append("weeks", ROSTER_WEEK)))
        )


def classify_report_changes(diff_df: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Label report diff rows as 'added', 'removed' or 'revised', dropping revisions within ``tolerance``."""
    return diff_df.selectExpr(
        *REPORT_KEY,
        "CASE op WHEN 'c' THEN 'added' WHEN 'd' THEN 'removed' ELSE 'revised' END AS action",
        "before.attendance_pct AS old_pct",
        "after.attendance_pct AS new_pct",
    ).filter(f"action != 'revised' OR abs(new_pct - old_pct) > {tolerance}")


def _versions_with_facts(changes: School) -> DataFrame:
    enrollment = changes.enrollment.withColumn("semester_id", semester_label())
    attendance = changes.attendance.withColumn("week_id", sunday_week("attend_dt"))
    return union_tables({ENROLLMENT: enrollment, ATTENDANCE: attendance})


def _affected_courses(
    histories: School,
    changes: School,
    roster_deltas: DataFrame,
    current_schedules: DataFrame,
) -> DataFrame:
    """Return every course name ever linked to a changed course, schedule or roster, with its current schedules."""
    schedule_ids = (
        changes.schedule.select("id")
        .union(roster_deltas.select("schedule_id"))
        .distinct()
    )
    course_ids = (
        changes.course.select("id")
        .union(semi_join(histories.schedule, schedule_ids).select("course_id"))
        .distinct()
    )
    course_names = (
        semi_join(histories.course, course_ids)
        .selectExpr("coalesce(name, '') AS course_name")
        .distinct()
    )
    # Also emit each name with a null schedule, so that report rows are deleted for names with no schedules left.
    return semi_join(current_schedules, course_names).unionByName(
        course_names, allowMissingColumns=True
    )
