"""Streaming joins of new check-ins with the course catalog and with new enrollments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from rollbook.cdc.envelopes import decode_valid_changes
from rollbook.functions.calendar import epoch_minute
from rollbook.operators.joins import semi_join, skew_join
from rollbook.operators.lookups import covering_ranges, within_ranges
from rollbook.operators.ordered import BlockedWindow
from rollbook.schemas import (
    ATTENDANCE,
    ENROLLMENT,
    STUDENT_SCHEDULE_KEY,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    School,
)
from rollbook.scratch import Scratch
from rollbook.sources.indexed_tables import IndexedTable
from rollbook.sources.keyed_tables import KeyedTable
from rollbook.sources.tables import Namespace, Table
from rollbook.streaming.batches import LiveTable

_ENROLLMENT_KEY = ["enrollment_id", *STUDENT_SCHEDULE_KEY, "enrolled_at"]
_ENROLLED = epoch_minute("enrolled_at")
_VISITED = epoch_minute("visited_at")


def enrich_check_ins(check_ins_df: DataFrame, school: School) -> DataFrame:
    """Enrich check-ins with the lecturer, course name, and ``enrolled`` and ``within_dates`` flags.

    Schedules and enrollments are pre-filtered by the check-ins' join keys, so ``check_ins_df`` is read several times.
    """
    keys_df = check_ins_df.select(STUDENT_SCHEDULE_KEY).distinct()
    range_filter = within_ranges(
        "schedule_id", covering_ranges(check_ins_df, "schedule_id")
    )
    offerings_df = skew_join(
        school.schedule.withColumnRenamed("id", "schedule_id").filter(range_filter),
        school.course.selectExpr("id AS course_id", "name AS course_name"),
        ["course_id"],
        "left",
    )
    rosters_df = (
        semi_join(school.enrollment.filter(range_filter), keys_df)
        .selectExpr(*STUDENT_SCHEDULE_KEY, "true AS on_roster")
        .distinct()
    )
    joined_df = skew_join(
        skew_join(check_ins_df, offerings_df, ["schedule_id"], "left"),
        rosters_df,
        STUDENT_SCHEDULE_KEY,
        "left",
    )
    return joined_df.selectExpr(
        *check_ins_df.columns,
        "lecturer_id",
        "course_name",
        "on_roster IS TRUE AS enrolled",
        "(attend_dt BETWEEN start_dt AND end_dt) IS TRUE AS within_dates",
    )


class EnrichedCheckIns(LiveTable):
    """Maintains the ``enriched_check_ins`` table: attendance inserts joined with the given reference tables."""

    name = "enriched_check_ins"
    _SCHEMA = (
        f"{POSITION_SCHEMA}, {ATTENDANCE.schema}, "
        "lecturer_id bigint, course_name string, enrolled boolean, within_dates boolean"
    )

    def __init__(self, namespace: Namespace, school: School) -> None:
        super().__init__(namespace)
        self._school = school
        self._table = Table(namespace, self.name, self._SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        check_ins_df = (
            decode_valid_changes(batch_df, [ATTENDANCE])
            .filter("op = 'c'")
            .select(*POSITION_COLUMNS, *ATTENDANCE.columns)
        )
        with Scratch(self.namespace.spark) as scratch:
            enriched_df = enrich_check_ins(
                scratch.materialize(check_ins_df), self._school
            )
            self.namespace.append(load_id, {self._table: enriched_df})


def first_visits(
    enrollments_df: DataFrame, visits_df: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Return each enrollment with the student's first visit to that schedule at or after ``enrolled_at``.

    ``first_visit_at`` is null if there is no visit within ``window_duration``. This forward as-of join uses a union
    and a window in descending time order, which avoids generating enrollment-visit pairs.
    """
    events_df = visits_df.selectExpr(
        *STUDENT_SCHEDULE_KEY, "visited_at", "visited_at AS moment"
    ).unionByName(
        enrollments_df.selectExpr(*_ENROLLMENT_KEY, "enrolled_at AS moment"),
        allowMissingColumns=True,
    )
    desc_window = BlockedWindow(
        STUDENT_SCHEDULE_KEY,
        ["moment DESC", "visited_at NULLS LAST"],
        f"-{epoch_minute('moment')}",
    )
    is_within_window = f"unix_millis(next_visit) - unix_millis(enrolled_at) <= {window_duration // timedelta(milliseconds=1)}"
    return (
        desc_window.preceding(events_df, "min", "visited_at", "next_visit")
        .filter("enrolled_at IS NOT NULL")
        .selectExpr(
            *_ENROLLMENT_KEY,
            f"IF({is_within_window}, next_visit, NULL) AS first_visit_at",
        )
    )


class FirstVisits(LiveTable):
    """Maintains the ``first_visits`` view: each new enrollment's first visit, if any. Either side may arrive first.

    A stream-stream outer join would require a watermark, which drops late data and delays an enrollment until
    its window closes. Instead, both sides are stored sorted by event time. A new visit is matched only against
    enrollments in the preceding window, and a new enrollment only against visits in the following window.
    """

    name = "first_visits"

    def __init__(
        self, namespace: Namespace, window_duration: timedelta = timedelta(days=60)
    ) -> None:
        super().__init__(namespace)
        self._within = window_duration
        key_schema = "student_id bigint, schedule_id bigint"
        self._visits = IndexedTable(
            namespace,
            "first_visit_candidates",
            f"{key_schema}, visited_at timestamp",
            _VISITED,
        )
        schema = f"enrollment_id bigint, {key_schema}, enrolled_at timestamp, first_visit_at timestamp"
        # New changes can only move a first visit earlier, so the row with the earliest visit is the latest version.
        version_order = "first_visit_at NULLS LAST"
        self._matches = KeyedTable(
            namespace,
            self.name,
            schema,
            _ENROLLMENT_KEY,
            version_order,
            place=_ENROLLED,
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        changes_df = decode_valid_changes(batch_df, [ENROLLMENT, ATTENDANCE]).filter(
            "op = 'c'"
        )
        with Scratch(self.namespace.spark) as scratch:
            inserts_df = scratch.materialize(
                changes_df.select("source_table", "id", *STUDENT_SCHEDULE_KEY, "cdc_ts")
                .dropna()
                .distinct()
            )
            visits_df = inserts_df.filter(
                f"source_table = '{ATTENDANCE.name}'"
            ).selectExpr(*STUDENT_SCHEDULE_KEY, "cdc_ts AS visited_at")
            enrollments_df = inserts_df.filter(
                f"source_table = '{ENROLLMENT.name}'"
            ).selectExpr(
                "id AS enrollment_id", *STUDENT_SCHEDULE_KEY, "cdc_ts AS enrolled_at"
            )
            window_minutes = self._within // timedelta(minutes=1) + 1
            stored_enrollments_df = semi_join(
                self._matches.versions.near(visits_df, _VISITED, below=window_minutes),
                _distinct_student_schedules(visits_df),
            )
            stored_visits_df = semi_join(
                self._visits.near(enrollments_df, _ENROLLED, above=window_minutes),
                _distinct_student_schedules(enrollments_df),
            )
            affected_df = scratch.materialize(
                stored_enrollments_df.select(_ENROLLMENT_KEY)
                .union(enrollments_df)
                .distinct()
            )
            candidates_df = scratch.materialize(
                stored_visits_df.unionByName(visits_df).distinct()
            )
            matches_df = scratch.materialize(
                first_visits(affected_df, candidates_df, self._within)
            )
            self.namespace.append(
                load_id, {self._visits: visits_df, self._matches.versions: matches_df}
            )
        self._visits.compact_if_due()
        self._matches.compact_if_due()


def _distinct_student_schedules(df: DataFrame) -> DataFrame:
    return df.select(STUDENT_SCHEDULE_KEY).distinct()
