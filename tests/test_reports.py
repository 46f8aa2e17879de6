"""Tests for the two attendance reports, using cases small enough to verify by hand."""

from __future__ import annotations

import csv
from math import inf

import pytest
from rollbook.plans.datamart import build_attendance_datamart, export_datamart
from rollbook.sources.dataset import read_sources
from tests.compare import assert_rows, collect_rows
from tests.samples import day, make_school

TERM = "2020/2021_S2"


def make_single_course_school(
    spark, enrollment_rows, attendance_rows, course_name="Optics"
):
    """Build a school with one course and two schedules in May and June 2021.

    Enrollment rows are (student ID, schedule ID); attendance rows are (student ID, schedule ID, "MM-DD").
    """
    return make_school(
        spark,
        course=[(1, course_name)],
        schedule=[
            (schedule_id, 1, 1, day("2021-05-03"), day("2021-06-30"), "2,4,6")
            for schedule_id in (1, 2)
        ],
        enrollment=[(*row, "2020/2021", 2, None) for row in enrollment_rows],
        attendance=[
            (student, schedule, day(f"2021-{month_day}"))
            for student, schedule, month_day in attendance_rows
        ],
    )


CASES = {
    "a week that spans two months is two study weeks": (
        [(1, 1), (2, 1)],
        [(1, 1, "05-31"), (1, 1, "06-02"), (2, 1, "06-02")],
        [(2, 1, "Optics", 50.0), (2, 2, "Optics", 100.0)],
        [(TERM, 22, "Optics", 100.0)],
    ),
    "a week that nobody attended is not counted": (
        [(1, 1), (1, 1)],
        [(1, 1, "05-03"), (1, 1, "05-03"), (1, 1, "05-17")],
        [(2, 1, "Optics", 100.0), (2, 2, "Optics", 100.0)],
        [(TERM, 18, "Optics", 100.0), (TERM, 20, "Optics", 100.0)],
    ),
    "weeks start on Sunday and sessions are weighted": (
        [(1, 1), (2, 1)],
        [
            (1, 1, "05-03"),
            (2, 1, "05-03"),
            (1, 1, "05-05"),
            (2, 1, "05-05"),
            (1, 1, "05-08"),
            (2, 1, "05-09"),
        ],
        [(2, 1, "Optics", 83.33333333333333), (2, 2, "Optics", 50.0)],
        [(TERM, 18, "Optics", 100.0), (TERM, 19, "Optics", 50.0)],
    ),
    "schedules with one name are summed before dividing": (
        [(1, 1), (1, 2), (2, 2), (3, 2)],
        [(1, 1, "05-03"), (1, 2, "05-03")],
        [(2, 1, "Optics", 50.0)],
        [(TERM, 18, "Optics", 50.0)],
    ),
    "guests and days after the end count differently in the two reports": (
        [(1, 1), (1, 2)],
        [(1, 1, "06-30"), (9, 1, "06-30"), (1, 1, "07-01")],
        [(0, 2, "", None), (2, 1, "Optics", 200.0)],
        [(TERM, 26, "Optics", 100.0), (TERM, None, "Optics", 0.0)],
    ),
}


def test_datamart_export_is_sorted_and_preserves_course_names(
    spark, awkward_dir, tmp_path
):
    sources = read_sources(spark, awkward_dir)
    export_datamart(sources, str(tmp_path / "out"))
    records = []
    for path in sorted((tmp_path / "out").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["SEMESTER", "WEEK_ID", "COURSE_NAME", "ATTENDANCE_PERCENTAGE"]
        records += [
            (int(semester), int(week), name, float(pct) if pct else None)
            for semester, week, name, pct in rows
        ]
    assert records == sorted(
        collect_rows(build_attendance_datamart(sources)),
        key=lambda row: (row[0], row[2], row[1]),
    )


def test_export_overwrites_previous_export_but_not_other_folders(spark, tmp_path):
    for course_name in ("Optics", "Acoustics"):
        school = make_single_course_school(
            spark, [(1, 1)], [(1, 1, "05-03")], course_name
        )
        assert_rows(
            export_datamart(school, str(tmp_path / "out")),
            [(course_name,)],
            "course_name",
        )
    with pytest.raises(FileExistsError):
        export_datamart(school, str(tmp_path))


def test_session_without_enrollments_uses_on_zero_value(spark):
    assert_rows(
        build_attendance_datamart(
            make_single_course_school(spark, [], [(1, 1, "05-03")]), on_zero=inf
        ),
        [(0, 1, "Optics", inf)],
    )
