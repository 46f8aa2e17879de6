"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from rollbook.cli import ARGUMENTS, COMMANDS, main
from rollbook.schemas import SCHEMA_SETTING
from tests.compare import assert_rows
from tests.samples import make_envelope, messages


def run_cli(*args: object) -> None:
    main([str(arg) for arg in args])


def test_documented_arguments_match_command_parameters():
    parameters = {
        name for job in COMMANDS.values() for name in inspect.signature(job).parameters
    }
    assert parameters - {"spark"} == set(ARGUMENTS)


def test_csv_to_datamart_writes_attendance_report(spark, tmp_path):
    files = {
        "course": "ID,NAME\r\n1,Optics\r\n",
        "schedule": 'ID,COURSE_ID,LECTURER_ID,START_DT,END_DT,COURSE_DAYS\r\n4,1,7,04-Oct-99,20-Dec-99,"2,4"\r\n',
        "enrollment": "ID,STUDENT_ID,SCHEDULE_ID,ACADEMIC_YEAR,SEMESTER,ENROLL_DT\r\n1,1,4,,1,\r\n2,2,4,,1,\r\n",
        "course_attendance": "ID,STUDENT_ID,SCHEDULE_ID,ATTEND_DT\r\n1,1,4,04-Oct-99",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    run_cli(
        "csv-to-datamart",
        tmp_path / "in",
        f"cli_csv={tmp_path / 'tables'}",
        tmp_path / "out",
    )
    [report] = (tmp_path / "out").glob("*.csv")
    assert (
        report.read_text()
        == "SEMESTER,WEEK_ID,COURSE_NAME,ATTENDANCE_PERCENTAGE\n1,1,Optics,50.0\n"
    )


def test_supports_custom_source_schema_and_onboarding_tables_from_file(spark, tmp_path):
    envelopes = [
        make_envelope("course", "c", 1, schema, id=1, name=schema)
        for schema in ("campus_two", "school_data")
    ]
    messages(spark, envelopes).write.parquet(str(tmp_path / "raw"))
    spark.conf.set(SCHEMA_SETTING, "campus_two")
    try:
        run_cli("ingest", tmp_path / "raw", "cli_campus")
    finally:
        spark.conf.unset(SCHEMA_SETTING)
    assert_rows(spark.table("cli_campus.course_current"), [("campus_two",)], "name")

    (tmp_path / "tables.json").write_text('{"campus_two.course": {"name": "text"}}')
    run_cli(
        "onboard",
        tmp_path / "tables.json",
        tmp_path / "raw",
        tmp_path / "out",
        "cli_further",
    )
    assert_rows(
        spark.table("cli_further.campus_two__course_history"), [("campus_two",)], "name"
    )
