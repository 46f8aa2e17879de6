"""Tests for CSV loading, export and landing folder ingestion. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import os
from pathlib import Path

import pytest

from rollbook.plans.csv_exchange import (
    HELD_BACK_FOLDER,
    UNLOADABLE_FOLDER,
    CsvWarehouse,
    export_tables,
    parse_lines,
)
from rollbook.schemas import ATTENDANCE, COURSE, CSV_LINE_SCHEMA, SCHEDULE
from rollbook.streaming.landing import start_folder_load, start_line_load
from tests.compare import assert_rows, collect_rows
from tests.samples import day, make_df


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())


def test_parse_lines_reports_first_validation_error(spark):
    cases = [
        ('007,"2",,29-FEB-00,31-dec-69,"2,""4"""\r', None),
        (',,"",01-Jan-70,, \\ ', None),
        ('x,1,1,bad,,a"b', "bad_quoting"),
        ('1,1,1,,,"a" ', "bad_quoting"),
        ('1,1,1,,,"2,4"\r\r', "bad_quoting"),
        ("x,1,1,bad,,2,4", "field_count"),
        ("+1,1,1,bad,,", "bad_number"),
        ("\u0661,1,1,,,", "bad_number"),
        ("9223372036854775808,1,1,,,", "bad_number"),
        ("1,1,1,29-Feb-99,,", "bad_date"),
        ("1,1,1,01-Sept-99,,", "bad_date"),
        ("1,1,1,00-Jan-99,,", "bad_date"),
        ('1,1,1,,,"' + 'long ""text"", ' * 20_000 + '"', None),
    ]
    lines = [
        ("f", line_number, "schedule", text)
        for line_number, (text, _) in enumerate(cases, start=2)
    ]
    parsed_df = parse_lines(make_df(spark, CSV_LINE_SCHEMA, lines))
    assert collect_rows(parsed_df, "reason") == [(reason,) for _, reason in cases]
    assert collect_rows(parsed_df, *SCHEDULE.columns)[:2] == [
        (7, 2, None, day("2000-02-29"), day("2069-12-31"), '2,"4"'),
        (None, None, None, day("1970-01-01"), None, " \\ "),
    ]


def test_line_load_deduplicates_file_split_across_batches(spark, namespace, tmp_path):
    warehouse = CsvWarehouse(namespace, [COURSE])
    line_texts = {1: "ID,NAME", 2: "7,a", 63: "x,b", 65: "9,c", 66: "8,d"}
    for line_numbers in ([2, 2, 63], [1, 63, 65], [2, 65, 66]):
        lines_df = make_df(
            spark,
            CSV_LINE_SCHEMA,
            [("f", n, "course", line_texts[n]) for n in line_numbers],
        )
        lines_df.write.parquet(str(tmp_path), mode="append")
        start_line_load(
            spark.readStream.schema(CSV_LINE_SCHEMA).parquet(str(tmp_path)), warehouse
        ).awaitTermination()
    warehouse.load_lines(make_df(spark, CSV_LINE_SCHEMA, [("f", 3, "course", "")]))
    assert_rows(
        spark.table(f"{namespace.name}.load_log"), [("f", "course", 3, 1, 2, 7, 9)]
    )
    assert_rows(warehouse.tables[COURSE].read(), [(7, "a"), (8, "d"), (9, "c")])


@pytest.mark.parametrize("streaming", [False, True])
def test_each_file_is_loaded_once(namespace, tmp_path, streaming):
    landing_dir = tmp_path / "landing zone"

    def run_load() -> CsvWarehouse:
        warehouse = CsvWarehouse(namespace, [COURSE])
        if streaming:
            start_folder_load(str(landing_dir), warehouse).awaitTermination()
        else:
            warehouse.load_folder(str(landing_dir))
        return warehouse

    write_file(
        landing_dir / "course_0001.csv",
        "\ufeffID,NAME",
        "1,Optics",
        "",
        "ID,NAME",
        "x,Broken",
    )
    write_file(landing_dir / "rooms.csv", "ID", "1")
    run_load()
    write_file(landing_dir / "course" / "late copy.csv", "ID,NAME", "1,Optics")
    os.utime(landing_dir / "course" / "late copy.csv", (10**9, 10**9))
    run_load()
    warehouse = run_load()

    assert_rows(warehouse.tables[COURSE].read(), [(1, "Optics"), (1, "Optics")])
    expected_rejects = [
        ("course_0001.csv", 5, "course", "bad_number"),
        ("rooms.csv", 2, "rooms", "unknown_table"),
    ]
    assert_rows(warehouse.quarantine.read().drop("line_text"), expected_rejects)
    expected_log = [
        ("course_0001.csv", 1, 1, 3),
        ("rooms.csv", 0, 1, 1),
        ("course/late copy.csv", 1, 0, 1),
    ]
    assert_rows(
        warehouse.read_log(), expected_log, "file_name", "loaded", "rejected", "skipped"
    )


def test_export_matches_csv_format_byte_for_byte(spark, tmp_path):
    names = [
        "plain",
        " spaced ",
        'say "hi", twice',
        "a\\b",
        "one\ntwo",
        "one\r\ntwo\r",
        "",
        None,
    ]
    export_tables(
        {COURSE: make_df(spark, COURSE.schema, enumerate(names)).coalesce(1)},
        str(tmp_path / "out"),
    )
    [file] = (tmp_path / "out" / "course").glob("*.csv")
    assert (
        file.read_bytes()
        == b'ID,NAME\r\n0,plain\r\n1, spaced \r\n2,"say ""hi"", twice"\r\n3,a\\b\r\n6,\r\n7,\r\n'
    )
    [unloadable_file] = (tmp_path / "out" / UNLOADABLE_FOLDER / "course").glob("part-*")
    assert (
        unloadable_file.read_bytes()
        == b'ID,NAME\r\n4,"one\ntwo"\r\n5,"one\r\ntwo\r"\r\n'
    )
    with pytest.raises(FileExistsError):
        export_tables(
            {COURSE: make_df(spark, COURSE.schema, [])}, str(tmp_path / "out")
        )


def test_export_round_trips_except_for_held_back_rows(spark, namespace, tmp_path):
    dates = ["1969-12-31", "1970-01-01", "1999-10-04", "2069-12-31", "2070-01-01"]
    rows = [
        (row_id, 2**40, None, day(date_str)) for row_id, date_str in enumerate(dates)
    ]
    sources = {
        ATTENDANCE: make_df(spark, ATTENDANCE.schema, rows),
        COURSE: make_df(spark, COURSE.schema, []),
    }
    export_tables(sources, str(tmp_path / "out"))

    files = list((tmp_path / "out").glob("*/*.csv"))
    assert len(files) > 1
    assert all(
        next(csv.reader(file.read_text().splitlines()))[0] == "ID" for file in files
    )
    warehouse = CsvWarehouse(namespace, list(sources))
    warehouse.load_folder(str(tmp_path / "out"))
    assert_rows(warehouse.tables[ATTENDANCE].read(), rows[1:-1])
    held_back_df = spark.read.parquet(str(tmp_path / "out" / HELD_BACK_FOLDER))
    assert_rows(held_back_df, [rows[0], rows[-1]], *ATTENDANCE.columns)
