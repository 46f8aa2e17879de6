"""Tests for history table compaction, repair and erasure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.plans import history_upkeep
from rollbook.plans.erasure import erase_former_students, erasure_log
from rollbook.plans.history_upkeep import (
    compact_history,
    repair_histories,
    repair_versions,
)
from rollbook.schemas import ATTENDANCE, COURSE, ENROLLMENT
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace, Table
from tests.compare import assert_rows
from tests.samples import day, make_df, make_history, make_course_history, moment

READ_TIME = moment("2025-01-01")


def values_by_file(table: Table, column: str) -> list[list]:
    """Return the values of ``column`` in each of the table's Parquet files, including superseded files."""
    files = Path((table.namespace.folder / table.name).uri_path()).rglob("*.parquet")
    return [pq.read_table(file)[column].to_pylist() for file in files]


def test_compaction_shuffles_each_version_once_and_limits_rows_per_task(
    spark, namespace, tasks_of
):
    history_table = HistoryStore(namespace, [COURSE]).histories[COURSE]
    history_table.append(make_course_history(spark, 600_000), "backlog")
    tasks = tasks_of(lambda: compact_history(history_table))
    assert sum(task.rows_shuffled for task in tasks) < 601_000
    assert max(task.rows_held for task in tasks) <= 500_000
    assert history_table.read().count() == 600_000


def test_compaction_during_ingestion_does_not_lose_or_duplicate_rows(spark, namespace):
    writer, compactor = (
        HistoryStore(namespace, [COURSE]).histories[COURSE] for _ in range(2)
    )

    def append_all() -> None:
        for key in range(25):
            writer.append(
                make_history(spark, COURSE, [("c", "2024-01-01", key, str(key), None)]),
                str(key),
            )

    with ThreadPoolExecutor() as pool:
        append_future = pool.submit(append_all)
        while not append_future.done():
            compact_history(compactor)
        append_future.result()
    assert_rows(spark.table(writer.qualified_name), zip(range(25)), "cdc_seq")


def test_repair_supersedes_future_dated_versions_and_is_idempotent(
    spark, namespace, monkeypatch
):
    store = HistoryStore(namespace, [COURSE])
    versions = [
        ("d", "2030-01-01", 1, "1", "a"),
        ("c", "2024-01-01", 2, "2", "b"),
        ("c", "2024-01-01", 3, "3", ""),
    ]
    store.seed({COURSE: make_history(spark, COURSE, versions)})
    sources = {COURSE: make_df(spark, COURSE.schema, [(1, "a"), (3, None)])}
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="3 rows still disagree"
    ):
        patched.setattr(
            history_upkeep,
            "repair_versions",
            lambda history_df, *_: history_df.limit(0),
        )
        repair_histories(sources, store, READ_TIME)

    superseding_ts = moment("2030-01-01T00:00:00.001")
    expected = [
        ("1", "c", "a", superseding_ts),
        ("2", "d", "b", READ_TIME),
        ("3", "u", None, READ_TIME),
    ]
    for expected_repairs in (expected, []):
        assert_rows(
            repair_histories(sources, store, READ_TIME)[COURSE],
            expected_repairs,
            "id",
            "op",
            "name",
            "cdc_ts",
        )


def test_repair_scans_and_shuffles_each_version_once(spark, namespace, tasks_of):
    store = HistoryStore(namespace, [COURSE])
    store.seed({COURSE: make_course_history(spark, 1_000)})
    repairs_df = repair_versions(
        store.read(COURSE), make_df(spark, COURSE.schema, [(1, "a")]), COURSE, READ_TIME
    )
    tasks = tasks_of(repairs_df.collect)
    assert sum(task.rows_scanned for task in tasks) < 1_100
    assert sum(task.rows_shuffled for task in tasks) < 1_100


def test_repair_handles_null_duplicate_and_deleted_ids(spark):
    versions = [
        *[("c", "2030-01-01", 1, None, "no id"), (None, "2030-01-01", 2, "1", "no op")],
        *[("c", "2024-01-01", 3, "2", "gone"), ("d", "2030-01-01", 4, "2", "gone")],
        *[("c", "2030-01-01", 5, "3", "twice")] * 2,
    ]
    full_history_df = make_history(spark, COURSE, versions)
    full_source_df = make_df(
        spark,
        COURSE.schema,
        [(None, "no id"), (1, "no op"), (3, None), (3, None), (4, "new")],
    )

    def assert_repairs(history_df, source_df, *expected: tuple) -> None:
        assert_rows(
            repair_versions(history_df, source_df, COURSE, READ_TIME),
            expected,
            "id",
            "op",
            "name",
            "cdc_ts",
        )

    superseding_ts = moment("2030-01-01T00:00:00.001")
    null_id_delete = (None, "d", "no id", READ_TIME)
    new_id_insert = ("4", "c", "new", READ_TIME)
    inserts = [
        (None, "c", "no id", READ_TIME),
        ("1", "c", "no op", superseding_ts),
        new_id_insert,
    ]
    assert_repairs(
        full_history_df,
        full_source_df,
        null_id_delete,
        *inserts,
        *[("3", "u", None, superseding_ts)] * 2,
    )
    assert_repairs(
        full_history_df,
        full_source_df.limit(0),
        null_id_delete,
        ("3", "d", "twice", superseding_ts),
    )
    assert_repairs(
        full_history_df.limit(0), full_source_df.filter("id = 4"), new_id_insert
    )


@pytest.fixture
def with_former_student(spark, namespace) -> HistoryStore:
    def make_check_in(
        seq: int, key: str, student_id: str | None, attend_date: str
    ) -> tuple:
        return "u", "2024-01-01", seq, key, student_id, "1", day(attend_date)

    check_ins = [
        *[make_check_in(1, "1", "former", "2020-01-01")] * 2,
        *[
            make_check_in(2, "2", "former", "2020-01-01"),
            make_check_in(3, "2", "active", "2024-01-01"),
        ],
        *[
            make_check_in(4, "3", "active", "2020-01-01"),
            make_check_in(5, "3", "former", "2020-01-01"),
        ],
        make_check_in(6, "4", None, "2020-01-01"),
    ]
    enrollments = [("c", "2024-01-01", 7, "1", "former", "1", None, None, None)]
    store = HistoryStore(namespace, [ENROLLMENT, ATTENDANCE])
    store.seed(
        {
            ATTENDANCE: make_history(spark, ATTENDANCE, check_ins),
            ENROLLMENT: make_history(spark, ENROLLMENT, enrollments),
        }
    )
    return store


def test_interrupted_erasure_resumes_and_removes_student_from_all_files(
    with_former_student, monkeypatch
):
    store = with_former_student
    original_append = Table.append

    def interrupt_at_second_table(log_table: Table, entry_df, load_id: str) -> None:
        original_append(log_table, entry_df, load_id)
        if ATTENDANCE.name in load_id:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "append", interrupt_at_second_table)
        erase_former_students(store, day("2023-01-01"))
    assert erase_former_students(store, day("2023-01-01")) == []

    assert_rows(store.read(ATTENDANCE), [(3,), (6,)], "cdc_seq")
    assert not any(
        "former" in ids
        for table in store.histories.values()
        for ids in values_by_file(table, "student_id")
    )
    removed_counts_df = (
        erasure_log(store.namespace)
        .read()
        .groupBy("source_table")
        .sum("removed_versions")
    )
    assert_rows(removed_counts_df, [(ENROLLMENT.name, 1), (ATTENDANCE.name, 4)])


def test_erasure_reports_but_does_not_delete_files_from_previous_run(
    spark, namespace, with_former_student
):
    reopened_store = HistoryStore(
        Namespace(spark, namespace.name, namespace.folder.path),
        with_former_student.tables,
    )
    remaining_paths = erase_former_students(reopened_store, day("2023-01-01"))
    assert (
        len(remaining_paths) == 2
        and spark.read.parquet(*remaining_paths, recursiveFileLookup=True).count() == 8
    )
    assert reopened_store.read(ENROLLMENT).isEmpty()


def test_erasure_evaluates_each_version_once(spark, namespace, tasks_of):
    num_versions = 10_000
    store = HistoryStore(namespace, [ENROLLMENT, ATTENDANCE])
    attend_date_expr = (
        "IF(cdc_seq % 100 < 20, DATE '2020-01-01', DATE '2024-01-01') AS attend_dt"
    )
    store.seed(
        {
            ATTENDANCE: make_course_history(spark, num_versions).selectExpr(
                "*", "cdc_seq % 100 AS student_id", attend_date_expr
            )
        }
    )
    tasks = tasks_of(lambda: erase_former_students(store, day("2023-01-01")))
    # Allow four scans: find the students to retain, count versions, find the latest versions, and rewrite.
    assert sum(task.rows_scanned for task in tasks) < 4.1 * num_versions
    assert store.read(ATTENDANCE).count() == 8_000
    expected_log = [
        (day("2023-01-01"), ENROLLMENT.name, 0),
        (day("2023-01-01"), ATTENDANCE.name, 2_000),
    ]
    assert_rows(erasure_log(namespace).read(), expected_log)


def test_erasure_counts_null_keys_and_tied_versions_once(spark, namespace):
    schema = "id string, cdc_seq bigint, topic string, student_id string, attend_dt date, op string"
    old_date = day("2020-01-01")
    recent_date = day("2024-01-01")
    versions = [
        *[
            (None, 1, None, "active", old_date, "c"),
            *[(None, 2, None, "former", old_date, "u")] * 2,
        ],
        *[
            ("1", 3, "a", "former", old_date, "c"),
            ("1", 3, "b", "active", recent_date, "c"),
        ],
        *[
            ("2", 4, "a", "active", old_date, "c"),
            ("2", 4, "b", "former", old_date, "c"),
        ],
        *[
            ("3", 5, "a", "active", old_date, "c"),
            ("3", 5, "b", "former", old_date, "c"),
            ("3", 6, "a", None, None, "u"),
        ],
        *[
            ("4", None, None, "former", None, "c"),
            ("5", 7, None, "former", recent_date, None),
        ],
    ]
    store = HistoryStore(namespace, [ENROLLMENT, ATTENDANCE])
    store.seed(
        {
            ATTENDANCE: make_df(spark, schema, versions),
            ENROLLMENT: make_history(spark, ENROLLMENT, []),
        }
    )
    expected_rows = [
        (None, 1, "active"),
        ("1", 3, "active"),
        ("3", 5, "active"),
        ("3", 6, None),
    ]
    expected_log = []
    for removed_count in (6, 0):
        erase_former_students(store, day("2023-01-01"))
        expected_log += [(ENROLLMENT.name, 0), (ATTENDANCE.name, removed_count)]
        assert_rows(
            store.read(ATTENDANCE), expected_rows, "id", "cdc_seq", "student_id"
        )
        assert_rows(
            erasure_log(namespace).read(),
            expected_log,
            "source_table",
            "removed_versions",
        )
