"""Tests that incremental processing cost scales with batch size, not with the size of the stored state."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from rollbook.cdc.extract import filter_after_offsets
from rollbook.plans.live_report import LiveReport
from rollbook.schemas import School
from rollbook.scratch import materialize
from rollbook.sources.topics import FolderTopics
from rollbook.streaming.check_ins import EnrichedCheckIns, FirstVisits
from rollbook.streaming.monitors import LiveHeadcounts
from rollbook.streaming.replicas import DistinctChanges
from tests.samples import as_histories, make_df

STORED_ROW_COUNT = 120_000
# The latest 100 rows, plus one replayed row from the start of the history.
SMALL_BATCH_FILTER = f"id >= {STORED_ROW_COUNT - 100} OR id = 7"


@pytest.fixture
def rows_read(tasks_of) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs a job and counts the rows output by its scans."""
    return lambda job: sum(task.rows_scanned for task in tasks_of(job))


@pytest.fixture(scope="module")
def years(spark) -> School:
    """Build a multi-year school dataset in which row IDs, schedule IDs and dates increase together."""
    base_df = spark.range(STORED_ROW_COUNT, numPartitions=4)
    key_exprs = ("id % 50 + id DIV 2000 AS student_id", "id DIV 200 AS schedule_id")
    date_expr = "date_from_unix_date(int(id / 40))"
    term_exprs = (
        f"{date_expr} AS start_dt",
        f"{date_expr} AS end_dt",
        "'' AS course_days",
    )
    return School(
        spark.range(60).selectExpr("id", "string(id) AS name"),
        spark.range(STORED_ROW_COUNT // 200).selectExpr(
            "id", "id DIV 10 AS course_id", "1L AS lecturer_id", *term_exprs
        ),
        base_df.selectExpr(
            "id",
            *key_exprs,
            "'' AS academic_year",
            "1 AS semester",
            f"{date_expr} AS enroll_dt",
        ),
        base_df.selectExpr("id", *key_exprs, f"{date_expr} AS attend_dt"),
    ).map(materialize)


def make_create_messages(df: DataFrame, table: str) -> DataFrame:
    after_expr = "struct(id, student_id, schedule_id, id DIV 40 AS attend_dt) AS after"
    value_expr = f"to_json(struct({after_expr}, struct('school_data' AS schema, '{table}' AS table) AS source, op, ts_ms))"
    return df.selectExpr("*", "'c' AS op", "id * 2160000 AS ts_ms").selectExpr(
        f"'{table}' AS topic",
        "0 AS partition_id",
        "id AS msg_offset",
        "binary(NULL) AS msg_key",
        f"binary({value_expr}) AS msg_value",
    )


@pytest.mark.parametrize("job", [LiveHeadcounts, DistinctChanges, FirstVisits])
def test_live_table_avoids_full_state_scan(namespace, years, rows_read, job):
    live_table = job(namespace)
    live_table.apply(
        make_create_messages(
            years.attendance.filter(f"id < {STORED_ROW_COUNT - 100}"),
            "course_attendance",
        ),
        "backlog",
    )
    batch_df = make_create_messages(years.attendance, "course_attendance").union(
        make_create_messages(years.enrollment, "enrollment")
    )
    batch_df = materialize(
        batch_df.filter(SMALL_BATCH_FILTER.replace("id", "msg_offset"))
    )
    assert (
        0
        < rows_read(lambda: live_table.apply(batch_df, "small"))
        < STORED_ROW_COUNT / 10
    )


def test_enrichment_avoids_full_enrollment_scan(namespace, years, rows_read):
    partitioned_df = materialize(years.enrollment.repartitionByRange(60, "id"))
    job = EnrichedCheckIns(namespace, years._replace(enrollment=partitioned_df))
    batch_df = materialize(
        make_create_messages(
            years.attendance.filter(SMALL_BATCH_FILTER), "course_attendance"
        )
    )
    assert rows_read(lambda: job.apply(batch_df, "small")) < STORED_ROW_COUNT / 10
    assert job.read().filter("enrolled").count() == 101


def test_offset_filter_is_pushed_down_to_scan(spark, years, rows_read, tmp_path):
    make_create_messages(years.attendance, "course_attendance").repartitionByRange(
        20, "msg_offset"
    ).write.parquet(f"{tmp_path}/log")
    offsets_df = make_df(
        spark,
        "topic string, partition_id int, last_offset bigint",
        [("course_attendance", 0, STORED_ROW_COUNT - 11)],
    )
    new_messages_df = filter_after_offsets(
        FolderTopics(spark, f"{tmp_path}/log").read(), offsets_df
    )
    assert (
        new_messages_df.count() == 10
        and rows_read(new_messages_df.collect) < STORED_ROW_COUNT / 10
    )


def test_live_report_writes_each_state_row_once(spark, namespace, years, tasks_of):
    report = LiveReport(namespace)
    rows_written = sum(
        task.rows_written
        for task in tasks_of(lambda: report.build(as_histories(years)))
    )
    rows_stored = (
        spark.read.schema("id string")
        .parquet(namespace.folder.path, recursiveFileLookup=True)
        .count()
    )
    assert 2 * STORED_ROW_COUNT < rows_stored <= rows_written < rows_stored * 1.01
