"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import queries as analytics
from rollbook.audits import queries as audits
from rollbook.audits.histories import find_sequence_anomalies
from rollbook.cdc.envelopes import decode_valid_changes
from rollbook.operators.joins import skew_join
from rollbook.operators.versions import current_rows
from rollbook.plans import queries as plans
from rollbook.plans.csv_exchange import parse_lines
from rollbook.plans.datamart import build_attendance_datamart
from rollbook.schemas import ATTENDANCE, COURSE
from rollbook.sources.dataset import change_topics, read_history, read_sources
from tests.samples import make_history, make_course_history

LAZY_QUERIES = [
    plans.datamart_from_history,
    plans.attendance_with_schedule_as_of,
    plans.roster_size_over_time,
    audits.change_sequence_audit,
    audits.source_integrity_audit,
    audits.schema_drift,
    audits.column_change_audit,
    analytics.absence_streaks,
    analytics.lecturer_attendance,
    analytics.planned_attendance_datamart,
    analytics.course_pairs,
]


@pytest.fixture
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_broadcast_or_global_window(
    cluster, sample_dir, plan_of, query
):
    plan = plan_of(query(cluster, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)
    assert "SinglePartition" not in plan or "Window" not in plan


def test_datamart_prunes_columns_and_pushes_down_filters(cluster, sample_dir, plan_of):
    plan = plan_of(
        build_attendance_datamart(read_sources(cluster, sample_dir)), "formatted"
    )
    assert (
        "ReadSchema: struct<student_id:bigint,schedule_id:bigint,attend_dt:date>"
        in plan
    )
    assert (
        "ReadSchema: struct<student_id:bigint,schedule_id:bigint,semester:int>" in plan
    )
    assert "IsNotNull(attend_dt)" in plan and "course_days" not in plan


def test_as_of_filter_is_pushed_down_to_scan(cluster, sample_dir, plan_of):
    assert "LessThanOrEqual(cdc_ts" in plan_of(
        plans.enrollment_as_of(cluster, sample_dir), "formatted"
    )


def test_current_rows_applies_window_group_limit_before_shuffle(
    cluster, sample_dir, plan_of
):
    plan = plan_of(current_rows(read_history(cluster, sample_dir, ATTENDANCE)))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(cluster, plan_of):
    df = cluster.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("load", "count")
    )
    assert len(joined_df.collect()) == 40_001
    assert "skew=true" in plan_of(joined_df)


def test_messages_are_parsed_once_without_shuffle(cluster, sample_dir, plan_of):
    changes_df = decode_valid_changes(change_topics(cluster, sample_dir).read()).where(
        "op = 'c' AND id > 5 AND name IS NULL"
    )
    plan = plan_of(changes_df, "formatted")
    assert (
        len(re.findall(r"tryValidateUTF8String\(cast\(msg_value", plan)) == 1
        and "Exchange" not in plan
    )


def test_parser_codegen_stays_below_jit_method_size_limit(cluster, sample_dir, plan_of):
    lines_df = cluster.read.parquet(f"{sample_dir}/csv_lines.parquet")
    for parsed_df in (
        decode_valid_changes(change_topics(cluster, sample_dir).read()),
        parse_lines(lines_df),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", plan_of(parsed_df, "codegen")
                    ),
                )
            )
            < 8000
        )


def test_sequence_audit_scans_each_history_once(cluster, sample_dir, plan_of):
    plan = plan_of(audits.change_sequence_audit(cluster, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 12)


def test_sequence_audit_limits_rows_per_task_for_large_split(spark, tasks_of):
    duplicates_df = make_history(spark, COURSE, [("c", "2024-01-01", 1, "7", "")] * 2)
    anomalies_df = find_sequence_anomalies(
        make_course_history(spark, 600_000).unionByName(duplicates_df), COURSE
    )
    anomalies = []
    assert (
        max(
            task.rows_held
            for task in tasks_of(lambda: anomalies.extend(anomalies_df.collect()))
        )
        <= 500_000
    )
    assert [(row.id, row.finding) for row in anomalies] == [("7", "double_create")]
