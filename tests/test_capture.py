"""Tests for snapshots, net changes and extracts, each verified by ingesting its output."""

from __future__ import annotations

import json

from pyspark.sql.functions import col, spark_partition_id

from rollbook.cdc import extract
from rollbook.cdc.envelopes import decode_changes
from rollbook.cdc.extract import extract_database
from rollbook.cdc.queries import source_database_extract
from rollbook.plain_sql import load_sql
from rollbook.schemas import ATTENDANCE, COURSE, all_columns
from rollbook.sources.database import SourceDatabase
from rollbook.sources.histories import HistoryStore
from rollbook.sources.topics import FolderTopics, route_to_topic
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.samples import day, make_envelope, make_df, messages, moment

NOW = moment("2025-05-12")


def test_extract_of_idle_database_matches_source_rows(spark, awkward_dir):
    extracted = source_database_extract(spark, awkward_dir).select(
        "source_table", *all_columns()
    )
    assert_matches_sql(extracted, awkward_dir, load_sql("plans/source_rows"))


def test_extract_distributes_change_burst_and_large_table_across_tasks(
    spark, namespace, tasks_of, monkeypatch
):
    change_log = FolderTopics.temporary(spark)
    store = HistoryStore(namespace, [COURSE])
    partition_sizes = []

    def read_with_concurrent_updates(table):
        updates = messages(
            spark,
            [
                make_envelope("course", "u", 1_800_000_000_000, id=key, name="new")
                for key in range(400)
            ],
        )
        change_log.publish(route_to_topic(updates.coalesce(1), col("topic")), "burst")
        return spark.range(600_000, numPartitions=1).selectExpr("id", "'old' AS name")

    def decode_changes_spy(messages_df, tables):
        partition_sizes.extend(
            collect_rows(messages_df.groupBy(spark_partition_id()).count(), "count")
        )
        return decode_changes(messages_df, tables)

    monkeypatch.setattr(extract, "decode_changes", decode_changes_spy)
    tasks = tasks_of(
        lambda: extract_database(read_with_concurrent_updates, change_log, store, NOW)
    )
    assert (
        max(partition_sizes) < (300,)
        and max(task.rows_held for task in tasks) <= 500_000
    )
    assert_rows(
        store.read(COURSE).groupBy("name").count(), [("new", 400), ("old", 599_600)]
    )


def test_jdbc_partitions_are_balanced_despite_outlier_ids(spark):
    # Spark's bundled Derby runs inside the test's own JVM, in memory, and opens no port.
    url = "jdbc:derby:memory:rollbook;create=true"
    ids = [-(2**62), *range(-20, 980), 2**40, 2**62]
    source_df = make_df(
        spark, ATTENDANCE.schema, [(key, None, 1, day("2024-01-01")) for key in ids]
    )
    source_df.toDF(*map(str.upper, source_df.columns)).coalesce(1).write.jdbc(
        url, "school_data.course_attendance"
    )

    jdbc_df = SourceDatabase(spark, url, rows_per_task=200).read(ATTENDANCE)
    assert_rows(jdbc_df, source_df)
    partition_sizes = [
        size
        for (size,) in collect_rows(
            jdbc_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert max(partition_sizes) <= 200 and len(partition_sizes) <= 7
