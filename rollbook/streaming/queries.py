"""Streaming queries that process all available messages in a data directory and then stop.

Tables, topics and checkpoints are temporary, so every call starts from the earliest offset.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from rollbook.cdc.queries import SOURCE_READ_TIME
from rollbook.operators.layout import parallelize_scan
from rollbook.schemas import (
    POSITION_COLUMNS,
    SCHEDULE,
    SOURCE_SCHEMA,
    TABLES,
    VERSION_COLUMNS,
    Record,
    all_columns,
    all_fields,
    union_tables,
)
from rollbook.scratch import Scratch
from rollbook.session import run_concurrently
from rollbook.sources.dataset import (
    change_topics,
    flat_topics,
    read_histories,
    read_sources,
)
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace
from rollbook.sources.topics import FolderTopics, select_by_origin
from rollbook.streaming.check_ins import EnrichedCheckIns, FirstVisits
from rollbook.streaming.monitors import ChangeCounts, LiveHeadcounts
from rollbook.streaming.onboarding import Onboarding, parse_table_settings, topic_name
from rollbook.streaming.replicas import DistinctChanges, Replicas
from rollbook.streaming.reports import ingest_and_refresh

RAW_TOPIC_PREFIX = f"campus1_raw.{SOURCE_SCHEMA}."
RAW_SCHEDULE_TOPIC = RAW_TOPIC_PREFIX + SCHEDULE.name
RUN_BEFORE_STREAM = datetime(2024, 12, 10, tzinfo=timezone.utc)
RUN_AFTER_STREAM = datetime(2025, 5, 5, tzinfo=timezone.utc)
ADDITIONAL_TABLES = {
    "staging.schedule": {field.name: field.kind.name for field in SCHEDULE.fields},
    "school_data.room_booking": {
        "fee": "real",
        "paid": "flag",
        "needs": {"seats": "long", "gear": ["text"]},
    },
}


def cdc_table_onboarding(
    spark: SparkSession,
    sf_dir: str,
    settings: Mapping[str, Mapping] = ADDITIONAL_TABLES,
    num_partitions: int = 3,
) -> DataFrame:
    """Stream additional tables, defined only by configuration, into topics and history tables."""
    topics = FolderTopics(
        spark, Scratch(spark).path, {"partitions": str(num_partitions)}
    )
    job = Onboarding(parse_table_settings(settings), topics, Namespace.temporary(spark))
    job.start(change_topics(spark, sf_dir).stream()).awaitTermination()

    history_dfs = (
        job.store.read(table).withColumn("source_table", lit(topic_name(table)))
        for table in job.store.tables
    )
    versions_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), history_dfs
    )
    published_df = select_by_origin(topics.read(), "partition_id AS new_partition")
    value_columns = (
        f"{f.name}.*" if isinstance(f.kind, Record) else f.name
        for f in all_fields(job.store.tables)
    )
    joined_df = versions_df.withColumnRenamed("cdc_seq", "msg_offset").join(
        published_df, POSITION_COLUMNS
    )
    return joined_df.selectExpr(
        *POSITION_COLUMNS,
        "source_table",
        "new_partition",
        *value_columns,
        "op",
        "cdc_ts",
    )


def stream_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build live replicas of the four source tables from the CDC stream."""
    return Replicas(Namespace.temporary(spark)).catch_up(
        change_topics(spark, sf_dir).stream()
    )


def stream_dedup_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the CDC stream so that each change is emitted once."""
    return DistinctChanges(Namespace.temporary(spark)).catch_up(
        change_topics(spark, sf_dir).stream()
    )


def stream_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the changes per table, hour and operation."""
    topics = change_topics(spark, sf_dir)
    return ChangeCounts(Namespace.temporary(spark)).catch_up(
        parallelize_scan(topics.stream(), "msg_offset", topics.read())
    )


def stream_daily_attendees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a headcount per class session, accounting for updates and deletes."""
    return LiveHeadcounts(Namespace.temporary(spark)).catch_up(
        change_topics(spark, sf_dir).stream()
    )


def stream_attendance_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each new check-in with its course, lecturer and enrollment status."""
    job = EnrichedCheckIns(Namespace.temporary(spark), read_sources(spark, sf_dir))
    return job.catch_up(change_topics(spark, sf_dir).stream())


def stream_enrollment_first_visit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match new enrollments with the first visit that follows them within 60 days."""
    return FirstVisits(Namespace.temporary(spark)).catch_up(
        change_topics(spark, sf_dir).stream()
    )
