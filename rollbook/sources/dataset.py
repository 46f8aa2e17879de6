"""Data directory readers. Each table is a ``NAME.parquet`` file or directory, always read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.layout import parallelize_scan
from rollbook.schemas import (
    ATTENDANCE,
    COURSE,
    CSV_LINE_SCHEMA,
    ENROLLMENT,
    SCHEDULE,
    TABLES,
    School,
    SourceTable,
)
from rollbook.sources.topics import FolderTopics

_SOURCE_FILES = {
    COURSE: "course",
    SCHEDULE: "course_schedule",
    ENROLLMENT: "enrollment",
    ATTENDANCE: "course_attendance",
}
_HISTORY_FILES = {
    COURSE: "course_history",
    SCHEDULE: "schedule_history",
    ENROLLMENT: "enrollment_history",
    ATTENDANCE: "attendance_history",
}


def read_source(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return spark.read.schema(table.schema).parquet(
        f"{data_dir}/{_SOURCE_FILES[table]}.parquet"
    )


def read_sources(spark: SparkSession, data_dir: str) -> School:
    return School(*(read_source(spark, data_dir, table) for table in TABLES))


def read_history(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return spark.read.schema(table.history_schema).parquet(
        f"{data_dir}/{_HISTORY_FILES[table]}.parquet"
    )


def read_histories(spark: SparkSession, data_dir: str) -> School:
    return School(*(read_history(spark, data_dir, table) for table in TABLES))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports as one row per line, partitioned for parallel parsing."""
    return parallelize_scan(
        spark.read.schema(CSV_LINE_SCHEMA).parquet(f"{data_dir}/csv_lines.parquet"),
        "line_no",
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw CDC messages, partitioned for parallel parsing."""
    return parallelize_scan(change_topics(spark, data_dir).read(), "msg_offset")


def change_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    """Return the archive of raw CDC messages."""
    return FolderTopics(spark, f"{data_dir}/change_messages.parquet")


def flat_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    """Return the archive of flat schedule records."""
    return FolderTopics(spark, f"{data_dir}/flat_schedule_messages.parquet")
