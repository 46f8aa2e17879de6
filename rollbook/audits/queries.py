"""Batch entry points that run each audit against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.audits import histories, messages, source_rows
from rollbook.cdc.envelopes import to_history_versions, decode_valid_changes
from rollbook.schemas import ATTENDANCE, TABLES, union_tables
from rollbook.scratch import materialize
from rollbook.sources.dataset import (
    read_history,
    read_messages,
    read_source,
    read_sources,
)
from rollbook.sources.tables import Namespace


def source_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count source rows that violate the integrity constraints the reports rely on."""
    return source_rows.integrity_audit(read_sources(spark, sf_dir))


def attendance_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split attendance into valid and quarantine tables, and return every row with its validation status."""
    valid, quarantined = source_rows.split_attendance(
        read_sources(spark, sf_dir), Namespace.temporary(spark)
    )
    return valid.selectExpr("*", "'ok' AS status").unionByName(quarantined)


def topic_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report volume, offset gaps, replays and out-of-order changes per topic partition."""
    return messages.topic_health(read_messages(spark, sf_dir))


def message_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages by topic, arrival date and ingestion outcome."""
    return messages.message_outcomes(read_messages(spark, sf_dir))


def before_image_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find updates and deletes whose before image indicates that an earlier update was lost."""
    return messages.lost_updates(read_messages(spark, sf_dir))


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the columns and types observed in CDC messages with the declared schemas."""
    return messages.schema_drift(read_messages(spark, sf_dir))


def column_change_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns changed by each update, with their old and new values."""
    return messages.column_changes(read_messages(spark, sf_dir))


def source_history_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each source table against the union of its history and CDC messages, and return the mismatches."""
    changes = materialize(
        decode_valid_changes(read_messages(spark, sf_dir)).drop(
            "msg_key", "msg_value", "commit_ms"
        )
    )
    mismatches = {}
    for table in TABLES:
        full_history = to_history_versions(changes, table).unionByName(
            read_history(spark, sf_dir, table), True
        )
        mismatches[table] = histories.reconcile(
            full_history, read_source(spark, sf_dir, table), table
        )
    return union_tables(mismatches)


def change_sequence_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find replayed changes and invalid operation sequences in the four history tables."""
    return union_tables(
        {
            table: histories.find_sequence_anomalies(
                read_history(spark, sf_dir, table), table
            )
            for table in TABLES
        }
    )


def late_attendance_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the delay between a class and its attendance entries."""
    return histories.late_attendance_entries(read_history(spark, sf_dir, ATTENDANCE))
