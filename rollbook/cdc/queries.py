"""CDC and routing jobs that run once over a data folder. Messages are published to temporary topics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rollbook.cdc import routing
from rollbook.cdc.envelopes import dead_letters, decode_changes
from rollbook.cdc.extract import extract_database
from rollbook.cdc.members import merge_key_value_members
from rollbook.schemas import (
    ATTENDANCE,
    POSITION_COLUMNS,
    ColumnKind,
    all_columns,
    all_fields,
    union_tables,
)
from rollbook.scratch import Scratch
from rollbook.sources.dataset import (
    change_topics,
    read_history,
    read_messages,
    read_source,
    read_sources,
)
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace, save_table
from rollbook.sources.topics import FolderTopics, select_by_origin

SOURCE_READ_TIME = datetime(2025, 5, 12, tzinfo=timezone.utc)


def source_database_extract(
    spark: SparkSession, sf_dir: str, run_time: datetime = SOURCE_READ_TIME
) -> DataFrame:
    """Initialize the four histories from a consistent snapshot, and save the offsets where streaming starts.

    The tables in the data folder stand in for the database, which ``rollbook extract`` reads over JDBC.
    """
    store = HistoryStore(Namespace.temporary(spark))
    extract_database(
        lambda table: read_source(spark, sf_dir, table),
        change_topics(spark, sf_dir),
        store,
        run_time,
    )
    return union_tables(store.read_school().by_table()).selectExpr(
        "source_table", *all_columns(), "op", "cdc_ts"
    )


def cdc_dead_letter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid change messages to a dead-letter table, with a reason and their raw bytes."""
    invalid_messages = dead_letters(decode_changes(read_messages(spark, sf_dir)))
    return save_table(invalid_messages, Namespace.temporary(spark), "dead_letters")


def cdc_table_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the change messages to the captured schema and tables."""
    return routing.filter_by_tables(read_messages(spark, sf_dir)).select(
        *POSITION_COLUMNS, "source_table", "msg_key", "msg_value"
    )


def cdc_route(
    spark: SparkSession,
    sf_dir: str,
    pattern: str = routing.ROUTE_PATTERN,
    replacement: str = routing.ROUTE_REPLACEMENT,
) -> DataFrame:
    """Route the change messages to one topic per table."""
    topics = FolderTopics.temporary(spark)
    topics.publish(
        routing.route(change_topics(spark, sf_dir).read(), pattern, replacement),
        "archive",
    )
    return select_by_origin(
        topics.read(), "topic AS routed_topic", "msg_key", "msg_value"
    )


def keyed_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition each topic by key into five partitions, preserving per-key order."""
    topics = FolderTopics.temporary(spark, partition_folders=True)
    topics.publish(
        routing.repartition_by_key(change_topics(spark, sf_dir).read()), "archive"
    )
    return select_by_origin(
        topics.read(),
        "msg_key",
        "partition_id AS new_partition",
        "msg_offset AS new_offset",
    )


def json_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the JSON members of each message's key and value without a schema."""
    return merge_key_value_members(read_messages(spark, sf_dir))


def _read_decoded_messages(topics: FolderTopics, row_schema: str) -> DataFrame:
    envelope_schema = f"op string, ts_ms bigint, before struct<{row_schema}>, after struct<{row_schema}>"
    return topics.read().selectExpr(
        "*", f"inline(array(from_json(CAST(msg_value AS string), '{envelope_schema}')))"
    )
