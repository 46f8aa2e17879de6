"""Take a consistent initial snapshot of a live database and record the offsets where streaming should start.

Parallel readers each see the database at a different point in time, and a single transaction cannot be shared
across a cluster or stay open for hours. The extract therefore uses the change log instead of a lock: record the
log's end offsets (low watermark), read the tables, record the end offsets again (high watermark), and merge the
changes in between into the snapshot. Every row then reflects its state at the high watermark, and ingestion
resumes from exactly those offsets.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from rollbook.cdc.envelopes import (
    dead_letters,
    decode_changes,
    to_history_versions,
    drop_valid_raw_bytes,
)
from rollbook.functions.calendar import epoch_millis
from rollbook.functions.expressions import sql_literal
from rollbook.operators.joins import skew_join
from rollbook.operators.layout import repartition_by_hash, estimate_task_count
from rollbook.operators.versions import captured_since
from rollbook.schemas import POSITION_COLUMNS, SourceTable
from rollbook.scratch import Scratch
from rollbook.session import map_concurrently
from rollbook.sources.histories import HistoryStore
from rollbook.sources.topics import Topics

EXTRACT_LOAD = "extract"


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset of each topic partition as ``last_offset``."""
    return messages.groupBy("topic", "partition_id").agg(
        F.max("msg_offset").alias("last_offset")
    )


def filter_after_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the messages after ``offsets``. Partitions missing from ``offsets`` are returned in full.

    Each topic's minimum offset is also applied as a literal filter, so predicate pushdown can skip earlier data.
    """
    topic_offsets = (
        offsets.groupBy("topic")
        .agg(F.min("last_offset"), collect_set("partition_id"))
        .collect()
    )
    predicates = ["true"]
    for topic, min_offset, partitions in topic_offsets:
        first_missing_partition = min(set(range(len(partitions) + 1)) - set(partitions))
        outside_known_range = (
            f"partition_id < 0 OR partition_id >= {first_missing_partition}"
        )
        predicates.append(
            f"(topic != {sql_literal(topic)} OR msg_offset > {min_offset}L OR {outside_known_range})"
        )
    joined = skew_join(
        messages.filter(" AND ".join(predicates)),
        offsets,
        ["topic", "partition_id"],
        "left",
    )
    return joined.filter("last_offset IS NULL OR msg_offset > last_offset").select(
        messages.columns
    )


def filter_after_extract(messages: DataFrame, store: HistoryStore) -> DataFrame:
    """Drop the messages already covered by the store's initial extract, if it has one."""
    return (
        filter_after_offsets(messages, store.handover.read())
        if store.namespace.loads.finish(EXTRACT_LOAD)
        else messages
    )


def extract_database(
    read_table: Callable[[SourceTable], DataFrame],
    change_log: Topics,
    store: HistoryStore,
    started_at: datetime,
    capture_lag_seconds: float = 0,
) -> None:
    """Initialize a store's histories from a snapshot and concurrent changes. A completed extract is not rerun.

    CDC must already be writing to ``change_log``. ``capture_lag_seconds`` is the maximum time a commit takes to
    appear there; the extract waits that long before recording the high watermark.
    """
    if store.namespace.loads.finish(EXTRACT_LOAD):
        return
    with Scratch(change_log.spark) as scratch:
        low_watermark = scratch.materialize(end_offsets(change_log.read()))
        snapshots = map_concurrently(
            change_log.spark,
            lambda table: scratch.materialize(read_table(table)),
            store.tables,
        )
        time.sleep(capture_lag_seconds)
        new_messages = scratch.materialize(
            filter_after_offsets(change_log.read(), low_watermark)
        )
        high_watermark = end_offsets(
            new_messages.select(POSITION_COLUMNS).union(low_watermark)
        )

        # Avoid skew: the busiest table's messages are in a few files, whose tasks would do nearly all the parsing.
        repartitioned = repartition_by_hash(
            new_messages,
            POSITION_COLUMNS,
            estimate_task_count(new_messages)
            or change_log.spark.sparkContext.defaultParallelism,
        )
        decoded = scratch.materialize(
            drop_valid_raw_bytes(decode_changes(repartitioned, store.tables))
        )
        # The snapshot already includes changes captured before the start; late duplicates must not overwrite it.
        concurrent_changes = captured_since(
            decoded.filter("reason IS NULL"), started_at
        )
        outputs = {
            store.handover: high_watermark,
            store.dead_letters: dead_letters(decoded),
        }
        for table, snapshot in zip(store.tables, snapshots):
            changes = to_history_versions(concurrent_changes, table)
            outputs[store.histories[table]] = _build_initial_versions(
                snapshot, changes, table, started_at
            )
        store.namespace.append(EXTRACT_LOAD, outputs)


def _build_initial_versions(
    snapshot: DataFrame, changes: DataFrame, table: SourceTable, started_at: datetime
) -> DataFrame:
    """Union the changes, including deletes, with the unchanged snapshot rows, which any later change supersedes.

    Each change keeps its own timestamp and position, so replaying an older change cannot supersede it.
    """
    typed_rows = snapshot.selectExpr(*table.history_casts)
    if num_tasks := estimate_task_count(snapshot):
        typed_rows = repartition_by_hash(typed_rows, ["id"], num_tasks)
    # Avoid an anti-join: Spark would push it below the repartition and shuffle the table twice.
    changed_ids = changes.select("id").distinct().selectExpr("id", "true AS _touched")
    unchanged_rows = typed_rows.join(changed_ids, "id", "left").filter(
        "_touched IS NULL"
    )
    snapshot_versions = unchanged_rows.selectExpr(
        *table.columns,
        "'r' AS op",
        f"timestamp_millis({epoch_millis(started_at)}) AS cdc_ts",
        f"{sql_literal(table.name)} AS source_table",
        "-1L AS cdc_seq",
    )
    return snapshot_versions.unionByName(changes, True)
