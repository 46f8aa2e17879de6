"""Compact and repair history tables, and maintain the current-state tables derived from them."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from rollbook.audits.histories import reconcile
from rollbook.cdc.capture import net_changes
from rollbook.functions.calendar import as_utc
from rollbook.functions.expressions import sql_literal
from rollbook.operators.layout import repartition_by_range, estimate_task_count
from rollbook.operators.versions import (
    IS_LIVE,
    NEWEST_MESSAGE_FIRST,
    captured_before,
    captured_since,
    current_rows,
    get_latest_versions,
)
from rollbook.schemas import VERSION_KEY, SourceTable, union_tables
from rollbook.scratch import Scratch
from rollbook.session import map_concurrently
from rollbook.sources.histories import HistoryStore
from rollbook.sources.keyed_tables import KeyedTable
from rollbook.sources.tables import Namespace, Table


def register_current_views(
    histories: Mapping[SourceTable, DataFrame],
) -> dict[SourceTable, str]:
    """Register each history's current rows as the temporary view ``NAME_current`` and return the view names."""
    view_names = {table: f"{table.name}_current" for table in histories}
    for table, history in histories.items():
        current_rows(history).createOrReplaceTempView(view_names[table])
    return view_names


def drop_superseded_versions(history: DataFrame, cut_off: datetime) -> DataFrame:
    """Keep only the versions needed to reconstruct any state from the cut-off onwards.

    Each id's latest version before the cut-off is kept, even a delete, so a late-arriving older change cannot undo it.
    """
    return captured_since(history, cut_off).unionByName(
        get_latest_versions(captured_before(history, cut_off))
    )


def compact_versions(
    history: DataFrame,
    cut_off: datetime | None = None,
    apart: Sequence[str] = (),
    measured: DataFrame | None = None,
) -> DataFrame:
    """Sort and deduplicate a history, dropping versions superseded before ``cut_off`` if it is given.

    Duplicates of a version may differ in origin; the row that readers would select is kept. Deduplication reuses
    the range shuffle that orders the history, so the data is shuffled and sorted only once. The ``apart`` columns
    extend the deduplication key, so rows that differ in them are all kept.

    The history is counted first. If it is expensive to compute, pass its underlying scan as ``measured``.
    """
    retained = (
        history if cut_off is None else drop_superseded_versions(history, cut_off)
    )
    partitioned = repartition_by_range(
        retained,
        VERSION_KEY,
        estimate_task_count(history if measured is None else measured),
    )
    return get_latest_versions(
        partitioned, [*VERSION_KEY, *apart]
    ).sortWithinPartitions(*VERSION_KEY)


def compact_history(history: Table, cut_off: datetime | None = None) -> None:
    """Compact a history table in place. Concurrent appends are safe, and the table is complete at all times."""
    with compacting([history], cut_off):
        pass


@contextmanager
def compacting(
    histories: Collection[Table], cut_off: datetime | None = None
) -> Iterator[None]:
    """Run :func:`compact_history` in two phases: write the compacted data on entry and commit it on exit."""
    with ExitStack() as stack:
        rewrites = [
            history.rewriting(lambda versions: compact_versions(versions, cut_off))
            for history in histories
        ]
        map_concurrently(next(iter(histories)).spark, stack.enter_context, rewrites)
        yield


def repair_versions(
    history: DataFrame, source: DataFrame, table: SourceTable, read_time: datetime
) -> DataFrame:
    """Build the versions that sync a history's current rows to a source snapshot. Each becomes its id's latest."""
    repair_ts = greatest(
        lit(as_utc(read_time)),
        expr("IF(id IS NULL, NULL, cdc_ts + INTERVAL 1 MILLISECOND)"),
    )
    changes = net_changes(history, source, table, with_time=True).withColumn(
        "cdc_ts", repair_ts
    )
    return changes.selectExpr(
        "coalesce(after, before) AS kept", "op", "cdc_ts"
    ).selectExpr(
        "kept.*",
        "op",
        "cdc_ts",
        f"{sql_literal(table.name)} AS source_table",
        "-1L AS cdc_seq",
    )


def repair_histories(
    sources: Mapping[SourceTable, DataFrame], store: HistoryStore, read_time: datetime
) -> dict[SourceTable, DataFrame]:
    """Append the :func:`repair_versions` of all tables as one load, verify the result, and return the new versions.

    The sources are snapshotted once, so the repair and its verification see the same data even for a live database.
    """
    spark = store.namespace.spark
    histories = {table: store.histories[table] for table in sources}
    store.namespace.loads.finish_all("repair-")
    revisions = {table: history.revision() for table, history in histories.items()}
    with Scratch(spark) as scratch:
        snapshots = dict(
            zip(sources, map_concurrently(spark, scratch.materialize, sources.values()))
        )
        repairs = {
            histories[t]: repair_versions(store.read(t), df, t, read_time)
            for t, df in snapshots.items()
        }
        store.namespace.append(f"repair-{uuid4().hex}", repairs)
        if mismatch_count := union_tables(
            {
                table: reconcile(store.read(table), df, table)
                for table, df in snapshots.items()
            }
        ).count():
            raise RuntimeError(
                f"{mismatch_count} rows still disagree with the source after the repair"
            )
    return {
        table: history.read_since(revisions[table])
        for table, history in histories.items()
    }


class CurrentTable(KeyedTable):
    """A history's current-state table, ``NAME_state``, maintained by merging batches of changes."""

    def __init__(self, namespace: Namespace, table: SourceTable) -> None:
        schema = f"{table.history_schema}, topic string, partition_id int"
        super().__init__(
            namespace,
            f"{table.name}_state",
            schema,
            ["id"],
            NEWEST_MESSAGE_FIRST,
            IS_LIVE,
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table from a history. Deleted ids keep tombstones, so an older change cannot restore them."""
        self.versions.replace(get_latest_versions(history))

    def merge(self, versions: DataFrame, load_id: str) -> None:
        """Apply each id's latest version as an insert, update or delete, only if it is newer than the stored row."""
        self.upsert(get_latest_versions(versions), load_id)


def classify_merge_outcomes(
    before: DataFrame, after: DataFrame, table: SourceTable
) -> DataFrame:
    """Classify each id as 'inserted', 'updated', 'deleted' or 'kept' by a merge, with its post-merge values."""
    action_expr = """CASE
        WHEN old_version IS NULL THEN 'inserted'
        WHEN op IS NULL THEN 'deleted'
        WHEN old_version = struct(cdc_ts, cdc_seq) THEN 'kept'
        ELSE 'updated' END AS action"""
    old_versions = before.selectExpr("id", "struct(cdc_ts, cdc_seq) AS old_version")
    return old_versions.join(after, "id", "full").selectExpr(
        "id", action_expr, *table.value_columns
    )
