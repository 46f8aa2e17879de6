"""Storage for the source tables' CDC histories and dead-letter messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from rollbook.operators.layout import repartition_by_range, estimate_task_count
from rollbook.operators.versions import IS_LIVE, NEWEST_MESSAGE_FIRST
from rollbook.schemas import (
    DEAD_LETTER_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    TABLES,
    VERSION_KEY,
    School,
    SourceTable,
)
from rollbook.session import map_concurrently
from rollbook.sources.keyed_tables import create_latest_view
from rollbook.sources.tables import Namespace, Table, WritePart

# Lineage of a version: its message's topic and partition, and the run that wrote it. Null if loaded by other means.
_LINEAGE_SCHEMA = "topic string, partition_id int, run_no int"


def _table_prefix(table: SourceTable) -> str:
    return f"{table.source_schema}__{table.name}" if table.source_schema else table.name


class HistoryStore:
    """One append-only ``NAME_history`` table per source table, plus ``dead_letters``; all created if absent.

    Every file is sorted by id and time. An explicit source schema is added as a prefix: ``SCHEMA__NAME_history``.
    """

    def __init__(
        self, namespace: Namespace, tables: Sequence[SourceTable] = TABLES
    ) -> None:
        self.namespace = namespace
        self.tables = tuple(tables)
        self.histories = {
            table: Table(
                namespace,
                f"{_table_prefix(table)}_history",
                f"{table.history_schema}, {_LINEAGE_SCHEMA}",
                VERSION_KEY,
            )
            for table in tables
        }
        self.dead_letters = Table(namespace, "dead_letters", DEAD_LETTER_SCHEMA)

    @cached_property
    def recovered_letters(self) -> Table:
        """The topic, partition and offset of each dead letter that has been replayed into the history tables."""
        return Table(self.namespace, "recovered_letters", POSITION_SCHEMA)

    @cached_property
    def handover(self) -> Table:
        """The last offset per partition that is already reflected in a database snapshot."""
        return Table(
            self.namespace,
            "handover",
            "topic string, partition_id int, last_offset bigint",
        )

    def read(self, table: SourceTable) -> DataFrame:
        return self.histories[table].read()

    def read_school(self) -> School:
        return School(*(self.read(table) for table in TABLES))

    def quarantine(self) -> DataFrame:
        """Return the dead letters that have not been recovered."""
        return self.dead_letters.read().join(
            self.recovered_letters.read(), POSITION_COLUMNS, "left_anti"
        )

    def seed(self, histories: Mapping[SourceTable, DataFrame]) -> None:
        """Bootstrap the store from existing histories. Subsequent calls are no-ops.

        Large histories are range-partitioned first, because one input split may hold too many rows to sort at once.
        """

        def write_histories(write_part: WritePart) -> None:
            def write_history(table: SourceTable) -> None:
                df = histories[table]
                num_tasks = estimate_task_count(histories[table])
                write_part(
                    self.histories[table],
                    (
                        repartition_by_range(df, VERSION_KEY, num_tasks)
                        if num_tasks
                        else df
                    ),
                )

            map_concurrently(self.namespace.spark, write_history, histories)

        self.namespace.append_in_steps(
            "seed", [self.histories[table] for table in histories], write_histories
        )

    def create_current_views(self) -> None:
        """Create a ``NAME_current`` SQL view of each table's current rows."""
        for table, history in self.histories.items():
            create_latest_view(
                history,
                f"{_table_prefix(table)}_current",
                ["id"],
                NEWEST_MESSAGE_FIRST,
                IS_LIVE,
            )
