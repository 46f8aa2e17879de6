"""Live replicas of the source tables and a deduplicated change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.cdc.envelopes import decode_valid_changes
from rollbook.functions.calendar import epoch_minute
from rollbook.functions.expressions import sql_literal
from rollbook.operators.versions import (
    IS_LIVE,
    NEWEST_MESSAGE_FIRST,
    get_latest_versions,
)
from rollbook.schemas import TABLES, SourceTable, all_columns, union_tables
from rollbook.scratch import Scratch
from rollbook.session import cached
from rollbook.sources.indexed_tables import IndexedTable
from rollbook.sources.keyed_tables import KeyedTable
from rollbook.sources.tables import Namespace
from rollbook.streaming.batches import LiveTable


def replica_table(
    namespace: Namespace, table: SourceTable, name: str, place: str | None = None
) -> KeyedTable:
    """Return a replica table with the source column types. Versions follow event order, not arrival order."""
    schema = f"{table.schema}, op string, cdc_ts timestamp, cdc_seq bigint, topic string, partition_id int"
    return KeyedTable(
        namespace, name, schema, ["id"], NEWEST_MESSAGE_FIRST, IS_LIVE, place
    )


class Replicas(LiveTable):
    """Maintains one ``NAME_replica`` view per source table from the CDC stream."""

    name = "replicas"

    def __init__(
        self, namespace: Namespace, tables: Sequence[SourceTable] = TABLES
    ) -> None:
        super().__init__(namespace)
        self._replicas = {
            table: replica_table(namespace, table, f"{table.name}_replica")
            for table in tables
        }

    def read(self) -> DataFrame:
        """Return the union of all replicas, with the timestamp of each row's latest change."""
        union_df = union_tables(
            {table: replica.read() for table, replica in self._replicas.items()}
        )
        return union_df.selectExpr(
            "source_table", *all_columns(self._replicas), "cdc_ts"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        changes_df = decode_valid_changes(batch_df, list(self._replicas)).drop(
            "msg_key", "msg_value", "commit_ms"
        )
        with cached(
            get_latest_versions(changes_df, ["source_table", "id"])
        ) as latest_df:
            outputs = {
                replica.versions: latest_df.filter(
                    f"source_table = {sql_literal(table.name)}"
                )
                for table, replica in self._replicas.items()
            }
            self.namespace.append(load_id, outputs)
        for replica in self._replicas.values():
            replica.compact_if_due()


class DistinctChanges(LiveTable):
    """Deduplicates valid changes into the ``distinct_changes`` table, no matter how late a duplicate arrives.

    Messages are duplicates if their values have the same SHA-256 digest. Duplicates also share a capture
    timestamp, so each batch only reads the stored changes near its own capture minutes.
    """

    name = "distinct_changes"
    _SCHEMA = (
        "msg_value binary, source_table string, id bigint, op string, cdc_ts timestamp"
    )

    def __init__(self, namespace: Namespace) -> None:
        super().__init__(namespace)
        self._table = IndexedTable(
            namespace,
            self.name,
            f"{self._SCHEMA}, digest binary",
            epoch_minute("cdc_ts"),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("digest")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        changes_df = (
            decode_valid_changes(batch_df)
            .select("msg_value", "source_table", "id", "op", "cdc_ts")
            .distinct()
        )
        with Scratch(self.namespace.spark) as scratch:
            changes_df = scratch.materialize(
                changes_df.selectExpr("*", "unhex(sha2(msg_value, 256)) AS digest")
            )
            new_changes_df = changes_df.join(
                self._table.near(changes_df).select("digest"), "digest", "left_anti"
            )
            self.namespace.append(load_id, {self._table: new_changes_df})
