"""Merge-on-read upserts and deletes on plain Parquet: writers append versions, and readers get the latest per key.

The cost of an upsert therefore scales with the number of changed rows, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.diff import diff_rows
from rollbook.operators.layout import cluster_by_key
from rollbook.operators.versions import first_by_key, row_number_sql
from rollbook.sources.indexed_tables import COMPACT_AFTER_LOADS, IndexedTable
from rollbook.sources.tables import Namespace, Table


def create_latest_view(
    versions: Table, name: str, key: Sequence[str], newest_first: str, live: str
) -> str:
    """Create a SQL view of the latest version per key, excluding deleted rows, and return its qualified name."""
    query = (
        f"SELECT {', '.join(versions.columns)} "
        f"FROM (SELECT *, {row_number_sql(key, newest_first)} AS _rank FROM {versions.qualified_name}) "
        f"WHERE _rank = 1 AND {live}"
    )
    return versions.namespace.define_view(name, query)


class KeyedTable:
    """A ``NAME_versions`` table with a ``NAME`` view that exposes one row per key.

    ``newest_first`` is the SQL sort order for a key's versions, and ``live`` is the SQL predicate that excludes
    tombstones. Keys must be unique within a load. If ``place`` is set, versions are stored in an :class:`IndexedTable`.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: str,
        key: Sequence[str],
        newest_first: str,
        live: str = "true",
        place: str | None = None,
    ) -> None:
        table_args = (namespace, f"{name}_versions", schema)
        self.versions = (
            IndexedTable(*table_args, place) if place else Table(*table_args)
        )
        self.key = list(key)
        self._newest_first = newest_first
        self._live = live
        self.qualified_name = create_latest_view(
            self.versions, name, key, newest_first, live
        )

    def newest(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the latest version per key, including tombstones.

        ``key_filter`` holds values for a subset of the key columns and filters the versions before the shuffle.
        """
        revision = self.versions.revision()
        versions = (
            self.versions.read()
            if key_filter is None
            else self.versions.lookup(key_filter)
        )
        is_single_load = (
            self.versions.load_count() <= 1 and self.versions.revision() == revision
        )
        return (
            versions
            if is_single_load
            else first_by_key(versions, self.key, self._newest_first)
        )

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the current rows, excluding tombstones. See :meth:`newest` for ``key_filter``."""
        return self.newest(key_filter).filter(self._live)

    def effect(self, load_df: DataFrame, sign_column: str) -> DataFrame:
        """Return a load's row deltas: ``sign_column`` is 1 for rows it would add and -1 for rows it would retract."""
        if not self.versions.load_count():
            return load_df.selectExpr("*", f"1 AS {sign_column}").filter(self._live)
        stored_df = self.newest(load_df.select(self.key)).selectExpr(
            "*", "1 AS _stored"
        )
        is_latest = (
            f"{row_number_sql(self.key, f'{self._newest_first}, _stored DESC')} = 1"
        )
        combined_df = stored_df.unionByName(load_df.selectExpr("*", "0 AS _stored"))
        return combined_df.selectExpr(
            *load_df.columns, f"int({is_latest}) - _stored AS {sign_column}"
        ).filter(f"{sign_column} != 0 AND {self._live}")

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Append versions, at most one per key. Idempotent per ``load_id``."""
        self.versions.append(df, load_id)
        self.compact_if_due()

    def compact_if_due(self, after_loads: int = COMPACT_AFTER_LOADS) -> None:
        """Compact the loads into one when due. Tombstones are kept so late, older versions cannot restore deleted rows."""
        if self.versions.load_count() >= after_loads:
            self.versions.rewrite(
                lambda df: cluster_by_key(
                    first_by_key(df, self.key, self._newest_first), self.key
                )
            )


class DerivedTable(KeyedTable):
    """A materialized query result, refreshed incrementally by recomputing parts of it and writing only changed rows."""

    def __init__(
        self, namespace: Namespace, name: str, schema: str, key: Sequence[str]
    ) -> None:
        schema = f"{schema}, revision bigint, removed boolean"
        super().__init__(
            namespace,
            name,
            schema,
            key,
            newest_first="revision DESC",
            live="NOT removed",
        )

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        return super().read(key_filter).drop("revision", "removed")

    def differences(
        self, recomputed_df: DataFrame, key_filter: DataFrame | None = None
    ) -> DataFrame:
        """Diff the stored rows matching ``key_filter`` against their recomputed result; see :func:`diff_rows`."""
        return diff_rows(self.read(key_filter), recomputed_df, self.key)

    def as_load(self, diff_df: DataFrame) -> DataFrame:
        """Convert a diff into versions that apply it when appended."""
        return diff_df.selectExpr(
            "coalesce(after, before) AS kept", "after IS NULL AS removed"
        ).selectExpr(
            "kept.*", f"{self.versions.revision() + 1}L AS revision", "removed"
        )

    def replace(self, df: DataFrame) -> None:
        self.versions.replace(df.selectExpr("*", "0L AS revision", "false AS removed"))
