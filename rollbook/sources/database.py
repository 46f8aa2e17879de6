"""Parallel JDBC reads from the source database."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import SourceTable, default_schema

_BUCKETS_PER_SPLIT = 64


class _IdRange(NamedTuple):
    first: int
    last: int
    rows: int


class SourceDatabase:
    """A JDBC source. Its driver must be on the classpath and the database reachable from every executor.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` or ``sessionInitStatement``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        rows_per_task: int = 5_000_000,
    ) -> None:
        self._spark = spark
        self._url = url
        self._options = {"fetchsize": "10000", **(options or {})}
        self._rows_per_task = rows_per_task

    def read(self, table: SourceTable) -> DataFrame:
        """Read a full table, partitioned by id range. The ranges have no gaps, so they cover concurrently inserted ids."""
        table_name = (
            f"{table.source_schema or default_schema(self._spark)}.{table.name}"
        )
        boundaries = self._cuts(table_name)
        lower_bounds = ["1 = 1", *(f"id >= {boundary}" for boundary in boundaries)]
        upper_bounds = [*(f"id < {boundary}" for boundary in boundaries), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        df = self._spark.read.jdbc(
            self._url, table_name, predicates=predicates, properties=self._options
        )
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.kind.source_type}) AS {f.name}"
                for f in table.fields
            )
        )

    def _cuts(self, table_name: str) -> list[int]:
        """Compute partition boundaries from row counts. Equal strides would cause severe skew if a few ids are huge."""
        boundaries: list[int] = []
        pending = self._count(table_name, bucket="0", where="1 = 1")
        rows_in_task = 0
        while pending:
            id_range = pending.pop()
            if id_range.rows > self._rows_per_task and id_range.first < id_range.last:
                width = max(1, (id_range.last - id_range.first) // _BUCKETS_PER_SPLIT)
                pending += self._count(
                    table_name,
                    f"id / {width}",
                    f"id BETWEEN {id_range.first} AND {id_range.last}",
                )
            elif rows_in_task + id_range.rows > self._rows_per_task:
                boundaries.append(id_range.first)
                rows_in_task = id_range.rows
            else:
                rows_in_task += id_range.rows
        return boundaries

    def _count(self, table_name: str, bucket: str, where: str) -> list[_IdRange]:
        """Count ids per bucket in the database using its primary key index. Return ranges in descending id order."""
        query = (
            "(SELECT MIN(id) AS first_id, MAX(id) AS last_id, COUNT(*) AS id_count "
            f"FROM (SELECT id, {bucket} AS id_bucket FROM {table_name} WHERE {where}) ids GROUP BY id_bucket) buckets"
        )
        bucket_counts = self._spark.read.jdbc(
            self._url, query, properties=self._options
        ).collect()
        return sorted((_IdRange(*row) for row in bucket_counts), reverse=True)
