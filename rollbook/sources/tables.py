"""Parquet tables in the Spark catalog, with idempotent appends and zero-downtime overwrites.

Each version (edition) of a table is stored in ``NAMESPACE/TABLE/VERSION/``. An append adds one numbered load
directory to the current version; an overwrite writes a new version and updates the catalog location. Previous
versions are retained for in-flight readers. Each table supports one append job and at most one concurrent rewrite job.
"""

from __future__ import annotations

import atexit
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.folders import Folder, Loads
from rollbook.functions.expressions import sql_literal
from rollbook.operators.joins import semi_join
from rollbook.scratch import Scratch
from rollbook.session import map_concurrently

_LAYOUT_PROPERTY = "rollbook.layout"
_CATCH_UP_PASSES = 3

WritePart = Callable[["Table", DataFrame], Folder]


def _zero_pad(number: int) -> str:
    return f"{number:010d}"


def _revision(version_dir: Folder) -> int:
    return int(version_dir.name) + version_dir.entry_count()


def _load_number(load: str) -> int:
    return int(load.split("-")[0])


def _load_id(load: str) -> str:
    return load.split("-", 1)[1]


class Namespace:
    """A catalog namespace, created if it does not exist. Stored in the session's warehouse directory by default."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        if location:
            self.folder = Folder(spark, location).absolute()
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION {sql_literal(self.folder.path)}"
            )
        else:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")
            self.folder = Folder(spark, spark.catalog.getDatabase(name).locationUri)
        self.loads = Loads(self.folder, self._next_load)
        # IDs of the loads written by this instance, which are the only loads it may delete.
        self.written: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Namespace:
        """Create an empty namespace on shared storage, scoped to the lifetime of the application."""
        scratch = Scratch(spark)
        atexit.register(_drop_if_running, spark, scratch.name)
        return cls(spark, scratch.name, scratch.path)

    def edition(self, table_name: str) -> Folder:
        """Return the directory of a table's current version."""
        return (
            self.folder
            / table_name
            / max((self.folder / table_name).names(), default=_zero_pad(0))
        )

    def position(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this namespace."""
        return (self.folder / "_positions" / stream_name).path

    def append(self, load_id: str, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables as one load. The DataFrames are not evaluated if the load ID already exists."""

        def write_all(write_part: WritePart) -> None:
            map_concurrently(
                self.spark,
                lambda table: write_part(table, dfs_by_table[table]),
                dfs_by_table,
            )

        self.append_in_steps(load_id, list(dfs_by_table), write_all)

    def append_in_steps(
        self,
        load_id: str,
        tables: Sequence[Table],
        write_steps: Callable[[WritePart], None],
    ) -> None:
        """Like :meth:`append`, for outputs that depend on one another.

        ``write_steps`` receives a function that stages one table's rows and returns the directory to read them from.
        """

        def stage_load(staging_dir: Folder) -> None:
            def write_part(table: Table, df: DataFrame) -> Folder:
                table.write(df, part_dir := staging_dir / f"{Loads.PART}={table.name}")
                return part_dir

            write_steps(write_part)
            self.written.add(load_id)

        self.loads.apply(load_id, stage_load)
        for table in tables:
            self.settle(table.name)
            self.spark.catalog.refreshTable(table.qualified_name)

    def settle(self, table_name: str) -> None:
        """Move loads that raced with an overwrite into the current version. Called by both appends and rewrites."""
        if len(versions := (self.folder / table_name).names()) < 2:
            return
        previous_dir, current_dir = (
            self.folder / table_name / name for name in versions[-2:]
        )
        for load in previous_dir.names():
            if _load_number(load) >= int(current_dir.name) and _load_id(
                load
            ) not in map(_load_id, current_dir.names()):
                try:
                    (previous_dir / load).rename(
                        self._next_load(table_name, _load_id(load))
                    )
                except (OSError, Py4JJavaError):
                    if (previous_dir / load).exists():
                        raise

    def define_view(self, name: str, query: str) -> str:
        """Create or alter a view and return its qualified name. Avoids CREATE OR REPLACE, which briefly drops it."""
        view = f"`{self.name}`.`{name}`"
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(view)
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{command} {view} AS {query}")
        return view

    def _next_load(self, table_name: str, load_id: str) -> Folder:
        version_dir = self.edition(table_name)
        return version_dir / f"{_zero_pad(_revision(version_dir) + 1)}-{load_id}"


def _drop_if_running(spark: SparkSession, temporary_namespace: str) -> None:
    if SparkSession.getActiveSession() and spark.sparkContext._jsc:
        spark.sql(f"DROP NAMESPACE IF EXISTS `{temporary_namespace}` CASCADE")


class Table:
    """A table with an explicit schema, created if it does not exist. Supports additive schema evolution.

    Rows within each output file are sorted by ``sorted_by``.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: str,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = name
        self.qualified_name = f"`{namespace.name}`.`{name}`"
        self._root = namespace.folder / name
        self._sorted_by = sorted_by
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if self.spark.catalog.tableExists(self.qualified_name):
            self._reopen()
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified_name} ({schema}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = 'editions') "
                f"LOCATION {sql_literal(self.edition.create().path)}"
            )

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self._types.items())

    @property
    def edition(self) -> Folder:
        return self.namespace.edition(self.name)

    def load_count(self) -> int:
        """Return the number of loads in the current version, or 0 if the table has never been written to."""
        return self.edition.entry_count()

    def revision(self) -> int:
        """Return the revision number, which increases with every append and overwrite."""
        return _revision(self.edition)

    def superseded_folders(self) -> list[str]:
        """Return the paths of non-empty previous versions, which are safe to delete once in-flight readers finish."""
        return [
            (self._root / name).path
            for name in self._root.names()[:-1]
            if (self._root / name).names()
        ]

    def remove_superseded(self) -> list[str]:
        """Delete the loads this run wrote to previous versions and return the remaining :meth:`superseded_folders`."""
        version_dirs = [Folder(self.spark, path) for path in self.superseded_folders()]
        load_dirs = [
            version_dir / load
            for version_dir in version_dirs
            for load in version_dir.names()
        ]
        self.namespace.settle(self.name)
        for load_dir in load_dirs:
            if _load_id(load_dir.name) in self.namespace.written:
                load_dir.remove()
        return self.superseded_folders()

    def read(self, *folders: Folder) -> DataFrame:
        """Read a snapshot of the table, or of the given directories. Later writes are not visible in the result."""
        paths = (folder.path for folder in folders or [self.edition])
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_since(self, revision: int) -> DataFrame:
        """Read the rows written after ``revision``, or all rows if the table has since been overwritten."""
        version_dir = self.edition
        load_dirs = [
            version_dir / name
            for name in version_dir.names()
            if _load_number(name) > revision
        ]
        return self.read(*load_dirs) if load_dirs else self.read().limit(0)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df``, using all columns of ``keys_df`` as the join key."""
        return semi_join(self.read(), keys_df).select(self.columns)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows, unless a load with this ID has already been committed."""
        self.namespace.append(f"{self.name}-{load_id}", {self: df})

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the previous version until the write completes."""
        with self._next_edition(lambda load_dirs: df):
            pass

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform`` applied to its rows. Concurrent appends are preserved unchanged."""
        with self.rewriting(transform):
            pass

    def rewriting(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> AbstractContextManager[None]:
        """Return a context manager that stages a :meth:`rewrite` on entry and commits it on exit.

        File schemas are merged to preserve columns added by newer jobs.
        """
        return self._next_edition(
            lambda load_dirs: transform(self._with_all_columns(load_dirs))
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with nulls and dropping extra columns."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )

    def write(self, df: DataFrame, output_dir: Folder) -> None:
        """Write ``df`` as Parquet using the table's schema and sort order."""
        typed_df = self.typed(df)
        (
            typed_df.sortWithinPartitions(*self._sorted_by)
            if self._sorted_by
            else typed_df
        ).write.parquet(output_dir.path)

    def _with_all_columns(self, load_dirs: Sequence[Folder]) -> DataFrame:
        if not load_dirs:
            return self.read().limit(0)
        merged_df = self.spark.read.parquet(
            *(load.path for load in load_dirs),
            recursiveFileLookup=True,
            mergeSchema=True,
        )
        self._types |= {
            name: dtype for name, dtype in merged_df.dtypes if not name.startswith("_")
        }
        return self.read(*load_dirs)

    @contextmanager
    def _next_edition(
        self, build_df: Callable[[Sequence[Folder]], DataFrame]
    ) -> Iterator[None]:
        self.namespace.settle(self.name)
        version_dir = self.edition
        staging_dir = self._root.staging()
        base_id = f"base-{uuid4().hex}"
        processed_loads = version_dir.names()
        revision = int(version_dir.name) + len(processed_loads)
        self.write(
            build_df([version_dir / load for load in processed_loads]),
            staging_dir / f"{_zero_pad(revision + 2)}-{base_id}",
        )
        self.namespace.written.add(base_id)
        yield

        # Copy late-arriving loads instead of moving them, so the previous version stays complete for its readers.
        for _ in range(_CATCH_UP_PASSES):
            for load in (
                late_loads := sorted(set(version_dir.names()) - set(processed_loads))
            ):
                target_dir = (
                    staging_dir
                    / f"{_zero_pad(_load_number(load) + 2)}-{_load_id(load)}"
                )
                self.write(self._with_all_columns([version_dir / load]), target_dir)
            processed_loads += late_loads
        if self.edition.name != version_dir.name:
            raise RuntimeError(
                f"{self.qualified_name} was replaced while it was being rewritten"
            )
        staging_dir.rename(self._root / _zero_pad(revision + 1))
        self.namespace.settle(self.name)
        self._point_catalog_at_edition()

    def _reopen(self) -> None:
        """Sync the catalog entry's columns and location. Raise if the table was not created by this library."""
        metadata = json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified_name} AS JSON"
            ).first()[0]
        )
        if _LAYOUT_PROPERTY not in metadata.get("table_properties", {}):
            raise ValueError(
                f"{self.qualified_name} exists, but was not made by this library"
            )
        existing_cols = {column["name"] for column in metadata["columns"]}
        if new_cols := [
            f"{name} {dtype}"
            for name, dtype in self._types.items()
            if name not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD COLUMNS ({', '.join(new_cols)})"
            )
        if not metadata["location"].endswith(self.edition.name):
            self._point_catalog_at_edition()

    def _point_catalog_at_edition(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} SET LOCATION {sql_literal(self.edition.path)}"
        )


def save_table(df: DataFrame, namespace: Namespace, name: str) -> DataFrame:
    """Create or overwrite a table with ``df`` and read it back."""
    table = Table(namespace, name, df.schema.toNullable().toDDL())
    table.replace(df)
    return table.read()
