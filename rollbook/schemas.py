"""Source table definitions and the schemas of their CDC messages and history tables.

Capture, ingestion, CSV exchange and history maintenance are all driven by a :class:`SourceTable`, so they work
for any table that is declared this way. Only the reports are specific to courses and students.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ColumnKind(Enum):
    """A logical column type, mapped to its Spark types in the source database and in history tables."""

    ID = ("bigint", "string")
    NUMBER = ("int", "int")
    TEXT = ("string", "string")
    DATE = ("date", "date")
    FLAG = ("boolean", "boolean")
    LONG = ("bigint", "bigint")
    REAL = ("double", "double")

    def __init__(self, source_type: str, history_type: str) -> None:
        self.source_type = source_type
        self.history_type = history_type


@dataclass(frozen=True)
class Field:
    """A column definition. If ``lenient``, a value of the wrong type becomes null instead of invalidating the row."""

    name: str
    kind: ColumnKind | ListOf | Record
    lenient: bool = False


@dataclass(frozen=True)
class ListOf:
    """An array column type. As with :class:`Record`, its source and history types are identical."""

    item: ColumnKind | ListOf | Record

    @property
    def source_type(self) -> str:
        return f"array<{self.item.source_type}>"

    history_type = source_type


@dataclass(frozen=True)
class Record:
    """A struct column type with declared fields."""

    fields: tuple[Field, ...]

    @property
    def source_type(self) -> str:
        return f"struct<{', '.join(f'{field.name}: {field.kind.source_type}' for field in self.fields)}>"

    history_type = source_type


@dataclass(frozen=True)
class SourceTable:
    """A table in the source database. Its first field is the primary key, ``id``.

    If ``source_schema`` is not set, the session's :func:`default_schema` is used.
    """

    name: str
    fields: tuple[Field, ...]
    sort_key: tuple[str, ...] = ("id",)
    source_schema: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.kind.source_type}" for field in self.fields
        )

    @property
    def history_schema(self) -> str:
        columns_ddl = ", ".join(
            f"{field.name} {field.kind.history_type}" for field in self.fields
        )
        return f"{columns_ddl}, {VERSION_SCHEMA}"

    @property
    def history_casts(self) -> list[str]:
        """SQL expressions that cast the declared columns from their source types to their history types."""
        return [
            f"CAST({field.name} AS {field.kind.history_type}) AS {field.name}"
            for field in self.fields
        ]

    def widened(self, **new_columns: ColumnKind) -> SourceTable:
        """Return a copy with additional columns. They are lenient, so previously valid changes remain valid."""
        return replace(
            self,
            fields=self.fields
            + tuple(Field(name, kind, True) for name, kind in new_columns.items()),
        )


SOURCE_SCHEMA = "school_data"
SCHEMA_SETTING = "spark.rollbook.source.schema"

COURSE = SourceTable(
    "course", (Field("id", ColumnKind.ID), Field("name", ColumnKind.TEXT))
)
SCHEDULE = SourceTable(
    "schedule",
    (
        Field("id", ColumnKind.ID),
        Field("course_id", ColumnKind.ID),
        Field("lecturer_id", ColumnKind.ID),
        Field("start_dt", ColumnKind.DATE),
        Field("end_dt", ColumnKind.DATE),
        Field("course_days", ColumnKind.TEXT),
    ),
)
ENROLLMENT = SourceTable(
    "enrollment",
    (
        Field("id", ColumnKind.ID),
        Field("student_id", ColumnKind.ID),
        Field("schedule_id", ColumnKind.ID),
        Field("academic_year", ColumnKind.TEXT),
        Field("semester", ColumnKind.NUMBER),
        Field("enroll_dt", ColumnKind.DATE),
    ),
    sort_key=("schedule_id", "student_id", "enroll_dt"),
)
ATTENDANCE = SourceTable(
    "course_attendance",
    (
        Field("id", ColumnKind.ID),
        Field("student_id", ColumnKind.ID),
        Field("schedule_id", ColumnKind.ID),
        Field("attend_dt", ColumnKind.DATE),
    ),
    sort_key=("schedule_id", "student_id", "attend_dt"),
)
TABLES = (COURSE, SCHEDULE, ENROLLMENT, ATTENDANCE)

# Composite keys for a student in a schedule, and for a class session (one schedule on one day).
STUDENT_SCHEDULE_KEY = ["student_id", "schedule_id"]
SESSION_KEY = ["schedule_id", "attend_dt"]

# CDC metadata on each history row: operation, capture timestamp, source table and message offset.
VERSION_SCHEMA = "op string, cdc_ts timestamp, source_table string, cdc_seq bigint"
VERSION_COLUMNS = ["op", "cdc_ts", "source_table", "cdc_seq"]
VERSION_KEY = ["id", "cdc_ts", "cdc_seq"]

POSITION_COLUMNS = ["topic", "partition_id", "msg_offset"]
POSITION_SCHEMA = "topic string, partition_id int, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_key binary, msg_value binary, arrived_at timestamp"
)
DEAD_LETTER_SCHEMA = (
    f"{POSITION_SCHEMA}, reason string, msg_key binary, msg_value binary"
)
CSV_LINE_SCHEMA = (
    "file_name string, line_no bigint, source_table string, line_text string"
)


class School(NamedTuple):
    """One DataFrame for each of the four tables: their rows, their histories or their recent changes."""

    course: DataFrame
    schedule: DataFrame
    enrollment: DataFrame
    attendance: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> School:
        return School(*(transform(df) for df in self))

    def by_table(self) -> dict[SourceTable, DataFrame]:
        return dict(zip(TABLES, self))


def default_schema(spark: SparkSession) -> str:
    """Return the name of the session's default source database schema."""
    return spark.conf.get(SCHEMA_SETTING, SOURCE_SCHEMA)


def all_fields(tables: Iterable[SourceTable] = TABLES) -> list[Field]:
    """Return the distinct fields across tables. Columns that share a name must have identical definitions."""
    fields = list(dict.fromkeys(field for table in tables for field in table.fields))
    names = [field.name for field in fields]
    if conflicts := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"columns are declared differently by different tables: {conflicts}"
        )
    return fields


def all_columns(tables: Iterable[SourceTable] = TABLES) -> list[str]:
    return [field.name for field in all_fields(tables)]


def union_tables(tables: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Union tables by column name, labelling rows with ``source_table`` and filling missing columns with null."""
    labelled_dfs = (
        df.drop("source_table").selectExpr(f"'{table.name}' AS source_table", "*")
        for table, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
