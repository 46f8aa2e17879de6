"""Helpers for building small test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.schemas import MESSAGE_SCHEMA, TABLES, School, SourceTable

day = date.fromisoformat


def moment(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_school(
    spark: SparkSession, course=(), schedule=(), enrollment=(), attendance=()
) -> School:
    """Build the four source tables. Omit the ids from enrollment and attendance rows; they are generated."""
    rows_with_ids = (
        [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
        for rows in (enrollment, attendance)
    )
    return School(
        *(
            make_df(spark, table.schema, rows)
            for table, rows in zip(TABLES, [course, schedule, *rows_with_ids])
        )
    )


def make_history(
    spark: SparkSession, table: SourceTable, versions: Iterable[Sequence]
) -> DataFrame:
    """Build a history DataFrame from ``(op, timestamp, cdc_seq, id, other columns...)`` tuples."""
    rows = (
        (*values, op, moment(timestamp), table.name, seq)
        for op, timestamp, seq, *values in versions
    )
    return make_df(spark, table.history_schema, rows)


def as_histories(school: School) -> School:
    """Convert source tables to history tables with one snapshot version per row."""
    cdc_exprs = ("'r' AS op", "timestamp_millis(0) AS cdc_ts", "0L AS cdc_seq")
    return School(
        *(
            df.selectExpr(
                *table.history_casts, *cdc_exprs, f"'{table.name}' AS source_table"
            )
            for table, df in school.by_table().items()
        )
    )


def make_course_history(spark: SparkSession, num_rows: int) -> DataFrame:
    """Build a single-partition course history with one create event per id."""
    cdc_exprs = (
        "'c' AS op",
        "timestamp_seconds(id) AS cdc_ts",
        "'course' AS source_table",
        "id AS cdc_seq",
    )
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "string(id) AS id", "'' AS name", *cdc_exprs
    )


def make_envelope(
    table: str, op: str, ts_ms: int, schema: str = "school_data", **row: object
) -> bytes:
    images = (
        {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    )
    envelope = {
        **images,
        "source": {"schema": schema, "table": table},
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps(envelope, separators=",:").encode()


def messages(
    spark: SparkSession, records: Iterable, topic: str = "raw", first_offset: int = 0
) -> DataFrame:
    """Build the messages of one topic partition. Each record is a value or a ``(key, value)`` tuple."""
    pairs = (
        record if isinstance(record, tuple) else (None, record) for record in records
    )
    rows = (
        (topic, 0, offset, *pair, moment("2025-01-01"))
        for offset, pair in enumerate(pairs, first_offset)
    )
    return make_df(spark, MESSAGE_SCHEMA, rows)
