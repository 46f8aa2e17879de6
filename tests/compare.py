"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    return list(
        zip(
            *(
                [_to_utc(value) for value in column.to_pylist()]
                for column in result.columns
            )
        )
    )


def assert_rows(
    result_df: DataFrame, expected: Iterable[tuple] | DataFrame, *columns: str
) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    expected_counts = Counter(
        collect_rows(expected, *columns)
        if isinstance(expected, DataFrame)
        else expected
    )
    actual_counts = Counter(collect_rows(result_df, *columns))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert (
        not missing and not extra
    ), f"missing {len(missing)}: {missing[:5]}\nsurplus {len(extra)}: {extra[:5]}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query, with no floating-point tolerance."""
    expected = run_sql(data_dir, sql)
    assert _types(result_df.limit(0).toArrow()) == _types(expected)
    assert_rows(result_df, collect_rows(expected))


def _types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _to_utc(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value
