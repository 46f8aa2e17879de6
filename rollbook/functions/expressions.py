"""Helpers for SQL expression strings generated from a table definition."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame

# Each generator becomes one Java method, and the JVM does not JIT-compile methods larger than 8,000 bytes.
_EXPRESSIONS_PER_GENERATOR = 4


def sql_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str]) -> str:
    return ", ".join(sql_literal(value) for value in values)


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive expressions, evaluating each only once per row.

    Catalyst's predicate pushdown inlines a projected expression at every reference in a filter, which would
    parse a message dozens of times. Filters on a generator's output are not pushed down, so the columns are
    produced by a single-row generator. This preserves whole-stage code generation and works on streams.

    ``df`` must not contain struct columns: Spark 4.1 loses track of a generator's columns during nested field pruning.
    """
    for batch in batched(expressions.items(), _EXPRESSIONS_PER_GENERATOR):
        struct_fields = ", ".join(
            f"{expression} AS {name}" for name, expression in batch
        )
        df = df.selectExpr("*", f"inline(array(struct({struct_fields})))")
    return df
