"""String and array column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

_VALUES_PER_BLOCK = 128


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, separator: str = r"\s+") -> Column:
    """Split text into non-empty tokens on ``separator``, which defaults to ASCII whitespace."""
    return array_remove(split(text, separator), "")


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda bound: fn(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan of the integer ``values``: zero, then the running result of ``combine`` after each one.

    Appending to an array copies it. Scanning in blocks keeps this cheap even for a document with a million matches.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        offsets = sequence(lit(0), size(items), lit(_VALUES_PER_BLOCK))
        return transform(
            offsets, lambda offset: F.slice(items, offset + 1, _VALUES_PER_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        return bind(
            scan(
                transform(
                    blocks,
                    lambda block: aggregate(
                        block, zero, lambda acc, x: combine(acc, x)
                    ),
                ),
                zero,
            ),
            lambda prefixes: transform(
                blocks,
                lambda block, i: F.slice(
                    scan(block, prefixes[i]), 1, _VALUES_PER_BLOCK
                ),
            ),
        )

    return flatten(bind(bind(values, split_into_blocks), scan_blocks))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, even with a suffix appended."""
    existing_names, name = {column.lower() for column in df.columns}, "_work"
    while any(column.startswith(name) for column in existing_names):
        name += "_"
    return name


def with_derived(
    df: DataFrame,
    expensive_expr: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace the columns returned by ``derive_columns``, evaluating ``expensive_expr`` once per row.

    The value is produced by a single-row generator, because Catalyst inlines a projected expression into every filter
    that references it.
    """
    temp_col = temp_column_name(df)
    return (
        df.select("*", explode(array(expensive_expr)).alias(temp_col))
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )
