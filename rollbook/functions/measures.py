"""Percentage expressions. The two formulas can differ in the last digit, so each report keeps its original one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` for two SQL expressions, or null if the denominator is 0."""
    return expr(f"try_divide(100 * ({numerator}), {denominator})")


def share_in_percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator * 100`` for two SQL expressions, or 0 if the denominator is 0."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}) * 100, 0D)")
