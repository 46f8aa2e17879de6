"""Tests that every query with a reference SQL statement returns exactly the same results as that statement."""

from __future__ import annotations

from importlib.resources import files

import pytest

from rollbook.catalog import PACKAGES, queries_of
from rollbook.plain_sql import load_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, f"{package}/{name}", id=name)
    for package in PACKAGES
    for name, query in queries_of(package).items()
    if files(f"rollbook.{package}").joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, load_sql(statement))
