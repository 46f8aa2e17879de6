"""Tests for the Bloom filter applied before joins."""

from __future__ import annotations

from rollbook.llm import joins
from tests.compare import assert_rows
from tests.samples import make_df


def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2)
    rows = [(doc_id, "mine") for doc_id in (None, 1, 3, *range(200))]
    docs_df = make_df(spark, "doc_id int, _work_word string", rows)
    result_df = joins.exclude_ids(docs_df, spark.range(0, 200, 3).toDF("doc_id"))
    assert_rows(result_df, [row for row in rows if row[0] is None or row[0] % 3])
