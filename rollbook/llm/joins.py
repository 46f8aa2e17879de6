"""Helpers for joining wide document tables with narrow tables of ids, labels or findings."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rollbook.llm.columns import temp_column_name
from rollbook.scratch import materialize

_FILTER_WORDS = 2**20


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, key: str, filter_words: int = _FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``keys``, without shuffling ``df``.

    The result can contain false positives, so an exact join must follow. The broadcast Bloom filter has at most
    ``filter_words`` 64-bit words, regardless of the number of keys. The false positive rate is about 1% at four keys
    per word, and a saturated filter passes every row.
    """
    return _bloom_join(df, keys, key, filter_words, "left_semi")


def _bloom_join(
    df: DataFrame, keys: DataFrame, key: str, filter_words: int, how: str
) -> DataFrame:
    prefix = temp_column_name(df)
    word_index = pmod(xxhash64(key), lit(filter_words))
    probes = (
        expr(f"shiftleft(1L, CAST(shiftright(xxhash64({key}), {shift}) & 63 AS int))")
        for shift in (40, 46, 52)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), probes)
    bloom = (
        keys.groupBy(word_index)
        .agg(bit_or(mask))
        .toDF(f"{prefix}_word", f"{prefix}_bits")
    )
    might_contain = (word_index == col(f"{prefix}_word")) & (
        mask.bitwiseAND(bitwise_not(f"{prefix}_bits")) == 0
    )
    return df.join(broadcast(bloom), might_contain, how)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    **keys: Column,
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add or replace the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matching row as a struct, or null if there is none. The join keys are ``doc_id``
    and any extra ``keys``. This is a shuffle hash join with ``findings`` as the build side, so documents are shuffled
    once and never sorted.
    """
    struct_col = temp_column_name(docs)
    build_side = findings.select(struct("*").alias(struct_col)).hint("shuffle_hash")
    conditions = [
        value == col(struct_col)[key]
        for key, value in {"doc_id": col("doc_id"), **keys}.items()
    ]
    return (
        docs.join(build_side, conditions, "left")
        .withColumns(derive_columns(col(struct_col)))
        .drop(struct_col)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, with their columns unchanged."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``.

    Optimized for excluding a small fraction of the documents: only rows that pass a Bloom filter of ``ids`` are
    shuffled, and a second scan returns the rest without a shuffle.
    """
    ids = materialize(ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType)))
    candidates, unmatched = (
        _bloom_join(docs, ids, "doc_id", _FILTER_WORDS, how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.union(_join_on_doc_id(candidates, ids, "left_anti"))


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    key = temp_column_name(docs)
    return docs.join(
        ids.select(col("doc_id").alias(key)).hint("shuffle_hash"),
        col("doc_id") == col(key),
        how,
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``most_rows`` distinct, non-null ``(doc_id, label)`` pairs.

    Sampling is deterministic by id. The row limit makes the sampled labels safe to broadcast, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).limit(most_rows)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
