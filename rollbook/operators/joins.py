"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

_FILTER_WORDS = 2**20


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate or window on the same key, before or after,
    silently disables this. Joining on the key and its hash gives the same rows but a partitioning that no
    adjacent operator shares. No join hint is used, so Spark can still broadcast a small side.

    The join keys must have the same types on both sides.
    """
    key_hash_expr = f"hash({', '.join(on)}) AS _route"
    return (
        df.selectExpr("*", key_hash_expr)
        .join(lookup_df.selectExpr("*", key_hash_expr), [*on, "_route"], how)
        .drop("_route")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all its columns. ``keys_df`` should have few duplicates."""
    return skew_join(df, keys_df, keys_df.columns, "left_semi")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches of ``keys_df`` and definite non-matches.

    An exact join then only has to shuffle the possible matches. The keys are broadcast as a Bloom filter of bounded
    size, so more keys only raise the false positive rate. Key columns must have the same types on both sides.
    """
    key_hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"pmod(shiftright({key_hash_expr}, 12), {_FILTER_WORDS})")
    bitmask_expr = f"(shiftleft(1L, int({key_hash_expr} & 63)) | shiftleft(1L, int(shiftright({key_hash_expr}, 6) & 63)))"
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask_expr}) AS _bits")
        )
    )
    might_match = (word_index == col("_word")) & expr(f"({bitmask_expr} & ~_bits) = 0")
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )
