"""Cluster near duplicates: documents connected, directly or transitively, by shingle similarity.

1. Deduplicate documents with identical shingle sets.
2. Generate candidate pairs among the remaining documents with an LSH forest over MinHash signatures.
3. Use an exact prefix filter to find the pairs missed in oversized regions of the forest.
4. Verify each pair against the full shingle sets and compute connected components.

Text is shuffled only for documents that have a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64

from rollbook.llm.columns import temp_column_name, text_or_empty
from rollbook.llm.joins import bloom_prefilter, filter_by_ids
from rollbook.llm.lsh_forest import LshForest
from rollbook.llm.prefix_filter import (
    build_prefix_index,
    leader_pairs,
    pairs_across_groups,
)
from rollbook.llm.shingles import Similarity
from rollbook.operators.components import connected_components
from rollbook.operators.joins import skew_join
from rollbook.scratch import Scratch, materialize


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    The smallest ``doc_id`` in each group is used as its ``component_id`` and marked as ``kept``. Null texts are treated
    as empty and form singleton groups. Rows with a null id are dropped. Rows with the same id are deduplicated, keeping
    the text with the largest hash.
    """
    text = text_or_empty().cast("binary")
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch, _small_arrow_batches(docs.sparkSession):
        signatures = scratch.materialize(
            _deduplicate_by_id(forest.signatures(texts, similarity), col("text_hash"))
        )
        min_ids = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"))
        )
        min_ids = scratch.materialize(min_ids)
        deduped = signatures.join(
            min_ids.selectExpr("first_id AS doc_id").hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
        groups = _cluster_similar_texts(
            texts, scratch.materialize(deduped), similarity, forest, scratch
        )

        component_ids = groups.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        assignments = skew_join(groups, component_ids, ["component"]).selectExpr(
            "doc_id AS first_id", "component_id"
        )
        members = skew_join(
            signatures.select("doc_id", "n_shingles", "digest"),
            min_ids,
            ["digest"],
            "left",
        )
        result = skew_join(members, assignments, ["first_id"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, first_id, doc_id) AS component_id",
        )
        return materialize(result).withColumn(
            "kept", col("doc_id") == col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, leaving the columns unchanged."""
    canonical_docs = filter_by_ids(
        docs, near_duplicate_groups(docs, similarity, forest).filter("kept")
    )
    return _deduplicate_by_id(canonical_docs, xxhash64(text_or_empty()))


@contextmanager
def _small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size to limit off-heap memory use.

    Each task leaves a batch-sized off-heap buffer (64 MB by default) allocated until the next garbage collection.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "4m")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _deduplicate_by_id(df: DataFrame, text_hash: Column) -> DataFrame:
    rank_col = temp_column_name(df)
    window = Window.partitionBy("doc_id").orderBy(text_hash.desc())
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _cluster_similar_texts(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: Similarity,
    forest: LshForest,
    scratch: Scratch,
) -> DataFrame:
    """Return ``(doc_id, component)`` for each distinct shingle set that has at least one near duplicate."""
    pairs, overflow_ids = forest.candidates(signatures, similarity, scratch)
    paired_ids = pairs.selectExpr(
        "explode(array(doc_id, other_id)) AS doc_id", "false AS crowded"
    )
    candidate_ids = paired_ids.union(overflow_ids.select("doc_id", lit(True))).groupBy(
        "doc_id"
    )
    candidate_ids = scratch.materialize(
        candidate_ids.agg(F.max("crowded").alias("crowded"))
    )
    texts = bloom_prefilter(texts, candidate_ids, "doc_id").join(
        candidate_ids.hint("shuffle_hash"), "doc_id"
    )
    texts = scratch.materialize(_deduplicate_by_id(texts, col("text_hash")))

    overflow = texts.filter("crowded")
    index = build_prefix_index(overflow, similarity, scratch)
    edges = similarity.confirmed(pairs.union(leader_pairs(index)).distinct(), texts)
    groups = scratch.materialize(_find_components(edges))

    cross_edges = similarity.confirmed(
        pairs_across_groups(overflow, index, groups, similarity, scratch), overflow
    )
    cross_edges = scratch.materialize(cross_edges)
    return (
        scratch.materialize(_find_components(groups.union(cross_edges)))
        if cross_edges.count()
        else groups
    )


def _find_components(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("node", "neighbour").withColumn("graph", lit(0))
    return connected_components(edges).selectExpr("node AS doc_id", "component")
