"""Tests for the top-k threshold algorithm against brute-force search."""

from __future__ import annotations

from math import floor, inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from rollbook.llm.top_k import SortedLists, quantize_embeddings, top_k_neighbours
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[i])), i)
            for i in vectors
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(
    "width, spread", [(1, 3), (2, 2), (3, 100), (16, 5), (2, 2**30)]
)
def test_single_block_matches_brute_force(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(300)
    vectors = rng.integers(-spread, spread + 1, (300, width))
    top_k = SortedLists(ids, vectors).search(ids[:40], vectors[:40], 4)
    actual = [
        (ids[q], rank + 1, top_k.ids[q, rank], top_k.scores[q, rank])
        for q in range(40)
        for rank in range(4)
    ]
    assert actual == brute_force(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:40].tolist(), 4
    )


def test_search_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    top_k = SortedLists(np.arange(20_000), vectors).search(
        np.arange(20), vectors[:20], 5
    )
    assert top_k.scored.max() < 5000


def test_multiple_blocks_with_heavily_duplicated_vector(spark):
    rng = Random(1)
    rows = [
        (i, [rng.uniform(-1, 1) for _ in range(6)] if i % 3 else [0.9] * 6)
        for i in range(400)
    ]
    vectors = quantize_embeddings(make_df(spark, EMBEDDING_SCHEMA, rows))
    neighbours = top_k_neighbours(
        vectors.filter("vec_id % 4 = 0"), vectors, values_per_block=300
    )
    assert_rows(
        neighbours,
        brute_force(
            {i: [floor(256 * x) for x in row] for i, row in rows},
            list(range(0, 400, 4)),
            5,
        ),
    )


@pytest.mark.parametrize("values_per_block", [8, 2**20])
def test_supports_large_magnitude_queries_and_candidates(spark, values_per_block):
    rng = Random(2)
    rows = [(i, [rng.uniform(0.1, 1), rng.uniform(-1, 1), 0.5, 0.5]) for i in range(12)]
    # Vector 13's large dot-product terms cancel out. Vector 14 scores below the int64 range but is never in the top k.
    rows += [(12, [2e7, 0.3]), (13, [0.9, 0.9, 1e30, -1e30]), (14, [-1e300])]
    vectors = quantize_embeddings(make_df(spark, EMBEDDING_SCHEMA, rows))
    neighbours = top_k_neighbours(
        vectors.filter("vec_id < 14"), vectors, values_per_block=values_per_block
    )
    assert_rows(
        neighbours,
        brute_force(
            {i: [floor(256 * x) for x in row] for i, row in rows}, list(range(14)), 5
        ),
    )


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_raises_when_result_overflows_int64(spark, component):
    vectors = quantize_embeddings(
        make_df(spark, EMBEDDING_SCHEMA, [(1, [1.0, 0.0]), (14, [component, 0.0])])
    )
    with pytest.raises(
        PySparkException, match="query 1 and vector 14 does not fit 64 bits"
    ):
        top_k_neighbours(vectors.filter("vec_id = 1"), vectors).collect()


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [None, 1.0]),
        (12, [nan, 1.0]),
        (13, [-inf, 1.0]),
        (14, [inf, 0.0]),
        (None, [1.0]),
    ]
    valid_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (2, [0.25]),
        (3, []),
    ]
    vectors = quantize_embeddings(
        with_conflicting_columns(
            make_df(spark, EMBEDDING_SCHEMA, valid_rows + invalid_rows)
        ).selectExpr("*", "0 AS vector")
    )
    assert_rows(
        top_k_neighbours(vectors, vectors),
        brute_force({1: [256, -1], 2: [128], 3: []}, [1, 2, 3], 5),
    )
    assert top_k_neighbours(vectors, vectors.limit(0)).count() == 0
    assert top_k_neighbours(vectors.limit(0), vectors).count() == 0
