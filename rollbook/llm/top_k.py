"""Exact nearest neighbours by inner product, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into blocks, and each block is sorted along every dimension. A query scans each sorted list
from its highest-scoring end and scores every row it visits. The values at the current depth give an upper bound on the
score of any unseen row, so the scan stops once that bound cannot beat the kth result. Block results are then merged.

Vectors with a norm large enough to risk int64 overflow are scored separately, using arbitrary-precision integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from rollbook.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_NO_SCORE = -(2**63) + 1
_SCORES_PER_STEP = 2**21
# The inner product of two vectors with squared norms below this bound cannot overflow int64.
_INT64_SAFE_BOUND = 9e18
_OVERFLOW_MESSAGE = "the score of query %s and vector %s does not fit 64 bits"


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component of ``embedding`` quantized to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The quantized values are kept
    as doubles, which represent them exactly even beyond the int64 range.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        floored = when(F.abs(scaled) < 2**53, floor(scaled).cast("double")).when(
            F.abs(scaled) < np.inf, scaled
        )
        return floored.otherwise(
            raise_error(format_string("vector %s is too large to be scaled", "vec_id"))
        )

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("long"), transform("embedding", quantize).alias("vector")
    )


def top_k_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, values_per_block: int = 2**20
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` candidates per query, or all if there are fewer.

    Both inputs come from :func:`quantize_embeddings`. A query never matches its own id, and ties go to the smaller id.
    Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the greatest vector. Each task holds one
    query block and one candidate block, each of about ``values_per_block`` components. An error is raised if the
    score of a result overflows int64.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        materialize(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    dim = max(1, *(max_dim or 0 for _, max_dim in shapes))
    query_blocks, candidate_blocks = (
        count * dim // values_per_block + 1 for count, _ in shapes
    )

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def replicate(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(query_block: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block(query_block, block, k, dim) if len(block) else [],
            _RESULT_SCHEMA,
        )

    block_keys = ("query_block", "candidate_block")
    padded = concat("vector", array_repeat(lit(0.0), dim - size("vector")))
    cols = ("vec_id", "vector", *block_keys)
    query_df = queries.select(
        "vec_id", padded, assign_block(query_blocks), replicate(candidate_blocks)
    ).toDF(*cols)
    candidate_df = candidates.select(
        "vec_id", padded, replicate(query_blocks), assign_block(candidate_blocks)
    ).toDF(*cols)
    block_results = (
        query_df.groupBy(*block_keys)
        .cogroup(candidate_df.groupBy(*block_keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
    overflow_error = raise_error(format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id"))
    return top_k.withColumn("score", coalesce("score", overflow_error))


def _search_block(
    query_block: pa.Table, candidate_block: pa.Table, k: int, dim: int
) -> Iterator[pa.RecordBatch]:
    def split_by_norm(table: pa.Table) -> tuple[Vectors, Vectors]:
        ids = table["vec_id"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        is_safe = np.einsum("ij,ij->i", values, values) < _INT64_SAFE_BOUND
        return Vectors(ids[is_safe], values[is_safe].astype(np.int64)), Vectors(
            ids[~is_safe], values[~is_safe]
        )

    safe_vectors, wide_vectors = split_by_norm(candidate_block)
    index = SortedLists(*safe_vectors)
    batch_size = max(1, _SCORES_PER_STEP // len(candidate_block))
    for start in range(0, len(query_block), batch_size):
        queries, wide_queries = split_by_norm(query_block.slice(start, batch_size))
        top_k = index.search(*queries, k)
        batch = pa.record_batch(
            [queries.ids.repeat(k), top_k.ids.ravel(), top_k.scores.ravel()],
            schema=_RESULT_SCHEMA,
        )
        yield batch.filter(top_k.scores.ravel() != _NO_SCORE)
        for left, right in (
            (queries, wide_vectors),
            (wide_queries, safe_vectors),
            (wide_queries, wide_vectors),
        ):
            if len(left.ids) and len(right.ids):
                yield pa.RecordBatch.from_pylist(
                    list(_search_wide(left, right, k)), _RESULT_SCHEMA
                )


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def _search_wide(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[dict[str, int | None]]:
    """Prune candidates using floating-point scores and their error bounds, then score the rest exactly.

    A score below the int64 range becomes null, which sorts last: better rows from other blocks may still replace it.
    """
    left = queries.values.astype(float)
    right = candidates.values.T.astype(float)
    with np.errstate(over="ignore", invalid="ignore"):
        approx = left @ right
        error = (len(right) + 2) * np.finfo(float).eps * (np.abs(left) @ np.abs(right))
        lows, highs = (
            np.where(np.isfinite(error), approx + sign * error, sign * np.inf)
            for sign in (-1, 1)
        )
    for query_id, query, low, high in zip(*queries, lows, highs):
        rows = np.flatnonzero(candidates.ids != query_id)
        if len(rows) > k:
            rows = rows[high[rows] >= np.partition(low[rows], -k)[-k]]
        scores = (
            sum(int(a) * int(b) for a, b in zip(query, vector))
            for vector in candidates.values[rows]
        )
        for score, vec_id in sorted(
            zip(scores, candidates.ids[rows]), key=lambda row: (-row[0], row[1])
        )[:k]:
            if score >= 2**63:
                raise OverflowError(_OVERFLOW_MESSAGE % (query_id, vec_id))
            yield {
                "query_id": query_id,
                "vec_id": vec_id,
                "score": score if score >= -(2**63) else None,
            }


class TopKResults(NamedTuple):
    """The result ids and scores for each query, best first, and the number of rows scored for it."""

    ids: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


class SortedLists:
    """An index over one candidate block, with its rows sorted along each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        id_order = ids.argsort()
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.rising = self.vectors.argsort(axis=0, kind="stable")

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResults:
        """Scan the sorted lists for all queries at once, in doubling strides, so each stride is one matrix product."""
        shape = (len(queries), k)
        dimensions = np.arange(self.vectors.shape[1])
        top_k = TopKResults(
            np.zeros(shape, np.int64),
            np.full(shape, _NO_SCORE),
            np.zeros(len(queries), np.int64),
        )
        seen = np.zeros(len(self.ids), bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            batch = queries[active]
            stride = slice(depth, 2 * depth + 1)
            high = self.rising[::-1][stride]
            low = self.rising[stride]
            in_stride = np.zeros_like(seen)
            in_stride[high[:, (batch >= 0).any(axis=0)]] = in_stride[
                low[:, (batch < 0).any(axis=0)]
            ] = True
            self._score(
                top_k,
                active,
                query_ids[active],
                batch,
                np.flatnonzero(in_stride & ~seen),
            )
            seen |= in_stride

            # A row that ties the kth score could still win on id, so stop only when the bound is strictly lower.
            frontier = np.where(
                batch >= 0,
                self.vectors[high[-1], dimensions],
                self.vectors[low[-1], dimensions],
            )
            terms = batch.astype(float) * frontier
            upper_bound = terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)
            active = active[upper_bound >= top_k.scores[active, -1]]
            depth = stride.stop
        return top_k

    def _score(
        self,
        top_k: TopKResults,
        active: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Score the given rows and merge them into the top-k results of the active queries."""
        ids, k = self.ids[rows], top_k.ids.shape[1]
        scores = _inner_products(queries, self.vectors[rows])
        scores[query_ids[:, None] == ids] = _NO_SCORE
        result_ids = [top_k.ids[active]]
        result_scores = [top_k.scores[active]]
        idx = np.arange(len(active))
        for _ in range(min(k, len(rows))):
            max_idx = scores.argmax(axis=1)
            result_ids.append(ids[max_idx])
            result_scores.append(scores[idx, max_idx])
            scores[idx, max_idx] = _NO_SCORE
        all_ids = np.column_stack(result_ids)
        all_scores = np.column_stack(result_scores)
        order = np.lexsort((all_ids, -all_scores))[:, :k]
        top_k.ids[active], top_k.scores[active] = (
            all_ids[idx[:, None], order],
            all_scores[idx[:, None], order],
        )
        top_k.scored[active] += len(rows)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Floating point is much faster, and exact as long as no sum can exceed 2**53."""
    if int(np.abs(left).sum(axis=1).max()) * int(np.abs(right).max(initial=0)) < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T
