"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a sequence of MinHash values. A region is a contiguous range with a common prefix, and
a document's candidates are its neighbours in that region. The prefix starts at ``least_depth`` values and is extended
per region until the region is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    when,
)
from xxhash import xxh3_128_digest

from rollbook.llm.joins import bloom_prefilter
from rollbook.llm.shingles import HASH_MULTIPLIER, Similarity, hamming_distance
from rollbook.operators.joins import skew_join
from rollbook.scratch import Scratch

_SIGNATURE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, "
    "roots array<bigint>, branches array<int>, sketch array<bigint>"
)
_EXTRA_DEPTH = 3
_SHINGLES_PER_STEP = 512
_SKETCH_ERROR = 1e-9


@dataclass(frozen=True)
class LshForest:
    """An LSH forest over MinHash signatures.

    A pair with similarity ``s`` shares no root with probability ``(1 - s ** least_depth) ** trees``. With the defaults,
    that is 3e-6 at 0.8 and 7e-9 at 0.85. Reduce ``least_depth`` for lower similarity thresholds.
    """

    trees: int = 32
    least_depth: int = 5
    region_size: int = 8

    @property
    def _n_hashes(self) -> int:
        return self.trees * (self.least_depth + _EXTRA_DEPTH)

    def signatures(self, texts: DataFrame, similarity: Similarity) -> DataFrame:
        """Compute a signature for each ``(doc_id, text_hash, text)`` row.

        A signature holds the size and ``digest`` of the shingle set, a path in each tree and a sketch. A path consists
        of a root, which hashes the first ``least_depth`` MinHash values, and a branch with one byte per remaining
        value. The sketch stores one bit per MinHash value.
        """

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            multipliers = (
                np.random.default_rng(0).integers(
                    2**32, size=self._n_hashes, dtype=np.uint32
                )
                | 1
            )
            for batch in batches:
                minhashes = np.full((len(batch), self._n_hashes), 2**32 - 1, np.uint32)
                sizes, digests = [], []
                for doc_minhashes, text in zip(minhashes, batch["text"]):
                    shingles = similarity.hashes(text.as_py())
                    sizes.append(len(shingles))
                    digests.append(xxh3_128_digest(shingles.tobytes()))
                    hashes32 = (shingles >> 32).astype(np.uint32) | 1
                    for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
                        permuted = (
                            hashes32[start : start + _SHINGLES_PER_STEP, None]
                            * multipliers
                        )
                        np.minimum(
                            doc_minhashes, permuted.min(axis=0), out=doc_minhashes
                        )
                shingle_cols = {
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                }
                key_cols = {name: batch[name] for name in ("doc_id", "text_hash")}
                yield pa.record_batch(key_cols | shingle_cols | self._places(minhashes))

        return texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)

    def _places(self, minhashes: np.ndarray) -> dict[str, pa.Array]:
        by_depth = minhashes.reshape(
            len(minhashes), self.least_depth + _EXTRA_DEPTH, self.trees
        ).swapaxes(0, 1)
        roots = np.arange(1, self.trees + 1, dtype=np.uint64) * HASH_MULTIPLIER
        for values in by_depth[: self.least_depth]:
            roots = (roots ^ (roots >> 29) ^ values) * HASH_MULTIPLIER
        labels = [
            (values * HASH_MULTIPLIER >> 56).astype(np.uint8) for values in by_depth
        ]
        branches = sum(
            label.astype(np.int32) << 8 * byte
            for byte, label in enumerate(labels[-_EXTRA_DEPTH:])
        )
        bits = np.pad(np.hstack(labels) >> 7, ((0, 0), (0, -self._n_hashes % 64)))
        sketches = np.packbits(bits, axis=1).view(np.int64)
        return {
            "roots": _to_list_array(roots.view(np.int64)),
            "branches": _to_list_array(branches),
            "sketch": _to_list_array(sketches),
        }

    def candidates(
        self, signatures: DataFrame, similarity: Similarity, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(doc_id, other_id)`` candidates among distinct shingle sets, and the ids under oversized roots.

        Splitting an oversized root into deeper regions can separate similar documents, so pairs of documents under
        such roots also need an exact search. Among those pairs, only each document's nearest neighbour is returned.
        """
        paths = signatures.select(
            "doc_id", inline(arrays_zip("roots", "branches")).alias("root", "branch")
        )
        shared_roots = scratch.materialize(
            paths.groupBy("root").count().filter("count > 1")
        )
        paths = skew_join(
            bloom_prefilter(paths, shared_roots, "root"), shared_roots, ["root"]
        )
        paths = scratch.materialize(
            paths.withColumn("crowded", col("count") > self.region_size).drop("count")
        )

        docs = paths.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
        docs = scratch.materialize(
            docs.join(signatures.select("doc_id", "n_shingles", "sketch"), "doc_id")
        )
        other_docs = docs.toDF(
            "other_id", "other_crowded", "other_shingles", "other_sketch"
        )
        distance = hamming_distance("sketch", "other_sketch", ceil(self._n_hashes / 64))
        size_cols = ("n_shingles", "other_shingles")
        filtered_pairs = (
            skew_join(
                skew_join(self._neighbours(paths), docs, ["doc_id"]),
                other_docs,
                ["other_id"],
            )
            .filter(
                100 * least(*size_cols) >= similarity.percent * greatest(*size_cols)
            )
            .filter(distance <= self._most_distance(similarity))
        )
        group_key = when(~(col("crowded") & col("other_crowded")), col("other_id"))
        pairs = filtered_pairs.groupBy("doc_id", group_key).agg(
            min_by("other_id", distance).alias("other_id")
        )
        return scratch.materialize(pairs.select("doc_id", "other_id")), docs.filter(
            "crowded"
        ).select("doc_id")

    def _neighbours(self, paths: DataFrame) -> DataFrame:
        """Pair each document with those that follow it in its region. Regions have at most ``region_size`` rows."""
        region_cols = ["root", "depth", "prefix"]
        prefixes = paths.filter("crowded").withColumn(
            "depth", explode(lit(list(range(1, _EXTRA_DEPTH + 1))))
        )
        prefixes = prefixes.withColumn(
            "prefix", expr(f"shiftright(branch, 8 * ({_EXTRA_DEPTH} - depth))")
        )
        small_regions = (
            prefixes.groupBy(region_cols)
            .count()
            .filter(col("count").between(2, self.region_size))
        )
        assignments = (
            skew_join(prefixes, small_regions, region_cols, "left_semi")
            .groupBy("root", "branch", "doc_id")
            .agg(
                F.min("depth").alias("depth"), min_by("prefix", "depth").alias("prefix")
            )
            .union(
                paths.filter("NOT crowded").selectExpr(
                    "root", "branch", "doc_id", "0", "0"
                )
            )
        )
        following_rows = (
            Window.partitionBy(region_cols)
            .orderBy("branch", "doc_id")
            .rowsBetween(1, self.region_size)
        )
        return (
            assignments.select(
                "doc_id", collect_list("doc_id").over(following_rows).alias("others")
            )
            .select("doc_id", explode("others").alias("other_id"))
            .selectExpr(
                "greatest(doc_id, other_id) AS doc_id",
                "least(doc_id, other_id) AS other_id",
            )
            .distinct()
        )

    def _most_distance(self, similarity: Similarity) -> int:
        """Return the sketch Hamming distance that near duplicates exceed with probability at most ``_SKETCH_ERROR``."""
        n = self._n_hashes
        flip_prob = (1 - similarity.percent / 100) / 2
        cdf = accumulate(
            comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k) for k in range(n + 1)
        )
        return next((k for k, prob in enumerate(cdf) if prob >= 1 - _SKETCH_ERROR), n)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
