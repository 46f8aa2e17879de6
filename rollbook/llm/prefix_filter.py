"""Prefix filtering for an exact similarity join over densely clustered documents, without comparing all pairs.

With shingles sorted by ascending document frequency, two similar sets must share a shingle in their prefixes, and its
position bounds their overlap (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
An inverted index maps each shingle to the documents with it in their prefix. Documents are first compared with the
leader of their posting list, which connects a cluster of near duplicates with one comparison each. After that, only
documents in different components are paired, and only if they pass both the positional bound and a tighter bound from
parity bitmaps (Sandes, Teodoro and Melo, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, size, struct

from rollbook.llm.joins import bloom_prefilter
from rollbook.llm.shingles import Similarity, hamming_distance
from rollbook.operators.joins import skew_join
from rollbook.scratch import Scratch

_BYTES_PER_SHARD = 2**17
_ENTRIES_PER_TILE = 4096
_PARITY_WORDS = 16
_POSTING_SCHEMA = "shard bigint, shingle bigint, holders array<struct<doc_id: bigint, n_shingles: bigint>>"
_ENTRY_SCHEMA = "shingle bigint, doc_id bigint, n_shingles bigint, reach bigint"
_SIZE_FILTER = "other_shingles <= reach AND n_shingles <= other_reach"


def build_prefix_index(
    texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return ``(shingle, doc_id, n_shingles, reach)`` for the shared shingles in the prefix of each ``(doc_id, text)``.

    ``reach`` is the maximum size of a matching set, assuming this is the rarest shingle the two share. IDs must be
    unique. Documents are batched into small shards, so a shingle common to all of them produces one row per shard.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_indices = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_SHARD
            )
            _, starts, lengths = np.unique(
                shard_indices, return_index=True, return_counts=True
            )
            yield from (
                _build_postings(batch.slice(start, length), similarity)
                for start, length in zip(starts, lengths)
            )

    def extract_prefixes(shard: pa.Table) -> pa.Table:
        return _prefix_entries(shard, similarity.percent)

    postings = scratch.materialize(
        texts.select("doc_id", "text").mapInArrow(emit_postings, _POSTING_SCHEMA)
    )
    frequencies = postings.groupBy("shingle").agg(
        F.sum(size("holders")).alias("frequency")
    )
    shared_shingles = scratch.materialize(frequencies.filter("frequency > 1"))
    shared_postings = skew_join(
        bloom_prefilter(postings, shared_shingles, "shingle"),
        shared_shingles,
        ["shingle"],
    )
    return scratch.materialize(
        shared_postings.groupBy("shard").applyInArrow(extract_prefixes, _ENTRY_SCHEMA)
    )


def _build_postings(shard: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    shingle_sets = [similarity.hashes(text.as_py()) for text in shard["text"]]
    ids = shard["doc_id"].to_numpy()
    sizes = np.array(list(map(len, shingle_sets)))
    all_shingles = np.concatenate(shingle_sets).view(np.int64)
    order = all_shingles.argsort()
    shingles, starts = np.unique(all_shingles[order], return_index=True)
    doc_indices = np.arange(len(shingle_sets)).repeat(sizes)[order]
    postings = pa.StructArray.from_arrays(
        [ids[doc_indices], sizes[doc_indices]], ["doc_id", "n_shingles"]
    )
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(all_shingles)).astype(np.int32), postings
    )
    return pa.record_batch(
        {
            "shard": np.full(len(shingles), ids[0]),
            "shingle": shingles,
            "holders": posting_lists,
        }
    )


def _prefix_entries(shard: pa.Table, threshold_percent: int) -> pa.Table:
    posting_lists = shard["holders"].combine_chunks()
    row_indices = posting_lists.value_parent_indices().to_numpy()
    ids, sizes = (field.to_numpy() for field in posting_lists.flatten().flatten())
    shingles = shard["shingle"].to_numpy()[row_indices]
    frequencies = shard["frequency"].to_numpy()[row_indices]
    order = np.lexsort((shingles, frequencies, ids))
    ids = ids[order]
    sizes = sizes[order]
    shingles = shingles[order]
    max_overlap = np.searchsorted(ids, ids, side="right") - np.arange(len(ids))
    max_match_size = (
        100 + threshold_percent
    ) * max_overlap // threshold_percent - sizes
    entries = pa.table(
        {
            "shingle": shingles,
            "doc_id": ids,
            "n_shingles": sizes,
            "reach": max_match_size,
        }
    )
    return entries.filter(100 * max_overlap >= threshold_percent * sizes)


def leader_pairs(index: DataFrame) -> DataFrame:
    """Pair each index entry with the leader of its posting list, subject to the size filter.

    The leader is the entry with the largest ``reach - n_shingles``, which can match the widest range of documents.
    """
    rank = struct(col("reach") - col("n_shingles"), "doc_id", "n_shingles", "reach")
    leaders = index.groupBy("shingle").agg(F.max(rank).alias("leader"))
    leaders = leaders.selectExpr(
        "shingle",
        "leader.doc_id AS other_id",
        "leader.n_shingles AS other_shingles",
        "leader.reach AS other_reach",
    )
    return _distinct_pairs(skew_join(index, leaders, ["shingle"]).filter(_SIZE_FILTER))


def pairs_across_groups(
    texts: DataFrame,
    index: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    scratch: Scratch,
) -> DataFrame:
    """Return all candidate pairs of indexed texts not yet connected by the ``(doc_id, component)`` assignments."""
    members = _parity_bitmaps(texts, similarity).join(components, "doc_id", "left")
    members = scratch.materialize(
        members.withColumn("component", coalesce("component", "doc_id"))
    )
    component_counts = (
        index.join(members, "doc_id").groupBy("shingle", "component").count()
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.sum("count") / _ENTRIES_PER_TILE).alias("tiles"),
        count("*").alias("groups"),
    )
    index = scratch.materialize(
        skew_join(index, shingle_stats.filter("groups > 1"), ["shingle"]).join(
            members, "doc_id"
        )
    )

    # Join each document outside its posting list's largest component to the list's buckets first, and then only to
    # the members of buckets that pass the size filter. Buckets hold sets of equal size and are salted by tile so that
    # no task gets a long posting list.
    other_entries = index.selectExpr(
        "shingle",
        "n_shingles AS other_shingles",
        "pmod(xxhash64(doc_id), tiles) AS tile",
        "doc_id AS other_id",
        *(f"{name} AS other_{name}" for name in ("reach", "component", "parities")),
    )
    bucket_keys = ["shingle", "other_shingles", "tile"]
    buckets = other_entries.groupBy(bucket_keys).agg(
        F.max("other_reach").alias("other_reach")
    )
    candidate_buckets = skew_join(
        index.filter("component != largest"), buckets, ["shingle"]
    ).filter(_SIZE_FILTER)
    distance = hamming_distance("parities", "other_parities", _PARITY_WORDS)
    total_size = expr("n_shingles + other_shingles")
    return _distinct_pairs(
        skew_join(candidate_buckets.drop("other_reach"), other_entries, bucket_keys)
        .filter(f"{_SIZE_FILTER} AND component != other_component")
        .filter(
            distance * (100 + similarity.percent)
            <= total_size * (100 - similarity.percent)
        )
    )


def _parity_bitmaps(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute a parity bitmap per document, where each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = (
                similarity.hashes(text.as_py()).view(np.int64) % (64 * _PARITY_WORDS)
                for text in batch["text"]
            )
            bitmaps = (
                np.bincount(doc_positions, minlength=64 * _PARITY_WORDS) % 2
                for doc_positions in positions
            )
            parities = pa.array(
                [np.packbits(bitmap).view(np.int64) for bitmap in bitmaps],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "parities": parities})

    return texts.select("doc_id", "text").mapInArrow(
        compute_bitmaps, "doc_id bigint, parities array<bigint>"
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ordered_ids = (
        "greatest(doc_id, other_id) AS doc_id",
        "least(doc_id, other_id) AS other_id",
    )
    return pairs.filter("doc_id != other_id").selectExpr(*ordered_ids).distinct()
