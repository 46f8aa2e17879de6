"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from rollbook.llm.lsh_forest import LshForest
from rollbook.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from rollbook.llm.prefix_filter import (
    build_prefix_index,
    leader_pairs,
    pairs_across_groups,
)
from rollbook.llm.shingles import Similarity
from rollbook.scratch import Scratch
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df

FOUR_GRAM_SIMILARITY = Similarity(words=4)
COMPONENT_SCHEMA = "doc_id bigint, component bigint"


def shingle_set(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(texts: list[str], width: int = 4) -> set[tuple[int, int]]:
    shingle_sets = enumerate(shingle_set(text, width) for text in texts)
    return {
        (j, i)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    }


def brute_force(texts: list[str], width: int = 4) -> list[tuple]:
    components = list(range(len(texts)))
    for left_id, right_id in find_similar_pairs(texts, width):
        merged = {components[left_id], components[right_id]}
        components = (
            [min(merged) if label in merged else label for label in components]
            if len(merged) > 1
            else components
        )
    return [
        (i, len(shingle_set(text, width)), components[i], components[i] == i)
        for i, text in enumerate(texts)
    ]


def make_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate near-threshold clusters, a chain of successive edits, truncations and short boilerplate-heavy texts."""
    rng, texts = Random(seed), []
    for size in (2, 3, 5, 9, 20, 90):
        original = random_text(rng, 100)
        texts += [
            replace_random_words(rng, original, rng.randint(0 if size < 90 else 1, 4))
            for _ in range(size)
        ]
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], rng.randint(1, 3)))
    words = random_text(rng, 120).split()
    texts += [
        " ".join(words[rng.randint(0, 45) : rng.randint(75, 120)]) for _ in range(40)
    ]
    boilerplate = [random_text(rng, 25) for _ in range(4)]
    texts += [
        " ".join([*rng.sample(boilerplate, 2), random_text(rng, rng.randint(0, 12))])
        for _ in range(90)
    ]
    rng.shuffle(texts)
    return texts


def make_binary_docs(spark, texts: list[str]):
    docs = documents(spark, enumerate(texts))
    return docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "CAST(text AS binary) AS text"
    )


@pytest.mark.parametrize("seed, width", [(1, 4), (2, 5)])
def test_groups_match_brute_force(spark, seed, width):
    texts = make_near_duplicate_corpus(seed)
    assert_rows(
        near_duplicate_groups(documents(spark, enumerate(texts)), Similarity(width)),
        brute_force(texts, width),
    )


def test_lsh_forest_finds_all_similar_pairs_in_small_clusters(spark):
    rng, forest = Random(3), LshForest()
    texts = [
        replace_random_words(rng, text, edits)
        for text in (random_text(rng, 80) for _ in range(80))
        for edits in (0, 1, 2)
    ]
    with Scratch(spark) as scratch:
        pairs, overflow_docs = forest.candidates(
            forest.signatures(make_binary_docs(spark, texts), FOUR_GRAM_SIMILARITY),
            FOUR_GRAM_SIMILARITY,
            scratch,
        )
        assert (
            find_similar_pairs(texts) <= set(collect_rows(pairs))
            and pairs.count() <= len(texts)
            and overflow_docs.isEmpty()
        )


def test_prefix_filter_has_no_false_negatives(spark):
    texts = make_near_duplicate_corpus(4)
    with Scratch(spark) as scratch:
        docs = make_binary_docs(spark, texts).repartition(5)
        prefix_index = build_prefix_index(docs, FOUR_GRAM_SIMILARITY, scratch)
        pairs = set(
            collect_rows(
                pairs_across_groups(
                    docs,
                    prefix_index,
                    make_df(spark, COMPONENT_SCHEMA, []),
                    FOUR_GRAM_SIMILARITY,
                    scratch,
                )
            )
        )
    assert find_similar_pairs(texts) <= pairs and len(pairs) < 1.5 * len(
        find_similar_pairs(texts)
    )


def test_large_cluster_needs_few_comparisons_per_document(spark):
    rng, forest = Random(5), LshForest()
    original = random_text(rng, 150)
    docs = make_binary_docs(
        spark,
        [original]
        + [replace_random_words(rng, original, rng.randint(1, 9)) for _ in range(1500)],
    )
    with Scratch(spark) as scratch:
        pairs, _ = forest.candidates(
            forest.signatures(docs, FOUR_GRAM_SIMILARITY), FOUR_GRAM_SIMILARITY, scratch
        )
        prefix_index = build_prefix_index(docs, FOUR_GRAM_SIMILARITY, scratch)
        cluster = FOUR_GRAM_SIMILARITY.confirmed(
            leader_pairs(prefix_index).filter("other_id = 0"), docs
        ).toDF("doc_id", "component")
        cross_group_pairs = pairs_across_groups(
            docs, prefix_index, cluster, FOUR_GRAM_SIMILARITY, scratch
        )
        assert (
            pairs.count()
            + leader_pairs(prefix_index).count()
            + cross_group_pairs.count()
            < 3000
        )


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(Random(6), 103).split()
    texts = [" ".join(words), " ".join(words[:83]), " ".join(words[21:])]
    groups = near_duplicate_groups(
        documents(spark, enumerate(texts)), FOUR_GRAM_SIMILARITY
    )
    assert_rows(groups, [(100, 0), (80, 0), (79, 2)], "n_shingles", "component_id")


def test_handles_edge_case_rows(spark):
    long_text = random_text(Random(7), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (4, "A\tb"),
        (5, "a b"),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
    ]
    rows += [
        (9, long_text),
        (9, long_text),
        (10, f"{long_text} end"),
        (11, "one text"),
        (11, "another text"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows(
        deduplicated, [(doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 8, 9, 11)], "doc_id"
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert near_duplicate_groups(documents(spark, [])).count() == 0
