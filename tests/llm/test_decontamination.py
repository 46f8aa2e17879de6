"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

from rollbook.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df

ITEM_SCHEMA = "item_id bigint, text string"
SEEDS = SpacedSeeds()


def max_window_matches(doc_words: list[str], item_words: list[str]) -> int:
    width = min(SEEDS.window, len(item_words))
    padded = [None] * width + doc_words + [None] * width
    return max(
        sum(
            doc_word == item_word
            for doc_word, item_word in zip(
                padded[doc_start : doc_start + width],
                item_words[item_start : item_start + width],
            )
        )
        for item_start in range(len(item_words) - width + 1)
        for doc_start in range(len(doc_words) + width)
    )


def brute_force(texts: list[str], items: list[list[str]]) -> list[tuple[int, int, int]]:
    return [
        (doc_id, item_id, n_matches)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n_matches := max_window_matches(text.split(), item))
        >= (width := min(16, len(item))) - SEEDS.tolerance(width)
    ]


def test_mismatch_tolerance_by_window_length():
    assert [SEEDS.tolerance(length) for length in range(6, 17)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
    ]


def test_overlaps_match_brute_force(spark):
    rng = Random(1)
    items = [random_text(rng, length).split() for length in (5, 7, 10, 14, 16, 24)]
    texts = []
    for _ in range(200):
        passage = replace_random_words(
            rng, " ".join(rng.choice(items)[rng.randint(0, 1) :]), rng.randint(0, 4)
        )
        texts.append(
            f"{random_text(rng, rng.choice([0, 1, 12]))} {passage} {random_text(rng, rng.choice([0, 12]))}"
        )
    expected = brute_force(texts, items)
    assert 50 < len(expected) < 150

    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    for filter_words in (1, 2**22):
        overlaps_df = benchmark_overlaps(
            documents(spark, enumerate(texts)), benchmark_df, filter_words=filter_words
        )
        assert_rows(overlaps_df, expected)
    assert_native_plan(overlaps_df)


def test_extended_seeds_find_all_overlaps_when_items_share_a_phrase(spark):
    rng = Random(3)
    phrases = [random_text(rng, length) for length in (7, 11, 15)]
    contexts = [
        (random_text(rng, rng.randint(0, 4)), random_text(rng, rng.randint(0, 6)))
        for _ in range(24)
    ]
    items = [
        f"{prefix} {phrase} {suffix}".split()
        for phrase, (prefix, suffix) in zip(phrases * 8, contexts)
    ]
    texts = [
        replace_random_words(rng, " ".join(rng.choice(items)), rng.randint(0, 4))
        for _ in range(120)
    ]
    expected = brute_force(texts, items)
    counts = Counter(doc_id for doc_id, _, _ in expected)
    assert 30 < len(counts) < 110 and max(counts.values()) > 3

    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    assert_rows(
        benchmark_overlaps(docs_df, benchmark_df, SpacedSeeds(crowd=0)), expected
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df, SpacedSeeds(crowd=3))
    assert_rows(
        flagged_df,
        [(doc_id, counts[doc_id]) for doc_id in range(len(texts))],
        "doc_id",
        "n_items",
    )


def test_common_phrase_avoids_pairwise_verification(spark):
    rng = Random(4)
    phrase = random_text(rng, 14).split()
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (item_id, " ".join([*phrase, random_text(rng, 8)]))
            for item_id in range(1000)
        ],
    )
    texts = [
        " ".join(
            [*phrase[: 9 if doc_id % 2 else 14], random_text(rng, 8, ("zu", "zy"))]
        )
        for doc_id in range(4000)
    ]
    flagged_df = flag_contaminated(documents(spark, enumerate(texts)), benchmark_df)
    assert_rows(
        flagged_df,
        [(doc_id, 0 if doc_id % 2 else 1000) for doc_id in range(4000)],
        "doc_id",
        "n_items",
    )


def test_items_shorter_than_masks_are_matched_exactly(spark):
    rng = Random(5)
    items = [random_text(rng, length).split() for length in range(1, 9)]
    items += [items[5][:3], items[7][2:6], items[1]]
    texts = []
    for item in map(" ".join, items):
        texts += [
            item,
            f"{random_text(rng, 20)} {item}",
            f"{item} {random_text(rng, 20)}",
            replace_random_words(rng, item, 1),
        ]
    expected = brute_force(texts, items)
    assert {
        (4 * item_id, item_id, len(item)) for item_id, item in enumerate(items)
    } < set(expected)

    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    for seeds in (SEEDS, SpacedSeeds(crowd=0)):
        assert_rows(
            benchmark_overlaps(documents(spark, enumerate(texts)), benchmark_df, seeds),
            expected,
        )


def test_scripts_without_spaces_are_matched_by_character(spark):
    # These benchmark questions are synthetic.
    chinese = "小明有三个苹果，吃了一个以后还剩下几个苹果？"
    japanese = "ねこは何びき"
    thai = "แมวมีกี่ตัว"
    contaminated_texts = [
        f"请问{chinese}请回答",
        f"请问{chinese.replace('三', '五')}",
        f"さて{japanese}ですか",
        f"ถามว่า{thai}ครับ",
    ]
    clean_texts = ["小明今天没有去学校，他在家里看了一本书。", "いぬは何びき"]
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, list(enumerate([chinese, japanese, thai, "？"]))
    )
    clean_df = drop_contaminated(
        documents(spark, enumerate(contaminated_texts + clean_texts)), benchmark_df
    )
    assert_rows(clean_df, [(text,) for text in clean_texts], "text")


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    item = random_text(rng, 20)
    benchmark_df = with_conflicting_columns(
        make_df(
            spark, ITEM_SCHEMA, [(1, item), (1, item), (None, item), (2, None), (3, "")]
        )
    )
    reformatted_text = item.upper().replace(" ", ",\n ")
    long_text = f"{random_text(rng, 1000) * 300} {item}"
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, reformatted_text),
        (3, reformatted_text),
        (4, long_text),
        (5, random_text(rng, 50)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    flagged_df = flag_contaminated(
        docs_df.selectExpr("*", "'old' AS n_items"), benchmark_df
    )
    expected = [
        (doc_id, doc_id in (3, 4), 2 * (doc_id in (3, 4))) for doc_id, _ in rows
    ]
    assert_rows(flagged_df, expected, "doc_id", "contaminated", "n_items")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows(clean_df, [(1,), (2,), (None,), (5,)], "doc_id")
    assert_conflicting_columns_preserved(clean_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert flag_contaminated(docs_df.limit(0), benchmark_df).count() == 0
