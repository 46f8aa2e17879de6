"""Tests for the rule ensemble's accuracy on held-out documents. The low-quality text is synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from rollbook.llm.quality import (
    STATISTICS,
    fit_rule_ensemble,
    filter_by_quality,
    score_quality,
    statistics,
)
from rollbook.llm.queries import quality_scores
from rollbook.llm.recipe import held_out, fit_quality_model
from rollbook.llm.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df

LABEL_SCHEMA = "doc_id bigint, label int"
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(sorted(text.split()[:5] * 9)),
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = Random(1), []
    for doc_id in range(900):
        text = random_text(rng, rng.randint(20, 80))
        is_high_quality = rng.random() < 0.7
        rows.append(
            (
                doc_id,
                text if is_high_quality else rng.choice(TEXT_CORRUPTIONS)(text),
                int(is_high_quality),
            )
        )
    return make_df(spark, "doc_id bigint, text string, quality int", rows)


@pytest.fixture(scope="module")
def model(labelled):
    """Train on the first 600 documents, with one label in forty flipped."""
    noisy_labels = labelled.filter("doc_id < 600").selectExpr(
        "doc_id", "IF(doc_id % 40 = 0, 1 - quality, quality) AS label"
    )
    return fit_rule_ensemble(labelled, noisy_labels, penalty=5e-3)


def test_sparse_model_filters_unseen_low_quality_documents(labelled, model):
    test_df = labelled.filter("doc_id >= 600")
    assert_rows(filter_by_quality(test_df, model), test_df.filter("quality = 1"))
    assert 0 < len(model.weights) < 25 and " and " in str(model)
    assert_native_plan(filter_by_quality(test_df, model))


def test_model_is_independent_of_held_out_labels_and_partitioning(labelled):
    flipped = labelled.withColumn(
        "quality", labelled["quality"].bitwiseXOR(held_out().cast("int"))
    )
    assert fit_quality_model(labelled.repartition(5), flipped) == fit_quality_model(
        labelled, labelled
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        collect_rows(
            scores.filter("held_out"), "avg(CAST(predicted = quality AS int))"
        )[0][0]
        > 0.97
    )


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(1, None), (99, 0)], 0.5), ([(1, 1), (1, 1), (2, 1)], 0.75)],
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    scored = score_quality(
        docs, fit_rule_ensemble(docs, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert_rows(scored, [(score,)] * 2, "round(score, 9)")


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "x"),
        (3, "x"),
        (4, "SPAM | " * 300_000),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "'old' AS score"
        ),
        model,
    )
    scores = collect_rows(scored, "doc_id", "score")
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 for score in scores_by_id.values()
    )
    assert (
        scores_by_id[1] == scores_by_id[2]
        and scores_by_id[None] == scores_by_id[3]
        and scores_by_id[4] < 0.5
    )
    assert_conflicting_columns_preserved(scored)
    assert filter_by_quality(
        documents(spark, []),
        fit_rule_ensemble(documents(spark, []), make_df(spark, LABEL_SCHEMA, [])),
    ).isEmpty()


def test_character_ratios_use_full_text_length(spark):
    text = "Élan, ab. Z9\t😀# é"
    [values] = spark.range(1).select(statistics(lit(text))).first()
    features = dict(zip(STATISTICS, values))
    assert [
        features[name] * len(text) for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([2, 1, 2])
