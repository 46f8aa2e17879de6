"""Tests for domain mixing, evaluated against ground-truth labels held out from the classifier."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from rollbook.llm.mixing import (
    domain_posteriors,
    sample_mixture,
    fit_domain_model,
    fit_rates,
    mixing_plan,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df

DIALECTS = {
    "north": ("ka", "ko", "ki"),
    "south": ("lu", "la", "le"),
    "west": ("zy", "zo", "za"),
}
LABEL_SCHEMA = "doc_id bigint, label string"
POSTERIOR_SCHEMA = "doc_id bigint, n_tokens bigint, posterior array<double>"


def expected_shares(rates_df) -> list[float]:
    totals = collect_rows(
        rates_df, *(f"sum(rate * n_tokens * posterior[{k}])" for k in range(2))
    )[0]
    return [total / sum(totals) for total in totals]


def test_sampled_tokens_match_targets_with_imbalanced_domains(spark):
    rng = Random(1)
    targets = {"north": 0.2, "south": 0.3, "west": 0.5}
    true_domains = rng.choices(list(DIALECTS), [7, 2, 1], k=3000)
    rows = [
        (i, random_text(rng, rng.randint(20, 60), DIALECTS[domain]), domain)
        for i, domain in enumerate(true_domains)
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, truth string", rows)
    model = fit_domain_model(
        docs_df, docs_df.selectExpr("doc_id", "truth AS label"), most_rows=300
    )
    mixed_df = sample_mixture(docs_df, mixing_plan(docs_df, model, targets, size=0.5))

    token_counts = dict(
        collect_rows(mixed_df.groupBy("truth").agg(F.sum(size(split("text", " ")))))
    )
    token_budget = 0.5 * sum(len(text.split()) for _, text, _ in rows)
    assert {
        domain: count / token_budget for domain, count in token_counts.items()
    } == pytest.approx(targets, abs=0.03)
    assert mixed_df.filter("domain != truth").isEmpty()
    assert mixed_df.select("doc_id", "copy_no").distinct().count() == mixed_df.count()
    assert_native_plan(domain_posteriors(docs_df, model))


def test_true_mixture_matches_targets_with_overlapping_vocabularies(spark):
    rng = Random(3)
    targets = {"north": 0.4, "south": 0.6}
    syllables_by_domain = {
        "north": ("ka", "ka", "ka", "lu", "lu"),
        "south": ("ka", "ka", "lu", "lu", "lu"),
    }
    true_domains = rng.choices(list(syllables_by_domain), [3, 1], k=4000)
    rows = [
        (i, random_text(rng, 16, syllables_by_domain[domain]), domain)
        for i, domain in enumerate(true_domains)
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, label string", rows)
    plan_df = mixing_plan(
        docs_df, fit_domain_model(docs_df, docs_df, most_rows=2000), targets
    )
    domain_shares = dict(
        collect_rows(
            docs_df.join(plan_df, "doc_id")
            .groupBy("label")
            .agg(F.sum("rate") / len(rows))
        )
    )
    assert domain_shares == pytest.approx(targets, abs=0.03)


def test_rates_account_for_soft_membership_and_are_non_negative(spark):
    rng = Random(2)
    rows = [
        (i, rng.randint(1, 50), [probability := rng.uniform(0.2, 1), 1 - probability])
        for i in range(300)
    ]
    rates_df = fit_rates(make_df(spark, POSTERIOR_SCHEMA, rows), [0.38, 0.62])
    assert expected_shares(rates_df) == pytest.approx([0.38, 0.62], abs=0.003)
    assert collect_rows(rates_df, "min(rate)") == [(0.0,)]


def test_infeasible_targets_yield_closest_mixture(spark):
    rates_df = fit_rates(
        make_df(spark, POSTERIOR_SCHEMA, [(1, 10, [0.9, 0.1]), (2, 10, [0.3, 0.7])]),
        [0.0, 1.0],
    )
    assert expected_shares(rates_df) == pytest.approx([0.3, 0.7])
    with pytest.raises(ValueError):
        fit_rates(rates_df, [-1.0, 2.0])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "kaka"),
        (3, "kaka koko"),
        (3, "kaka koko"),
        (4, "kaki " * 300_000),
        (5, "new"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS rate"
    )
    for labels, domain in ([(1, "south"), (3, "north"), (4, None)], "north"), ([], ""):
        model = fit_domain_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
        mixed_df = sample_mixture(
            docs_df, mixing_plan(docs_df, model, {"north": 1.0, "unknown": 3.0})
        )
        assert_rows(
            mixed_df,
            [(doc_id, domain, 1.0, 1) for doc_id in (3, 3, 4, 5)],
            "doc_id",
            "domain",
            "rate",
            "copy_no",
        )
    assert_conflicting_columns_preserved(mixed_df)
    assert (
        sample_mixture(
            docs_df.limit(0), mixing_plan(docs_df.limit(0), model, {"": 1.0})
        ).count()
        == 0
    )
