"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains, so a document of ``n`` tokens
sampled at rate ``r`` adds ``r * n * posterior`` to their expected token counts. Projected gradient descent finds
nonnegative rates that minimize the squared error between these counts and the targets. Each step runs one aggregation
and collects only one value per domain to the driver. Tokens are whitespace-delimited words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    when,
    xxhash64,
)

from rollbook.llm.columns import text_or_empty
from rollbook.llm.joins import labelled_sample, join_findings
from rollbook.scratch import Scratch, materialize

_SMOOTHING = 0.1
_STEPS_PER_PLAN = 8
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-12, 9)]
_LOSS_TOLERANCE = 1e-3


@dataclass(frozen=True)
class DomainModel:
    """Multinomial naive Bayes over hashed tokens. ``weights`` holds at most one row of log-likelihoods per bucket.

    Naive Bayes is overconfident, so the log-likelihood of ``n`` tokens is scaled by ``sharpness / sqrt(n)``.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame
    buckets: int
    sharpness: float = 1.0


def _explode_tokens(docs: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Return one row per token with its hash bucket. Empty tokens get a null bucket so blank texts are not dropped."""
    tokens = docs.select(*keys, explode(split(text_or_empty(), r"\s+")).alias("token"))
    bucket = when(col("token") != "", pmod(xxhash64("token"), lit(buckets)))
    return tokens.select(*keys, bucket.alias("bucket"))


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, buckets: int = 2**16
) -> DomainModel:
    """Train a domain classifier on at most ``most_rows`` documents that have a ``(doc_id, label)`` row.

    Null labels and texts without tokens are ignored. If no training data remains, the model has one domain, ``""``.
    Expected token counts are only as accurate as the posteriors, so these are calibrated on a 25% holdout of the
    sample, using a model trained on the rest.
    """
    sample = labelled_sample(
        docs, labels.withColumn("label", col("label").cast("string")), most_rows
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.materialize(
            sample.withColumn("held_out", pmod(xxhash64("text"), lit(4)) == 0)
        )
        tokens = _explode_tokens(sample, ["label", "held_out"], buckets).dropna()
        counts = materialize(tokens.groupBy(tokens.columns).count())
        sharpness = _calibrate_sharpness(
            sample.filter("held_out"),
            _fit_naive_bayes(counts.filter("NOT held_out"), buckets),
        )
    return replace(_fit_naive_bayes(counts, buckets), sharpness=sharpness)


def _fit_naive_bayes(counts: DataFrame, buckets: int) -> DomainModel:
    totals = dict(sorted(counts.groupBy("label").sum("count").collect())) or {"": 1}
    n_tokens = sum(totals.values())

    # Smooth towards each token's overall frequency so that rare tokens do not bias predictions towards small domains.
    def log_likelihood(domain: str) -> Column:
        count_in_domain = F.sum(when(col("label") == domain, col("count")).otherwise(0))
        return F.log(
            (1 - _SMOOTHING) * count_in_domain / totals[domain]
            + _SMOOTHING * F.sum("count") / n_tokens
        )

    weights = counts.groupBy("bucket").agg(
        array(*map(log_likelihood, totals)).alias("log_likelihoods")
    )
    return DomainModel(
        list(totals),
        [log(count / n_tokens) for count in totals.values()],
        weights,
        buckets,
    )


def _calibrate_sharpness(held_out: DataFrame, model: DomainModel) -> float:
    """Return the lowest sharpness with near-minimal log loss on ``held_out``, or 1 if it has no usable documents."""
    log_likelihoods = _sum_log_likelihoods(
        held_out.filter(col("label").isin(*model.domains)), ["doc_id", "label"], model
    )
    predictions = _with_posterior(
        log_likelihoods.withColumn("sharpness", explode(lit(_SHARPNESS_GRID))), model
    )
    label_index = array_position(lit(list(model.domains)), col("label")).cast("int")
    loss = -F.log(greatest(element_at("posterior", label_index), lit(1e-6)))
    losses = dict(predictions.groupBy("sharpness").agg(avg(loss)).collect())
    loss_threshold = min(losses.values(), default=0.0) + _LOSS_TOLERANCE
    return min(
        (
            sharpness
            for sharpness, mean_loss in losses.items()
            if mean_loss <= loss_threshold
        ),
        default=1.0,
    )


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, posterior)`` for each non-null id. Rows with the same id count as one document."""
    log_likelihoods = _sum_log_likelihoods(
        docs.filter("doc_id IS NOT NULL"), ["doc_id"], model
    )
    posteriors = _with_posterior(
        log_likelihoods.withColumn("sharpness", lit(model.sharpness)), model
    )
    return posteriors.select("doc_id", "n_tokens", "posterior")


def _sum_log_likelihoods(
    docs: DataFrame, keys: Sequence[str], model: DomainModel
) -> DataFrame:
    sums = (
        F.sum(coalesce(col("log_likelihoods")[k], lit(0.0)))
        for k in range(len(model.domains))
    )
    return (
        _explode_tokens(docs, keys, model.buckets)
        .join(broadcast(model.weights), "bucket", "left")
        .groupBy(*keys)
        .agg(F.count("bucket").alias("n_tokens"), array(*sums).alias("evidence"))
    )


def _with_posterior(df: DataFrame, model: DomainModel) -> DataFrame:
    domains = range(len(model.domains))
    scale = col("sharpness") / sqrt(greatest("n_tokens", lit(1)))
    return (
        df.withColumn(
            "logits",
            array(*(model.log_priors[k] + col("evidence")[k] * scale for k in domains)),
        )
        .withColumn(
            "odds",
            array(*(exp(col("logits")[k] - array_max("logits")) for k in domains)),
        )
        .withColumn("all_odds", sum(col("odds")[k] for k in domains))
        .withColumn(
            "posterior", array(*(col("odds")[k] / col("all_odds") for k in domains))
        )
    )


def fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    size: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add a per-document sampling ``rate`` that targets ``size`` times the input tokens, split by ``weights``.

    ``weights`` has one entry per element of the posterior. If the targets are infeasible, the closest mix is returned;
    if all weights are zero, the current mix is preserved. Each domain's squared error and each document's gradient are
    normalized by their respective token counts, which makes a step size of 1 safe. Iteration stops once a step would
    change, or has changed, no domain's token count by more than ``tolerance`` times the overall target.
    """
    if size < 0 or min(weights) < 0:
        raise ValueError("the size and the weights must not be negative")
    domain_probs = [col("posterior")[k] for k in range(len(weights))]

    def sum_expected_tokens(df: DataFrame) -> list[float]:
        totals = df.agg(
            *(F.sum(col("rate") * col("n_tokens") * prob) for prob in domain_probs)
        ).first()
        return [total or 0.0 for total in totals]

    rates = materialize(posteriors).withColumn("rate", lit(1.0))
    input_totals = sum_expected_tokens(rates)
    rates, totals = rates.withColumn("rate", lit(float(size))), [
        size * tokens for tokens in input_totals
    ]
    targets = (
        [sum(totals) * weight / sum(weights) for weight in weights]
        if any(weights)
        else totals
    )

    def within_tolerance(left: Sequence[float], right: Sequence[float]) -> bool:
        return all(abs(a - b) <= tolerance * sum(targets) for a, b in zip(left, right))

    previous_totals = targets
    for step in range(1, max_steps + 1):
        if within_tolerance(totals, targets) or within_tolerance(
            totals, previous_totals
        ):
            break
        errors = [
            (total - target) / max(tokens, 1.0)
            for total, target, tokens in zip(totals, targets, input_totals)
        ]
        gradient = sum(error * prob for error, prob in zip(errors, domain_probs))
        rates = rates.withColumn("rate", greatest(col("rate") - gradient, lit(0.0)))
        if step % _STEPS_PER_PLAN == 0:
            rates = materialize(rates)
        previous_totals, totals = totals, sum_expected_tokens(rates)
    return rates


def mixing_plan(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    size: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, domain, posterior, rate, copies)`` for each row of :func:`domain_posteriors`.

    ``domain`` is the most probable domain, with ties going to the first. ``copies`` is the rate, stochastically rounded
    using a hash of the id so that task retries are deterministic. Domains without a target get weight 0, and target
    weights for domains unknown to the model are redistributed among the rest. Documents without tokens get rate 0.
    """
    rates = fit_rates(
        domain_posteriors(docs, model),
        [targets.get(domain, 0.0) for domain in model.domains],
        size,
    )
    predicted_index = array_position("posterior", array_max("posterior")).cast("int")
    uniform_draw = shiftrightunsigned(
        xxhash64(lit("mixing"), lit(seed), "doc_id"), 11
    ) / float(2**53)
    return rates.withColumn("rate", expr("IF(n_tokens > 0, rate, 0)")).select(
        "doc_id",
        "n_tokens",
        element_at(lit(list(model.domains)), predicted_index).alias("domain"),
        "posterior",
        "rate",
        floor(col("rate") + uniform_draw).alias("copies"),
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to ``plan``, adding or replacing ``domain``, ``rate`` and a 1-based ``copy_no``.

    Rows missing from the plan, such as those with a null id, are dropped.
    """
    joined = join_findings(
        docs,
        plan.select("doc_id", "domain", "rate", "copies"),
        lambda row: {
            "domain": row["domain"],
            "rate": row["rate"],
            "copy_no": row["copies"],
        },
    )
    return joined.filter("copy_no > 0").withColumn(
        "copy_no", explode(sequence(lit(1), "copy_no"))
    )
