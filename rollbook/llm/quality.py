"""An interpretable quality classifier: a small set of weighted rules over text statistics.

Based on RuleFit (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). Every path from the root of a
boosted tree is a candidate rule, and a lasso-penalised logistic regression selects a sparse subset. The statistics and
rules are column expressions, so scoring is a single scan with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from rollbook.llm.boosting import (
    Split,
    Tree,
    fit_boosted_trees,
    probability_column,
    sigmoid,
)
from rollbook.llm.columns import (
    bind,
    temp_column_name,
    text_or_empty,
    with_derived,
    words,
)
from rollbook.llm.joins import labelled_sample

# Matches most characters in prose. No character ratio counts them, so one cheap pass strips them before the Unicode
# character classes are matched.
_COMMON_CHARS_PATTERN = f"[{ascii_lowercase} .,]+"


class _ParsedText(NamedTuple):
    length: Column
    unusual: Column
    words: Column
    lines: Column


def _safe_ratio(count: Column, total: Column) -> Column:
    return count / greatest(total, lit(1))


def _character_ratio(text: _ParsedText, pattern: str) -> Column:
    return _safe_ratio(
        F.length(text.unusual) - F.length(regexp_replace(text.unusual, pattern, "")),
        text.length,
    )


def _duplicate_ratio(items: Column) -> Column:
    return _safe_ratio(size(items) - size(array_distinct(items)), size(items))


def _consecutive_duplicate_ratio(items: Column) -> Column:
    return _safe_ratio(
        size(F.filter(items, lambda item, i: item == get(items, i - 1))), size(items)
    )


STATISTICS = {
    "words": lambda text: size(text.words),
    "characters_per_word": lambda text: _safe_ratio(text.length, size(text.words)),
    "words_per_line": lambda text: _safe_ratio(size(text.words), size(text.lines)),
    "repeated_lines": lambda text: _duplicate_ratio(text.lines),
    "repeated_words": lambda text: _duplicate_ratio(text.words),
    "echoed_words": lambda text: _consecutive_duplicate_ratio(text.words),
    "capitals": lambda text: _character_ratio(text, r"\p{Lu}+"),
    "digits": lambda text: _character_ratio(text, r"[0-9]+"),
    "symbols": lambda text: _character_ratio(text, r"[^\p{L}\s.,\p{N}\p{M}]+"),
}


def statistics(text: Column) -> Column:
    """Compute :data:`STATISTICS` over the whole text and return them as a feature array."""
    fields = _ParsedText(
        F.length(text),
        regexp_replace(text, _COMMON_CHARS_PATTERN, ""),
        words(text),
        words(text, "\n"),
    )
    parsed_struct = struct(
        *(field.alias(name) for name, field in fields._asdict().items())
    )

    def compute_statistics(bound_struct: Column) -> Column:
        parsed = _ParsedText(*(bound_struct[name] for name in _ParsedText._fields))
        return array(
            *(statistic(parsed).cast("double") for statistic in STATISTICS.values())
        )

    return bind(parsed_struct, compute_statistics)


class Condition(NamedTuple):
    statistic: int
    above: bool
    threshold: float

    def holds(self, features: Column | np.ndarray) -> Column | np.ndarray:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{list(STATISTICS)[self.statistic]} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features: Column | np.ndarray) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, features: Column) -> Column:
        """Return the probability of good quality, given the :func:`statistics` of a text."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return probability_column([lit(self.intercept), *terms])

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train on at most ``max_rows`` documents that have a ``(doc_id, label)`` row, where 1 is good and 0 is bad.

    Null labels are ignored and rows are deduplicated. If there is only one class, the model predicts the smoothed
    positive rate for every text; with no labels, it predicts 0.5. A higher ``penalty`` selects fewer rules.
    """
    sample = labelled_sample(docs, labels, max_rows)
    featurized = sample.select(
        "doc_id", "label", statistics(text_or_empty()).alias("values")
    ).distinct()
    rows = featurized.orderBy(featurized.columns).take(max_rows)
    targets = np.array([row["label"] == 1 for row in rows], dtype=float)
    if targets.all() or not targets.any():
        return RuleEnsemble(
            float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))), {}
        )

    features = np.array([row["values"] for row in rows])
    # The trees only generate candidate rules. A low learning rate keeps them from overfitting label noise.
    trees = fit_boosted_trees(
        features, targets, num_trees, max_depth, rate=0.02, feature_share=0.7
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        (rule for tree in trees for rule in _extract_rules(tree)), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features.T)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.column_stack(
        [
            np.ones(len(targets), dtype=bool),
            *(_evaluate_rule(rule, features.T) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(
        design.astype(np.float32), targets, penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _extract_rules(tree: Tree, parent_rule: Rule = ()) -> Iterator[Rule]:
    if isinstance(tree, Split):
        for above, branch in ((False, tree.low), (True, tree.high)):
            inherited = (
                cond
                for cond in parent_rule
                if (cond.statistic, cond.above) != (tree.feature, above)
            )
            rule = (*inherited, Condition(tree.feature, above, tree.threshold))
            yield rule
            yield from _extract_rules(branch, rule)


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 20
) -> np.ndarray:
    """Fit an L1-penalised logistic regression using proximal Newton steps, each solved by coordinate descent.

    The first column of the design matrix is the intercept (all ones) and is not penalised.
    """
    weights = np.zeros(design.shape[1])
    for _ in range(max_iter):
        probs = sigmoid(design @ weights.astype(design.dtype))
        gradient = (design.T @ (probs - labels).astype(design.dtype)).astype(
            float
        ) / len(labels)
        hessian = ((design.T * np.maximum(probs * (1 - probs), 1e-4)) @ design).astype(
            float
        ) / len(labels)
        previous_weights = weights.copy()
        for j in np.tile(np.arange(len(weights)), 30):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - penalty * (j > 0), 0) / hessian[j, j]
            )
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < 0.01:
            break
    return weights


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_column: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability of good quality. Null text is scored as an empty string."""
    return with_derived(
        docs,
        statistics(text_or_empty()),
        lambda features: {output_column: model.score(features)},
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_column = temp_column_name(docs) + "_score"
    return (
        score_quality(docs, model, score_column)
        .filter(col(score_column) >= min_score)
        .drop(score_column)
    )
