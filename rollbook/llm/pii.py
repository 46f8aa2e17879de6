"""Detect and redact personally identifiable information (PII).

High-recall regexes generate overlapping candidate spans. Boosted trees score each candidate on its format and context,
and a per-kind threshold, calibrated on held-out examples, selects the spans to redact. Validated spans, such as a card
number with a correct check digit, are always selected. Detection is a single column expression, so it needs no shuffle
or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    exists,
    explode,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.boosting import (
    Tree,
    fit_boosted_trees,
    probability_column,
    tree_column,
)
from rollbook.llm.columns import bind, cumulative_scan, text_or_empty, with_derived
from rollbook.llm.pii_candidates import KINDS, candidates, with_text_slicer
from rollbook.scratch import Scratch


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with per-kind score thresholds. For a kind with no threshold, only validated spans are selected."""

    trees: Sequence[Tree]
    thresholds: Mapping[str, float]

    def score(self, features: Column) -> Column:
        return probability_column([tree_column(tree, features) for tree in self.trees])

    def selects(self, span: Column) -> Column:
        threshold_map = create_map(
            *(
                lit(item)
                for kind in KINDS
                for item in (kind, self.thresholds.get(kind, inf))
            )
        )
        return span["sure"] | (
            bind(span["features"], self.score) >= threshold_map[span["kind"]]
        )


def fit_span_model(
    examples: DataFrame,
    min_precision: float = 0.99,
    max_rows: int = 20_000,
    num_trees: int = 20,
    max_depth: int = 5,
) -> SpanModel:
    """Train a span classifier on ``(text, spans)`` rows, where ``spans`` lists the PII as ``(kind, start, end)``.

    The trees are trained on at most ``max_rows`` candidates. Candidates from about a quarter of the texts are held out,
    and each kind gets the lowest threshold, from 0.5 up, that achieves ``min_precision`` on them. A candidate strictly
    contained in a labelled span is neither a positive nor a negative example, so it is excluded.
    """
    span = col("span")
    enclosing_spans = F.filter(
        "spans",
        lambda gold: (gold["start"] <= span["start"]) & (span["end"] <= gold["end"]),
    )
    is_positive = exists(enclosing_spans, lambda gold: gold["kind"] == span["kind"])
    is_partial = exists(
        enclosing_spans,
        lambda gold: gold["end"] - gold["start"] > span["end"] - span["start"],
    )
    with Scratch(examples.sparkSession) as scratch:
        texts = scratch.materialize(
            examples.selectExpr("nvl(text, '') AS text", "nvl(spans, array()) AS spans")
        )
        labelled = scratch.materialize(
            texts.select(
                "spans",
                xxhash64("text").alias("luck"),
                explode(candidates(col("text"))).alias("span"),
            )
            .filter(~span["sure"] & ~is_partial)
            .select("luck", "span.kind", "span.features", is_positive.alias("right"))
        )
        rows = (
            labelled.filter("pmod(luck, 4) != 0")
            .orderBy("luck", "features", "right")
            .take(max_rows)
        )
        if not rows:
            return SpanModel((), {})
        features = np.array([row["features"] for row in rows])
        labels = np.array([row["right"] for row in rows], float)
        model = SpanModel(
            fit_boosted_trees(features, labels, num_trees, max_depth, rate=0.6), {}
        )

        score_bin = (floor(bind(col("features"), model.score) * 100) / 100).alias(
            "level"
        )
        held_out = labelled.filter("pmod(luck, 4) = 0").select(
            "kind", "right", score_bin
        )
        bin_counts = (
            held_out.groupBy("kind", "level")
            .agg(count_if("right"), count("*"))
            .collect()
        )
    return SpanModel(model.trees, _select_thresholds(bin_counts, min_precision))


def _select_thresholds(
    bin_counts: Sequence[tuple[str, float, int, int]], min_precision: float
) -> dict[str, float]:
    """Select each kind's lowest threshold meeting ``min_precision``, given ``(kind, score, positives, total)`` bins."""
    thresholds = {}
    for kind in {kind for kind, *_ in bin_counts}:
        for threshold in (percent / 100 for percent in range(99, 49, -1)):
            counts = [
                (tp, total)
                for bin_kind, score, tp, total in bin_counts
                if bin_kind == kind and score >= threshold
            ]
            if counts and sum(tp for tp, _ in counts) >= min_precision * sum(
                total for _, total in counts
            ):
                thresholds[kind] = threshold
    return thresholds


def _with_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the spans sorted by start (longest first on ties) and the maximum end offset before each."""
    sortable = transform(
        spans,
        lambda span: struct(
            span["start"], -span["end"], ~span["sure"], span.alias("span")
        ),
    )
    return bind(
        sort_array(sortable)["span"],
        lambda ordered: bind(
            cumulative_scan(ordered["end"], greatest),
            lambda max_ends: func(ordered, max_ends),
        ),
    )


def personal_data_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans as an array of ``(kind, start, end, sure)``, sorted by start.

    An unvalidated span (``sure`` is false) is kept only if it ends after all preceding spans.
    """
    selected = transform(
        F.filter(candidates(text), model.selects),
        lambda span: span.dropFields("features"),
    )
    return _with_sorted_spans(
        selected,
        lambda spans, max_ends: F.filter(
            spans, lambda span, i: span["sure"] | (span["end"] > max_ends[i])
        ),
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, output_column: str = "spans"
) -> DataFrame:
    """Add or replace a :func:`personal_data_spans` column. Rows are scanned independently; null text has no spans."""
    return with_derived(
        docs,
        personal_data_spans(text_or_empty(), model),
        lambda spans: {output_column: spans},
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<email>``. Overlapping spans share the first one's placeholder."""

    def redact_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def build_redacted_text(
            slice_text: Callable[[Column, Column], Column],
        ) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                segment = concat(
                    slice_text(max_ends[i], span["start"]),
                    lit("<"),
                    span["kind"],
                    lit(">"),
                )
                return when(span["start"] >= max_ends[i], segment)

            suffix = slice_text(element_at(max_ends, -1), length(text))
            return concat(
                array_join(transform(sorted_spans, build_segment), ""), suffix
            )

        return with_text_slicer(text, build_redacted_text)

    return when(size(spans) > 0, _with_sorted_spans(spans, redact_sorted)).otherwise(
        text
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in the ``text`` column. Other columns and null texts are unchanged."""
    spans = personal_data_spans(text_or_empty(), model)
    return with_derived(
        docs,
        spans,
        lambda detected_spans: {"text": redact_spans(col("text"), detected_spans)},
    )
