"""Corpus-specific configuration for the generic operators: URL rules, target weights and training data selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from rollbook.llm.mixing import fit_domain_model, mixing_plan
from rollbook.llm.quality import RuleEnsemble, fit_rule_ensemble
from rollbook.llm.url_filter import ALLOW, BLOCK, UrlRule

# Each language's target share of the tokens in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Hosts with one of these words in their name seed the distrust scores.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
)


def held_out() -> Column:
    """Return a predicate for the deterministic third of documents held out to evaluate the quality model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    return fit_rule_ensemble(
        docs, labels.filter(~held_out()).selectExpr("doc_id", "quality AS label")
    )


def build_language_plan(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a mixing plan with languages as the domains.

    ``lang`` is trusted only for labelled documents. They train a model that predicts every document's language from
    its text.
    """
    language_labels = docs.selectExpr("doc_id", "lang AS label").join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )
    return mixing_plan(docs, fit_domain_model(docs, language_labels), LANGUAGE_WEIGHTS)
