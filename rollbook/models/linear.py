"""Shared utilities for the dropout and headcount regression models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Scoring uses a column expression, which needs no ML vectors and is easy to store."""

    intercept: float
    weights: Mapping[str, float]

    def column(self) -> Column:
        terms = (
            f"{float(weight)!r}D * {feature}"
            for feature, weight in self.weights.items()
        )
        return expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    ).alias("features")
