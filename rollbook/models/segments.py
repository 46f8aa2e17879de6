"""K-means segmentation of attendance patterns, such as steady, declining or absent."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.analytics.sessions import (
    DAY_COUNT_EXPR,
    filter_bitmaps_by_sessions,
    attendance_bitmaps,
    distinct_enrollments,
    held_sessions,
)
from rollbook.models.linear import feature_vector
from rollbook.operators.joins import skew_join
from rollbook.schemas import STUDENT_SCHEDULE_KEY, School
from rollbook.scratch import materialize
from rollbook.session import map_concurrently

HALVES = ("early", "late")
RATES = ["early_rate", "late_rate"]


def compute_half_term_rates(school: School) -> DataFrame:
    """Compute each enrolled student's attendance rate for the first and second half of a schedule's held sessions."""
    session_number_expr = (
        "row_number() OVER (PARTITION BY schedule_id ORDER BY attend_dt)"
    )
    half_expr = f"IF(2 * {session_number_expr} <= count(*) OVER (PARTITION BY schedule_id), 'early', 'late') AS half"
    sessions = held_sessions(school).selectExpr("*", half_expr)
    session_counts = sessions.groupBy("schedule_id").agg(
        *(expr(f"count_if(half = '{h}') AS held_{h}") for h in HALVES)
    )
    attendance_counts = (
        filter_bitmaps_by_sessions(
            attendance_bitmaps(school.attendance), sessions, ["half"]
        )
        .groupBy(STUDENT_SCHEDULE_KEY)
        .agg(
            *(
                expr(f"sum(IF(half = '{h}', {DAY_COUNT_EXPR}, 0)) AS came_{h}")
                for h in HALVES
            )
        )
    )
    enrollments = distinct_enrollments(school.enrollment).join(
        attendance_counts, STUDENT_SCHEDULE_KEY, "left"
    )
    return skew_join(
        enrollments, session_counts.filter("held_early > 0"), ["schedule_id"]
    ).selectExpr(
        *STUDENT_SCHEDULE_KEY,
        *(f"coalesce(came_{h}, 0) / held_{h} AS {h}_rate" for h in HALVES),
    )


def fit_centroids(
    rates: DataFrame, num_segments: int, restarts: int
) -> list[tuple[float, float]]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending attendance.

    Rates are fractions of a few sessions, so many points repeat. Training uses distinct points weighted by count.
    """
    weighted_points = materialize(rates.groupBy(RATES).count())
    if weighted_points.isEmpty():
        return [(0.0, 0.0)]
    training_df = weighted_points.select(feature_vector(RATES), "count")

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="count", tol=1e-3).fit(
            training_df
        )

    best_model = min(
        map_concurrently(rates.sparkSession, fit_kmeans, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        ((float(early), float(late)) for early, late in best_model.clusterCenters()),
        key=sum,
    )


def assign_attendance_segments(
    school: School, num_segments: int = 4, restarts: int = 6
) -> DataFrame:
    """Return each enrollment's two rates and the ``segment`` of its nearest centroid; 0 has the lowest attendance."""
    rates = materialize(compute_half_term_rates(school))
    distance_exprs = ", ".join(
        f"struct(pow(early_rate - {early!r}D, 2) + pow(late_rate - {late!r}D, 2) AS distance, {segment_id} AS segment)"
        for segment_id, (early, late) in enumerate(
            fit_centroids(rates, num_segments, restarts)
        )
    )
    return rates.selectExpr(
        "*", f"array_min(array({distance_exprs})).segment AS segment"
    )
