"""Predict which enrolled students will drop out, based on the first four weeks of a schedule."""

from __future__ import annotations

from collections import Counter
from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr

from rollbook.analytics.sessions import (
    DAY_COUNT_EXPR,
    filter_bitmaps_by_sessions,
    attendance_bitmaps,
    distinct_enrollments,
    held_sessions,
)
from rollbook.models.linear import LinearModel, feature_vector
from rollbook.operators.joins import skew_join
from rollbook.schemas import STUDENT_SCHEDULE_KEY, School
from rollbook.scratch import materialize

EARLY_WEEKS = range(4)
FINAL_DAYS = 28
FEATURES = [*(f"rate_{week}" for week in EARLY_WEEKS), "never_came", "nothing_held"]

_FINAL_PHASE = -1


def build_dropout_features(school: School) -> DataFrame:
    """Return one row per enrolled student and schedule, with the ``dropped`` label and early-week features only.

    A student has dropped out if they have no attendance in a schedule's last 28 days. Schedules so short that those
    days overlap the early weeks are excluded. ``rate_N`` is the attendance rate for the sessions held in week N.
    """
    early_days = 7 * len(EARLY_WEEKS)
    schedule = school.schedule.filter(
        f"datediff(end_dt, start_dt) >= {early_days + FINAL_DAYS - 1}"
    )
    phase = f"""CASE
        WHEN datediff(attend_dt, start_dt) < {early_days} THEN datediff(attend_dt, start_dt) DIV 7
        WHEN datediff(end_dt, attend_dt) < {FINAL_DAYS} THEN {_FINAL_PHASE} END AS phase"""
    sessions = (
        held_sessions(school._replace(schedule=schedule))
        .selectExpr("*", phase)
        .filter("phase IS NOT NULL")
    )
    held = sessions.groupBy("schedule_id").agg(
        *(expr(f"count_if(phase = {n}) AS held_{n}") for n in EARLY_WEEKS)
    )
    attended = (
        filter_bitmaps_by_sessions(
            attendance_bitmaps(school.attendance), sessions, ["phase"]
        )
        .groupBy(STUDENT_SCHEDULE_KEY)
        .agg(
            expr(f"bool_or(phase = {_FINAL_PHASE}) AS stayed"),
            *(
                expr(f"sum(IF(phase = {n}, {DAY_COUNT_EXPR}, 0)) AS came_{n}")
                for n in EARLY_WEEKS
            ),
        )
    )
    schedule_stats = schedule.selectExpr(
        "id AS schedule_id", "start_dt", "end_dt"
    ).join(held, "schedule_id", "left")
    examples = skew_join(
        distinct_enrollments(school.enrollment).join(
            attended, STUDENT_SCHEDULE_KEY, "left"
        ),
        schedule_stats,
        ["schedule_id"],
    ).fillna(0)

    total_attended, total_held = (
        " + ".join(f"{prefix}_{n}" for n in EARLY_WEEKS) for prefix in ("came", "held")
    )
    overall_rate = f"try_divide({total_attended}, {total_held})"
    return examples.selectExpr(
        *STUDENT_SCHEDULE_KEY,
        "start_dt",
        "end_dt",
        "stayed IS NOT TRUE AS dropped",
        *(
            f"coalesce(try_divide(came_{n}, held_{n}), {overall_rate}, 0) AS rate_{n}"
            for n in EARLY_WEEKS
        ),
        f"IF({total_attended} = 0, 1, 0) AS never_came",
        f"IF({total_held} = 0, 1, 0) AS nothing_held",
    )


def fit_dropout_model(examples: DataFrame) -> LinearModel:
    """Fit the log-odds of dropping out by logistic regression on all given examples.

    The features have low cardinality, so identical examples are aggregated into weighted rows before training.
    The rows are sorted so that the same input always produces exactly the same model.
    """
    counts = materialize(
        examples.groupBy(*FEATURES, "dropped")
        .count()
        .sortWithinPartitions(*FEATURES, "dropped")
    )
    label_counts = Counter(dict(counts.groupBy("dropped").sum("count").take(2)))
    if len(label_counts) < 2:
        return LinearModel(
            log((label_counts[True] + 1) / (label_counts[False] + 1)), {}
        )
    train_df = counts.select(
        feature_vector(FEATURES), col("dropped").cast("double").alias("label"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=0.001).fit(train_df)
    return LinearModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray()))
    )


def predict_dropout_risk(school: School, cutoff: date) -> DataFrame:
    """Train on schedules that ended before the cutoff, and predict ``risk`` for those starting on or after it."""
    examples = materialize(build_dropout_features(school))
    model = fit_dropout_model(examples.filter(col("end_dt") < cutoff))
    risk = 1 / (1 + exp(-model.column()))
    return examples.filter(col("start_dt") >= cutoff).select(
        *STUDENT_SCHEDULE_KEY, "dropped", risk.alias("risk")
    )
