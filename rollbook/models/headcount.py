"""Forecast session headcounts from the data available on the previous day."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, greatest, lit

from rollbook.models.linear import LinearModel, feature_vector
from rollbook.plans.datamart import count_session_attendees
from rollbook.schemas import STUDENT_SCHEDULE_KEY, School
from rollbook.scratch import materialize

FEATURES = [
    "last_session",
    "last_three",
    "last_eight",
    "opening_roster",
    "roster",
    "newly_enrolled",
]


def build_session_features(school: School) -> DataFrame:
    """Return each session with its ``attendees`` and features from strictly earlier enrollments and attendance.

    A session outside its schedule's date range is almost always a single mistyped check-in. Its features are set to
    zero, and it is excluded from the features of other sessions.
    """
    first_enrollments = (
        school.enrollment.dropna(subset=[*STUDENT_SCHEDULE_KEY, "enroll_dt"])
        .groupBy(STUDENT_SCHEDULE_KEY)
        .agg(F.min("enroll_dt").alias("day"))
    )
    effective_date = date_add("day", 1).alias("attend_dt")
    daily_enrollments = first_enrollments.groupBy("schedule_id", effective_date).agg(
        count("*").alias("joined")
    )
    sessions = (
        count_session_attendees(school.attendance)
        .withColumnRenamed("student_attending", "attendees")
        .unionByName(daily_enrollments, allowMissingColumns=True)
        .selectExpr(
            "*",
            "coalesce(sum(joined) OVER (PARTITION BY schedule_id ORDER BY attend_dt), 0) AS enrolled",
        )
        .filter("attendees IS NOT NULL")
        .join(
            school.schedule.withColumnRenamed("id", "schedule_id"),
            "schedule_id",
            "left",
        )
        .selectExpr(
            "*",
            "(attend_dt BETWEEN least(start_dt, end_dt) AND greatest(start_dt, end_dt)) AS within",
        )
        .selectExpr("*", "within OR start_dt IS NULL OR end_dt IS NULL AS in_term")
    )
    window_spec = "PARTITION BY schedule_id, in_term ORDER BY attend_dt"

    def rolling_mean_sql(num_sessions: int) -> str:
        return f"avg(attendees) OVER ({window_spec} ROWS BETWEEN {num_sessions} PRECEDING AND 1 PRECEDING)"

    features = {
        "last_session": rolling_mean_sql(1),
        "last_three": rolling_mean_sql(3),
        "last_eight": rolling_mean_sql(8),
        "opening_roster": f"IF(row_number() OVER ({window_spec}) = 1, enrolled, 0)",
        "roster": "enrolled",
        "newly_enrolled": f"enrolled - lag(enrolled, 2) OVER ({window_spec})",
    }
    feature_exprs = (
        f"IF(in_term, coalesce({features[name]}, 0), 0) AS {name}" for name in FEATURES
    )
    return sessions.selectExpr("schedule_id", "attend_dt", "attendees", *feature_exprs)


def fit_headcount_model(sessions: DataFrame) -> LinearModel:
    """Fit a weighted least squares model in one pass.

    Errors grow with class size, so the weights keep the largest classes from dominating the fit.
    """
    if sessions.isEmpty():
        return LinearModel(0, {"last_three": 1, "opening_roster": 1})
    weight = expr("1 / (1 + greatest(last_eight, roster)) AS weight")
    regression = LinearRegression(
        labelCol="attendees", weightCol="weight", solver="normal", regParam=0.001
    )
    model = regression.fit(
        sessions.select(feature_vector(FEATURES), "attendees", weight)
    )
    return LinearModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray()))
    )


def forecast_headcounts(school: School, cutoff: date) -> DataFrame:
    """Train on sessions before the cutoff, and return a ``predicted`` headcount for those on or after it."""
    sessions = materialize(build_session_features(school))
    model = fit_headcount_model(sessions.filter(col("attend_dt") < cutoff))
    predicted = greatest(model.column(), lit(0.0)).alias("predicted")
    return sessions.filter(col("attend_dt") >= cutoff).select(
        "schedule_id", "attend_dt", "attendees", predicted
    )
