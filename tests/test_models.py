"""Tests for model accuracy on held-out data, feature leakage and fallbacks when there is no training data."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from rollbook.models import queries
from rollbook.models.change_volume import detect_volume_anomalies
from rollbook.models.dropout import build_dropout_features, predict_dropout_risk
from rollbook.models.headcount import (
    FEATURES,
    forecast_headcounts,
    build_session_features,
)
from rollbook.models.segments import assign_attendance_segments, compute_half_term_rates
from rollbook.plain_sql import load_sql
from rollbook.sources.dataset import read_sources
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.samples import day, make_df, moment, make_school

LATER_CASES_SQL = """
SELECT DISTINCT student_id, schedule_id, NOT EXISTS (
    FROM course_attendance a
    WHERE a.student_id = e.student_id AND a.schedule_id = s.id AND attend_dt BETWEEN end_dt - 27 AND end_dt
) AS dropped
FROM enrollment e JOIN course_schedule s ON s.id = e.schedule_id
WHERE student_id IS NOT NULL AND end_dt - start_dt >= 55 AND start_dt >= DATE '2024-08-01'
"""
SESSIONS_SQL = f"SELECT DISTINCT schedule_id, attend_dt, student_attending FROM ({load_sql('plans/attendance_fact')})"
HALF_TERM_RATES_SQL = f"""
SELECT student_id, schedule_id,
    count(*) FILTER (came AND session_no <= sessions_held // 2) / (sessions_held // 2) AS early_rate,
    count(*) FILTER (came AND session_no > sessions_held // 2) / (sessions_held - sessions_held // 2) AS late_rate
FROM ({load_sql("analytics/class_register")})
WHERE sessions_held >= 2
GROUP BY student_id, schedule_id, sessions_held
"""


def test_dropout_risk_meets_auc_threshold_on_holdout(spark, sample_dir):
    scored_df = queries.dropout_risk(spark, sample_dir)
    assert_matches_sql(scored_df.drop("risk"), sample_dir, LATER_CASES_SQL)
    scores = scored_df.toArrow().to_pandas()
    risk_diffs = np.subtract.outer(
        scores.risk[scores.dropped].to_numpy(), scores.risk[~scores.dropped].to_numpy()
    )
    assert (
        scores.risk.between(0, 1).all() and (np.sign(risk_diffs).mean() + 1) / 2 >= 0.72
    )


def test_dropout_features_use_only_first_four_weeks(spark, sample_dir):
    sources = read_sources(spark, sample_dir)
    start_dates_df = sources.schedule.selectExpr("id AS schedule_id", "start_dt")
    first_weeks_df = sources.attendance.join(start_dates_df, "schedule_id").where(
        "attend_dt < start_dt + 28"
    )
    early_sources = sources._replace(attendance=first_weeks_df)
    assert_rows(
        build_dropout_features(early_sources).drop("dropped"),
        build_dropout_features(sources).drop("dropped"),
    )


def test_headcount_forecast_beats_training_mean_baseline(spark, sample_dir):
    forecast_df = queries.headcount_forecast(spark, sample_dir)
    sessions = collect_rows(run_sql(sample_dir, SESSIONS_SQL))
    assert_rows(
        forecast_df.drop("predicted"),
        [row for row in sessions if row[1] >= queries.TRAINING_CUT_OFF],
    )
    train_mean = np.mean(
        [
            attendees
            for _, date, attendees in sessions
            if date < queries.TRAINING_CUT_OFF
        ]
    )
    actual, predicted = np.array(collect_rows(forecast_df, "attendees", "predicted")).T
    assert (predicted >= 0).all() and np.abs(actual - predicted).mean() <= 0.7 * np.abs(
        actual - train_mean
    ).mean()


def test_headcount_features_do_not_leak_same_day_or_future_data(spark, awkward_dir):
    sources = read_sources(spark, awkward_dir)
    cutoff = day("2023-12-27")
    cutoff_sessions_df = (
        sources.attendance.dropna()
        .where(col("attend_dt") == cutoff)
        .dropDuplicates(["schedule_id"])
    )
    as_of_sources = sources._replace(
        attendance=sources.attendance.where(col("attend_dt") < cutoff).union(
            cutoff_sessions_df
        ),
        enrollment=sources.enrollment.where(col("enroll_dt") < cutoff),
    )
    as_of_df, full_df = (
        build_session_features(school).where(col("attend_dt") == cutoff)
        for school in (as_of_sources, sources)
    )
    assert not full_df.isEmpty()
    assert_rows(as_of_df, full_df, "schedule_id", *FEATURES)


def test_half_term_rates_match_sql(spark, data_dir):
    assert_matches_sql(
        compute_half_term_rates(read_sources(spark, data_dir)),
        data_dir,
        HALF_TERM_RATES_SQL,
    )


def test_segment_inertia_is_close_to_best_kmeans_run(spark, sample_dir):
    segments = queries.attendance_segments(spark, sample_dir).toArrow().to_pandas()
    rates = segments[["early_rate", "late_rate"]]

    def compute_inertia(labels: pd.Series | np.ndarray) -> float:
        return ((rates - rates.groupby(labels).transform("mean")) ** 2).to_numpy().sum()

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = rates.drop_duplicates().sample(4, random_state=seed)
        for _ in range(20):
            labels = (
                ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
            centroids = rates.groupby(labels).mean()
        return labels

    assert set(segments.segment) == {0, 1, 2, 3}
    assert segments.groupby(["early_rate", "late_rate"]).segment.nunique().max() == 1
    assert compute_inertia(segments.segment) <= 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(30)
    )


def test_models_handle_missing_training_data(spark):
    new_school = make_school(
        spark,
        schedule=[(1, None, None, day("2025-01-06"), day("2025-03-02"), None)],
        enrollment=[
            (student, 1, None, None, day("2025-01-01")) for student in (1, 2, None)
        ],
        attendance=[
            (1, 1, day("2025-01-06")),
            (1, 1, day("2025-02-03")),
            (1, 7, day("2025-02-03")),
        ],
    )
    assert_rows(
        predict_dropout_risk(new_school, day("2025-01-01")),
        [(1, 1, False, 0.5), (2, 1, True, 0.5)],
    )
    assert_rows(
        forecast_headcounts(new_school, day("2025-01-01")),
        [(2.0,), (1.0,), (0.0,)],
        "predicted",
    )
    assert_rows(
        assign_attendance_segments(new_school, restarts=1),
        [(1, 1, 1.0, 1.0, 1), (2, 1, 0.0, 0.0, 0)],
    )
    assert_rows(assign_attendance_segments(make_school(spark)), [])


@pytest.mark.parametrize("busy_hour", [20, 300])
def test_distinguishes_outage_and_bulk_edit_from_seasonality(spark, busy_hour):
    start = moment("2024-01-01")
    hours = np.arange(12 * 168)
    is_work_hour = (hours % 24 >= 8) & (hours % 24 < 18) & (hours % 168 < 120)
    counts = np.random.default_rng(7).poisson(
        busy_hour * np.where(is_work_hour, 1, 0.1) * np.where(hours < 1344, 1, 0.02)
    )
    counts[390], counts[368:390], counts[730] = counts[368:391].sum(), 0, 12 * busy_hour
    volumes_df = make_df(
        spark,
        "cdc_ts timestamp, n int",
        [(start + timedelta(hours=h), n) for h, n in enumerate(counts)],
    )
    versions_df = volumes_df.selectExpr(
        "'course' AS source_table", "cdc_ts", "explode(array_repeat('u', n)) AS op"
    )

    anomalies = collect_rows(
        detect_volume_anomalies(versions_df), "hour_start", "finding"
    )
    actual = {
        (hour - start) // timedelta(hours=1): finding for hour, finding in anomalies
    }
    expected = {
        **dict.fromkeys(range(368, 390), "outage"),
        390: "catch_up",
        730: "bulk_edit",
    }
    assert {
        hour: finding
        for hour, finding in actual.items()
        if counts[hour] or hour not in range(360, 368)
    } == expected


def test_detects_ongoing_outage(spark):
    start, end_hour = moment("2024-01-01"), 8 * 168
    stop_hours = {"steady": end_hour, "silent": end_hour - 120}
    volumes = [
        (table, hour, 30)
        for table, stop_hour in stop_hours.items()
        for hour in range(stop_hour)
    ]
    volumes += [
        ("bursts", hour, 500) for hour in range(end_hour - 200) if hour % 400 < 60
    ]
    rows = [(table, start + timedelta(hours=hour), n) for table, hour, n in volumes]
    versions_df = make_df(spark, "source_table string, cdc_ts timestamp, n int", rows)
    versions_df = versions_df.selectExpr("*", "explode(array_repeat('u', n)) AS op")

    def find_outages(as_of_hour: int | None) -> set[tuple[str, int]]:
        anomalies_df = detect_volume_anomalies(
            versions_df, as_of_hour and start + timedelta(hours=as_of_hour)
        )
        outages = collect_rows(
            anomalies_df.where("finding = 'outage'"), "source_table", "hour_start"
        )
        return {
            (table, (hour - start) // timedelta(hours=1)) for table, hour in outages
        }

    assert {outage for outage in find_outages(None) if outage[1] > end_hour - 200} == {
        ("silent", h) for h in range(end_hour - 120, end_hour)
    }
    assert ("steady", end_hour + 10) in find_outages(end_hour + 10)
