"""Entry points that fit and apply each model once on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import change_volume, dropout, headcount, segments
from rollbook.schemas import union_tables
from rollbook.sources.dataset import read_histories, read_sources

TRAINING_CUT_OFF = date(2024, 8, 1)


def dropout_risk(
    spark: SparkSession, sf_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train a dropout model on past terms and score later enrollments after their first four weeks."""
    return dropout.predict_dropout_risk(read_sources(spark, sf_dir), cut_off)


def headcount_forecast(
    spark: SparkSession, sf_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train on past sessions and forecast the headcount of later sessions for room planning."""
    return headcount.forecast_headcounts(read_sources(spark, sf_dir), cut_off)


def attendance_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster enrollments into four segments by early and late attendance rate."""
    return segments.assign_attendance_segments(read_sources(spark, sf_dir))


def change_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hours in which a table's change volume suggests a CDC outage or a bulk edit."""
    versions = read_histories(spark, sf_dir).map(
        lambda history: history.select("op", "cdc_ts")
    )
    return change_volume.detect_volume_anomalies(union_tables(versions.by_table()))
