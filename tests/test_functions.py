"""Tests for calendar expressions, percentages and SQL literal escaping."""

from __future__ import annotations

from pyspark.sql.functions import expr

from rollbook.functions.calendar import (
    epoch_hour,
    semester_label,
    sunday_week,
    utc_date,
)
from rollbook.functions.expressions import sql_literal
from rollbook.functions.measures import percentage, share_in_percent
from tests.compare import collect_rows
from tests.samples import day, make_df, moment


def test_sunday_week_matches_strftime_for_four_centuries(spark):
    df = spark.range(146_097).selectExpr(
        "date_add(DATE'1900-01-01', CAST(id AS int)) AS day"
    )
    assert all(
        week == int(date.strftime("%U"))
        for date, week in collect_rows(df.select("day", sunday_week("day")))
    )


def test_utc_date_and_epoch_hour_truncate_before_and_after_epoch(spark):
    timestamps = [
        "1969-12-31T23:59:59.999",
        "1970-01-01T00:00:00",
        "1970-01-02T01:00:00",
    ]
    df = make_df(spark, "at timestamp", [(moment(ts),) for ts in timestamps])
    expected = [
        (day("1969-12-31"), -1),
        (day("1970-01-01"), 0),
        (day("1970-01-02"), 25),
    ]
    assert collect_rows(df.select(utc_date("at"), epoch_hour("at"))) == expected


def test_semester_label_fills_missing_parts(spark):
    df = make_df(
        spark,
        "academic_year string, semester int",
        [("2023/2024", 1), (None, 2), ("x", None)],
    )
    assert collect_rows(df.select(semester_label())) == [
        ("2023/2024_S1",),
        ("_S2",),
        ("x_S0",),
    ]


def test_percentages_preserve_operand_order_and_handle_zero_denominator(spark):
    df = make_df(spark, "part bigint, whole bigint", [(5, 6), (1, 0)])
    result_df = df.select(
        percentage("part", "whole"), share_in_percent("part", "whole")
    )
    assert collect_rows(result_df) == [
        (83.33333333333333, 83.33333333333334),
        (None, 0.0),
    ]


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's a \\ and a \"\r\n\\n"
    assert collect_rows(spark.range(1).select(expr(sql_literal(text)))) == [(text,)]
