"""Approximate aggregations using mergeable, bounded-size sketches, so shuffle size does not grow with row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from rollbook.functions.calendar import month_start, utc_date

# 2**14 HyperLogLog registers use at most 16 kB per day and give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def daily_student_sketches(attendance: DataFrame) -> DataFrame:
    """Compute the check-in count and a HyperLogLog sketch of student ids per day."""
    by_day = attendance.filter(
        "student_id IS NOT NULL AND attend_dt IS NOT NULL"
    ).groupBy("attend_dt")
    return by_day.agg(
        count("*").alias("check_ins"),
        hll_sketch_agg("student_id", _REGISTER_BITS).alias("sketch"),
    )


def active_students(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into check-in counts and estimated distinct students per day, month, year and overall."""
    periods_expr = """stack(4, 'day', attend_dt, 'month', trunc(attend_dt, 'month'), 'year', trunc(attend_dt, 'year'),
        'all', NULL) AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr(periods_expr, "check_ins", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("check_ins").alias("check_ins"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
        )
    )


def capture_lag(changes: DataFrame) -> DataFrame:
    """Estimate commit-to-capture lag percentiles per table and day. Snapshot reads have no lag and are excluded."""
    return (
        changes.filter("op != 'r' AND commit_ms IS NOT NULL")
        .withColumn("lag_ms", expr("unix_millis(cdc_ts) - commit_ms"))
        .groupBy("source_table", utc_date("cdc_ts").alias("capture_dt"))
        .agg(
            count("*").alias("changes"),
            F.max("lag_ms").alias("max_lag_ms"),
            percentile_approx("lag_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
        )
    )


def busiest_schedules(attendance: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all schedules with at least ``min_share`` of a month's check-ins, and none below half that threshold.

    A frequent-items sketch with N entries overcounts by at most 3.5 / N of the row count and never undercounts.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(15 / min_share)
    return (
        attendance.filter("schedule_id IS NOT NULL AND attend_dt IS NOT NULL")
        .groupBy(month_start("attend_dt").alias("month_start"))
        .agg(
            count("*").alias("month_total"),
            expr(f"approx_top_k(schedule_id, {top_k}, {max_items_tracked}) AS busiest"),
        )
        .selectExpr(
            "month_start", "month_total", "inline(busiest) AS (schedule_id, check_ins)"
        )
        .filter(f"check_ins >= month_total * {min_share:f}")
        .select("month_start", "schedule_id", "month_total", "check_ins")
    )
