"""Model the seasonal baseline of change volume per table and detect anomalous hours.

The expected count for an hour is its hour-of-week baseline times the level of the surrounding days. The level is a
rolling median, so it tracks school terms and holidays but is robust to the anomaly being detected. Dispersion is
also estimated from the data, since changes arrive in clusters, such as a whole class checking in.
After the first aggregation each table has one row per hour, so all window sizes are bounded by the time range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.functions.calendar import epoch_hour, epoch_millis
from rollbook.scratch import materialize

HOURS_PER_WEEK = 168
NEIGHBOUR_DAYS = 3
# Bursts and silences must differ from the expected count by these factors, and by this many standard deviations.
BURST_FACTOR = 3
SILENCE_FACTOR = 10
DEVIATION_THRESHOLD = 6
# 95th percentile of the chi-square distribution with one degree of freedom.
_CHI_SQUARE_95 = 3.84


def count_hourly_changes(
    versions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count changes per ``source_table`` for every hour since its first change, excluding snapshot reads.

    The series ends at the hour of ``as_of``, by default the latest hour in which any table changed. Hours after a
    table's own last change are flagged as an ``ongoing`` silence.
    """
    counts = (
        versions.filter("op != 'r'")
        .groupBy("source_table", epoch_hour("cdc_ts").alias("seen_hour"))
        .count()
    )
    counts = materialize(counts)
    last_hour = (
        epoch_millis(as_of) // 3_600_000
        if as_of
        else counts.agg(F.max("seen_hour")).first()[0] or 0
    )
    return (
        counts.filter(f"seen_hour <= {last_hour}")
        .selectExpr(
            "*",
            "lead(seen_hour) OVER (PARTITION BY source_table ORDER BY seen_hour) AS next_hour",
        )
        .selectExpr(
            "*",
            f"explode(sequence(seen_hour, coalesce(next_hour - 1, {last_hour}))) AS hour",
        )
        .selectExpr(
            "source_table",
            "hour",
            "IF(hour = seen_hour, count, 0) AS changes",
            "hour > seen_hour AND next_hour IS NULL AS ongoing",
        )
    )


def with_expected_changes(hourly_counts: DataFrame) -> DataFrame:
    """Add the ``expected`` count. Outliers for each hour of the week are capped before estimating the baseline.

    An ongoing silence is excluded from estimation. It is compared against the last level before it, or against the
    median daily level if that is lower, as it is for a table that changes only in bursts.
    """
    hour_of_week_window = (
        f"OVER (PARTITION BY source_table, pmod(hour, {HOURS_PER_WEEK}))"
    )
    cap = f"{BURST_FACTOR} * percentile(IF(ongoing, NULL, changes), 0.8) {hour_of_week_window} + 1"
    baseline = hourly_counts.selectExpr(
        "*",
        "floor(hour / 24) AS day",
        f"IF(ongoing, NULL, least(changes, {cap})) AS damped",
    ).selectExpr("*", f"avg(damped) {hour_of_week_window} AS typical")
    day_window = "PARTITION BY source_table ORDER BY day"
    rolling_window = f"{day_window} RANGE BETWEEN {NEIGHBOUR_DAYS} PRECEDING AND {NEIGHBOUR_DAYS} FOLLOWING"
    last_level = f"last(level) IGNORE NULLS OVER ({day_window})"
    median_level = "percentile(own_level, 0.5) OVER (PARTITION BY source_table)"
    levels = (
        baseline.groupBy("source_table", "day")
        .agg(
            expr(
                "try_divide(sum(changes), sum(typical) FILTER (WHERE NOT ongoing)) AS own_level"
            ),
            F.max("ongoing").alias("ongoing"),
        )
        .selectExpr(
            "*",
            f"IF(ongoing, NULL, percentile(own_level, 0.5) OVER ({rolling_window})) AS level",
        )
        .selectExpr(
            "source_table",
            "day",
            f"coalesce(level, least({last_level}, {median_level})) AS level",
        )
    )
    expected = "coalesce(typical * level, 0) AS expected"
    return baseline.join(levels, ["source_table", "day"]).selectExpr(
        *hourly_counts.columns, expected
    )


def with_dispersion(hourly_counts: DataFrame) -> DataFrame:
    """Add ``scatter``: the overdispersion of a table's six-hour counts, as a multiple of the Poisson std deviation."""
    six_hour_z_score = _poisson_z_score_sql(
        "OVER (PARTITION BY source_table, floor(hour / 6))"
    )
    variance_ratio = f"percentile(strayed * strayed, 0.95) OVER (PARTITION BY source_table) / {_CHI_SQUARE_95}"
    residuals = hourly_counts.selectExpr(
        "*", f"IF(ongoing, NULL, {six_hour_z_score}) AS strayed"
    )
    return residuals.selectExpr(
        *hourly_counts.columns, f"sqrt(greatest({variance_ratio}, 1)) AS scatter"
    )


def detect_volume_anomalies(
    versions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the anomalous hours up to ``as_of``, labelled 'outage', 'catch_up' (after an outage) or 'bulk_edit'.

    Consecutive silent hours are scored together, so an outage is reported in full, nights included. ``deviations`` is
    the z-score of the hour, or of its run of silent hours, relative to the expected count.
    """
    hour_window = "OVER (PARTITION BY source_table ORDER BY hour)"
    run_z_score = _poisson_z_score_sql(
        "OVER (PARTITION BY source_table, silent, stretch)"
    )
    is_outage = f"silent AND deviations <= -{DEVIATION_THRESHOLD}"
    finding = f"""CASE
        WHEN {is_outage} THEN 'outage'
        WHEN changes >= {BURST_FACTOR} * expected AND deviations >= {DEVIATION_THRESHOLD}
            THEN IF(lag({is_outage}) {hour_window}, 'catch_up', 'bulk_edit') END AS finding"""
    return (
        with_dispersion(with_expected_changes(count_hourly_changes(versions, as_of)))
        .selectExpr("*", f"changes * {SILENCE_FACTOR} <= expected AS silent")
        .selectExpr("*", f"count_if(NOT silent) {hour_window} AS stretch")
        .selectExpr("*", f"{run_z_score} / scatter AS deviations")
        .selectExpr("*", "timestamp_seconds(hour * 3600) AS hour_start", finding)
        .filter("finding IS NOT NULL")
        .select(
            "source_table", "hour_start", "changes", "expected", "deviations", "finding"
        )
    )


def _poisson_z_score_sql(over_clause: str) -> str:
    """Build the SQL for a z-score over a window, using the variance-stabilizing square root transform.

    The square root of a Poisson count has a standard deviation of about 0.5, regardless of its mean.
    """
    return f"2 * (sqrt(sum(changes) {over_clause}) - sqrt(sum(expected) {over_clause}))"
